"""Lancaster stemmer, using the suffix rule format of C. D. Paice, "Another stemmer", 1990."""

import re
from collections.abc import Sequence
from typing import NamedTuple

_VOWELS = frozenset("aeiouy")
_NOT_A_WORD = re.compile(r"[0-9_]")
# Guards against infinite loops. A valid rule set needs at most about one step per character.
_MAX_STEPS_PER_CHARACTER = 100


class SuffixRule(NamedTuple):
    """If a word ends in ``ending``, strip ``cut_length`` characters and append ``new_ending``."""

    ending: str
    intact_only: bool
    cut_length: int
    new_ending: str
    go_on: bool


class Lexicon(NamedTuple):
    """Stop words and suffix rules for stemming English posts."""

    stop_words: frozenset[str]
    stem_rules: tuple[SuffixRule, ...]


def lancaster_stem(word: str, rules: Sequence[SuffixRule]) -> tuple[str, int]:
    """Return the stem and the number of rules applied. Each step uses the first matching rule."""
    stem, n_rules = word, 0
    proceed = not _NOT_A_WORD.search(word)
    while proceed and (rule := _first_matching_rule(stem, rules, intact=n_rules == 0)):
        stem = _strip_suffix(stem, rule) + rule.new_ending
        n_rules = n_rules + 1
        proceed = rule.go_on
        if n_rules > _MAX_STEPS_PER_CHARACTER * len(word):
            raise ValueError(f"the stem rules never finish with {word!r}")
    return stem, n_rules


def _first_matching_rule(
    word: str, rules: Sequence[SuffixRule], intact: bool
) -> SuffixRule | None:
    for rule in rules:
        matches = word.endswith(rule.ending) and (intact or not rule.intact_only)
        if matches and _is_valid_stem(_strip_suffix(word, rule)):
            return rule
    return None


def _strip_suffix(word: str, rule: SuffixRule) -> str:
    return word[: max(len(word) - rule.cut_length, 0)]


def _is_valid_stem(stem: str) -> bool:
    if stem[:1] in _VOWELS:
        return len(stem) >= 2
    return len(stem) >= 3 and not _VOWELS.isdisjoint(stem[1:3])
