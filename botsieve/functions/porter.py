"""Porter stemmer, as described in M. F. Porter, "An algorithm for suffix stripping", 1980."""

import re

# The paper's suffix tables for steps 1a, 2, 3 and 4.
_PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONS = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_FINAL_SUFFIX = re.compile(
    r"(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st])ion|ou|ism|ate|iti|ous|ive|ize)\Z"
)
_PARTICIPLE = re.compile(r"(ed|ing)\Z")


def porter_stem(word: str) -> str:
    """Return the stem of a lowercase word. Characters outside a-z are treated as consonants."""
    if len(word) <= 2:
        return word
    word = _strip_participle(_replace_longest_suffix(word, _PLURALS, min_measure=0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_longest_suffix(word, _DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_longest_suffix(word, _DERIVATIONS, min_measure=1)
    stem = _FINAL_SUFFIX.sub("", word)
    return _normalize_ending(stem if _measure(stem) > 1 else word)


def _cv_pattern(word: str) -> str:
    """Map each letter to ``c`` (consonant) or ``v`` (vowel). ``y`` after a consonant is a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_short_syllable(word: str) -> bool:
    return (
        _measure(word) == 1
        and _cv_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_longest_suffix(
    word: str, replacements: dict[str, str], min_measure: int
) -> str:
    suffix = max(filter(word.endswith, replacements), key=len, default=None)
    if suffix is None:
        return word
    stem = word.removesuffix(suffix)
    return stem + replacements[suffix] if _measure(stem) >= min_measure else word


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    stem = _PARTICIPLE.sub("", word)
    if stem == word or "v" not in _cv_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")) or _is_short_syllable(stem):
        return stem + "e"
    ends_in_double_consonant = stem.endswith(stem[-1] * 2) and _cv_pattern(
        stem
    ).endswith("c")
    return stem[:-1] if ends_in_double_consonant and stem[-1] not in "lsz" else stem


def _normalize_ending(word: str) -> str:
    if (
        word.endswith("e")
        and _measure(word[:-1]) > 0
        and not _is_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
