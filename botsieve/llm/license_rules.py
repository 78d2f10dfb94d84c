"""Signature rules for license detection, loaded from ``license_rules.txt``."""

import re
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

PRIORITIES = {"hint": 1, "base": 2, "name": 2, "version": 3, "wording": 4, "veto": 5}
# Detection confidence by rule priority.
CONFIDENCE = {1: 0.3, 2: 0.7, 3: 0.9, 4: 1.0, 5: 0.0}

_SHORTHANDS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<year>": "(?:19|20)[0-9][0-9]",
    "<cc>": "creative commons (?:licen[cs]e )?attribution",
    "<nc>": "non ?commercial",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<sa>": "share ?alike",
}


class Rule(NamedTuple):
    """A regex rule matched against lowercase words joined by single spaces.

    Every match must contain all ``keywords`` as whole words. A rule without a ``label`` is never
    reported and only suppresses overlapping detections.
    """

    label: str | None
    priority: int
    keywords: tuple[str, ...]
    pattern: str
    is_base: bool = False


def parse_rules(text: str) -> Iterator[Rule]:
    """Parse text in the ``license_rules.txt`` format and yield its rules in order."""
    section = "name"
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            section = line.strip("[]")
        elif line and not line.startswith("#"):
            label, raw_keywords, pattern = (part.strip() for part in line.split(" ; "))
            pattern = re.sub(r"<\w+>", lambda match: _SHORTHANDS[match[0]], pattern)
            label = None if section == "veto" else label
            keywords = tuple(raw_keywords.split())
            yield Rule(
                label, PRIORITIES[section], keywords, pattern, is_base=section == "base"
            )


RULES = tuple(
    parse_rules((resources.files(__package__) / "license_rules.txt").read_text("utf-8"))
)
