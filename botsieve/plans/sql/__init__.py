"""What the jobs return, stated in plain DuckDB SQL.

The statements take the direct way (all pairs, one window over everything, one tree node at a
time), so they share no shortcut with the jobs, and the tests compare the two. They read the input
tables as views of the same names.
"""

import re
from pathlib import Path

from botsieve.domain import TRAINING_TIMELINE_LIMIT

# ${name} stands for the statement in name.sql, and ${name:200} for it with $depth set to 200.
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?::(\d+))?\}")


def load_statement(name: str, depth: int = TRAINING_TIMELINE_LIMIT) -> str:
    """The complete statement of ``<name>.sql``."""
    return expand_template(
        (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8"), depth
    )


def expand_template(text: str, depth: int = TRAINING_TIMELINE_LIMIT) -> str:
    """Fill in the timeline depth, and the statements that a text includes as subqueries."""
    text = text.replace("$depth", str(depth))
    return _INCLUDE_PATTERN.sub(
        lambda found: f"(\n{load_statement(found[1], int(found[2] or depth))})", text
    )
