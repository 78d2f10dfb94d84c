"""Builders for small corpora. All texts, names and numbers in these tests are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.sources.tables import create_small_table

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key kind value start end spans row node words ids score label count digest".split()
)
_SYLLABLES = "ka lo mi ne su ra te vo shi ban der ung ción é".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, with short words repeating most often."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 80) -> str:
    """Generate synthetic text in ten-word sentences."""
    words = generate_words(seed, count)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def make_edge_case_rows(text: str) -> Rows:
    """Build edge cases for ``text``: nulls, blanks, duplicate rows and ids, and a long document."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t"),
        (904, text),
        (904, text),
        (904, prose(904)),
        (None, text),
        (None, None),
        (-905, f"{prose(905, 120_000)} {text}"),
    ]


def create_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (id, text) rows in up to two partitions, plus ``CLASHING_COLUMNS``."""
    records = ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    df = create_small_table(spark, records, "doc_id bigint, text string").coalesce(2)
    return with_clashing_columns(df)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add passthrough columns that an operator must neither read nor modify."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
