"""Builders for input rows. All names and texts in the tests are synthetic."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botsieve.domain import COUNTS, FLAGS, RATES
from botsieve.functions.lancaster import Lexicon, SuffixRule
from botsieve.sources.schemas import TABLES
from botsieve.sources.tables import create_small_table

# IDs that the hash-based split assigns to the train and test sets, respectively.
TRAIN_IDS, TEST_ID = range(1, 8), 8
STEM_RULES = (
    SuffixRule("ies", False, 3, "y", True),
    SuffixRule("ss", False, 0, "", False),
    SuffixRule("s", True, 1, "", True),
    SuffixRule("ing", False, 3, "", True),
    SuffixRule("nn", False, 1, "", False),
)
LEXICON = Lexicon(frozenset({"the", "a", "this", "have"}), STEM_RULES)
WORD_LISTS = {
    "stem_rules": [
        {"rule_no": i, **rule._asdict()} for i, rule in enumerate(STEM_RULES, 1)
    ],
    "stop_words": [
        *(
            {"word": word, "lang": "en"}
            for word in [*sorted(LEXICON.stop_words), "the"]
        ),
        *({"word": word, "lang": "fr"} for word in ["le", "a", "été"]),
    ],
}


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2023-01-01."""
    return datetime(2023, 1, 1) + timedelta(days=offset)


def make_post(
    post_id: int, account_id: int = 1, text: str | None = "the post", **overrides
) -> dict:
    """Build an English post that is not a retweet. By default, higher IDs are more recent."""
    created_at = overrides.get("created_at", day(post_id % 10_000 / 32))
    return {
        "post_id": post_id,
        "account_id": account_id,
        "created_at": created_at,
        "received_at": created_at,
        "full_text": text,
        "lang": "en",
        "entities": {"urls": [], "user_mentions": []},
        **overrides,
    }


def make_profile(account_id: int, fetched_day: float = 1, **overrides) -> dict:
    """Build a row for a successful profile lookup on ``fetched_day``."""
    return {
        "account_id": account_id,
        "fetched_at": day(fetched_day),
        "screen_name": f"User{account_id}",
        **dict.fromkeys(("followers_count", *COUNTS[1:]), 10),
        **dict.fromkeys(FLAGS, False),
        "created_at": day(-100),
        "description": "Made up",
        **overrides,
    }


def make_label_entry(
    entry_no: int, account_id: int | None, label: str | None = "bot"
) -> dict:
    """Build an ``account_labels`` row."""
    return {"entry_no": entry_no, "account_id": account_id, "account_type": label}


def make_check_request(
    request_id: int, typed_name: str | None, requested_day: float = 300
) -> dict:
    """Build a ``check_requests`` row for a name submitted through the check form."""
    return {
        "request_id": request_id,
        "requested_at": day(requested_day),
        "typed_name": typed_name,
    }


def make_training_row(line_no: int, **overrides) -> dict:
    """Build a valid training file row."""
    return {
        "line_no": line_no,
        "id": line_no,
        "account_type": "bot",
        "screen_name": f"user{line_no}",
        "created_at": "2020-02-29 12:00:00",
        **dict.fromkeys(COUNTS, "10"),
        **dict.fromkeys(RATES, "0.1"),
        **dict.fromkeys(FLAGS, "False"),
        "description": "Made up",
        "tweet_text": "some posts",
        **overrides,
    }


def node(
    tree_no: int, node_no: int, human_share: float, feature=None, **split_condition
) -> dict:
    """Build a ``forest_nodes`` row for the pretrained forest model."""
    node_key = {"tree_no": tree_no, "node_no": node_no}
    return {
        **node_key,
        "human_share": human_share,
        "feature": feature,
        **split_condition,
    }


def create_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return create_small_table(spark, rows, TABLES[table_name])


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Word lists have default rows; others default to empty."""
    for name, ddl in TABLES.items():
        rows = {**WORD_LISTS, **rows_by_table}.get(name, [])
        table = pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
