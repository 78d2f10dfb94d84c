"""Corpus table schemas and document key helpers.

Operators do not assume that ``doc_id`` is non-null or unique. Documents use a composite key of
id and text hash, so different texts that share an id never get each other's results.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.storage.folders import get_shared_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}
KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Maximum row count for broadcasting a narrow table (a key and a few numeric columns).
BROADCAST_KEYS = 500_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build the composite key of ``doc_id`` and text hash. Key equality is null-safe on the id."""
    return F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("text_hash"),
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitized ``text``."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the document ``key`` and the full sanitized ``text``."""
    return docs.select(document_key(docs).alias("key"), sanitize_text().alias("text"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and read it back, so it survives executor loss.

    Unlike a checkpoint, the result is compressed and supports cheap counts and column pruning.
    """
    spark = df.sparkSession
    path = f"{get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def join_by_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents on ``key`` to a materialized lookup table of fixed-width rows.

    The text is shuffled only if the lookup table's row count exceeds the broadcast threshold.
    """
    right = F.broadcast(lookup) if lookup.count() <= BROADCAST_KEYS else lookup
    return docs.join(right, document_key(docs) == right["key"], how)


def anti_join_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``excluded_keys``, keeping all columns."""
    return join_by_key(
        docs, materialize(excluded_keys.select("key").distinct()), "left_anti"
    )
