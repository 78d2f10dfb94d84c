"""Streaming job for profile lookups."""

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators.profiles import get_latest_lookups, is_successful_lookup
from botsieve.storage.keyed_table import KeyedTable
from botsieve.streaming.runner import FILES_PER_BATCH, read_file_stream, run_stream

_PROFILE_COLUMNS = (
    "screen_name",
    "followers_count",
    "friends_count",
    "listed_count",
    "statuses_count",
)


def stream_profile_status(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each account's latest lookup result into the ``profile_status`` table.

    The state store holds the latest lookup per account, so an older lookup that arrives late
    cannot overwrite it, and each batch upserts its accounts without reading the table.
    """
    lookups = read_file_stream(spark, inbox, "account_profiles", files_per_batch)
    latest = get_latest_lookups(
        lookups.select("account_id", "fetched_at", "lookup_error", *_PROFILE_COLUMNS)
    )
    status = latest.select(
        "account_id",
        "fetched_at",
        is_successful_lookup().alias("is_current"),
        "lookup_error",
        *_PROFILE_COLUMNS,
    )
    table = KeyedTable(
        spark, f"{output_dir}/profile_status", status.schema, "account_id"
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    writer = status.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_stream(spark, writer, output_dir, every)
    return table.read()
