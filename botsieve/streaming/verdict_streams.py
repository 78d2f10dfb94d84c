"""Streaming job that updates account verdicts from both profile lookups and posts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.concurrency import run_concurrently
from botsieve.domain import AS_OF, ONLINE_TIMELINE_LIMIT, RATES
from botsieve.functions.values import age_days
from botsieve.models.node_forest import NodeForest, read_site_forest
from botsieve.operators.merges import merge_lookups
from botsieve.operators.profiles import build_profile_features, is_successful_lookup
from botsieve.sources import schemas
from botsieve.sources.lexicon import read_lexicon
from botsieve.storage.folders import checkpoint
from botsieve.storage.keyed_table import CHANGE_KIND, DELETE, UPDATE, KeyedTable
from botsieve.streaming.post_streams import TIMELINE_SCHEMA, update_timelines
from botsieve.streaming.runner import FILES_PER_BATCH, read_file_stream, run_stream

VERDICT_SCHEMA = """
    account_id bigint, fetched_at timestamp_ntz, screen_name string, n_posts bigint,
    p_human double, verdict string
"""


def stream_account_verdicts(
    spark: SparkSession,
    data_dir: str,
    lookup_inbox: str,
    post_inbox: str,
    output_dir: str,
    as_of: date = AS_OF,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Keep each current account's verdict up to date in the ``verdicts`` table.

    Each batch merges its lookups into ``profiles`` and its posts into ``timelines``, then rescores
    only the affected accounts from those tables. Every step is idempotent, so replaying a batch
    after a crash produces the same state.
    """
    forest = read_site_forest(spark, data_dir)
    lexicon = read_lexicon(spark, data_dir)
    profiles = KeyedTable(
        spark, f"{output_dir}/profiles", schemas.ACCOUNT_PROFILES, "account_id"
    )
    timelines = KeyedTable(
        spark, f"{output_dir}/timelines", TIMELINE_SCHEMA, "account_id"
    )
    verdicts = KeyedTable(spark, f"{output_dir}/verdicts", VERDICT_SCHEMA, "account_id")

    def read_as_struct(inbox: str, table_name: str) -> DataFrame:
        df = read_file_stream(spark, inbox, table_name, files_per_batch)
        return df.select("account_id", F.struct("*").alias(table_name))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lookups, posts = (
            batch_df.filter(F.col(table_name).isNotNull()).select(f"{table_name}.*")
            for table_name in ("account_profiles", "posts")
        )
        account_ids, *_ = run_concurrently(
            spark,
            lambda: checkpoint(batch_df.select("account_id").distinct()),
            lambda: merge_lookups(profiles, lookups),
            lambda: timelines.upsert(
                update_timelines(timelines, posts, lexicon, ONLINE_TIMELINE_LIMIT)
            ),
        )
        scoring_inputs = profiles.read_keys(account_ids), timelines.read_keys(
            account_ids
        )
        verdicts.apply(_build_verdict_changes(*scoring_inputs, forest, as_of))

    combined_stream = read_as_struct(lookup_inbox, "account_profiles").unionByName(
        read_as_struct(post_inbox, "posts"), allowMissingColumns=True
    )
    run_stream(
        spark,
        combined_stream.writeStream.foreachBatch(process_batch),
        output_dir,
        every,
    )
    return verdicts.read()


def _build_verdict_changes(
    lookups: DataFrame, timelines: DataFrame, forest: NodeForest, as_of: date
) -> DataFrame:
    """Return a verdict update for each account whose latest lookup succeeded, else a delete."""
    timeline_columns = ["n_posts", *RATES]
    features = (
        build_profile_features(lookups)
        .withColumn("age_days", age_days(F.col("created_at"), as_of))
        .join(timelines.select("account_id", *timeline_columns), "account_id", "left")
        .fillna(0, timeline_columns)
    )
    return forest.score(features).withColumn(
        CHANGE_KIND, F.when(is_successful_lookup(), UPDATE).otherwise(DELETE)
    )
