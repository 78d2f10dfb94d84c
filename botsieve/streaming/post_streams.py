"""Streaming jobs for collected posts, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.domain import TRAINING_TIMELINE_LIMIT
from botsieve.functions.lancaster import Lexicon
from botsieve.functions.text import squeeze
from botsieve.operators.timeline import (
    clean_texts,
    keep_latest_posts,
    extract_post_facts,
    summarize_timelines,
    build_timelines,
    with_post_text,
    with_similarity,
)
from botsieve.sources.lexicon import read_lexicon
from botsieve.storage.folders import checkpoint
from botsieve.storage.keyed_table import KeyedTable
from botsieve.streaming.runner import (
    FILES_PER_BATCH,
    append_exactly_once,
    deduplicate_stream,
    read_file_stream,
    run_stream,
)

TIMELINE_SCHEMA = """
    account_id bigint, n_posts bigint, newest_post_id bigint, oldest_post_id bigint,
    retweets double, with_url double, with_mention double, avg_cosine double, tweet_text string,
    timeline array<struct<
        post_id: bigint, created_at: timestamp_ntz, is_repost: boolean, has_url: boolean,
        has_mention: boolean, is_english: boolean, text: string>>
"""
_STATE_COLUMNS = (
    "post_id",
    "created_at",
    "is_repost",
    "has_url",
    "has_mention",
    "is_english",
    "text",
)


def stream_clean_posts(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and clean incoming posts, and append them to the ``clean_posts`` table.

    Only post ids are kept in the state store.
    """
    posts = read_file_stream(spark, inbox, "posts", files_per_batch)
    facts = clean_texts(deduplicate_stream(extract_post_facts(posts), "post_id"))
    cleaned = facts.withColumn("english_text", squeeze("text")).drop(
        "is_english", "text"
    )
    return append_exactly_once(cleaned, output_dir, "clean_posts", every)


def stream_timeline_features(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str,
    depth: int = TRAINING_TIMELINE_LIMIT,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each account's rate, text and similarity features into the ``timelines`` table."""
    lexicon = read_lexicon(spark, data_dir)
    table = KeyedTable(spark, f"{output_dir}/timelines", TIMELINE_SCHEMA, "account_id")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(update_timelines(table, batch_df, lexicon, depth))

    posts = read_file_stream(spark, inbox, "posts", files_per_batch)
    run_stream(spark, posts.writeStream.foreachBatch(upsert_batch), output_dir, every)
    return table.read().drop("timeline")


def update_timelines(
    timeline_table: KeyedTable, posts: DataFrame, lexicon: Lexicon, depth: int
) -> DataFrame:
    """Return updated rows for the accounts whose timelines are changed by a batch of posts.

    Each row stores its own timeline, which is the only state, so features and state are committed
    atomically and replaying a batch is idempotent. Per-key streaming state would send all of a hot
    account's posts to one task; here the batch is first limited to ``depth`` posts per account.
    """
    incoming_posts = checkpoint(build_timelines(posts, depth))
    account_ids = incoming_posts.filter(F.col("recency") == 1).select("account_id")
    existing_timelines = timeline_table.read_keys(account_ids)
    existing_posts = existing_timelines.select(
        "account_id", F.inline("timeline"), F.lit(False).alias("is_new")
    )
    candidates = (
        existing_posts.unionByName(
            incoming_posts.drop("recency").withColumn("is_new", F.lit(True))
        )
        .repartition("account_id")
        .groupBy("account_id", *_STATE_COLUMNS)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    extra_aggs = [
        F.min_by("post_id", "recency").alias("newest_post_id"),
        F.max_by("post_id", "recency").alias("oldest_post_id"),
        F.collect_list(F.struct(*_STATE_COLUMNS)).alias("timeline"),
        F.bool_or("is_new").alias("has_changed"),
    ]
    summary = summarize_timelines(keep_latest_posts(candidates, depth), more=extra_aggs)
    return with_post_text(with_similarity(summary.filter("has_changed"), lexicon))
