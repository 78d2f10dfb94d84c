"""Build timelines of each account's latest posts and compute timeline features.

Each ranking is followed by a filter, which Spark runs as a partial window group limit: tasks
truncate their groups before the shuffle, so no task receives an account's full history. This
applies to depths up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.domain import ENGLISH, SEED
from botsieve.functions.batches import with_arrow_batch_limit
from botsieve.functions.lancaster import Lexicon
from botsieve.functions.stem_sets import mean_cosine
from botsieve.functions.text import clean_post, squeeze
from botsieve.operators.keyed import narrow

# A post id with this many duplicates is a hot key. Counts are estimated from a sample of the ids.
HOT_KEY_THRESHOLD = 10_000
_HOT_KEY_SAMPLE_FRACTION = 0.005


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate by post id, which keeps partitions balanced regardless of author skew.

    Each task shuffles at most one row per post. On rows with text, this is faster than
    ``dropDuplicates``.
    """
    row_number = F.row_number().over(Window.partitionBy("post_id").orderBy("post_id"))
    return (
        posts.withColumn("copy_no", row_number)
        .filter(F.col("copy_no") == 1)
        .drop("copy_no")
    )


def is_repost() -> Column:
    """Return whether a post is a repost of another account's post."""
    return F.col("retweeted_status_id").isNotNull()


def is_english_original() -> Column:
    """Return whether a post is an original (not a repost) that the API tagged as English."""
    return ~is_repost() & F.col("lang").eqNullSafe(ENGLISH)


def extract_post_facts(posts: DataFrame, *more: Column) -> DataFrame:
    """Project posts to the columns needed for features, reducing shuffle size.

    ``is_english`` flags English originals; ``text`` is null for all other posts.
    """
    return posts.select(
        "post_id",
        "account_id",
        "created_at",
        is_repost().alias("is_repost"),
        _is_non_empty("entities.urls").alias("has_url"),
        _is_non_empty("entities.user_mentions").alias("has_mention"),
        is_english_original().alias("is_english"),
        F.when(is_english_original(), F.col("full_text")).alias("text"),
        *more,
    )


def keep_latest_posts(
    posts: DataFrame, depth: int, per: Sequence[str] = ()
) -> DataFrame:
    """Keep each account's latest ``depth`` distinct posts and add a 1-based ``recency`` rank.

    Duplicates share a rank, so one shuffle both ranks and deduplicates. Each task shuffles at most
    ``depth`` posts per account, plus their duplicates. ``per`` lists additional partition columns
    that distinguish multiple timelines of the same account.
    """
    timeline_window = Window.partitionBy("account_id", *per)
    latest_first = timeline_window.orderBy(F.desc("created_at"), F.desc("post_id"))
    return (
        posts.withColumn("recency", F.dense_rank().over(latest_first))
        .filter(F.col("recency") <= depth)
        .withColumn("rank_before", F.lag("recency", default=0).over(latest_first))
        .filter(F.col("recency") > F.col("rank_before"))
        .drop("rank_before")
    )


def deduplicate_if_skewed(facts: DataFrame, posts: DataFrame) -> DataFrame:
    """Deduplicate ``facts`` in an extra shuffle if a sample of ``posts`` shows a hot post id.

    All duplicates of a post would otherwise land in one task. The check affects only the query
    plan, not the final timelines.
    """
    sample_counts = (
        posts.select("post_id")
        .sample(_HOT_KEY_SAMPLE_FRACTION, SEED)
        .groupBy("post_id")
        .count()
    )
    hot_keys = sample_counts.filter(
        F.col("count") >= HOT_KEY_THRESHOLD * _HOT_KEY_SAMPLE_FRACTION
    )
    return facts if hot_keys.isEmpty() else deduplicate_posts(facts)


def clean_texts(facts: DataFrame) -> DataFrame:
    """Replace the raw ``text`` of post facts with its cleaned version."""
    return facts.withColumn("text", F.when(F.col("is_english"), clean_post("text")))


def build_timelines(
    posts: DataFrame, depth: int, accounts: DataFrame | None = None
) -> DataFrame:
    """Return the facts for each account's latest posts, cleaning only the retained texts.

    ``accounts`` prefilters the scan. The filter is approximate, so a few other authors may remain.
    """
    facts = extract_post_facts(posts)
    if accounts is not None:
        facts = narrow(facts, accounts, "account_id")
    return clean_texts(keep_latest_posts(deduplicate_if_skewed(facts, posts), depth))


def rate_indicators(count_all: bool = False) -> dict[str, Column]:
    """Return 0/1 indicator columns for the repost, URL and mention rates.

    URLs and mentions count only in reposts and English originals, matching the data that saved
    models were trained on. With ``count_all`` they count in every post.
    """
    eligible = F.lit(count_all) | F.col("is_repost") | F.col("is_english")
    return {
        "retweets": F.col("is_repost").cast("int"),
        "with_url": (eligible & F.col("has_url")).cast("int"),
        "with_mention": (eligible & F.col("has_mention")).cast("int"),
    }


def rate_aggregates(count_all: bool = False) -> list[Column]:
    """Return aggregate expressions for ``n_posts`` and the repost, URL and mention rates."""
    rates = [
        F.avg(indicator).alias(name)
        for name, indicator in rate_indicators(count_all).items()
    ]
    return [F.count("*").alias("n_posts"), *rates]


def summarize_timelines(
    timeline: DataFrame, per: Sequence[str] = (), more: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate each timeline into its rates and its cleaned English ``texts``, latest first.

    The array size is bounded by the timeline depth, and rows are already partitioned by account.
    """
    ranked_text = F.when(F.col("is_english"), F.struct("recency", "text"))
    texts = F.sort_array(F.collect_list(ranked_text))["text"].alias("texts")
    n_texts = F.count_if("is_english").alias("n_texts")
    return timeline.groupBy("account_id", *per).agg(
        *rate_aggregates(), n_texts, texts, *more
    )


def with_post_text(summary: DataFrame) -> DataFrame:
    """Add ``tweet_text`` by concatenating the ``texts`` of a timeline summary."""
    return summary.withColumn("tweet_text", squeeze(F.array_join("texts", " ")))


def with_similarity(summary: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``n_pairs`` and ``avg_cosine`` for the ``texts`` of a timeline summary."""
    scored = with_arrow_batch_limit(summary).withColumn(
        "likeness", mean_cosine("texts", lexicon)
    )
    return scored.select(*summary.columns, "likeness.*")


def _is_non_empty(array_col: str) -> Column:
    return F.coalesce(F.array_size(array_col) > 0, F.lit(False))
