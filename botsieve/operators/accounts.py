"""Account feature engineering, shared by training and scoring to prevent training-serving skew."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.domain import (
    AS_OF,
    DATASET_COLUMNS,
    ENGLISH,
    LABEL,
    SHARES,
    TRAINING_TIMELINE_LIMIT,
)
from botsieve.functions.lancaster import Lexicon
from botsieve.functions.values import age_days, format_timestamp
from botsieve.operators import keyed
from botsieve.operators.language import apply_detected_language
from botsieve.operators.profiles import get_current_profiles, build_profile_features
from botsieve.operators.timeline import (
    summarize_timelines,
    build_timelines,
    with_post_text,
    with_similarity,
)
from botsieve.storage.folders import checkpoint

# Dataset schema before text export: the label entry number, then the training file's columns.
DATASET_SCHEMA = """
    entry_no bigint, id bigint, account_type string, screen_name string,
    follower_count int, friends_count int, listed_count int, statuses_count int,
    geo_enabled string, verified string, created_at string, has_extended_profile string,
    default_profile string, default_profile_image string,
    retweets double, with_url double, with_mention double, avg_cosine double,
    description string, tweet_text string
"""

# Maximum number of label entries per account that a single task may write.
_ENTRIES_PER_TASK = 1000
_BYTES_PER_ROW = 32

# Takes a DataFrame and the name of its cleaned text column, and adds a language ``guess`` column.
LanguagePredictor = Callable[[DataFrame, str], DataFrame]


def build_feature_rows(
    profiles: DataFrame,
    timeline: DataFrame,
    lexicon: Lexicon,
    as_of: Column | date = AS_OF,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add all model features to profiles (one per account). Accounts without posts get zero rates.

    ``per`` lists extra grouping columns that distinguish multiple timelines of one account. Those
    also present in ``profiles`` are added to the join key, so each profile gets its own timeline.
    ``n_timeline`` is the number of posts in that timeline.
    """
    post_count = F.col("n_posts").alias("n_timeline")
    summary = summarize_timelines(timeline, per).select(
        "account_id", *per, post_count, *SHARES, "texts"
    )
    # Join before computing similarity, while Spark can still reuse the partitioning.
    features = (
        build_profile_features(profiles)
        .withColumn("age_days", age_days(F.col("created_at"), as_of))
        .join(
            summary,
            ["account_id", *(name for name in per if name in profiles.columns)],
            "left",
        )
        .fillna(0, ["n_timeline", *SHARES])
        .withColumn("texts", F.coalesce("texts", F.array()))
    )
    return with_post_text(with_similarity(features, lexicon)).drop("texts", "n_pairs")


def get_labelled_profiles(labels: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the current profile of each distinct account in ``labels``."""
    return get_current_profiles(lookups).join(
        labels.select("account_id").distinct(), "account_id"
    )


def join_labels_to_features(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Inner-join label entries to features, returning ``entry_no`` and the training columns.

    Labels that are small and not skewed are broadcast to avoid shuffling the feature rows.
    """
    if _should_broadcast_labels(labels):
        joined = features.join(F.broadcast(labels), "account_id")
    else:
        joined = keyed.salted_join(
            labels, features, ["account_id"], spread_by="entry_no", how="inner"
        )
    output_cols = {
        "id": F.col("account_id"),
        "created_at": format_timestamp(F.col("created_at")),
    }
    return joined.withColumns(output_cols).select("entry_no", *DATASET_COLUMNS)


def account_dataset(
    labels: DataFrame,
    lookups: DataFrame,
    posts: DataFrame,
    lexicon: Lexicon,
    timeline_limit: int = TRAINING_TIMELINE_LIMIT,
    language_predictor: LanguagePredictor | None = None,
) -> DataFrame:
    """Build the training dataset for a label list, dropping entries without a current profile.

    Only posts from listed accounts are processed. If ``language_predictor`` is given, the
    language is detected from the text and ``posts`` does not need a ``lang`` column.
    """
    profiles = checkpoint(get_labelled_profiles(labels, lookups))
    if language_predictor is None:
        timeline = build_timelines(posts, timeline_limit, profiles)
    else:
        untagged = build_timelines(
            posts.withColumn("lang", F.lit(ENGLISH)), timeline_limit, profiles
        )
        timeline = apply_detected_language(language_predictor(untagged, "text"))
    return join_labels_to_features(
        labels, build_feature_rows(profiles, timeline, lexicon)
    )


def _should_broadcast_labels(labels: DataFrame) -> bool:
    """Check the broadcast size and skew limits, counting a long label as multiple rows."""
    row_weight = 1 + F.zeroifnull(F.octet_length(LABEL)) / _BYTES_PER_ROW
    account_sizes = (
        labels.groupBy("account_id").agg(F.sum(row_weight).alias("n")).dropna()
    )
    total_size, max_size = account_sizes.agg(
        F.zeroifnull(F.sum("n")), F.zeroifnull(F.max("n"))
    ).first()
    return total_size <= keyed.BROADCAST_ROWS and max_size <= _ENTRIES_PER_TASK
