"""Point-in-time account features for each request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.domain import SHARES
from botsieve.functions.values import age_days, safe_ratio
from botsieve.operators.keyed import salted_join, narrow
from botsieve.operators.profiles import drop_failed_lookups
from botsieve.operators.running import with_running_totals
from botsieve.operators.timeline import (
    deduplicate_posts,
    extract_post_facts,
    rate_indicators,
)
from botsieve.storage.folders import checkpoint

# Event types in tie-break order. Requests sort last so they include events at the same timestamp.
_POST, _LOOKUP, _REQUEST = range(3)


def compute_features_as_of(
    requests: DataFrame, lookups: DataFrame, posts: DataFrame, timeline_limit: int
) -> DataFrame:
    """Compute profile features and timeline rates as of each resolved request's timestamp.

    To avoid joining each request to all earlier posts, this unions posts, lookups and requests
    into one event history per account with running counts. A request's timeline counts are its
    running counts minus those ``timeline_limit`` posts earlier, so the cost stays linear
    regardless of how many posts or requests an account has.
    """
    requests = checkpoint(requests.select("request_id", "requested_at", "account_id"))
    posts = narrow(posts, requests.select("account_id").distinct(), "account_id")
    history = checkpoint(_build_event_history(requests, lookups, posts))
    event_type = F.col("kind")
    profiles = history.filter(event_type == _LOOKUP).select(
        "account_id", "lookups_seen", F.col("time").alias("fetched_at"), "profile.*"
    )
    dropped_counts = history.filter(event_type == _POST).select(
        "account_id",
        F.col("posts_seen").alias("posts_dropped"),
        *(F.col(f"{name}_seen").alias(f"{name}_dropped") for name in SHARES),
    )

    snapshots = history.filter(event_type == _REQUEST).withColumn(
        "posts_dropped", F.greatest(F.col("posts_seen") - timeline_limit, F.lit(0))
    )
    snapshots = salted_join(
        snapshots, profiles, ["account_id", "lookups_seen"], spread_by="event_id"
    )
    snapshots = salted_join(
        snapshots, dropped_counts, ["account_id", "posts_dropped"], spread_by="event_id"
    )

    n_posts = F.col("posts_seen") - F.col("posts_dropped")
    return snapshots.select(
        F.col("event_id").alias("request_id"),
        "account_id",
        "fetched_at",
        F.col("followers_count").alias("follower_count"),
        age_days(F.col("created_at"), F.col("time")).alias("age_days"),
        n_posts.alias("n_posts"),
        *(
            safe_ratio(
                F.col(f"{name}_seen") - F.zeroifnull(f"{name}_dropped"), n_posts
            ).alias(name)
            for name in SHARES
        ),
    )


def _build_event_history(
    requests: DataFrame, lookups: DataFrame, posts: DataFrame
) -> DataFrame:
    """Union all events and add per-account running counts of posts, rate indicators and lookups."""
    post_events = deduplicate_posts(extract_post_facts(posts)).select(
        "account_id",
        F.col("created_at").alias("time"),
        F.lit(_POST).alias("kind"),
        F.col("post_id").alias("event_id"),
        *(indicator.alias(name) for name, indicator in rate_indicators().items()),
    )
    lookup_events = drop_failed_lookups(lookups).select(
        "account_id",
        F.col("fetched_at").alias("time"),
        F.lit(_LOOKUP).alias("kind"),
        F.struct("followers_count", "created_at").alias("profile"),
    )
    request_events = requests.select(
        "account_id",
        F.col("requested_at").alias("time"),
        F.lit(_REQUEST).alias("kind"),
        F.col("request_id").alias("event_id"),
    )
    events = post_events.unionByName(lookup_events.distinct(), allowMissingColumns=True)
    events = events.unionByName(request_events, allowMissingColumns=True)
    increments = {
        "posts_seen": (F.col("kind") == _POST).cast("int"),
        "lookups_seen": (F.col("kind") == _LOOKUP).cast("int"),
        **{f"{name}_seen": F.zeroifnull(name) for name in SHARES},
    }
    history = with_running_totals(
        events, ["account_id"], ["time", "kind", "event_id"], increments
    )
    return history.select(
        "account_id", "time", "kind", "event_id", "profile", *increments
    )
