"""Repost metrics per original author."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.domain import BOT, HUMAN, UNKNOWN
from botsieve.operators.keyed import salted_join
from botsieve.operators.timeline import is_repost
from botsieve.storage.folders import checkpoint


def reposts_by_verdict(posts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count reposts and reposters per original author, broken down by the reposter's verdict.

    ``verdicts`` should be materialized. Self-reposts and reposts of missing posts are ignored.
    A single post or reposter may account for most reposts, so the joins on both keys are salted.
    """
    post_refs = checkpoint(
        posts.select("post_id", "account_id", "retweeted_status_id").distinct()
    )
    authors = post_refs.selectExpr(
        "post_id AS retweeted_status_id", "account_id AS author"
    )
    reposts = salted_join(
        post_refs.filter(is_repost()),
        authors,
        ["retweeted_status_id"],
        "post_id",
        "inner",
    )
    non_self_reposts = reposts.filter("author != account_id")
    pair_counts = checkpoint(non_self_reposts.groupBy("author", "account_id").count())
    with_reposter_verdict = salted_join(
        pair_counts, verdicts, ["account_id"], "author"
    ).fillna({"verdict": UNKNOWN})

    def count_reposts(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("count")).otherwise(0))

    metrics = with_reposter_verdict.groupBy(F.col("author").alias("account_id")).agg(
        F.sum("count").alias("n_reposts"),
        count_reposts(BOT).alias("n_by_bots"),
        count_reposts(HUMAN).alias("n_by_humans"),
        count_reposts(UNKNOWN).alias("n_by_unknown"),
        F.count("*").alias("n_reposters"),
        F.count_if(F.col("verdict") == BOT).alias("n_bot_reposters"),
        F.try_divide(
            count_reposts(BOT), count_reposts(BOT) + count_reposts(HUMAN)
        ).alias("bot_share"),
    )
    with_author_verdict = metrics.join(verdicts, "account_id", "left").fillna(
        {"verdict": UNKNOWN}
    )
    return with_author_verdict.select("account_id", "verdict", *metrics.columns[1:])
