"""Point-in-time account features as of the first day of each month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.lancaster import Lexicon
from botsieve.operators.accounts import build_feature_rows
from botsieve.operators.profiles import drop_failed_lookups
from botsieve.operators.timeline import (
    clean_texts,
    keep_latest_posts,
    extract_post_facts,
    deduplicate_if_skewed,
)

SNAPSHOT_COLUMN = "snapshot_date"


def build_snapshot_features(
    lookups: DataFrame,
    posts: DataFrame,
    lexicon: Lexicon,
    start_date: date,
    end_date: date,
    depth: int,
) -> DataFrame:
    """Build features per ``snapshot_date`` and account from data received before that date.

    Posts are read once for all months. Only the latest posts among those received between two
    snapshots can appear in a timeline, so only those are cleaned and carried forward.
    """

    def first_snapshot_after(arrival_col: str) -> Column:
        next_month = F.add_months(F.trunc(F.col(arrival_col).cast("date"), "month"), 1)
        return F.greatest(next_month, F.lit(start_date)).alias(SNAPSHOT_COLUMN)

    def carry_forward(df: DataFrame) -> DataFrame:
        months = F.sequence(
            SNAPSHOT_COLUMN, F.lit(end_date), F.expr("INTERVAL 1 MONTH")
        )
        # The first rank filter removed any skew, so all later steps reuse one shuffle by account.
        return df.repartition("account_id").withColumn(
            SNAPSHOT_COLUMN, F.explode_outer(months)
        )

    is_in_range = F.col(SNAPSHOT_COLUMN) <= end_date
    facts = deduplicate_if_skewed(
        extract_post_facts(posts, first_snapshot_after("received_at")), posts
    ).filter(is_in_range)
    monthly_posts = clean_texts(keep_latest_posts(facts, depth, per=[SNAPSHOT_COLUMN]))
    timeline = keep_latest_posts(
        carry_forward(monthly_posts), depth, per=[SNAPSHOT_COLUMN]
    )
    monthly_lookups = _keep_latest_lookups(
        lookups.select("*", first_snapshot_after("fetched_at")).filter(is_in_range)
    )
    profiles = drop_failed_lookups(_keep_latest_lookups(carry_forward(monthly_lookups)))
    return build_feature_rows(
        profiles, timeline, lexicon, F.col(SNAPSHOT_COLUMN), per=[SNAPSHOT_COLUMN]
    )


def _keep_latest_lookups(lookups: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy("account_id", SNAPSHOT_COLUMN).orderBy(
        F.desc("fetched_at")
    )
    ranked = lookups.withColumn("age_rank", F.row_number().over(latest_first))
    return ranked.filter(F.col("age_rank") == 1).drop("age_rank")
