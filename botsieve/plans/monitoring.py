"""Jobs that monitor the production forest: explanations, drift, bot amplification and history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.domain import AS_OF, ONLINE_TIMELINE_LIMIT
from botsieve.models.node_forest import read_site_forest
from botsieve.operators.drift import compute_feature_distances
from botsieve.operators.keyed import union_all
from botsieve.operators.reposts import reposts_by_verdict
from botsieve.operators.snapshots import SNAPSHOT_COLUMN, build_snapshot_features
from botsieve.operators.training_rows import is_train
from botsieve.plans.inputs import (
    build_features_full_scan,
    read_current_profiles,
    read_prepared,
)
from botsieve.sources.lexicon import read_lexicon
from botsieve.sources.tables import read_table
from botsieve.storage.commits import CommitFolder
from botsieve.storage.folders import checkpoint, resolve_output_folder

_HISTORY_SCHEMA = f"""
    account_id bigint, age_days int, n_posts bigint, avg_cosine double, p_human double,
    verdict string, {SNAPSHOT_COLUMN} date
"""


def explain_site_verdicts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each feature's contribution to ``p_human`` for every scored account."""
    contributions = read_site_forest(spark, data_dir).explain(
        _build_current_features(spark, data_dir, as_of)
    )
    return contributions.select(
        "account_id", "feature", "contribution", "base_share", "p_human"
    )


def feature_drift(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Measure per-feature drift between the training set and the current accounts."""
    train_df = read_prepared(spark, data_dir, as_of).filter(is_train())
    return compute_feature_distances(
        train_df, _build_current_features(spark, data_dir, as_of)
    )


def bot_amplification(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count how often each author is reposted by bots, humans and unscored accounts."""
    predictions = read_site_forest(spark, data_dir).score(
        _build_current_features(spark, data_dir, as_of)
    )
    verdicts = checkpoint(predictions.select("account_id", "verdict"))
    return reposts_by_verdict(read_table(spark, data_dir, "posts"), verdicts)


def backfill_verdict_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2023, 2, 1),
    last: date = AS_OF,
    depth: int = ONLINE_TIMELINE_LIMIT,
) -> DataFrame:
    """Backfill ``verdict_history`` with point-in-time verdicts for the first day of each month.

    A run replaces only the months from ``first`` to ``last``. Returns the full history, with
    ``previous_verdict`` holding the account's verdict from the preceding month.
    """
    if first.day != 1 or last.day != 1 or first > last:
        raise ValueError("first and last must be first days of months, in this order")
    lookups, posts = (
        read_table(spark, data_dir, name) for name in ("account_profiles", "posts")
    )
    features_df = build_snapshot_features(
        lookups, posts, read_lexicon(spark, data_dir), first, last, depth
    )
    forest = read_site_forest(spark, data_dir)
    predictions = forest.score(features_df).withColumnRenamed("n_timeline", "n_posts")
    columns = [
        SNAPSHOT_COLUMN,
        "account_id",
        "age_days",
        "n_posts",
        "avg_cosine",
        "p_human",
        "verdict",
    ]
    history = CommitFolder(
        spark, f"{resolve_output_folder(spark, output_dir)}/verdict_history"
    )
    with history.writing(first=first.isoformat(), last=last.isoformat()) as path:
        predictions.select(columns).write.partitionBy(SNAPSHOT_COLUMN).parquet(path)

    account_window = Window.partitionBy("account_id").orderBy(SNAPSHOT_COLUMN)
    is_consecutive = F.add_months(
        F.lag(SNAPSHOT_COLUMN).over(account_window), 1
    ) == F.col(SNAPSHOT_COLUMN)
    previous_verdict = F.when(
        is_consecutive, F.lag("verdict").over(account_window)
    ).alias("previous_verdict")
    return _read_history(spark, history).select(*columns, previous_verdict)


def _read_history(spark: SparkSession, history: CommitFolder) -> DataFrame:
    """Read each month from the latest commit whose date range covers it."""
    commit_dfs, is_superseded = [], F.lit(False)
    for commit in reversed(history.all()):
        commit_dfs.append(
            spark.read.schema(_HISTORY_SCHEMA)
            .parquet(commit.path)
            .filter(~is_superseded)
        )
        date_range = (
            date.fromisoformat(commit.notes[bound]) for bound in ("first", "last")
        )
        is_superseded |= F.col(SNAPSHOT_COLUMN).between(*date_range)
    return union_all(commit_dfs)


def _build_current_features(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return build_features_full_scan(
        read_current_profiles(spark, data_dir), data_dir, ONLINE_TIMELINE_LIMIT, as_of
    )
