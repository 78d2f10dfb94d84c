"""Jobs that batch-score accounts with the production forest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.domain import (
    AS_OF,
    LABEL,
    LABELS,
    ONLINE_TIMELINE_LIMIT,
    RATES,
    TRAINING_TIMELINE_LIMIT,
    UNKNOWN,
)
from botsieve.functions.values import verdict
from botsieve.models.node_forest import read_site_forest
from botsieve.operators.accounts import build_feature_rows
from botsieve.operators.keyed import first_per_key, fill_missing_keys
from botsieve.operators.labels import is_labelled
from botsieve.operators.timeline import deduplicate_posts, build_timelines
from botsieve.operators.training_rows import cast_lines
from botsieve.plans.inputs import (
    build_features_full_scan,
    build_features_filtered_scan,
    read_current_profiles,
)
from botsieve.sources.lexicon import read_lexicon
from botsieve.sources.tables import read_table, write_table
from botsieve.storage.folders import checkpoint, resolve_output_folder
from botsieve.storage.keyed_table import KeyedTable


def score_account_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score every line of the training file and write the result to ``scored_rows``."""
    lines = cast_lines(read_table(spark, data_dir, "account_rows"), as_of)
    predictions = read_site_forest(spark, data_dir).score(lines)
    result = predictions.select("line_no", "id", "p_human", "verdict")
    return write_table(
        result, f"{resolve_output_folder(spark, output_dir)}/scored_rows"
    )


def score_current_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = ONLINE_TIMELINE_LIMIT,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score every current account and atomically overwrite the ``verdicts`` table."""
    features_df = build_features_full_scan(
        read_current_profiles(spark, data_dir), data_dir, depth, as_of
    )
    predictions = read_site_forest(spark, data_dir).score(features_df)
    verdicts = predictions.select("account_id", "screen_name", "p_human", "verdict")
    table_path = f"{resolve_output_folder(spark, output_dir)}/verdicts"
    table = KeyedTable(spark, table_path, verdicts.schema, "account_id")
    table.replace(verdicts)
    return table.read()


def shipped_model_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the production forest's confusion matrix on newly crawled labels."""
    label_entries = read_table(spark, data_dir, "account_labels")
    labels = first_per_key(label_entries, "account_id", ["entry_no"]).filter(
        is_labelled()
    )
    accounts = read_current_profiles(spark, data_dir).join(labels, "account_id")
    features_df = build_features_filtered_scan(
        accounts, data_dir, TRAINING_TIMELINE_LIMIT, as_of
    )
    counts = (
        read_site_forest(spark, data_dir)
        .score(features_df)
        .groupBy(LABEL, "verdict")
        .agg(F.count("*").alias("n_accounts"), F.avg("p_human").alias("mean_p_human"))
    )
    confusion_matrix = fill_missing_keys(
        counts, account_type=LABELS, verdict=(*LABELS, UNKNOWN)
    )
    label_total = F.sum("n_accounts").over(Window.partitionBy(LABEL))
    return confusion_matrix.fillna({"n_accounts": 0}).select(
        LABEL,
        "verdict",
        "n_accounts",
        F.try_divide("n_accounts", label_total).alias("label_share"),
        "mean_p_human",
    )


def timeline_depth_effect(
    spark: SparkSession,
    data_dir: str,
    shallow: int = TRAINING_TIMELINE_LIMIT,
    deep: int = ONLINE_TIMELINE_LIMIT,
    as_of: date = AS_OF,
) -> DataFrame:
    """Measure training-serving skew in rates and verdicts caused by longer serving timelines.

    Includes only accounts with more than ``shallow`` posts, since the rest are unaffected.
    """
    if shallow >= deep:
        raise ValueError("shallow must be less than deep")
    posts = read_table(spark, data_dir, "posts")
    depths = (shallow, deep)
    post_counts = (
        deduplicate_posts(posts)
        .groupBy("account_id")
        .agg(F.count("*").alias("n_posts"))
    )
    profiles = read_current_profiles(spark, data_dir)
    accounts = checkpoint(
        profiles.join(post_counts.filter(F.col("n_posts") > shallow), "account_id")
    )
    timelines_by_depth = (
        build_timelines(posts, deep, accounts)
        .withColumn("depth", F.explode(F.lit(list(depths))))
        .filter(F.col("recency") <= F.col("depth"))
    )
    features_df = build_feature_rows(
        accounts,
        timelines_by_depth,
        read_lexicon(spark, data_dir),
        as_of,
        per=["depth"],
    )
    pivot_columns = (
        F.max(F.when(F.col("depth") == depth, F.col(name))).alias(f"{name}_{depth}")
        for name in (*RATES, "p_human")
        for depth in depths
    )
    predictions = read_site_forest(spark, data_dir).score(features_df)
    comparison = predictions.groupBy("account_id", "n_posts").agg(*pivot_columns)
    shallow_verdict, deep_verdict = (
        verdict(F.col(f"p_human_{depth}")) for depth in depths
    )
    return comparison.withColumn("verdict_changed", shallow_verdict != deep_verdict)
