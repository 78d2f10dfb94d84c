"""Exploratory analysis jobs for the training data: class balance, correlations and distributions."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.domain import FLAGS, FOLDS, LABEL, NUMBERS, TEST, TRAIN
from botsieve.functions.text import null_as_empty
from botsieve.operators.curves import compute_auc, label_aggregates
from botsieve.operators.keyed import fill_missing_keys
from botsieve.operators.labels import is_labelled
from botsieve.operators.statistics import (
    compute_correlations,
    encode_categories,
    unpivot_features,
    compute_quantile_edges,
)
from botsieve.operators.training_rows import keep_first_lines, cast_lines
from botsieve.plans.inputs import read_prepared
from botsieve.sources.tables import read_table

_CATEGORIES = (LABEL, *FLAGS)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and accounts per raw label to check class balance and find invalid labels."""
    lines = read_table(spark, data_dir, "account_rows").withColumn(
        LABEL, null_as_empty(LABEL)
    )
    account_counts = (
        keep_first_lines(lines).groupBy(LABEL).agg(F.count("*").alias("n_accounts"))
    )
    total_accounts = account_counts.agg(F.sum("n_accounts")).scalar()
    return (
        lines.groupBy(LABEL)
        .agg(F.count("*").alias("n_lines"))
        .join(account_counts, LABEL, "left")
        .fillna({"n_accounts": 0})
        .withColumn("account_share", F.col("n_accounts") / total_accounts)
    )


def split_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and class balance of the training set, the test set and each fold."""
    subsets = F.array_compact(F.array("split", F.concat(F.lit("fold_"), "fold")))
    counts = (
        read_prepared(spark, data_dir)
        .select(LABEL, F.explode(subsets).alias("subset"))
        .groupBy("subset")
        .agg(*label_aggregates())
    )
    subset_names = [TRAIN, TEST, *(f"fold_{fold}" for fold in range(FOLDS))]
    bot_count = F.zeroifnull("bots")
    human_count = F.zeroifnull("humans")
    return fill_missing_keys(counts, subset=subset_names).select(
        "subset",
        bot_count.alias("n_bot"),
        human_count.alias("n_human"),
        F.try_divide(human_count, bot_count + human_count).alias("human_share"),
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the label and flags of each labelled account as dense codes in sorted order."""
    return _load_encoded_accounts(spark, data_dir)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the flags and numeric features by their correlation with the human label."""
    pairs = [(feature, LABEL) for feature in (*FLAGS, *NUMBERS)]
    correlations = compute_correlations(
        _load_encoded_accounts(spark, data_dir, *NUMBERS), pairs
    )
    # The window has one row per feature. Round so that floating-point error does not break ties.
    rank_window = Window.partitionBy("feature_b").orderBy(
        F.round("correlation", 12).desc_nulls_last(), "feature_a"
    )
    return correlations.select(
        F.col("feature_a").alias("feature"),
        "n_rows",
        "correlation",
        F.row_number().over(rank_window).alias("rank_no"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the label and all features to find redundant features."""
    pairs = list(combinations_with_replacement((*_CATEGORIES, *NUMBERS), 2))
    upper_triangle = compute_correlations(
        _load_encoded_accounts(spark, data_dir, *NUMBERS), pairs
    )
    a, b = F.col("feature_a"), F.col("feature_b")
    symmetric_pairs = F.array(
        F.struct(a, b), F.struct(b.alias("feature_a"), a.alias("feature_b"))
    )
    return upper_triangle.select(
        F.inline(F.array_distinct(symmetric_pairs)), "n_rows", "correlation"
    )


def feature_quantiles(spark: SparkSession, data_dir: str, bins: int = 32) -> DataFrame:
    """Compute approximate quantile bin edges for each numeric feature, per class."""
    return compute_quantile_edges(read_prepared(spark, data_dir), NUMBERS, bins)


def feature_roc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature as a baseline for models."""
    auc_df = compute_auc(
        unpivot_features(read_prepared(spark, data_dir), NUMBERS, "score"), ["feature"]
    )
    filled_df = fill_missing_keys(auc_df, feature=NUMBERS).fillna(
        0, ["n_human", "n_bot"]
    )
    return filled_df.select("feature", "n_human", "n_bot", "roc_area")


def _load_encoded_accounts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    accounts = keep_first_lines(cast_lines(read_table(spark, data_dir, "account_rows")))
    labelled = accounts.filter(is_labelled()).select("id", *_CATEGORIES, *more)
    return encode_categories(labelled, _CATEGORIES)
