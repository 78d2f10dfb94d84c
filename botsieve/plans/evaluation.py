"""Jobs that evaluate models on their logged holdout predictions. Human is the positive class.

A logged row is valid if its label is ``bot`` or ``human`` and its score is in [0, 1].
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.operators import curves
from botsieve.operators.binned import approximate_auc
from botsieve.operators.labels import is_labelled
from botsieve.operators.margins import compute_paired_auc
from botsieve.sources.tables import read_table, write_table
from botsieve.storage.folders import checkpoint, resolve_output_folder

_MODEL_COLUMN = "model_name"


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model. Tied scores count as 0.5."""
    return curves.compute_auc(_read_scores(spark, data_dir), [_MODEL_COLUMN]).drop(
        "pr_area"
    )


def pr_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall AUC for each model."""
    return curves.compute_auc(_read_scores(spark, data_dir), [_MODEL_COLUMN]).drop(
        "roc_area"
    )


def binned_areas(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """Approximate ROC AUC and PR AUC from binned scores to avoid sorting the predictions."""
    auc_df = approximate_auc(_read_scores(spark, data_dir), _MODEL_COLUMN, bins)
    return auc_df.select(
        _MODEL_COLUMN, "n_human", "n_bot", "n_bins", "roc_area", "pr_area"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each model."""
    return curves.compute_roc_curve(
        _load_curve_points(spark, data_dir), [_MODEL_COLUMN]
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve for each model."""
    return curves.compute_pr_curve(_load_curve_points(spark, data_dir), [_MODEL_COLUMN])


def thinned_curves(
    spark: SparkSession, data_dir: str, max_points: int = 1000
) -> DataFrame:
    """Downsample each model's curves to a subset of exact points for plotting."""
    downsampled = curves.downsample_points(
        _load_curve_points(spark, data_dir), [_MODEL_COLUMN], max_points
    )
    return downsampled.select(
        _MODEL_COLUMN, "point_no", "threshold", "fpr", "recall", "precision"
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F-measure at every possible threshold."""
    base_columns = ("threshold_no", "threshold", "true_pos", "false_pos")
    return _load_curve_points(spark, data_dir).select(
        _MODEL_COLUMN, *base_columns, "precision", "recall", "f_measure"
    )


def best_f_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the highest F-measure for each model."""
    return curves.select_best_f_points(
        _load_curve_points(spark, data_dir), [_MODEL_COLUMN]
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each model's scores to verdicts and compute its confusion matrix."""
    return curves.compute_confusion_matrix(
        _read_scores(spark, data_dir), [_MODEL_COLUMN]
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all logged models by ROC AUC, flag the best, and write the ``leaderboard`` table."""
    predictions = read_table(spark, data_dir, "model_scores").distinct()
    row_counts = predictions.groupBy(_MODEL_COLUMN).agg(
        F.count_if(_is_valid_score()).alias("n_rows"),
        F.count_if(~_is_valid_score()).alias("n_ignored"),
    )
    auc_df = curves.compute_auc(_read_scores(spark, data_dir), [_MODEL_COLUMN]).drop(
        "n_human", "n_bot"
    )
    leaderboard = _rank_models(
        row_counts.join(auc_df, _MODEL_COLUMN, "left"), "roc_area"
    )
    return write_table(
        leaderboard, f"{resolve_output_folder(spark, output_dir)}/leaderboard"
    )


def best_model_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each other model's AUC to the best one's on shared accounts, with a standard error."""
    scores = checkpoint(_read_scores(spark, data_dir))
    best_row = (
        _rank_models(curves.compute_auc(scores, [_MODEL_COLUMN]), "roc_area")
        .filter("is_best")
        .first()
    )
    best_model = F.lit(best_row and best_row[_MODEL_COLUMN]).cast("string")
    is_best = F.col(_MODEL_COLUMN) == best_model
    margins = compute_paired_auc(
        scores.filter(is_best), scores.filter(~is_best), _MODEL_COLUMN
    )
    other_models = (
        read_table(spark, data_dir, "model_scores")
        .select(_MODEL_COLUMN)
        .filter(~is_best)
        .distinct()
    )
    comparison = other_models.withColumn("best_model", best_model).join(
        margins, _MODEL_COLUMN, "left"
    )
    return comparison.fillna(0, ["n_human", "n_bot"])


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ROC AUC per fold, its mean and standard deviation per model, and the best model."""
    model_window = Window.partitionBy(_MODEL_COLUMN)
    fold_metrics = curves.compute_auc(
        _read_scores(spark, data_dir), [_MODEL_COLUMN, "fold"]
    ).select(
        _MODEL_COLUMN,
        "fold",
        (F.col("n_human") + F.col("n_bot")).alias("n_rows"),
        F.col("roc_area").alias("fold_roc_area"),
        F.avg("roc_area").over(model_window).alias("mean_roc_area"),
        F.stddev_pop("roc_area").over(model_window).alias("sd_roc_area"),
    )
    return _rank_models(fold_metrics, "mean_roc_area").drop("rank_no")


def _is_valid_score() -> Column:
    return is_labelled() & F.col("score").isNotNull() & F.col("score").between(0, 1)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "model_scores").filter(_is_valid_score()).distinct()
    )


def _load_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.compute_curve_points(_read_scores(spark, data_dir), [_MODEL_COLUMN])


def _rank_models(summary: DataFrame, metric_column: str) -> DataFrame:
    """Add ``rank_no`` and ``is_best`` to a summary that has only a few rows per model."""
    # Round so that floating-point summation error does not break ties.
    rank_window = Window.orderBy(
        F.round(metric_column, 12).desc_nulls_last(), _MODEL_COLUMN
    )
    ranked = summary.withColumn("rank_no", F.dense_rank().over(rank_window))
    return ranked.withColumn(
        "is_best", (F.col("rank_no") == 1) & F.col(metric_column).isNotNull()
    )
