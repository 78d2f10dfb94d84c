"""Exact ROC and precision-recall curves and AUC, computed for many models at once.

The input ``scores`` has an ``account_type`` label (bot or human), a ``score`` that is higher for
humans (the positive class), and the ``group_cols`` that identify each row's model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.domain import BOT, HUMAN, LABEL, LABELS
from botsieve.functions.values import safe_ratio, verdict
from botsieve.operators.running import with_running_totals


def label_aggregates() -> list[Column]:
    """Return aggregate expressions that count ``humans`` and ``bots``."""
    return [
        F.count_if(F.col(LABEL) == HUMAN).alias("humans"),
        F.count_if(F.col(LABEL) == BOT).alias("bots"),
    ]


def compute_curve_points(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute one point per model and distinct score, from which all curves and AUCs are derived.

    ``humans`` and ``bots`` count scores equal to ``threshold``; ``true_pos`` and ``false_pos``
    count scores at or above it. Ties are aggregated before the shuffle, and each model's scores
    are distributed across many tasks.
    """
    counts = scores.groupBy(*group_cols, F.col("score").alias("threshold")).agg(
        *label_aggregates()
    )
    increments = {
        "threshold_no": F.lit(1),
        "true_pos": F.col("humans"),
        "false_pos": F.col("bots"),
    }
    points = with_running_totals(
        counts, group_cols, [F.desc("threshold")], increments
    ).withColumnsRenamed(
        {
            "threshold_no_total": "n_thresholds",
            "true_pos_total": "n_human",
            "false_pos_total": "n_bot",
        }
    )
    return with_rates(points)


def with_rates(points: DataFrame) -> DataFrame:
    """Add ``fpr``, ``recall``, ``precision`` and ``f_measure`` to cumulative counts."""
    true_pos = F.col("true_pos")
    false_pos = F.col("false_pos")
    n_human = F.col("n_human")
    return points.withColumns(
        {
            "fpr": safe_ratio(false_pos, F.col("n_bot")),
            "recall": safe_ratio(true_pos, n_human),
            "precision": safe_ratio(true_pos, true_pos + false_pos),
            "f_measure": safe_ratio(2 * true_pos, true_pos + false_pos + n_human),
        }
    )


def compute_auc_from_points(
    points: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each model's points into ``n_human``, ``n_bot``, ``roc_area`` and ``pr_area``."""
    humans = F.col("humans")
    bots = F.col("bots")
    true_pos = F.col("true_pos")
    n_human, n_bot = F.sum(humans), F.sum(bots)
    # Count pairs as decimals so the sum is exact in any order and can exceed 64 bits.
    twice_concordant_pairs = F.sum(
        bots.cast("decimal(18, 0)") * (2 * true_pos - humans)
    ).cast("double")
    humans_above = true_pos - humans
    bots_above = F.col("false_pos") - bots
    previous_precision = F.try_divide(humans_above, humans_above + bots_above)
    mean_precision = (
        F.coalesce(previous_precision, "precision") + F.col("precision")
    ) / 2
    return points.groupBy(*group_cols).agg(
        n_human.alias("n_human"),
        n_bot.alias("n_bot"),
        *extra_aggs,
        F.try_divide(twice_concordant_pairs, 2.0 * n_human * n_bot).alias("roc_area"),
        F.try_divide(F.sum(humans * mean_precision), n_human).alias("pr_area"),
    )


def compute_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact AUC per model. ``roc_area`` needs both labels; ``pr_area`` needs humans."""
    return compute_auc_from_points(compute_curve_points(scores, group_cols), group_cols)


def compute_roc_curve(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``fpr`` and ``tpr`` at each threshold, plus the endpoints (0, 0) and (1, 1)."""
    threshold_no = F.col("threshold_no")
    return _explode_points(
        points,
        group_cols,
        F.when(
            threshold_no == 1, _point_struct(threshold_no - 1, None, fpr=0.0, tpr=0.0)
        ),
        _point_struct(
            threshold_no, F.col("threshold"), fpr=F.col("fpr"), tpr=F.col("recall")
        ),
        F.when(
            threshold_no == F.col("n_thresholds"),
            _point_struct(threshold_no + 1, None, fpr=1.0, tpr=1.0),
        ),
    )


def compute_pr_curve(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``recall`` and ``precision`` at each threshold, plus an initial point at recall 0."""
    threshold_no = F.col("threshold_no")
    precision = F.col("precision")
    return _explode_points(
        points,
        group_cols,
        F.when(
            threshold_no == 1,
            _point_struct(threshold_no - 1, None, recall=0.0, precision=precision),
        ),
        _point_struct(
            threshold_no,
            F.col("threshold"),
            recall=F.col("recall"),
            precision=precision,
        ),
    )


def select_best_f_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select each model's point with the highest F-measure, breaking ties by highest threshold."""
    best = F.max(F.struct("f_measure", "threshold", "precision", "recall")).alias(
        "best"
    )
    best_points = points.groupBy(*group_cols).agg(best).select(*group_cols, "best.*")
    return best_points.select(
        *group_cols, "threshold", "precision", "recall", "f_measure"
    )


def downsample_points(
    points: DataFrame, group_cols: Sequence[str], max_points: int
) -> DataFrame:
    """Downsample each model's ROC curve evenly to at most ``max_points``, numbered by ``point_no``.

    ``fpr + recall`` increases from 0 to 2. This range is split into equal-width buckets and the
    first point in each is kept, so every dropped point is within one bucket width of a retained
    point in both rates.
    """
    if max_points < 3:
        raise ValueError("a thinned curve needs at least three points")

    def get_bucket(true_pos: Column, false_pos: Column) -> Column:
        position = safe_ratio(true_pos, F.col("n_human")) + safe_ratio(
            false_pos, F.col("n_bot")
        )
        return F.floor(position * (max_points - 2) / 2)

    true_pos = F.col("true_pos")
    false_pos = F.col("false_pos")
    threshold_no = F.col("threshold_no")
    n_thresholds = F.col("n_thresholds")
    previous_bucket = get_bucket(true_pos - F.col("humans"), false_pos - F.col("bots"))
    is_new_bucket = get_bucket(true_pos, false_pos) > previous_bucket
    sampled = points.filter(
        (n_thresholds <= max_points)
        | (threshold_no == 1)
        | (threshold_no == n_thresholds)
        | is_new_bucket
    )
    return sampled.withColumn(
        "point_no",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(threshold_no)),
    )


def compute_confusion_matrix(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each model's confusion matrix and accuracy."""
    actual = F.col(LABEL)
    predicted = verdict(F.col("score"))
    cells = (
        F.count_if((actual == label) & (predicted == prediction)).alias(
            f"{label}_as_{prediction}"
        )
        for label in LABELS
        for prediction in LABELS
    )
    return scores.groupBy(*group_cols).agg(
        *cells, F.avg((actual == predicted).cast("int")).alias("accuracy")
    )


def _point_struct(
    point_no: Column, threshold: Column | None, **rates: Column | float
) -> Column:
    return F.struct(
        point_no.alias("point_no"),
        F.lit(threshold).cast("double").alias("threshold"),
        *(F.lit(rate).alias(name) for name, rate in rates.items()),
    )


def _explode_points(
    points: DataFrame, group_cols: Sequence[str], *optional_points: Column
) -> DataFrame:
    exploded = points.select(*group_cols, F.inline(F.array(*optional_points)))
    return exploded.filter(F.col("point_no").isNotNull())
