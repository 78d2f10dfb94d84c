"""Approximate AUC from quantile bins, for prediction sets too large to sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.domain import LABEL
from botsieve.operators.curves import (
    compute_auc_from_points,
    label_aggregates,
    with_rates,
)
from botsieve.operators.keyed import fits_broadcast, salted_join
from botsieve.storage.folders import checkpoint

# Bin edges take about 4 kB per model.
BROADCAST_MODELS = 10_000
_SKETCH_ACCURACY = 10_000


def approximate_auc(scores: DataFrame, model_col: str, n_bins: int) -> DataFrame:
    """Estimate each model's ROC and PR AUC from binned label counts, and report its bin count.

    Bin edges are per-label score quantiles, so no bin holds a large fraction of either label,
    even under class imbalance. Each edge value gets its own bin, which keeps heavily tied scores
    (such as 0 or 1) and the maximum score separate from neighbouring values.
    """
    n_quantiles = max(n_bins // 4, 1)
    quantiles = [i / n_quantiles for i in range(1, n_quantiles + 1)]
    edges = checkpoint(
        scores.groupBy(model_col, LABEL)
        .agg(F.percentile_approx("score", quantiles, _SKETCH_ACCURACY).alias("edges"))
        .groupBy(model_col)
        .agg(F.sort_array(F.flatten(F.collect_list("edges"))).alias("edges"))
    )
    if fits_broadcast(edges, BROADCAST_MODELS):
        with_edges = scores.join(F.broadcast(edges), model_col)
    else:
        with_edges = salted_join(scores, edges, [model_col], spread_by="account_id")
    counts = (
        _with_bin(with_edges, 2 * n_quantiles)
        .groupBy(model_col, "bin")
        .agg(*label_aggregates())
    )

    # Each model has only about a thousand bins, so ordinary window functions are sufficient.
    cumulative_window = Window.partitionBy(model_col).orderBy(F.desc("bin"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    points = counts.withColumns(
        {
            "true_pos": F.sum("humans").over(cumulative_window),
            "false_pos": F.sum("bots").over(cumulative_window),
            "n_human": F.sum("humans").over(full_window),
            "n_bot": F.sum("bots").over(full_window),
        }
    )
    return compute_auc_from_points(
        with_rates(points), [model_col], F.count("*").cast("int").alias("n_bins")
    )


def _with_bin(df: DataFrame, max_edges: int) -> DataFrame:
    """Add ``bin`` using a binary search of the sorted ``edges``, unrolled into generated code."""
    score = F.col("score")
    edges_below = F.col("edges_below")
    df = df.withColumn("edges_below", F.lit(0))
    for power in reversed(range(max_edges.bit_length())):
        candidate = edges_below + (1 << power)
        is_above = F.get("edges", candidate - 1) < score
        df = df.withColumn(
            "edges_below", F.when(is_above, candidate).otherwise(edges_below)
        )
    is_on_edge = F.get("edges", edges_below).eqNullSafe(score)
    return df.withColumn("bin", 2 * edges_below + is_on_edge.cast("int"))
