"""Descriptive statistics for account tables: category encoding, correlations and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.domain import LABEL
from botsieve.operators.keyed import fits_broadcast, salted_join, fill_missing_keys
from botsieve.operators.running import with_row_number
from botsieve.storage.folders import checkpoint

MISSING_CODE = -1
_SKETCH_ACCURACY = 10_000


def build_category_index(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return ``n_rows`` and a 0-based ``index_no`` for each non-null category of each column."""
    counts = (
        df.unpivot([], list(columns), "column_name", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n_rows"))
    )
    indexed = with_row_number(counts, ["column_name"], order_by, "index_no")
    return indexed.withColumn("index_no", (F.col("index_no") - 1).cast("int"))


def encode_categories(accounts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ordinal-encode each column in sorted order, mapping null to -1.

    A small category index is broadcast. If a corrupt file causes high cardinality, each column
    uses a salted join instead, since the data is still heavily skewed towards a few values.
    """
    accounts = checkpoint(accounts)
    codes = checkpoint(build_category_index(accounts, columns, ["category"]))
    can_broadcast = fits_broadcast(codes)
    encoded = accounts
    for name in columns:
        column_codes = codes.filter(F.col("column_name") == name)
        column_codes = column_codes.select(F.col("category").alias(name), "index_no")
        if can_broadcast:
            encoded = encoded.join(F.broadcast(column_codes), name, "left")
        else:
            encoded = checkpoint(
                salted_join(encoded, column_codes, [name], spread_by="id")
            )
        encoded = encoded.withColumn(
            name, F.coalesce("index_no", F.lit(MISSING_CODE))
        ).drop("index_no")
    return encoded.select(*accounts.columns)


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair in one pass, dropping nulls pairwise.

    The result is null if either column is constant over the remaining rows. Every pair gets an
    output row, even if it has no data.
    """
    names = sorted({name for pair in pairs for name in pair})
    values = df.select(
        F.array(*(F.col(name).cast("double") for name in names)).alias("values")
    )
    # A small aggregation grouped by pair compiles much faster than one wide row of aggregates.
    column_indices = [
        F.lit([names.index(pair[side]) for pair in pairs]) for side in (0, 1)
    ]
    a, b = (F.get("values", F.get(indices, "pair_no")) for indices in column_indices)
    exploded = values.withColumn(
        "pair_no", F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1)))
    )
    complete_pairs = exploded.select("pair_no", a.alias("a"), b.alias("b")).dropna()

    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(
        F.covar_pop("a", "b"), F.sqrt(F.var_pop("a") * F.var_pop("b"))
    )
    clamped = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    correlations = complete_pairs.groupBy("pair_no").agg(
        F.count("*").alias("n_rows"), F.when(has_variance, clamped).alias("correlation")
    )
    feature_a, feature_b = (
        F.get(F.lit(names), F.get(indices, "pair_no")) for indices in column_indices
    )
    return fill_missing_keys(correlations, pair_no=range(len(pairs))).select(
        feature_a.alias("feature_a"),
        feature_b.alias("feature_b"),
        F.zeroifnull("n_rows").alias("n_rows"),
        "correlation",
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot features to long format: the label, ``feature`` and a double in ``value_col``."""
    numeric_df = df.select(
        LABEL, *(F.col(feature).cast("double") for feature in features)
    )
    return numeric_df.unpivot(LABEL, list(features), "feature", value_col)


def compute_quantile_edges(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Estimate inner equal-frequency bin edges per label and feature using mergeable sketches."""
    quantiles = [edge / n_bins for edge in range(1, n_bins)]
    sketches = (
        unpivot_features(df, features, "value")
        .groupBy(LABEL, "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("value", quantiles, _SKETCH_ACCURACY).alias("edges"),
        )
    )
    edges = sketches.select("*", F.posexplode("edges").alias("place", "edge"))
    return edges.select(
        LABEL, "feature", (F.col("place") + 1).alias("edge_no"), "n_rows", "edge"
    )
