"""Fit tree models while keeping flags categorical and numeric features within their bin limit.

Spark's ``maxBins`` limits both numeric bins and categorical cardinality, and is capped at the row
count. Either behaviour would otherwise change how a tree treats its features.
"""

from itertools import pairwise

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUANTILE_ERROR = 0.001


def fit_trees(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit a tree or forest, ensuring enough bins for every categorical value."""
    features_col = estimator.getFeaturesCol()
    max_bins = estimator.getMaxBins()
    ml_attrs = examples.schema[features_col].metadata.get("ml_attr", {})
    cardinalities = {
        attr["idx"]: len(attr["vals"])
        for attr in ml_attrs.get("attrs", {}).get("nominal", [])
    }
    max_cardinality = max(cardinalities.values(), default=0)
    if max_cardinality > max_bins:
        numeric_indices = [
            i for i in range(ml_attrs["num_attrs"]) if i not in cardinalities
        ]
        examples = _bin_by_quantiles(examples, features_col, numeric_indices, max_bins)
        estimator.setMaxBins(max_cardinality)
    if len(examples.select("label").head(max_cardinality)) < max_cardinality:
        # Pad the row count with zero-weight duplicates, which contribute nothing to the fit.
        examples = examples.withColumn(
            "weight", F.explode(F.lit([1.0] + [0.0] * max_cardinality))
        )
        estimator.setWeightCol("weight")
    return estimator.fit(examples)


def _bin_by_quantiles(
    examples: DataFrame, features_col: str, numeric_indices: list[int], n_bins: int
) -> DataFrame:
    """Round each numeric feature to the nearest of ``n_bins`` quantiles.

    Trees split at midpoints between adjacent values, so raw and binned values take the same branch.
    """
    metadata = examples.schema[features_col].metadata
    values = [
        vector_to_array(features_col)[i]
        for i in range(metadata["ml_attr"]["num_attrs"])
    ]
    numeric_df = examples.select(
        [values[idx].alias(f"place_{idx}") for idx in numeric_indices]
    )
    probabilities = [step / (n_bins - 1) for step in range(n_bins)]
    for idx, quantiles in zip(
        numeric_indices,
        numeric_df.approxQuantile(numeric_df.columns, probabilities, _QUANTILE_ERROR),
    ):
        values[idx] = _round_to_nearest_level(values[idx], sorted(set(quantiles)))
    binned_features = array_to_vector(F.array(*values)).alias(
        features_col, metadata=metadata
    )
    return examples.select(binned_features, "label")


def _round_to_nearest_level(value: Column, levels: list[float]) -> Column:
    cases = (F.when(value <= (low + high) / 2, low) for low, high in pairwise(levels))
    return F.coalesce(*cases, F.lit(levels[-1]))
