"""Feature distribution drift between two sets of accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.domain import FLAGS, NUMBERS
from botsieve.operators.keyed import fill_missing_keys
from botsieve.operators.running import with_running_totals

_SIDES = ("train", "current")
# Number of decimal places to which rates read from a file match freshly computed rates.
_DECIMALS = 9


def compute_feature_distances(train_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute each feature's exact ``distance`` and its non-null and null counts in both datasets.

    Numeric features use Kolmogorov-Smirnov distance and flags use total variation distance. Equal
    values are aggregated before the shuffle, and each feature is distributed across many tasks.
    """
    unpivoted = _unpivot_features(train_df, "train").unionByName(
        _unpivot_features(current_df, "current")
    )
    counts = unpivoted.groupBy("feature", "number", "category").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    )
    is_null = F.col("number").isNull() & F.col("category").isNull()
    non_null_counts = {
        side: F.when(is_null, 0).otherwise(F.col(side)) for side in _SIDES
    }
    increments = {f"{side}_so_far": non_null_counts[side] for side in _SIDES}
    cumulative_counts = with_running_totals(
        counts, ["feature"], ["number", "category"], increments
    )

    def get_proportion_diff(
        train_count: Column | str, current_count: Column | str
    ) -> Column:
        train_proportion = F.try_divide(train_count, "train_so_far_total")
        return F.abs(
            train_proportion - F.try_divide(current_count, "current_so_far_total")
        )

    total_variation = F.sum(get_proportion_diff(*non_null_counts.values())) / 2
    distance = F.when(
        F.col("feature").isin(*NUMBERS), F.max(get_proportion_diff(*increments))
    ).otherwise(F.when(total_variation > 1, 1.0).otherwise(total_variation))
    count_aggs = {}
    for side in _SIDES:
        count_aggs[f"n_{side}"] = F.sum(non_null_counts[side])
        count_aggs[f"n_{side}_null"] = F.sum(side) - F.sum(non_null_counts[side])
    report = cumulative_counts.groupBy("feature").agg(
        *(agg.alias(name) for name, agg in count_aggs.items()),
        distance.alias("distance"),
    )
    return fill_missing_keys(report, feature=(*FLAGS, *NUMBERS)).fillna(
        0, list(count_aggs)
    )


def _unpivot_features(df: DataFrame, side: str) -> DataFrame:
    null_number = F.lit(None).cast("double")
    null_category = F.lit(None).cast("string")
    feature_values = [
        (name, F.round(name, _DECIMALS).cast("double"), null_category)
        for name in NUMBERS
    ]
    feature_values += [(name, null_number, F.col(name)) for name in FLAGS]
    structs = (
        F.struct(
            F.lit(name).alias("feature"),
            number.alias("number"),
            category.alias("category"),
        )
        for name, number, category in feature_values
    )
    return df.select(F.lit(side).alias("side"), F.inline(F.array(*structs)))
