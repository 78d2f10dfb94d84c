"""Running totals that scale to groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.storage.folders import checkpoint


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each measure.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned
    into roughly equal sizes; each partition computes a local running total, offset by the group's
    totals in preceding partitions. Range boundaries are sampled, so the partitioned data is
    checkpointed to keep them stable across task retries. ``order_by`` should be unique within a
    group, and the ``group_by`` columns should be non-null.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    range_keys = [*group_by, "_range"]

    subtotals = partitioned.groupBy(range_keys).agg(
        *(F.sum(m).alias(name) for name, m in measures.items())
    )
    group_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *range_keys,
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in measures),
    )

    running_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, range_keys).select(
        *df.columns,
        *(
            (F.col(f"_before_{name}") + F.sum(measure).over(running_window)).alias(name)
            for name, measure in measures.items()
        ),
        *(f"{name}_total" for name in measures),
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, for groups of any size."""
    return with_running_totals(df, group_by, order_by, {output_col: F.lit(1)}).drop(
        f"{output_col}_total"
    )
