"""Aggregation and join helpers for heavily skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows to broadcast, assuming a few small columns.
BROADCAST_ROWS = 2_000_000


def first_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_cols``, plus ``extra_aggs`` over the key's rows.

    Rows that tie on ``order_cols`` must be exact duplicates. Partial aggregation reduces each key
    to one row per task before the shuffle, so hot keys add no extra cost.
    """
    return _pick_per_key(F.min_by, df, key, order_cols, extra_aggs)


def last_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_cols``. See :func:`first_per_key`."""
    return _pick_per_key(F.max_by, df, key, order_cols, extra_aggs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def fill_missing_keys(report: DataFrame, **keys: Iterable) -> DataFrame:
    """Return a report row for every combination of key values, filling missing rows with nulls."""
    expected_keys = report.sparkSession.range(0, 1, 1, 1).select()
    for name, values in keys.items():
        expected_keys = expected_keys.withColumn(name, F.explode(F.lit(list(values))))
    return expected_keys.join(report, list(keys), "left")


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Check whether ``df`` is small enough to broadcast. Runs a count, so materialize it first."""
    return df.count() <= (BROADCAST_ROWS if max_rows is None else max_rows)


def narrow(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter of the keys in ``keys_df``, without shuffling ``df``.

    False positives are possible, so use this only before a join that removes them. The broadcast
    filter is capped at ``BROADCAST_ROWS`` 64-bit words regardless of key count, length or
    duplication. With 20 million keys it still drops 90% of non-matching rows.
    """
    hash_sql = f"xxhash64(cast(`{key}` AS {df.schema[key].dataType.simpleString()}))"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {max(BROADCAST_ROWS, 1)})")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    mask = F.expr(" | ".join(bit_exprs))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep only rows whose key is in ``keys_df``, which should be materialized.

    A Bloom filter removes nearly all non-matching rows before the shuffle.
    """
    return (
        narrow(df, keys_df, key)
        .join(keys_df.select(key).distinct(), key)
        .select(df.columns)
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``skewed_df`` to a ``lookup_df`` of any size with one row per key, using salting.

    The salt is the hash of ``spread_by`` modulo the number of shuffle partitions. Lookup rows are
    replicated only for the salts that occur with their key, so rare keys cost nothing extra. AQE
    skew join handling is not a substitute: it does not apply when ``lookup_df`` comes directly
    from an aggregation on the join key. The keys of ``skewed_df`` are read twice.
    """
    n_salts = int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = skewed_df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n_salts))
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def _pick_per_key(
    agg_func: Callable[[str, Column], Column],
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # One aggregate per column lets Catalyst prune columns that are unused downstream.
    sort_key = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    column_aggs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name != key
    ]
    return df.groupBy(key).agg(*column_aggs, *extra_aggs)
