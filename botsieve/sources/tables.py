"""Parquet table I/O and conversions between Python values and DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botsieve.sources import schemas


def read_table(
    spark: SparkSession, data_dir: str, name: str, check_columns: bool = False
) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with its declared schema.

    Columns missing from the files are read as null, or raise an error if ``check_columns`` is set.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(schemas.TABLES[name]).parquet(path)
    if check_columns:
        require_columns(spark.read.parquet(path).columns, df.columns, path)
    return df


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing. Assumes its first column is unique.

    A table with fewer files than cores may be scanned by a single task, so it is repartitioned
    on that column first.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if len(df.inputFiles()) >= parallelism
        else df.repartition(parallelism, df.columns[0])
    )


def require_columns(
    available: Sequence[str], required: Sequence[str], source: str
) -> None:
    """Raise a ``ValueError`` listing any required columns missing from the source."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def create_small_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from dictionaries. Missing values become null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Fails if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}, found more")
    return rows
