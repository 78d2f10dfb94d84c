"""Helpers for comparing tables and inspecting query plans."""

import math
import os
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from botsieve.sources.schemas import TABLES


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def index_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Collect rows, or just ``value_col``, into a dict keyed by ``key_col`` (must be unique)."""
    rows = df.collect()
    indexed = {
        row[key_col]: row if value_col is None else row[value_col] for row in rows
    }
    assert len(indexed) == len(rows), f"{key_col} is not unique"
    return indexed


def compute_pairwise_roc_auc(
    predictions_df: DataFrame, score_col: str = "p_human"
) -> float:
    """Compute ROC AUC as the fraction of correctly ranked human-bot pairs; ties count as 0.5."""
    rows = predictions_df.select("account_type", score_col).collect()
    human_scores, bot_scores = (
        [row[1] for row in rows if row[0] == label] for label in ("human", "bot")
    )
    return float(np.sign(np.subtract.outer(human_scores, bot_scores)).mean() + 1) / 2


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(table: pa.Table) -> list[dict]:
    def has_floats(dtype: pa.DataType) -> bool:
        return pa.types.is_floating(
            dtype.value_type if pa.types.is_list(dtype) else dtype
        )

    sort_cols = [
        field.name for field in sorted(table.schema, key=lambda f: has_floats(f.type))
    ]
    return sorted(
        table.to_pylist(), key=lambda row: [repr(row[name]) for name in sort_cols]
    )


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    if (
        isinstance(actual, list)
        and isinstance(expected, list)
        and len(actual) == len(expected)
    ):
        return all(_is_close(a, b, tolerance) for a, b in zip(actual, expected))
    return type(actual) is type(expected) and actual == expected
