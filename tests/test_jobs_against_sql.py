"""Tests that every job with an exact result matches its reference SQL query."""

from pathlib import Path

import pyarrow as pa
import pytest

from botsieve.cli import discover_jobs
from botsieve.concurrency import map_concurrently
from botsieve.plans import sql
from tests.rows import node, write_tables
from tests.support import assert_same_rows, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(
    JOBS.keys() & {path.stem for path in Path(sql.__file__).parent.glob("*.sql")}
)
FIXED_REPORT_ROW_COUNTS = {
    "correlation_matrix": 225,
    "feature_roc_areas": 9,
    "shipped_model_audit": 6,
    "split_label_counts": 7,
    "target_correlation": 14,
    "validate_account_rows": 15,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    rows_by_table = {
        "forest_nodes": [node(0, 1, 0.5)],
        "stop_words": [],
        "stem_rules": [],
    }
    return write_tables(tmp_path_factory.mktemp("empty"), rows_by_table)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_and_handles_empty_input(
    spark, odd_dir, small_dir, empty_dir, name
):
    def run_job(data_dir: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    data_dirs = [odd_dir, small_dir, empty_dir]
    *results, empty_input_result = map_concurrently(spark, run_job, data_dirs)
    for data_dir, result in zip(data_dirs, results):
        assert result.num_rows > 0
        assert_same_rows(result, run_sql(sql.load_statement(name), data_dir))
    assert empty_input_result.num_rows == FIXED_REPORT_ROW_COUNTS.get(name, 0)
