"""Helper for running the reference SQL queries of the corpus jobs."""

import duckdb
import pyarrow as pa

from botsieve.llm.corpus import SCHEMAS


def run_statement(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(statement))
