"""Jobs that import, export, cast, validate and prepare the training file."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from botsieve.concurrency import run_concurrently
from botsieve.domain import AS_OF, DATASET_COLUMNS, FLAGS, LABEL, NUMBERS
from botsieve.operators.training_rows import (
    keep_first_lines,
    prepare_rows,
    get_rejected_lines,
    cast_lines,
    build_validation_report,
)
from botsieve.sources import schemas
from botsieve.sources.csv_files import (
    read_account_lines,
    read_csv,
    read_training_file,
    write_csv,
)
from botsieve.sources.tables import read_table, write_table
from botsieve.storage.folders import resolve_output_folder


def import_training_file(
    spark: SparkSession, data_dir: str, training_file: str, splittable: bool = False
) -> DataFrame:
    """Import a CSV training file as the ``account_rows`` table, which must not already exist.

    If no field contains a line break, set ``splittable`` to read a single file in parallel.
    """
    lines = read_training_file(spark, training_file, splittable)
    return write_table(lines, f"{data_dir}/account_rows.parquet")


def account_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ``account_rows`` to ``account_rows_csv`` and read the CSV files back."""
    path = f"{resolve_output_folder(spark, output_dir)}/account_rows_csv"
    write_csv(read_table(spark, data_dir, "account_rows"), path)
    return read_csv(spark, path, schemas.ACCOUNT_ROWS)


def typed_account_rows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cast string fields to numbers and derive account age. Unparseable values become null."""
    typed = cast_lines(read_table(spark, data_dir, "account_rows"), as_of)
    return typed.select("line_no", "id", LABEL, *NUMBERS, *FLAGS)


def validate_account_rows(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report missing, unparseable and implausible values per column before training."""
    return build_validation_report(read_table(spark, data_dir, "account_rows"), as_of)


def dedupe_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by account, returning each account's first line and original line count."""
    deduplicated = keep_first_lines(read_table(spark, data_dir, "account_rows"))
    return deduplicated.select("line_no", *DATASET_COLUMNS, "n_lines")


def prepare_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_file: str | None = None,
    as_of: date = AS_OF,
    splittable: bool = False,
) -> DataFrame:
    """Build one typed, valid row per account, with its train/test split and fold assignment.

    Writes these rows to ``prepared``, partitioned by split, and all other lines to
    ``rejected_lines`` with a rejection reason. ``training_file`` is a CSV path to read instead of
    the ``account_rows`` table. If no field contains a line break, set ``splittable`` to read a
    single file in parallel.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = read_account_lines(spark, data_dir, training_file, splittable)
    prepared, _ = run_concurrently(
        spark,
        lambda: write_table(
            prepare_rows(lines, as_of), f"{folder}/prepared", ["split"]
        ),
        lambda: write_table(
            get_rejected_lines(lines, as_of), f"{folder}/rejected_lines"
        ),
    )
    return prepared
