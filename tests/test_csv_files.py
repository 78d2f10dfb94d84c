"""Tests for the CSV formats. Edge-case values are synthetic."""

import csv
from pathlib import Path
from random import Random

import pytest

from botsieve.domain import DATASET_COLUMNS
from botsieve.plans.training_file import (
    import_training_file,
    prepare_training_table,
    typed_account_rows,
)
from tests.odd_tables import generate_edge_case_tables
from tests.rows import make_training_row
from tests.support import assert_same_rows, index_by_key

SCHEMA = "no int, first string, last string"
EDGE_CASE_FRAGMENTS = [
    *",\"\\\n\r \t#'\x00﻿ ",
    "\r\n",
    '""',
    '\\"',
    "NULL",
    "007",
    "é😀",
    "a",
]


def write_plain_csv(path: Path, header, rows, line_terminator: str = "\r\n") -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, header, extrasaction="ignore", lineterminator=line_terminator
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


@pytest.fixture(scope="module")
def awkward_rows() -> list[dict]:
    rng = Random(5)

    def generate_value() -> str | None:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5))) or None

    return [
        {"no": i, "first": generate_value(), "last": generate_value()}
        for i in range(5000)
    ]


def test_lines_are_numbered_by_file_name_and_position(spark, tmp_path, as_if_large):
    write_plain_csv(
        tmp_path / "b.csv",
        DATASET_COLUMNS,
        [make_training_row(i) for i in range(11, 200)],
    )
    write_plain_csv(
        tmp_path / "a.csv",
        DATASET_COLUMNS,
        [make_training_row(i) for i in range(1, 11)],
    )
    import_training_file(spark, f"{tmp_path}/tables", f"{tmp_path}/*.csv")
    ids_by_line = index_by_key(
        typed_account_rows(spark, f"{tmp_path}/tables"), "line_no", "id"
    )
    assert ids_by_line == {i: i for i in range(1, 200)}


def test_csv_and_table_inputs_produce_same_training_table(spark, tmp_path, odd_dir):
    header = ["line_no", *reversed(DATASET_COLUMNS)]
    path = write_plain_csv(
        tmp_path / "file.csv", header, generate_edge_case_tables()["account_rows"], "\n"
    )
    from_csv_df = prepare_training_table(spark, odd_dir, training_file=path)
    assert_same_rows(from_csv_df, prepare_training_table(spark, odd_dir))


def test_error_lists_missing_columns(spark, tmp_path):
    path = write_plain_csv(
        tmp_path / "short.csv", DATASET_COLUMNS[:-2], [make_training_row(1)]
    )
    with pytest.raises(ValueError, match="description, tweet_text"):
        prepare_training_table(spark, str(tmp_path), training_file=path)
    spark.range(1).write.parquet(f"{tmp_path}/account_rows.parquet")
    with pytest.raises(ValueError, match="account_type"):
        prepare_training_table(spark, str(tmp_path))


def test_rejected_lines_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        make_training_row(1),
        make_training_row(2, id=1),
        make_training_row(3, account_type="Bot"),
        make_training_row(4, retweets="n/a"),
    ]
    rows += [
        make_training_row(5, id=4),
        make_training_row(6, id="six"),
        make_training_row(7, id=""),
    ]
    path = write_plain_csv(tmp_path / "file.csv", DATASET_COLUMNS, rows)
    prepared_row = prepare_training_table(
        spark, str(tmp_path), f"{tmp_path}/out", path
    ).first()

    reasons = index_by_key(
        spark.read.parquet(f"{tmp_path}/out/rejected_lines"), "line_no", "reason"
    )
    assert [reasons.get(line_no) for line_no in range(1, 8)] == [
        None,
        "repeated_id",
        "bad_label",
        "unreadable_number",
        "repeated_id",
        "bad_id",
        "bad_id",
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/out/prepared/split={prepared_row.split}")
        .first()
        .id
        == 1
    )
