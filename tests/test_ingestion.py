"""Tests for parsing raw input, quarantining invalid records and merging valid ones."""

from datetime import datetime
from itertools import permutations

import pytest

from botsieve.operators.merges import merge_lookups
from botsieve.operators.profiles import drop_failed_lookups
from botsieve.plans import ingestion
from botsieve.plans.profiles import current_profiles
from botsieve.sources.schemas import ACCOUNT_PROFILES
from botsieve.storage.commits import CommitFolder
from botsieve.storage.keyed_table import KeyedTable
from tests.odd_tables import INVALID_RESPONSE_BODIES, MAX_BIGINT_ID, LABEL_LINES
from tests.rows import day, create_table_df, make_profile
from tests.support import assert_same_rows, index_by_key


def test_parses_label_lines_into_fields_and_status(spark, odd_dir, tmp_path):
    parsed_rows = sorted(
        ingestion.ingest_label_lists(spark, odd_dir, str(tmp_path)).collect()
    )
    assert dict(zip(LABEL_LINES, (row[2:] for row in parsed_rows))) == LABEL_LINES

    expected_rejects = {
        raw_line: fields[-1]
        for raw_line, fields in LABEL_LINES.items()
        if fields[-1] != "ok"
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_label_lines")
    assert index_by_key(rejected_df, "raw_line", "status") == expected_rejects
    assert spark.read.parquet(f"{tmp_path}/accepted_labels").count() == len(
        LABEL_LINES
    ) - len(expected_rejects)


def test_parses_very_long_label_line(spark, tables):
    raw_line = b'7,bot,"' + b'a""' * 100_000 + b'"' + b",x" * 100_000
    data_dir = tables(
        label_lines=[{"line_no": 1, "file_name": "long.csv", "raw_line": raw_line}]
    )
    assert ingestion.ingest_label_lists(spark, data_dir).first().status == "ok"


def test_parses_polled_posts_with_strict_types(spark, odd_dir):
    polled_df = ingestion.ingest_timeline_responses(spark, odd_dir).filter(
        "response_id = 0"
    )
    posts = index_by_key(polled_df, "post_id")
    assert {post_id: row.item_no for post_id, row in posts.items()} == {
        1: 1,
        -5: 14,
        2: 15,
        MAX_BIGINT_ID: 16,
    }
    assert (posts[1].full_text, posts[1].urls) == ("edited é😀", [])
    assert posts[-5].created_at == datetime(2023, 3, 12, 2, 30)
    assert (posts[-5].full_text, posts[-5].lang, posts[2].retweeted_status_id) == (
        None,
    ) * 3
    assert posts[MAX_BIGINT_ID][-3:] == (9, ["b", "a"], [])


def test_quarantines_invalid_responses_and_items(spark, odd_dir, tmp_path):
    ingestion.ingest_timeline_responses(spark, odd_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_responses")
    assert (
        index_by_key(rejected_df.filter("item_no IS NULL"), "raw_json", "problem")
        == INVALID_RESPONSE_BODIES
    )
    problems = [
        row.problem
        for row in sorted(rejected_df.filter("item_no IS NOT NULL").collect())
    ]
    assert problems == ["not_an_object"] * 3 + ["bad_id"] * 5 + ["bad_created_at"] * 4


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingestion.merge_label_lists, "labels"),
        (ingestion.merge_post_archive, "post_archive"),
        (current_profiles, "profiles"),
    ],
)
def test_merge_is_idempotent(spark, odd_dir, tmp_path, job, table):
    commits = CommitFolder(spark, f"{tmp_path}/{table}")
    first_run_df = job(spark, odd_dir, str(tmp_path))
    assert commits.numbers() == [0, 1]
    second_run_df = job(spark, odd_dir, str(tmp_path))
    assert commits.numbers() == [0, 1]
    assert_same_rows(
        *(
            df.drop("change_kind", "previous_type")
            for df in (first_run_df, second_run_df)
        )
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[1::2])
def test_merge_lookups_is_order_independent(spark, tmp_path, order):
    suspended = {"lookup_error": "suspended"}
    batches = [
        [make_profile(1, 1), make_profile(2, 1), make_profile(3, 1)],
        [
            make_profile(1, 2, screen_name=None),
            make_profile(2, 2, **suspended),
            make_profile(3, 2, **suspended),
        ],
        [make_profile(3, 3, screen_name="back")],
    ]
    table = KeyedTable(spark, str(tmp_path), ACCOUNT_PROFILES, "account_id")
    for batch_index in order:
        merge_lookups(
            table, create_table_df(spark, "account_profiles", batches[batch_index])
        )
    assert index_by_key(
        drop_failed_lookups(table.read()), "account_id", "screen_name"
    ) == {1: None, 3: "back"}


def test_second_run_ingests_late_lookups_dated_before_cutoff(spark, tables, tmp_path):
    initial_lookups = [make_profile(1), make_profile(3, 350)]
    late_lookups = [make_profile(1, 2, lookup_error="gone"), make_profile(2)]
    current_profiles(spark, tables(account_profiles=initial_lookups), str(tmp_path))
    incremental_df = current_profiles(
        spark, tables(account_profiles=late_lookups), str(tmp_path)
    )
    assert_same_rows(
        incremental_df,
        current_profiles(
            spark, tables(account_profiles=initial_lookups + late_lookups)
        ),
    )
    assert index_by_key(incremental_df, "account_id").keys() == {2, 3}


def test_posts_with_duplicate_or_oversized_json_fields_are_parsed_or_quarantined(
    spark, tables, tmp_path
):
    oversized_value = "x" * 21_000_000
    created_at_field = '"created_at": "Sun Nov 05 20:34:03 +0000 2023"'
    extra_fields = [
        '"x": 1, "x": 2, "lang": "fr", "lang": "en"',
        f'"x": "{oversized_value}", "y": {"9" * 5000}, "lang": "de"',
        f'"full_text": "{oversized_value}"',
        '"x": 1, "x": NaN',
    ]
    bodies = (
        f'[{{"id": {post_id}, {created_at_field}, {fields}}}]'
        for post_id, fields in enumerate(extra_fields)
    )
    responses = [
        {
            "response_id": response_id,
            "account_id": 1,
            "fetched_at": day(1),
            "response_body": body,
        }
        for response_id, body in enumerate(bodies)
    ]
    data_dir = tables(timeline_responses=responses)
    polled_df = ingestion.ingest_timeline_responses(spark, data_dir, str(tmp_path))
    assert index_by_key(polled_df, "post_id", "lang") == {0: "en", 1: "de"}
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_responses")[
        "response_id", "problem"
    ]
    assert sorted(rejected_df.collect()) == [(2, "too_large"), (3, "invalid_json")]
