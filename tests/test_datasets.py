"""Tests for building, resuming and incrementally refreshing the training dataset."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from botsieve.domain import DATASET_COLUMNS
from botsieve.plans import datasets
from botsieve.storage.commits import CommitFolder
from tests.rows import day, make_label_entry, make_post, make_profile
from tests.support import assert_same_rows, index_by_key


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_builds_training_csv_from_label_csv(spark, tables, tmp_path):
    data_dir = tables(
        account_profiles=[
            make_profile(
                1,
                description='Says "hi, there" @zed 😀',
                verified=True,
                listed_count=None,
            ),
            make_profile(2),
            make_profile(3, lookup_error="suspended"),
        ],
        posts=[make_post(1, text="Red ponies"), make_post(2, text="A pony, green!")],
    )
    (tmp_path / "list.csv").write_bytes(b"2,rob\xf4\n3,bot\n4,bot\nid,label\n1,human\n")
    datasets.build_account_dataset(
        spark, data_dir, str(tmp_path), f"{tmp_path}/list.csv"
    )

    part_files = sorted(tmp_path.glob("training_file/*.csv"))
    inactive_row, active_row = (
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    )
    assert tuple(active_row) == DATASET_COLUMNS
    assert inactive_row["account_type"] == "robô"
    assert (inactive_row["avg_cosine"], inactive_row["tweet_text"]) == ("0.0", "")
    assert (active_row["verified"], active_row["listed_count"]) == ("True", "")
    assert active_row["created_at"] == "2022-09-23 00:00:00"
    assert active_row["description"] == 'Says "hi, there"'
    assert active_row["tweet_text"] == "a pony green red ponies"
    assert float(active_row["avg_cosine"]) == pytest.approx(0.5)


def test_language_detection_does_not_require_lang_column(spark, tables):
    url_fields = {"entities": {"urls": ["u"]}}
    texts = ["the pony", "le poney", None, "this too"]
    posts = [
        make_post(post_id, text=text, **url_fields)
        for post_id, text in enumerate(texts)
    ]
    data_dir = tables(
        account_labels=[make_label_entry(1, 1)],
        account_profiles=[make_profile(1)],
        posts=posts,
    )
    path = f"{data_dir}/posts.parquet"
    pq.write_table(pq.read_table(path).drop_columns("lang"), path)

    row = datasets.build_dataset_detected_language(spark, data_dir).first()
    assert (row.tweet_text, row.with_url) == ("this too the pony", 0.5)


def test_batch_build_resumes_after_interrupted_commit(
    spark, odd_dir, tmp_path, monkeypatch
):
    def build(**options):
        return datasets.build_dataset_in_batches(
            spark, odd_dir, str(tmp_path), **options
        )

    def fail_on_second_batch(folder, staged):
        if staged.number == 1:
            raise KeyboardInterrupt
        original_commit(folder, staged)

    original_commit = CommitFolder.commit
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(CommitFolder, "commit", fail_on_second_batch)
        build(batches=3)
    first_run_mtimes = get_file_mtimes(tmp_path)
    assert list(tmp_path.glob("batches/00000001-*/*.parquet"))

    resumed_df = build()
    second_run_mtimes = get_file_mtimes(tmp_path)
    assert first_run_mtimes.items() < second_run_mtimes.items()
    assert {row.run_no for row in resumed_df.collect()} == {1, 2}
    assert_same_rows(
        resumed_df.drop("run_no"), datasets.build_account_dataset(spark, odd_dir), 0
    )

    assert_same_rows(build(), resumed_df)
    assert get_file_mtimes(tmp_path) == second_run_mtimes


def test_refresh_writes_only_changed_accounts_and_is_idempotent(
    spark, tables, tmp_path
):
    data_dir = tables(
        account_labels=[make_label_entry(i, i) for i in range(1, 5)],
        account_profiles=[
            *(make_profile(account_id) for account_id in (1, 2, 3)),
            make_profile(3, 350, lookup_error="suspended"),
            make_profile(4, 350),
        ],
        posts=[
            make_post(1, 1),
            make_post(3, 2, "newer"),
            make_post(2, 2, "late", received_at=day(350)),
        ],
    )
    first_run_df = datasets.refresh_account_dataset(spark, data_dir, str(tmp_path))
    assert index_by_key(first_run_df, "id", "change_kind") == {
        1: "keep",
        2: "update",
        3: "delete",
        4: "insert",
    }
    assert index_by_key(first_run_df, "id", "tweet_text")[2] == "newer late"
    written_df = spark.read.parquet(
        CommitFolder(spark, f"{tmp_path}/training_table").latest().path
    )
    assert index_by_key(written_df, "id").keys() == {2, 3, 4}

    second_run_df = datasets.refresh_account_dataset(
        spark, data_dir, str(tmp_path)
    ).drop("change_kind")
    assert_same_rows(
        second_run_df, datasets.build_account_dataset(spark, data_dir), tolerance=0
    )
    assert CommitFolder(spark, f"{tmp_path}/training_table").numbers() == [0, 1]


def test_refresh_picks_up_late_arrivals_and_skips_unchanged_rows(
    spark, tables, tmp_path
):
    base_tables = {
        "account_labels": [
            make_label_entry(1, 1),
            make_label_entry(2, 2),
            make_label_entry(3, 3),
        ],
        "posts": [make_post(1, 1)],
    }
    lookups = [make_profile(1), make_profile(2), make_profile(3)]
    for late_lookups in ([], [make_profile(1), make_profile(2, 2, followers_count=7)]):
        data_dir = tables(**base_tables, account_profiles=lookups + late_lookups)
        refreshed_df = datasets.refresh_account_dataset(spark, data_dir, str(tmp_path))
    assert index_by_key(refreshed_df, "id", "change_kind") == {
        1: "update",
        2: "update",
        3: "keep",
    }
    written_df = spark.read.parquet(
        CommitFolder(spark, f"{tmp_path}/training_table").latest().path
    )
    assert index_by_key(written_df, "id", "follower_count") == {2: 7}
