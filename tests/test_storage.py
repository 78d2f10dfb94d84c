"""Tests for shared folders, commits and keyed tables."""

from types import SimpleNamespace

import pytest

from botsieve.sources.tables import create_small_table, write_table
from botsieve.storage.commits import CommitFolder
from botsieve.storage.folders import (
    CHECKPOINT_SETTING,
    resolve_output_folder,
    get_shared_folder,
)
from botsieve.storage.keyed_table import KeyedTable
from tests.support import index_by_key, get_physical_plan

SCHEMA = "key int, value string"


def create_changes_df(spark, *rows):
    records = (dict(zip(["key", "value", "change_kind"], row)) for row in rows)
    return create_small_table(spark, records, f"{SCHEMA}, change_kind string")


def test_output_defaults_to_unique_folder_under_checkpoint_dir(spark):
    first = resolve_output_folder(spark)
    second = resolve_output_folder(spark)
    assert first != second
    assert spark.conf.get(CHECKPOINT_SETTING) in first


@pytest.mark.parametrize(
    "master", ["yarn", "spark://made.up:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_existing_table_is_not_overwritten(spark, tmp_path):
    stored_df = write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), f"{tmp_path}/table")
    with pytest.raises(FileExistsError):
        resolve_output_folder(spark, str(tmp_path), new=["other", "table"])
    assert stored_df.count() == 3


def test_failed_write_is_not_committed(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    with folder.writing(note="kept"):
        pass
    with pytest.raises(RuntimeError), folder.writing(note="lost") as path:
        spark.range(1).write.parquet(path)
        raise RuntimeError
    assert [commit.notes for commit in folder.all()] == [{"note": "kept"}]


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    first, second = folder.stage(), folder.stage()
    folder.commit(first)
    with pytest.raises(FileExistsError):
        folder.commit(second)
    assert folder.latest() == first


def test_merge_reports_change_kinds_and_persists_result(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    assert not table.exists() and table.read().isEmpty()
    table.replace(create_changes_df(spark, (1, "a"), (2, "b"), (3, "c")))
    before_df = table.read()

    changes_df = create_changes_df(
        spark, (2, None, "update"), (3, "c", "delete"), (4, "d", "insert")
    )
    change_kinds = index_by_key(table.merge(changes_df), "key", "change_kind")
    assert change_kinds == {1: "keep", 2: "update", 3: "delete", 4: "insert"}
    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    assert index_by_key(reopened.read(), "key", "value") == {1: "a", 2: None, 4: "d"}
    assert index_by_key(before_df, "key", "value") == {1: "a", 2: "b", 3: "c"}


def test_change_sets_apply_in_order_and_compact_into_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, "key", max_change_sets=2, buckets=1
    )
    table.upsert(create_changes_df(spark, (1, "a"), (2, "b")))
    table.merge(create_changes_df(spark, (1, "a", "delete"), (2, None, "update")))
    assert index_by_key(table.read(), "key", "value") == {2: None}
    table.upsert(create_changes_df(spark, (1, "back")))
    assert table.commits.latest().notes["replaces"] == [0]
    assert index_by_key(table.read(), "key", "value") == {1: "back", 2: None}


def test_unaffected_buckets_are_not_read_or_rewritten(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, "key", max_change_sets=1, buckets=4
    )
    table.replace(create_changes_df(spark, *((key, "old") for key in range(100))))
    initial_files = set(table.read().inputFiles())
    for value in ("new", "newer"):
        table.upsert(create_changes_df(spark, (7, value)))
    assert len(initial_files & set(table.read().inputFiles())) == 3 < len(initial_files)
    lookup_df = KeyedTable(spark, str(tmp_path), SCHEMA, "key").read_keys(
        create_changes_df(spark, (7,), (7,))
    )
    assert len(lookup_df.inputFiles()) == 1 and lookup_df.collect() == [(7, "newer")]
    assert table.read().count() == 100


def test_read_does_not_shuffle_snapshot(spark, tmp_path, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("botsieve.operators.keyed.BROADCAST_ROWS", 10)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    table.replace(create_changes_df(spark, *((key, "old") for key in range(100))))
    for n_updates in (10, 50):
        table.upsert(
            create_changes_df(spark, *((key, "new") for key in range(n_updates)))
        )
        assert "hashpartitioning" not in get_physical_plan(table.read())
        assert table.read().filter("value = 'new'").count() == n_updates
