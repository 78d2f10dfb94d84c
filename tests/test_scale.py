"""Tests for scaling to large, skewed tables: salting, range partitioning, limits and column pruning."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from botsieve.cli import discover_jobs
from botsieve.domain import TEXTS
from botsieve.operators.keyed import first_per_key, salted_join, filter_by_keys, narrow
from botsieve.operators.running import with_running_totals
from botsieve.sources.tables import collect_bounded
from tests.rows import make_post
from tests.support import assert_same_rows, index_by_key, get_physical_plan

JOBS = discover_jobs()


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id"))
    return spark.range(8000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_reduces_skew(
    spark, as_if_large, skewed, how
):
    lookup_df = spark.range(4000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], spread_by="id", how=how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        get_max_partition_fraction(joined_df)
        < 0.4
        < get_max_partition_fraction(skewed.join(lookup_df, "key", how))
    )


def test_running_totals_distribute_hot_key_across_partitions(as_if_large, skewed):
    df = skewed.withColumn("key", F.coalesce(F.col("key") % 3, F.lit(0)))
    totals_df = with_running_totals(
        df, ["key"], [F.desc("id")], {"so_far": F.col("id")}
    )
    rows = sorted(totals_df.collect(), reverse=True)
    for key in range(3):
        group = [row for row in rows if row.key == key]
        expected = list(accumulate(row.id for row in group))
        assert [row.so_far for row in group] == expected
        assert {row.so_far_total for row in group} == {expected[-1]}
    assert get_max_partition_fraction(totals_df) < 0.4


def test_first_per_key_does_not_fill_nulls_from_later_rows(spark):
    df = spark.createDataFrame(
        [(1, 2, "later"), (1, 1, None)], "key int, no int, value string"
    )
    assert [tuple(row) for row in first_per_key(df, "key", ["no"]).collect()] == [
        (1, 1, None)
    ]


def test_key_prefilter_avoids_shuffle_above_broadcast_limit(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("botsieve.operators.keyed.BROADCAST_ROWS", 10)
    df = spark.range(10_000)
    keys_df = spark.range(100)
    prefiltered_df = narrow(df, keys_df, "id")
    assert "hashpartitioning(id" not in get_physical_plan(prefiltered_df)
    assert (
        prefiltered_df.filter("id < 100").count() == 100
        and prefiltered_df.count() < 1100
    )
    assert_same_rows(filter_by_keys(df, keys_df.union(keys_df), "id"), keys_df)


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize(
    "name", ["latest_posts", "avg_post_similarity", "online_feature_rows"]
)
def test_timeline_limit_is_applied_before_shuffle(spark, small_dir, name):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert re.search(
        r"hashpartitioning\(account_id.*\n.*WindowGroupLimit .* \d{3}, Partial", plan
    )


def test_posts_are_partially_deduplicated_before_shuffle(spark, tables):
    latest_df = JOBS["latest_posts"](
        spark, tables(posts=[make_post(1)] * 30_000 + [make_post(2)])
    )
    plan = get_physical_plan(latest_df)
    assert re.search(
        r"hashpartitioning\(post_id.*\n.*WindowGroupLimit .* 1, Partial", plan
    )
    assert index_by_key(latest_df, "post_id", "recency") == {2: 1, 1: 2}


def test_feature_rows_scan_and_shuffle_posts_once(spark, small_dir, as_if_large):
    plan = get_physical_plan(JOBS["online_feature_rows"](spark, small_dir))
    assert sorted(re.findall(r"Exchange \w+\((\w+)", plan)) == ["account_id"] * 2
    assert plan.count("FileScan") == 2
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("latest_posts", "full_text"),
        ("timeline_rates", "full_text"),
        ("avg_post_similarity", "entities"),
        ("label_counts", "tweet_text"),
        ("split_label_counts", "tweet_text"),
        ("resolve_check_requests", "description"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, name, unread):
    assert unread not in get_physical_plan(JOBS[name](spark, small_dir))


def test_language_filter_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(JOBS["english_original_posts"](spark, small_dir))
    assert re.search(r"PushedFilters: \[[^]]*lang,en", plan)


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("account_post_text", 0),
        ("language_agreement", 0),
        ("typed_account_rows", 0),
        ("lifetime_post_similarity", 1),
        ("similar_post_pairs", 1),
        ("sql_account_features", 1),
        ("token_counts_by_label", len(TEXTS)),
    ],
)
def test_plan_uses_only_arrow_udfs_and_no_joins(spark, small_dir, name, python_steps):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert plan.count("ArrowEvalPython") == python_steps
    assert not re.search("BatchEvalPython|Join|Cartesian", plan)
