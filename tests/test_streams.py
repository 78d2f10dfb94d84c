"""Tests that streaming jobs match batch jobs regardless of micro-batching, restarts and replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from botsieve.models.account_model import train_model
from botsieve.models.families import TREE
from botsieve.models.split import split_train_test
from botsieve.operators.training_rows import prepare_rows, cast_lines
from botsieve.plans import posts
from botsieve.plans.profiles import current_profiles
from botsieve.plans.scoring import score_current_accounts
from botsieve.sources.tables import read_table
from botsieve.storage.keyed_table import KeyedTable
from botsieve.streaming import (
    post_streams,
    profile_streams,
    scoring_streams,
    verdict_streams,
)
from botsieve.streaming.runner import deduplicate_stream, read_file_stream
from tests.rows import LEXICON, day, create_table_df, node, make_post, make_profile
from tests.support import assert_same_rows, index_by_key


def run_stream_with_crash(
    job, data_dir: str, table_name: str, work_dir: Path, overlap: int = 20
):
    """Stream a table as three overlapping files, simulating a crash after the first.

    The crash occurs after the micro-batch output is written but before its checkpoint commit, so
    the restart must replay that batch. Each file's mtime is a month before the previous file's.
    """
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    input_dir = work_dir / "inbox"
    chunk_size = len(source_table) // 3 + 1
    run = partial(
        job, inbox=str(input_dir), output_dir=f"{work_dir}/out", files_per_batch=1
    )
    input_dir.mkdir()
    for i in range(3):
        path = input_dir / f"{i}.parquet"
        mtime = day(-30 * i).timestamp()
        pq.write_table(source_table.slice(i * chunk_size, chunk_size + overlap), path)
        os.utime(path, (mtime, mtime))
        if i == 0:
            run()
            for commit_file in (work_dir / "out/progress/commits").iterdir():
                commit_file.unlink()
    return run()


def test_clean_posts_stream_matches_batch(spark, odd_dir, tmp_path):
    job = partial(post_streams.stream_clean_posts, spark)
    streamed_texts = index_by_key(
        run_stream_with_crash(job, odd_dir, "posts", tmp_path),
        "post_id",
        "english_text",
    )
    batch_texts = index_by_key(
        posts.clean_post_text(spark, odd_dir), "post_id", "squeezed"
    )
    english_posts = index_by_key(
        posts.english_original_posts(spark, odd_dir), "post_id"
    )
    assert streamed_texts == {
        post_id: text if post_id in english_posts else None
        for post_id, text in batch_texts.items()
    }
    assert "RocksDB" in (tmp_path / "out/progress/offsets/0").read_text()


def test_most_duplicates_are_dropped_before_state_store(spark, tables):
    input_dir = tables(posts=[make_post(1)] * 50_000 + [make_post(2)])
    deduplicated_df = deduplicate_stream(
        read_file_stream(spark, f"{input_dir}/posts.*", "posts"), "post_id"
    )
    query = (
        deduplicated_df.writeStream.format("noop").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    (state_metrics,) = query.lastProgress.stateOperators
    assert state_metrics.numRowsTotal == 2
    assert state_metrics.customMetrics["numDroppedDuplicateRows"] < 10


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = partial(
        post_streams.stream_clean_posts, spark, str(input_dir), f"{tmp_path}/out"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, every="1 second")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                create_table_df(spark, "posts", [make_post(1)]).write.parquet(
                    f"{tmp_path}/draft"
                )
                (tmp_path / "draft").rename(input_dir / "later")
                while query.isActive and not any(
                    p.numInputRows for p in query.recentProgress
                ):
                    time.sleep(0.1)
            finally:
                query.stop()
    assert index_by_key(future.result(), "post_id", "english_text") == {1: "the post"}


def test_timeline_features_stream_matches_batch(spark, odd_dir, tmp_path):
    job = partial(post_streams.stream_timeline_features, spark, odd_dir)
    streamed_df = run_stream_with_crash(job, odd_dir, "posts", tmp_path)
    for batch_job in (
        posts.timeline_rates,
        posts.avg_post_similarity,
        posts.account_post_text,
    ):
        expected_df = batch_job(spark, odd_dir).drop("n_texts", "n_pairs")
        assert_same_rows(
            streamed_df.select(expected_df.columns), expected_df, tolerance=0
        )

    table_path = f"{tmp_path}/out/timelines"
    table = KeyedTable(spark, table_path, post_streams.TIMELINE_SCHEMA, "account_id")
    assert table.read().agg(F.max(F.size("timeline"))).first()[0] == 130
    assert len(table.commits.numbers()) == 3


def test_late_post_updates_timeline_only_within_depth_limit(spark, tmp_path):
    def compute_updates(state_table, *post_ids):
        batch_df = create_table_df(
            spark, "posts", [make_post(post_id) for post_id in post_ids]
        )
        return post_streams.update_timelines(state_table, batch_df, LEXICON, depth=2)

    timelines = KeyedTable(
        spark, str(tmp_path), post_streams.TIMELINE_SCHEMA, "account_id"
    )
    timelines.upsert(compute_updates(timelines, 3, 9))
    assert compute_updates(timelines, 1, 9).isEmpty()
    row = compute_updates(timelines, 5).first()
    assert (row.n_posts, row.newest_post_id, row.oldest_post_id) == (2, 9, 5)


def test_profile_status_stream_matches_batch(spark, odd_dir, tmp_path):
    job = partial(profile_streams.stream_profile_status, spark)
    streamed_df = run_stream_with_crash(job, odd_dir, "account_profiles", tmp_path)
    current_df = streamed_df.filter("is_current").drop("is_current", "lookup_error")
    assert_same_rows(
        current_df, current_profiles(spark, odd_dir).select(current_df.columns)
    )
    assert index_by_key(streamed_df, "account_id")[9][2:] == (
        False,
        "not_found",
        *[None] * 5,
    )


def test_account_scoring_stream_matches_batch(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "account_rows")
    model = train_model(
        split_train_test(prepare_rows(raw_df), with_texts=True), "combined", TREE
    )
    model.save(spark, f"{tmp_path}/model")
    job = partial(scoring_streams.stream_score_account_rows, spark, f"{tmp_path}/model")
    streamed_df = run_stream_with_crash(
        job, odd_dir, "account_rows", tmp_path, overlap=0
    )
    expected_df = model.score(cast_lines(raw_df)).withColumn(
        "scored", F.col("verdict") != "unknown"
    )
    assert_same_rows(streamed_df, expected_df.select(streamed_df.columns), tolerance=0)


def test_verdicts_reflect_both_streams_after_crash_recovery(spark, tables, tmp_path):
    forest = [
        node(0, 1, 0.5, "retweets", threshold=0.4),
        node(0, 2, 0.9),
        node(0, 3, 0.1),
    ]
    repost = {"retweeted_status_id": 7}
    suspended = {"lookup_error": "suspended"}
    batches = [
        (
            [make_profile(1, 5), make_profile(2, 5), make_profile(3, 5, **suspended)],
            [make_post(1, 1), make_post(2, 3, **repost)],
        ),
        (
            [
                make_profile(2, 6, **suspended),
                make_profile(3, 6),
                make_profile(1, 1, **suspended),
            ],
            [make_post(3, 1, **repost)] * 2,
        ),
    ]
    input_dirs = {
        table: f"{tmp_path}/{table}" for table in ("account_profiles", "posts")
    }
    rows_by_table = {
        table: first + second for table, first, second in zip(input_dirs, *batches)
    }
    data_dir = tables(**rows_by_table, forest_nodes=forest)
    for i, batch in enumerate(batches):
        for (table, input_dir), rows in zip(input_dirs.items(), batch):
            create_table_df(spark, table, rows).coalesce(1).write.parquet(
                f"{input_dir}/{i}"
            )
        job = partial(
            verdict_streams.stream_account_verdicts,
            spark,
            data_dir,
            *input_dirs.values(),
        )
        streamed_df = job(f"{tmp_path}/out")
        for commit_file in (tmp_path / "out/progress/commits").iterdir():
            commit_file.unlink()
    assert index_by_key(streamed_df, "account_id", "n_posts") == {1: 2, 3: 1}
    expected_df = score_current_accounts(spark, data_dir)
    assert_same_rows(streamed_df.select(expected_df.columns), expected_df)
