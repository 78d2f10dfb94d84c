"""Jobs that ingest label lists and polled timelines from the collectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.concurrency import run_concurrently
from botsieve.domain import LABEL
from botsieve.operators.labels import (
    STATUS_ACCEPTED,
    get_latest_accepted_labels,
    get_first_labels,
    parse_label_lines,
)
from botsieve.operators.merges import merge_labels, merge_posts
from botsieve.operators.responses import (
    POLLED_COLUMNS,
    get_latest_polled_posts,
    parse_responses,
)
from botsieve.operators.timeline import deduplicate_posts
from botsieve.sources import schemas
from botsieve.sources.tables import read_repartitioned, read_table, write_table
from botsieve.storage.folders import checkpoint, resolve_output_folder
from botsieve.storage.keyed_table import CHANGE_KIND, KeyedTable


def ingest_label_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming label lines and assign each a validation status.

    Writes valid lines to ``accepted_labels`` and the rest, with raw bytes, to ``rejected_label_lines``.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = checkpoint(parse_label_lines(read_table(spark, data_dir, "label_lines")))
    is_accepted = F.col("status") == STATUS_ACCEPTED
    accepted_df = lines.filter(is_accepted).select(
        "line_no", "file_name", "account_id", LABEL
    )
    rejected_df = lines.filter(~is_accepted).select(
        "line_no", "file_name", "raw_line", "status"
    )
    run_concurrently(
        spark,
        lambda: write_table(accepted_df, f"{folder}/accepted_labels"),
        lambda: write_table(rejected_df, f"{folder}/rejected_label_lines"),
    )
    return lines.select(
        "line_no", "file_name", "id_text", "account_id", LABEL, "status"
    )


def merge_label_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming labels into the ``labels`` table and flag new or relabelled accounts.

    The first run seeds the table with each account's first valid entry in ``account_labels``.
    """
    table_path = f"{resolve_output_folder(spark, output_dir)}/labels"
    table = KeyedTable(
        spark, table_path, f"account_id bigint, {LABEL} string", "account_id"
    )
    if not table.exists():
        table.replace(get_first_labels(read_table(spark, data_dir, "account_labels")))
    previous_labels = table.read().withColumnRenamed(LABEL, "previous_type")
    lines = parse_label_lines(read_table(spark, data_dir, "label_lines"))
    incoming_labels = checkpoint(get_latest_accepted_labels(lines))
    return (
        merge_labels(table, incoming_labels)
        .join(previous_labels, "account_id", "left")
        .join(incoming_labels.drop(LABEL), "account_id", "left")
        .fillna({"n_lines": 0})
        .select("account_id", "previous_type", LABEL, "n_lines", CHANGE_KIND)
    )


def ingest_timeline_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw timeline responses into typed posts.

    Writes posts to ``polled_posts`` and invalid responses and items to ``rejected_responses``.
    """
    folder = resolve_output_folder(spark, output_dir)
    parsed_df = checkpoint(
        parse_responses(read_repartitioned(spark, data_dir, "timeline_responses"))
    )
    is_valid = F.col("problem").isNull()
    valid_df = parsed_df.filter(is_valid).select(*POLLED_COLUMNS)
    rejected_df = parsed_df.filter(~is_valid).select(
        "response_id", "item_no", "problem", "raw_json"
    )
    posts, _ = run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{folder}/polled_posts"),
        lambda: write_table(rejected_df, f"{folder}/rejected_responses"),
    )
    return posts


def merge_post_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert polled posts into ``post_archive``, keeping one row per post with its latest text.

    The first run seeds the archive with the deduplicated rows of ``posts``.
    """
    table_path = f"{resolve_output_folder(spark, output_dir)}/post_archive"
    archive = KeyedTable(spark, table_path, schemas.POSTS, "post_id")
    if not archive.exists():
        archive.replace(deduplicate_posts(read_table(spark, data_dir, "posts")))
    parsed_df = checkpoint(
        parse_responses(read_repartitioned(spark, data_dir, "timeline_responses"))
    )
    polled_posts = checkpoint(get_latest_polled_posts(parsed_df))
    return merge_posts(archive, polled_posts).drop("received_at", "entities")
