"""Streaming jobs that score account rows and check requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from botsieve.domain import AS_OF, LABEL, ONLINE_TIMELINE_LIMIT
from botsieve.models.account_model import AccountModel
from botsieve.models.node_forest import read_site_forest
from botsieve.operators.requests import answer, name_directory, with_name_key
from botsieve.operators.training_rows import cast_lines
from botsieve.plans.inputs import build_features_full_scan
from botsieve.sources.tables import read_table
from botsieve.storage.folders import checkpoint
from botsieve.storage.keyed_table import KeyedTable
from botsieve.streaming.runner import (
    FILES_PER_BATCH,
    append_batches,
    deduplicate_stream,
    read_file_stream,
)

SCORED_LINES_SCHEMA = (
    "line_no bigint, id bigint, scored boolean, p_human double, verdict string"
)
SCORED_NAMES_SCHEMA = "name_key string, account_id bigint, p_human double"
ANSWERS_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, account_id bigint, p_human double, verdict string
"""


def stream_score_account_rows(
    spark: SparkSession,
    model_dir: str,
    inbox: str,
    output_dir: str,
    as_of: date | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score incoming training-file lines with a saved model and append to ``scored_lines``.

    Account ages are computed at ``as_of``, which defaults to the model's training as-of date.
    """
    model = AccountModel.load(spark, model_dir)

    def score_batch(lines: DataFrame) -> DataFrame:
        scored = model.score(cast_lines(lines, as_of or model.options.as_of))
        return scored.withColumn("scored", scored.p_human.isNotNull())

    lines = read_file_stream(spark, inbox, "account_rows", files_per_batch).drop(LABEL)
    return append_batches(
        lines, score_batch, SCORED_LINES_SCHEMA, output_dir, "scored_lines", every
    )


def stream_account_check(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str,
    rescore: bool = False,
    as_of: date = AS_OF,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming check requests and append their results to the ``answers`` table.

    On the first run, or when ``rescore`` is set, the pretrained forest scores all current screen
    names into the ``scored_names`` table. Each batch reads only the buckets for its own names.
    """
    scored_names = KeyedTable(
        spark, f"{output_dir}/scored_names", SCORED_NAMES_SCHEMA, "name_key"
    )
    if rescore or not scored_names.exists():
        profiles = name_directory(read_table(spark, data_dir, "account_profiles"))
        features = build_features_full_scan(
            profiles, data_dir, ONLINE_TIMELINE_LIMIT, as_of
        )
        scored_names.replace(read_site_forest(spark, data_dir).score(features))

    def answer_batch(requests: DataFrame) -> DataFrame:
        # The lookup reads its input twice, but a stateful batch should be computed only once.
        requests = checkpoint(requests)
        return answer(requests, scored_names.read_keys(requests))

    requests = read_file_stream(spark, inbox, "check_requests", files_per_batch)
    unique_requests = deduplicate_stream(with_name_key(requests), "request_id")
    return append_batches(
        unique_requests, answer_batch, ANSWERS_SCHEMA, output_dir, "answers", every
    )
