"""Jobs that build feature rows and the training file from labels, profiles and posts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from botsieve.domain import (
    AS_OF,
    CUTOFF,
    DATASET_COLUMNS,
    FLAGS,
    NUMBERS,
    ONLINE_TIMELINE_LIMIT,
    TEXTS,
    TRAINING_TIMELINE_LIMIT,
)
from botsieve.functions.values import is_before
from botsieve.models.language_detector import LanguageDetector
from botsieve.operators.accounts import (
    DATASET_SCHEMA,
    LanguagePredictor,
    account_dataset,
)
from botsieve.operators.language import guess_language
from botsieve.operators.merges import (
    find_changed_accounts,
    refresh_dataset,
    count_rows_per_account,
)
from botsieve.operators.resumable import ResumableDatasetBuild
from botsieve.plans.inputs import build_features_full_scan, read_current_profiles
from botsieve.plans.languages import DETECTOR_FOLDER, learned_language_guess
from botsieve.sources.csv_files import read_label_list, write_training_file
from botsieve.sources.lexicon import read_lexicon, read_stop_words
from botsieve.sources.tables import read_table, write_table
from botsieve.storage.folders import resolve_output_folder
from botsieve.storage.keyed_table import CHANGE_KIND, KeyedTable

TRAINING_FILE = "training_file"


def build_account_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label_list: str | None = None,
    depth: int = TRAINING_TIMELINE_LIMIT,
) -> DataFrame:
    """Build the training file: one row per listed account that has a current profile.

    Writes Parquet to ``dataset`` and CSV to ``training_file``. ``label_list`` is the path to
    headerless Latin-1 ``id,label`` files to use instead of the ``account_labels`` table.
    """
    return _build_and_write_dataset(
        spark, data_dir, output_dir, label_list, depth, guesser=None
    )


def build_dataset_detected_language(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label_list: str | None = None,
    depth: int = TRAINING_TIMELINE_LIMIT,
    detector_dir: str | None = None,
) -> DataFrame:
    """Build the training file with each post's language detected from its text, not its tag.

    Uses the detector saved in ``detector_dir`` if given, and stop word matching otherwise.
    """
    if detector_dir is None:
        guesser = partial(guess_language, stop_words=read_stop_words(spark, data_dir))
    else:
        guesser = LanguageDetector.load(spark, detector_dir).guess
    return _build_and_write_dataset(
        spark, data_dir, output_dir, label_list, depth, guesser
    )


def build_dataset_learned_language(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a language detector on the tagged posts and use it to build the training file.

    Unlike stop word matching, the detector also handles short posts that contain no stop words.
    """
    folder = resolve_output_folder(spark, output_dir)
    learned_language_guess(spark, data_dir, folder)
    detector_dir = f"{folder}/{DETECTOR_FOLDER}"
    return build_dataset_detected_language(
        spark, data_dir, folder, detector_dir=detector_dir
    )


def build_dataset_in_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 16,
    max_batches: int | None = None,
    depth: int = TRAINING_TIMELINE_LIMIT,
) -> DataFrame:
    """Build the training rows in batches. Rerun with the same ``output_dir`` to resume.

    Returns the rows committed so far. ``max_batches`` limits the run to fit a scheduling window.
    """
    build = ResumableDatasetBuild(
        spark, resolve_output_folder(spark, output_dir), read_lexicon(spark, data_dir)
    )
    build.begin(*_read_crawl_tables(spark, data_dir), batches, depth)
    build.run(max_batches)
    return build.read()


def refresh_account_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    depth: int = TRAINING_TIMELINE_LIMIT,
) -> DataFrame:
    """Incrementally refresh ``training_table`` with data received since the last run.

    The ``seen_rows`` table tracks each account's total count of label entries, lookups and posts,
    so only accounts with new rows are rebuilt, including those with late-arriving data. The first
    run initialises both tables from data received before ``cutoff``. Returns all rows, including
    deleted ones, with ``change_kind``.
    """
    folder = resolve_output_folder(spark, output_dir)
    training_table = KeyedTable(
        spark, f"{folder}/training_table", DATASET_SCHEMA, "entry_no"
    )
    state_table = KeyedTable(
        spark, f"{folder}/seen_rows", "account_id long, n_rows long", "account_id"
    )
    labels, lookups, posts = _read_crawl_tables(spark, data_dir)
    lexicon = read_lexicon(spark, data_dir)
    if not training_table.exists():
        initial_lookups = lookups.filter(is_before("fetched_at", cutoff))
        initial_posts = posts.filter(is_before("received_at", cutoff))
        state_table.replace(
            count_rows_per_account(labels, initial_lookups, initial_posts)
        )
        training_table.replace(
            account_dataset(labels, initial_lookups, initial_posts, lexicon, depth)
        )
    changed_accounts = find_changed_accounts(state_table, labels, lookups, posts)
    merged = refresh_dataset(
        training_table, changed_accounts, labels, lookups, posts, lexicon, depth
    )
    # Update the state last so that a run that fails earlier can be safely retried.
    state_table.upsert(changed_accounts)
    return merged.select("entry_no", CHANGE_KIND, *DATASET_COLUMNS)


def online_feature_rows(
    spark: SparkSession,
    data_dir: str,
    depth: int = ONLINE_TIMELINE_LIMIT,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the model features for every current account, labelled or not."""
    features = build_features_full_scan(
        read_current_profiles(spark, data_dir), data_dir, depth, as_of
    )
    return features.select("account_id", *NUMBERS, *FLAGS, *TEXTS)


def _read_crawl_tables(
    spark: SparkSession, data_dir: str, label_list: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the labels, profile lookups and posts."""
    if label_list is None:
        labels = read_table(spark, data_dir, "account_labels")
    else:
        labels = read_label_list(spark, label_list)
    lookups = read_table(spark, data_dir, "account_profiles")
    return labels, lookups, read_table(spark, data_dir, "posts")


def _build_and_write_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    label_list: str | None,
    depth: int,
    guesser: LanguagePredictor | None,
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, new=["dataset", TRAINING_FILE])
    lexicon = read_lexicon(spark, data_dir)
    df = account_dataset(
        *_read_crawl_tables(spark, data_dir, label_list), lexicon, depth, guesser
    )
    dataset = write_table(df, f"{folder}/dataset")
    write_training_file(dataset, f"{folder}/{TRAINING_FILE}")
    return dataset
