"""Shared helpers that read input tables and prepare model-ready rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from botsieve.domain import AS_OF
from botsieve.models.options import TrainingOptions
from botsieve.models.split import TrainTestSplit, split_train_test
from botsieve.operators.accounts import build_feature_rows
from botsieve.operators.profiles import get_current_profiles
from botsieve.operators.timeline import build_timelines
from botsieve.operators.training_rows import prepare_rows
from botsieve.sources.lexicon import read_lexicon
from botsieve.sources.tables import read_table
from botsieve.storage.folders import checkpoint


def read_prepared(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Read and prepare the valid accounts in ``account_rows``."""
    return prepare_rows(read_table(spark, data_dir, "account_rows"), as_of)


def read_split(
    spark: SparkSession,
    data_dir: str,
    with_texts: bool = False,
    options: TrainingOptions = TrainingOptions(),
) -> TrainTestSplit:
    """Read the valid accounts in ``account_rows`` as a train/test split."""
    lines = read_table(spark, data_dir, "account_rows")
    return split_train_test(
        prepare_rows(lines, options.as_of, options.folds), with_texts, options
    )


def read_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current profile of each account whose latest lookup succeeded."""
    return get_current_profiles(read_table(spark, data_dir, "account_profiles"))


def build_features_full_scan(
    profiles: DataFrame, data_dir: str, depth: int, as_of: date
) -> DataFrame:
    """Build feature rows without pre-filtering posts. Use when ``profiles`` covers most authors."""
    spark = profiles.sparkSession
    timeline = build_timelines(read_table(spark, data_dir, "posts"), depth)
    return build_feature_rows(profiles, timeline, read_lexicon(spark, data_dir), as_of)


def build_features_filtered_scan(
    profiles: DataFrame, data_dir: str, depth: int, as_of: date
) -> DataFrame:
    """Build feature rows for a subset of profiles, filtering out other authors' posts early."""
    spark = profiles.sparkSession
    profiles = checkpoint(profiles)
    timeline = build_timelines(read_table(spark, data_dir, "posts"), depth, profiles)
    return build_feature_rows(profiles, timeline, read_lexicon(spark, data_dir), as_of)
