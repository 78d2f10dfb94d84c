"""Jobs that fit preprocessing on the training set and build a feature vector for every account."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.concurrency import run_concurrently
from botsieve.domain import FLAGS, LABEL, TEXTS
from botsieve.models.preprocessing import (
    COMBINED,
    INDEXED,
    MINMAX,
    ONE_HOT,
    STANDARDIZED,
    TEXT,
    Preprocessing,
    fit_preprocessing,
    index_labels,
)
from botsieve.operators.keyed import union_all
from botsieve.operators.statistics import build_category_index
from botsieve.operators.training_rows import is_train
from botsieve.plans.inputs import read_prepared, read_split
from botsieve.sources.lexicon import read_english_stop_words
from botsieve.sources.tables import write_table
from botsieve.storage.folders import checkpoint, resolve_output_folder


def category_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index label and flag values by training set frequency and write ``category_index``."""
    train_df = read_prepared(spark, data_dir).filter(is_train())
    index_df = build_category_index(
        train_df, [LABEL, *FLAGS], [F.desc("n_rows"), "category"]
    )
    return write_table(
        index_df, f"{resolve_output_folder(spark, output_dir)}/category_index"
    )


def indexed_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble vectors for the tree models: five indexed flags, then nine numeric features."""
    _, features_df = _fit_and_encode(spark, data_dir, INDEXED)
    return index_labels(features_df, features_df.filter(is_train())).select(
        "id", "split", "label", "features"
    )


def one_hot_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble vectors for the linear model: five one-hot flags, then nine numeric features."""
    _, features_df = _fit_and_encode(spark, data_dir, ONE_HOT)
    return features_df.select("id", "split", "features")


def standardized_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the one-hot feature vectors with training statistics and save ``standardizer``."""
    preprocessing, features_df = _fit_and_encode(spark, data_dir, STANDARDIZED)
    preprocessing.save(
        spark, f"{resolve_output_folder(spark, output_dir)}/standardizer"
    )
    return features_df.select("id", "split", "features")


def minmax_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the indexed feature vectors with training ranges and save ``minmax_scaler``."""
    preprocessing, features_df = _fit_and_encode(spark, data_dir, MINMAX)
    preprocessing.save(
        spark, f"{resolve_output_folder(spark, output_dir)}/minmax_scaler"
    )
    return features_df.select("id", "split", "features")


def combined_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build standardised numeric features and text features for every account.

    Saves the fitted stages to ``preprocessing`` and the rows to ``features``, partitioned by split.
    """
    folder = resolve_output_folder(spark, output_dir, new=["features", "preprocessing"])
    split = read_split(spark, data_dir, with_texts=True)
    stop_words = read_english_stop_words(spark, data_dir)
    preprocessing, train_df = fit_preprocessing(COMBINED, split.train, stop_words)
    vector_columns = [
        vector_to_array(kind).alias(kind) for kind in (STANDARDIZED, TEXT)
    ]
    features_df = union_all(
        split_df.select("id", "split", LABEL, *vector_columns)
        for split_df in (train_df, preprocessing.transform(split.test))
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(features_df, f"{folder}/features", ["split"]),
        lambda: preprocessing.save(spark, f"{folder}/preprocessing"),
    )
    return written_df


def _fit_and_encode(
    spark: SparkSession, data_dir: str, kind: str
) -> tuple[Preprocessing, DataFrame]:
    """Return the fitted preprocessing and all prepared rows with a ``features`` array column."""
    prepared_df = checkpoint(read_prepared(spark, data_dir).drop(*TEXTS))
    preprocessing, _ = fit_preprocessing(kind, prepared_df.filter(is_train()))
    return preprocessing, preprocessing.transform(prepared_df).withColumn(
        "features", vector_to_array(kind)
    )
