"""Jobs that train classifiers and evaluate them on held-out accounts.

Jobs for a single classifier and feature set write test predictions to ``predictions``, and
ROC AUC and PR AUC to ``areas``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.concurrency import run_concurrently
from botsieve.domain import AS_OF, LABEL
from botsieve.models.account_model import AccountModel, train_model
from botsieve.models.families import (
    FM,
    FOREST,
    LOGISTIC,
    SITE_HYPERPARAMETERS,
    TREE,
    ModelFamily,
)
from botsieve.models.forest_export import fit_exportable_forest, build_node_table
from botsieve.models.options import TrainingOptions
from botsieve.models.selection import (
    CANDIDATE_KEY,
    predict_test_set,
    compute_prediction_auc,
    select_model,
)
from botsieve.models.split import split_train_test
from botsieve.operators.training_rows import prepare_rows
from botsieve.plans.datasets import TRAINING_FILE, build_account_dataset
from botsieve.plans.inputs import read_split
from botsieve.sources.csv_files import read_account_lines, read_training_file
from botsieve.sources.lexicon import read_english_stop_words
from botsieve.sources.tables import write_table
from botsieve.storage.folders import resolve_output_folder

MODEL_FOLDER = "model"


def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_file: str | None = None,
    splittable: bool = False,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train four classifiers on three feature sets, compare them, and save the best as ``model``.

    Writes the returned table to ``comparison`` and all test predictions to ``predictions``.
    ``training_file`` is a CSV path to read instead of the ``account_rows`` table. Set
    ``splittable`` only if no field contains a line break.
    """
    folder = resolve_output_folder(spark, output_dir, new=["comparison", "predictions"])
    prepared = prepare_rows(
        read_account_lines(spark, data_dir, training_file, splittable), as_of
    )
    stop_words = read_english_stop_words(spark, data_dir)
    selection = select_model(prepared, stop_words, options=TrainingOptions(as_of))
    comparison, *_ = run_concurrently(
        spark,
        lambda: write_table(selection.comparison, f"{folder}/comparison"),
        lambda: write_table(
            selection.predictions, f"{folder}/predictions", CANDIDATE_KEY
        ),
        lambda: selection.best.save(spark, f"{folder}/{MODEL_FOLDER}"),
    )
    return comparison


def crawl_to_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train, evaluate and save a random forest end to end from raw labels, profiles and posts.

    Writes ``training_file``, trains on it, then writes ``model``, ``predictions`` and ``areas``.
    """
    folder = resolve_output_folder(spark, output_dir, new=["predictions", "areas"])
    build_account_dataset(spark, data_dir, folder)
    prepared = prepare_rows(
        read_training_file(spark, f"{folder}/{TRAINING_FILE}"), as_of
    )
    split = split_train_test(prepared, options=TrainingOptions(as_of))
    model = train_model(split, "numeric", FOREST, SITE_HYPERPARAMETERS)
    scored = model.score(split.test)
    predictions = scored.select(
        "id", LABEL, "retweets", "avg_cosine", "p_human", "verdict"
    )
    saved_predictions, _ = run_concurrently(
        spark,
        lambda: _write_predictions_and_auc(predictions, folder),
        lambda: model.save(spark, f"{folder}/{MODEL_FOLDER}"),
    )
    return saved_predictions


def model_save_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Save the site's forest as ``model``, reload it, and score the test set with both versions."""
    model_path = f"{resolve_output_folder(spark, output_dir)}/{MODEL_FOLDER}"
    split = read_split(spark, data_dir, options=TrainingOptions(as_of))
    model = train_model(split, "numeric", FOREST, SITE_HYPERPARAMETERS)
    model.save(spark, model_path)
    reloaded_scores = AccountModel.load(spark, model_path).score(split.test.drop(LABEL))
    return (
        predict_test_set(model, split)
        .drop("verdict")
        .join(
            reloaded_scores.select(
                "id", F.col("p_human").alias("p_reloaded"), "verdict"
            ),
            "id",
        )
    )


def export_site_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train a forest with the site's hyperparameters and export ``forest_nodes`` for deployment."""
    folder = resolve_output_folder(spark, output_dir, new=["forest_nodes.parquet"])
    split = read_split(spark, data_dir, options=TrainingOptions(as_of))
    nodes = build_node_table(spark, fit_exportable_forest(split))
    return write_table(nodes, f"{folder}/forest_nodes.parquet")


def combined_logistic_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score the test set with logistic regression on profile, activity and text features."""
    return _train_and_score_test_set(
        spark, data_dir, output_dir, "combined", LOGISTIC, as_of
    )


def combined_tree_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score the test set with a decision tree on profile, activity and text features."""
    return _train_and_score_test_set(
        spark, data_dir, output_dir, "combined", TREE, as_of
    )


def combined_forest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score the test set with a random forest on profile, activity and text features."""
    return _train_and_score_test_set(
        spark, data_dir, output_dir, "combined", FOREST, as_of
    )


def combined_fm_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score the test set with a factorization machine on profile, activity and text features."""
    return _train_and_score_test_set(spark, data_dir, output_dir, "combined", FM, as_of)


def text_logistic_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with logistic regression on text features only."""
    return _train_and_score_test_set(spark, data_dir, output_dir, "text", LOGISTIC)


def text_tree_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with a decision tree on text features only."""
    return _train_and_score_test_set(spark, data_dir, output_dir, "text", TREE)


def text_forest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with a random forest on text features only."""
    return _train_and_score_test_set(spark, data_dir, output_dir, "text", FOREST)


def text_fm_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with a factorization machine on text features only."""
    return _train_and_score_test_set(spark, data_dir, output_dir, "text", FM)


def _train_and_score_test_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feature_set: str,
    family: ModelFamily,
    as_of: date = AS_OF,
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, new=["predictions", "areas"])
    split = read_split(spark, data_dir, with_texts=True, options=TrainingOptions(as_of))
    stop_words = read_english_stop_words(spark, data_dir)
    model = train_model(split, feature_set, family, stop_words=stop_words)
    return _write_predictions_and_auc(predict_test_set(model, split), folder)


def _write_predictions_and_auc(predictions: DataFrame, folder: str) -> DataFrame:
    """Write the predictions to ``predictions``, and their ROC AUC and PR AUC to ``areas``."""
    saved_predictions = write_table(predictions, f"{folder}/predictions")
    write_table(compute_prediction_auc(saved_predictions), f"{folder}/areas")
    return saved_predictions
