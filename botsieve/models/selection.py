"""Train every family on every feature set and select the best model on held-out accounts."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.concurrency import map_concurrently, run_concurrently
from botsieve.domain import LABEL, SEED
from botsieve.functions.values import verdict
from botsieve.models.account_model import AccountModel
from botsieve.models.families import FAMILIES, FEATURE_SETS, ModelFamily, predict
from botsieve.models.options import TrainingOptions
from botsieve.models.preprocessing import COMBINED, TEXT, fit_preprocessing
from botsieve.models.search import area_rank, search
from botsieve.models.split import TrainTestSplit, split_train_test
from botsieve.operators.curves import compute_auc
from botsieve.operators.keyed import union_all
from botsieve.sources.tables import create_small_table
from botsieve.storage.folders import checkpoint

CANDIDATE_KEY = ("feature_set", "classifier")
_COMPARISON_SCHEMA = """
    feature_set string, classifier string, setting_no int, n_train bigint, n_test bigint,
    roc_area double, pr_area double, is_best boolean
"""

# A model and its checkpointed test predictions.
_Candidate = tuple[AccountModel, DataFrame]


@dataclass(frozen=True)
class SelectionResult:
    """The best model, a comparison table of all candidates, and their test predictions."""

    best: AccountModel
    comparison: DataFrame
    predictions: DataFrame


def predict_test_set(model: AccountModel, split: TrainTestSplit) -> DataFrame:
    """Return ``id``, the true label, ``p_human`` and ``verdict`` for each test row."""
    return model.score(split.test).select("id", LABEL, "p_human", "verdict")


def compute_prediction_auc(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC and precision-recall AUC of ``p_human``."""
    return compute_auc(predictions_df.withColumnRenamed("p_human", "score"), group_cols)


def select_model(
    prepared_df: DataFrame,
    stop_words: Collection[str],
    families: Sequence[ModelFamily] = tuple(FAMILIES.values()),
    seed: int = SEED,
    options: TrainingOptions = TrainingOptions(),
) -> SelectionResult:
    """Select the model with the best test ROC AUC. Break ties by feature set, then family order."""
    spark = prepared_df.sparkSession
    numeric_split, text_split = map_concurrently(
        spark,
        lambda with_texts: split_train_test(prepared_df, with_texts, options),
        [False, True],
    )
    numeric_split.require_train_rows()
    numeric_candidates, text_candidates = run_concurrently(
        spark,
        lambda: _fit_numeric_candidates(numeric_split, families, seed),
        lambda: _fit_text_candidates(text_split, families, stop_words, seed),
    )
    candidates = sorted(
        numeric_candidates + text_candidates,
        key=lambda c: FEATURE_SETS.index(c[0].feature_set),
    )
    models = {(model.feature_set, model.family.name): model for model, _ in candidates}
    predictions_df = union_all(df for _, df in candidates)

    metrics = {key: {} for key in models}
    for row in compute_prediction_auc(predictions_df, CANDIDATE_KEY).collect():
        metrics[row.feature_set, row.classifier] = row.asDict()
    best_key = max(models, key=lambda key: area_rank(metrics[key].get("roc_area")))
    comparison_rows = (
        {
            **metrics[key],
            **dict(zip(CANDIDATE_KEY, key)),
            "setting_no": model.notes.get("setting_no"),
            "n_train": numeric_split.n_train,
            "n_test": numeric_split.n_test,
            "is_best": key == best_key,
        }
        for key, model in models.items()
    )
    return SelectionResult(
        models[best_key],
        create_small_table(spark, comparison_rows, _COMPARISON_SCHEMA),
        predictions_df,
    )


def _fit_numeric_candidates(
    split: TrainTestSplit, families: Sequence[ModelFamily], seed: int
) -> list[_Candidate]:
    def fit_candidate(family: ModelFamily) -> _Candidate:
        model = search(split, family, seed=seed).model
        return model, _checkpoint_predictions(model, model.score(split.test))

    return map_concurrently(split.train.sparkSession, fit_candidate, families)


def _fit_text_candidates(
    split: TrainTestSplit,
    families: Sequence[ModelFamily],
    stop_words: Collection[str],
    seed: int,
) -> list[_Candidate]:
    """Fit the text and combined candidates, sharing word vectors and train/test features."""
    preprocessing, train_df = fit_preprocessing(
        COMBINED, split.train, stop_words, seed, split.options
    )
    columns = ("id", LABEL, TEXT, COMBINED)
    test_df = checkpoint(preprocessing.transform(split.test).select(*columns))
    # Checkpoint once per partition count. With enough rows for every core, all families share one.
    task_sizes = {
        split.tasks(family.rows_per_task): family.rows_per_task for family in families
    }
    train_dfs = {
        n_tasks: split.arranged(train_df.select(*columns), size)
        for n_tasks, size in task_sizes.items()
    }

    def fit_candidate(combination: tuple[str, ModelFamily]) -> _Candidate:
        feature_set, family = combination
        features_col = family.input_for(feature_set)
        classifier = family.fit(
            train_dfs[split.tasks(family.rows_per_task)], features_col, seed=seed
        )
        model = AccountModel(
            feature_set, family, preprocessing, classifier, split.options
        )
        return model, _checkpoint_predictions(model, predict(classifier, test_df))

    combinations = [
        (feature_set, family)
        for feature_set in ("combined", "text")
        for family in families
    ]
    return map_concurrently(train_df.sparkSession, fit_candidate, combinations)


def _checkpoint_predictions(
    model: AccountModel, predictions_df: DataFrame
) -> DataFrame:
    return checkpoint(
        predictions_df.select(
            F.lit(model.feature_set).alias("feature_set"),
            F.lit(model.family.name).alias("classifier"),
            "id",
            LABEL,
            "p_human",
            verdict(F.col("p_human")).alias("verdict"),
        )
    )
