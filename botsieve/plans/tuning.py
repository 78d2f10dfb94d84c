"""Jobs that tune classifiers on profile and activity features and inspect the results.

Each search returns one row per hyperparameter setting and fold. It saves the refitted best model
as ``model``, along with every setting and its mean AUC, and writes that model's test predictions
to ``predictions``. With ``keep_folds``, each trial's model is saved under ``fold_models``.
"""

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.concurrency import map_concurrently, run_concurrently
from botsieve.domain import AS_OF, FOLDS, LABEL
from botsieve.models.account_model import AccountModel
from botsieve.models.families import FAMILIES, FM, FOREST, LOGISTIC, TREE, ModelFamily
from botsieve.models.logistic_weights import fit_converged_weights
from botsieve.models.options import TrainingOptions
from botsieve.models.search import Trial, search
from botsieve.models.selection import predict_test_set, compute_prediction_auc
from botsieve.operators.curves import compute_curve_points
from botsieve.operators.keyed import salted_join
from botsieve.operators.training_rows import is_train
from botsieve.plans.inputs import read_prepared, read_split
from botsieve.plans.training import MODEL_FOLDER
from botsieve.sources.tables import create_small_table, write_table
from botsieve.storage.folders import checkpoint, resolve_output_folder

_SCORES_FILE = "model_scores.parquet"
_REPORT_SCHEMA = """
    setting_no int, fold int, {setting_columns}, n_fit bigint, n_valid bigint,
    fold_roc_area double, mean_roc_area double, is_best boolean,
    test_roc_area double, test_pr_area double
"""


def numeric_logistic_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_folds: bool = False,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cross-validate the logistic regression penalty, then refit and evaluate the best model."""
    setting_columns = "penalty double, l1_share double"
    return _build_search_report(
        spark, data_dir, output_dir, LOGISTIC, setting_columns, keep_folds, as_of
    )


def numeric_tree_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_folds: bool = False,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cross-validate decision tree depth and impurity, then refit and evaluate the best model."""
    setting_columns = "max_depth int, impurity string, n_nodes int"
    return _build_search_report(
        spark, data_dir, output_dir, TREE, setting_columns, keep_folds, as_of
    )


def numeric_forest_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_folds: bool = False,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cross-validate forest depth and tree count, then refit and evaluate the best model."""
    setting_columns = "max_depth int, n_trees int"
    return _build_search_report(
        spark, data_dir, output_dir, FOREST, setting_columns, keep_folds, as_of
    )


def numeric_fm_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_folds: bool = False,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cross-validate factorization machine step size, then refit and evaluate the best model."""
    return _build_search_report(
        spark, data_dir, output_dir, FM, "step_size double", keep_folds, as_of
    )


def log_validation_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier: str = "tree",
) -> DataFrame:
    """Write a search's out-of-fold predictions to ``model_scores`` for the evaluation jobs.

    ``classifier`` is ``logistic``, ``tree``, ``forest`` or ``fm``. Each hyperparameter setting is
    logged as a separate model.
    """
    folder = resolve_output_folder(spark, output_dir, new=[_SCORES_FILE])
    scores = search(read_split(spark, data_dir), _get_family(classifier)).scores
    return _log_scores(scores, classifier, folder)


def tune_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    classifier: str = "logistic",
    as_of: date = AS_OF,
    folds: int = FOLDS,
    centre: bool = True,
    scale: bool = True,
) -> DataFrame:
    """Tune, evaluate and save a ``model`` with a custom reference date, fold count and scaling.

    Returns every account with its features, its held-out prediction under the best
    hyperparameters, and the ROC AUC of its fold or of the test set. The test set is scored with the
    reloaded model. Out-of-fold predictions are also written to ``model_scores``.
    """
    folder = resolve_output_folder(spark, output_dir, new=[_SCORES_FILE])
    family = _get_family(classifier)
    split = read_split(
        spark, data_dir, options=TrainingOptions(as_of, folds, centre, scale)
    )
    result = search(split, family)
    result.model.save(spark, f"{folder}/{MODEL_FOLDER}")
    best_setting_scores = result.scores.filter(
        F.col("setting_no") == result.best_setting_no
    )
    logged_scores = _log_scores(best_setting_scores, classifier, folder)

    model = AccountModel.load(spark, f"{folder}/{MODEL_FOLDER}")
    test_df = read_prepared(spark, data_dir, model.options.as_of).filter(~is_train())
    oof_predictions = logged_scores.selectExpr("account_id AS id", "score AS p_human")
    # A fold containing every training row leaves no data to fit on, so its scores default to 0.5.
    train_df = split.train.join(oof_predictions, "id", "left").fillna({"p_human": 0.5})
    scored = checkpoint(
        train_df.unionByName(model.score(test_df).select(train_df.columns))
    )
    scored = scored.withColumn("part", F.coalesce("fold", F.lit(-1)))
    auc_df = compute_prediction_auc(scored, ["part"]).select("part", "roc_area")
    return model.preprocessing.transform(
        scored.join(F.broadcast(auc_df), "part")
    ).select(
        *("id", LABEL, "split", "fold", "age_days"),
        vector_to_array(family.numeric_input).alias("features"),
        F.lit(result.best_setting_no).alias("setting_no"),
        *("p_human", "roc_area"),
    )


def train_with_options(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``tune_model`` as of 2024-07-01, with four folds and features scaled but not centred."""
    return tune_model(
        spark, data_dir, output_dir, as_of=date(2024, 7, 1), folds=4, centre=False
    )


def numeric_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularised logistic models to convergence to show which weights stay non-zero."""
    return fit_converged_weights(read_split(spark, data_dir))


def logistic_training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's point on the tuned logistic model's ROC and PR curves."""
    split = read_split(spark, data_dir)
    scored = search(split, LOGISTIC).model.score(split.train)
    scores = checkpoint(scored.select("id", LABEL, F.col("p_human").alias("score")))
    metric_columns = ("fpr", "recall", "precision", "f_measure")
    curve_points = compute_curve_points(scores, []).select("threshold", *metric_columns)
    account_thresholds = scores.withColumnRenamed("score", "threshold")
    joined = salted_join(
        account_thresholds, curve_points, ["threshold"], spread_by="id"
    )
    return joined.select("id", LABEL, "threshold", *metric_columns)


def _get_family(classifier: str) -> ModelFamily:
    if classifier not in FAMILIES:
        raise ValueError(f"classifier must be one of {', '.join(FAMILIES)}")
    return FAMILIES[classifier]


def _log_scores(scores: DataFrame, classifier: str, folder: str) -> DataFrame:
    model_scores = scores.select(
        F.col("id").alias("account_id"),
        F.format_string(f"{classifier}_setting_%d", "setting_no").alias("model_name"),
        "fold",
        LABEL,
        "score",
    )
    return write_table(model_scores.hint("rebalance"), f"{folder}/{_SCORES_FILE}")


def _build_search_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    family: ModelFamily,
    setting_columns: str,
    keep_folds: bool,
    as_of: date,
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, new=["predictions"])
    split = read_split(spark, data_dir, options=TrainingOptions(as_of))
    result = search(split, family, keep_folds)

    def evaluate_on_test_set() -> dict[str, float | None]:
        predictions = predict_test_set(result.model, split)
        metrics = compute_prediction_auc(
            write_table(predictions, f"{folder}/predictions")
        ).first()
        return {"test_roc_area": metrics.roc_area, "test_pr_area": metrics.pr_area}

    def save_fold_model(trial: Trial) -> None:
        path = f"{folder}/fold_models/setting_{trial.setting_no}/fold_{trial.fold}"
        trial.model.save(spark, path)

    test_metrics, _ = run_concurrently(
        spark,
        evaluate_on_test_set,
        lambda: result.model.save(spark, f"{folder}/{MODEL_FOLDER}"),
    )
    map_concurrently(
        spark,
        save_fold_model,
        [trial for trial in result.trials if trial.model is not None],
    )

    report_rows = (
        {
            **vars(trial),
            **result.settings[trial.setting_no],
            **(test_metrics if trial.setting_no == result.best_setting_no else {}),
            "fold_roc_area": trial.roc_area,
            "mean_roc_area": result.mean_areas[trial.setting_no],
            "is_best": trial.setting_no == result.best_setting_no,
        }
        for trial in result.trials
    )
    return create_small_table(
        spark, report_rows, _REPORT_SCHEMA.format(setting_columns=setting_columns)
    )
