"""Jobs that run batch scoring with trained models and promote them to production."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.domain import AS_OF, LABEL, ONLINE_TIMELINE_LIMIT
from botsieve.models.account_model import AccountModel, train_model
from botsieve.models.families import FOREST, SITE_HYPERPARAMETERS
from botsieve.models.forest_export import (
    fit_exportable_forest,
    build_node_table,
    validate_exported_scores,
)
from botsieve.models.node_forest import NodeForest, read_site_forest
from botsieve.models.options import TrainingOptions
from botsieve.models.selection import compute_prediction_auc
from botsieve.operators.keyed import fill_missing_keys
from botsieve.operators.training_rows import cast_lines
from botsieve.plans.inputs import (
    build_features_full_scan,
    read_current_profiles,
    read_split,
)
from botsieve.plans.training import MODEL_FOLDER
from botsieve.sources.tables import read_table, write_table
from botsieve.storage.commits import CommitFolder
from botsieve.storage.folders import checkpoint, resolve_output_folder

_NODES_FILE = "forest_nodes.parquet"
_COMPARED_MODELS = ("shipped", "candidate")


def score_with_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    from_account_rows: bool = False,
    depth: int = ONLINE_TIMELINE_LIMIT,
) -> DataFrame:
    """Score all current accounts with a saved model and write ``model_verdicts``. Does not train.

    If ``from_account_rows`` is set, scores ``account_rows`` instead; labels are not required.
    Account ages are computed as of the date saved with the model.
    """
    model = AccountModel.load(spark, model_dir)
    as_of = model.options.as_of
    if from_account_rows:
        lines = cast_lines(
            read_table(spark, data_dir, "account_rows").drop(LABEL), as_of
        )
        features_df = lines.withColumnRenamed("id", "account_id")
        key_columns = ["line_no", "account_id"]
    else:
        profiles = read_current_profiles(spark, data_dir)
        features_df = build_features_full_scan(profiles, data_dir, depth, as_of)
        key_columns = ["account_id"]
    is_scored = F.col("p_human").isNotNull().alias("scored")
    output_columns = [
        *key_columns,
        "screen_name",
        "age_days",
        is_scored,
        "p_human",
        "verdict",
    ]
    path = f"{resolve_output_folder(spark, output_dir)}/model_verdicts"
    return write_table(model.score(features_df).select(output_columns), path)


def sweep_with_trained_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Retrain the site's forest, save it as ``model``, and run ``score_with_model`` with it."""
    folder = resolve_output_folder(spark, output_dir, new=["model_verdicts"])
    split = read_split(spark, data_dir, options=TrainingOptions(as_of))
    train_model(split, "numeric", FOREST, SITE_HYPERPARAMETERS).save(
        spark, f"{folder}/{MODEL_FOLDER}"
    )
    return score_with_model(spark, data_dir, f"{folder}/{MODEL_FOLDER}", folder)


def release_site_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train a candidate forest and promote it only if it beats production on test ROC AUC.

    The latest commit in ``served`` holds the production forest, initially a copy of
    ``forest_nodes``. Each run commits its nodes and ``comparison`` table to ``candidates``.
    """
    folder = resolve_output_folder(spark, output_dir)
    serving_folder = CommitFolder(spark, f"{folder}/served")
    if not serving_folder.numbers():
        _publish_forest(serving_folder, read_table(spark, data_dir, "forest_nodes"))
    split = read_split(spark, data_dir, options=TrainingOptions(as_of))
    forest = fit_exportable_forest(split)

    with CommitFolder(spark, f"{folder}/candidates").writing() as path:
        nodes = write_table(build_node_table(spark, forest), f"{path}/{_NODES_FILE}")
        candidate = NodeForest(nodes)
        validate_exported_scores(candidate, forest, split.train.unionByName(split.test))
        baseline_df = _with_forest_score(
            split.test, read_site_forest(spark, serving_folder.latest().path), "shipped"
        )
        scores = checkpoint(_with_forest_score(baseline_df, candidate, "candidate"))
        auc_df = compute_prediction_auc(
            scores.unpivot(LABEL, _COMPARED_MODELS, "model", "p_human"), ["model"]
        )
        comparison = write_table(
            fill_missing_keys(auc_df, model=_COMPARED_MODELS), f"{path}/comparison"
        )

    auc_by_model = dict(comparison.select("model", "roc_area").collect())
    should_promote = (
        None not in auc_by_model.values()
        and auc_by_model["candidate"] > auc_by_model["shipped"]
    )
    if should_promote:
        _publish_forest(serving_folder, nodes)
    return _with_forest_score(
        scores, read_site_forest(spark, serving_folder.latest().path), "p_served"
    ).select(
        "id",
        LABEL,
        *(F.col(name).alias(f"p_{name}") for name in _COMPARED_MODELS),
        *(
            F.lit(auc_by_model[name]).cast("double").alias(f"{name}_roc_area")
            for name in _COMPARED_MODELS
        ),
        F.lit(should_promote).alias("released"),
        "p_served",
    )


def _publish_forest(serving_folder: CommitFolder, nodes: DataFrame) -> None:
    with serving_folder.writing() as path:
        nodes.write.parquet(f"{path}/{_NODES_FILE}")


def _with_forest_score(
    features_df: DataFrame, forest: NodeForest, name: str
) -> DataFrame:
    return forest.score(features_df).drop("verdict").withColumnRenamed("p_human", name)
