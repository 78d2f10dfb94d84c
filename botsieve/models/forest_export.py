"""Train a random forest and export it as a node table."""

from collections.abc import Iterator
from typing import Any

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from botsieve.domain import FLAGS, LABEL, NUMBERS, SEED
from botsieve.models.families import (
    FOREST,
    SITE_HYPERPARAMETERS,
    Hyperparameters,
    predict,
)
from botsieve.models.node_forest import MAX_NODES, NodeForest
from botsieve.models.split import TrainTestSplit
from botsieve.sources import schemas
from botsieve.sources.tables import collect_bounded, create_small_table
from botsieve.storage.folders import resolve_output_folder

# An exported node can compare a flag with only one value, so train on that same comparison.
_SPLIT_CATEGORY = "True"
_FEATURES = (*FLAGS, *NUMBERS)
_FEATURES_COLUMN = "node_features"


def with_node_features(df: DataFrame) -> DataFrame:
    """Add the feature vector: the flags (0 if ``True``, else 1), then the numeric features."""
    flag_mismatches = (~F.col(flag).eqNullSafe(_SPLIT_CATEGORY) for flag in FLAGS)
    values = (
        value.cast("double") for value in (*flag_mismatches, *map(F.col, NUMBERS))
    )
    return df.withColumn(_FEATURES_COLUMN, array_to_vector(F.array(*values)))


def fit_exportable_forest(
    split: TrainTestSplit,
    params: Hyperparameters = SITE_HYPERPARAMETERS,
    seed: int = SEED,
) -> RandomForestClassificationModel:
    """Fit a forest whose splits can all be represented in the node table."""
    split.require_train_rows()
    train_df = with_node_features(split.train).select("id", LABEL, _FEATURES_COLUMN)
    return FOREST.fit(
        split.arranged(train_df, FOREST.rows_per_task), _FEATURES_COLUMN, params, seed
    )


def build_node_table(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> DataFrame:
    """Convert the forest to a ``forest_nodes`` table that produces identical scores."""
    # PySpark exposes a forest's nodes only through the saved model.
    path = resolve_output_folder(spark)
    forest.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = collect_bounded(nodes_df, MAX_NODES, "forest nodes")
    return create_small_table(spark, _renumber_nodes(nodes), schemas.FOREST_NODES)


def validate_exported_scores(
    exported_forest: NodeForest, forest: RandomForestClassificationModel, df: DataFrame
) -> None:
    """Raise if the exported forest and the original model score any row differently."""
    scored_df = exported_forest.score(df).withColumnRenamed("p_human", "from_nodes")
    comparison_df = predict(forest, with_node_features(scored_df))
    if n_differing := comparison_df.filter(
        F.abs(F.col("p_human") - F.col("from_nodes")) > 1e-9
    ).count():
        raise ValueError(
            f"the stored nodes score {n_differing} rows unlike their forest"
        )


def _renumber_nodes(nodes: list[Row]) -> Iterator[dict[str, Any]]:
    """Yield heap-numbered node rows. Saved IDs put parents first, so one pass is enough."""
    node_no_by_id = {}
    for node in sorted(nodes, key=lambda node: (node.treeID, node.id)):
        node_no = node_no_by_id.get((node.treeID, node.id), 1)
        n_bots, n_humans = node.impurityStats
        row = {
            "tree_no": node.treeID,
            "node_no": node_no,
            "human_share": n_humans / (n_bots + n_humans),
        }
        if node.leftChild >= 0:
            node_no_by_id[node.treeID, node.leftChild] = 2 * node_no
            node_no_by_id[node.treeID, node.rightChild] = 2 * node_no + 1
            row["feature"] = _FEATURES[node.split.featureIndex]
            if row["feature"] in FLAGS:
                row["category"] = _SPLIT_CATEGORY
            else:
                row["threshold"] = node.split.leftCategoriesOrThreshold[0]
        yield row
