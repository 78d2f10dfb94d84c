"""Tests for scoring with the site's deployed random forest and exporting a new one."""

import pytest

from botsieve.models.families import predict
from botsieve.models.forest_export import (
    fit_exportable_forest,
    build_node_table,
    with_node_features,
)
from botsieve.models.node_forest import NodeForest, read_site_forest
from botsieve.models.split import split_train_test
from botsieve.operators.training_rows import prepare_rows, cast_lines
from botsieve.plans.scoring import score_current_accounts
from botsieve.plans.training import export_site_forest
from botsieve.sources.tables import read_table
from tests.rows import create_table_df, make_training_row, node, make_profile
from tests.support import assert_same_rows, index_by_key, compute_pairwise_roc_auc

TREE = [
    node(0, 1, 0.5, "follower_count", threshold=10.0),
    node(0, 2, 0.1),
    node(0, 3, 0.6, "verified", category="True"),
    node(0, 6, 0.9),
]


def test_tree_traversal_returns_expected_scores(spark):
    rows = [
        make_training_row(1, follower_count="10"),
        make_training_row(2, follower_count="11", verified="True"),
        make_training_row(3, follower_count="11", verified="TRUE"),
        make_training_row(4, follower_count="11", verified=None),
        make_training_row(5, retweets="n/a"),
    ]
    forest = NodeForest(create_table_df(spark, "forest_nodes", TREE))
    scored_df = forest.score(cast_lines(create_table_df(spark, "account_rows", rows)))
    assert index_by_key(scored_df, "id", "p_human") == {
        1: 0.1,
        2: 0.9,
        3: 0.6,
        4: 0.6,
        5: None,
    }


def test_rejects_unknown_features_empty_forest_and_missing_columns(spark):
    with pytest.raises(ValueError, match="shoe_size"):
        NodeForest(
            create_table_df(
                spark, "forest_nodes", [node(0, 1, 0.5, "shoe_size", threshold=1.0)]
            )
        )
    with pytest.raises(ValueError, match="no tree"):
        NodeForest(create_table_df(spark, "forest_nodes", []))
    df = cast_lines(
        create_table_df(spark, "account_rows", [make_training_row(1)])
    ).drop("verified")
    with pytest.raises(ValueError, match="verified"):
        NodeForest(create_table_df(spark, "forest_nodes", TREE)).score(df)


def test_batch_scoring_overwrites_previous_results(spark, tables, tmp_path):
    for account_id in (1, 2):
        data_dir = tables(
            account_profiles=[make_profile(account_id)], forest_nodes=TREE
        )
        verdicts_df = score_current_accounts(spark, data_dir, str(tmp_path))
        assert index_by_key(verdicts_df, "account_id", "verdict") == {account_id: "bot"}


def test_exported_node_scores_match_source_model(spark, odd_dir):
    accounts_df = prepare_rows(read_table(spark, odd_dir, "account_rows"))
    model = fit_exportable_forest(
        split_train_test(accounts_df), {"max_depth": 6, "n_trees": 10}
    )
    node_scores_df = NodeForest(build_node_table(spark, model)).score(accounts_df)
    model_scores_df = predict(model, with_node_features(accounts_df))
    assert_same_rows(
        node_scores_df.select("id", "p_human"), model_scores_df.select("id", "p_human")
    )


def test_exported_forest_loads_and_exceeds_auc_threshold(spark, medium_dir, tmp_path):
    assert (
        export_site_forest(spark, medium_dir, str(tmp_path))
        .filter("node_no = 1")
        .count()
        == 100
    )
    test_df = prepare_rows(read_table(spark, medium_dir, "account_rows")).filter(
        "split = 'test'"
    )
    assert (
        compute_pairwise_roc_auc(read_site_forest(spark, str(tmp_path)).score(test_df))
        > 0.8
    )
