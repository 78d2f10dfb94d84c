"""Tests for model training, tuning, persistence and selection."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsieve.concurrency import map_concurrently
from botsieve.domain import FLAGS, LABEL, NUMBERS
from botsieve.models.account_model import AccountModel, train_model
from botsieve.models.families import FAMILIES, FOREST, TREE
from botsieve.models.selection import predict_test_set
from botsieve.models.split import split_train_test
from botsieve.operators.training_rows import is_train, prepare_rows, cast_lines
from botsieve.plans import training, tuning
from botsieve.plans.features import standardized_features
from botsieve.plans.profiles import resolve_check_requests
from botsieve.sources.tables import read_table
from botsieve.storage.commits import CommitFolder
from tests.rows import create_table_df, make_training_row
from tests.support import assert_same_rows, index_by_key, compute_pairwise_roc_auc


def flip_label():
    return F.when(F.col(LABEL) == "bot", "human").otherwise("bot")


@pytest.fixture(scope="module")
def prepared(spark, medium_dir):
    return prepare_rows(read_table(spark, medium_dir, "account_rows")).checkpoint()


@pytest.fixture(scope="module")
def split(prepared):
    return split_train_test(prepared)


def test_param_grid_varies_last_parameter_fastest():
    assert [len(family.settings()) for family in FAMILIES.values()] == [9, 6, 9, 4]
    assert FOREST.settings()[4] == {"max_depth": 5, "n_trees": 10}


def test_p_human_scores_human_class_regardless_of_majority_label(prepared):
    for df in (prepared, prepared.withColumn(LABEL, flip_label())):
        split = split_train_test(df)
        predictions_df = predict_test_set(train_model(split, "numeric", FOREST), split)
        assert compute_pairwise_roc_auc(predictions_df) > 0.8


def test_model_is_independent_of_row_order_and_test_rows(prepared):
    mislabeled_test_df = (
        prepared.filter(~is_train()).limit(9).withColumn(LABEL, flip_label())
    )
    shuffled_df = mislabeled_test_df.union(prepared.filter(is_train())).repartition(
        5, "friends_count"
    )
    baseline_scores_df, shuffled_scores_df = (
        train_model(split_train_test(df, with_texts=True), "combined", FOREST).score(
            prepared
        )
        for df in (prepared, shuffled_df)
    )
    assert_same_rows(baseline_scores_df, shuffled_scores_df, tolerance=0)


@pytest.mark.parametrize("family", FAMILIES.values(), ids=FAMILIES)
def test_reloaded_model_matches_original_on_unlabeled_edge_cases(
    spark, split, tmp_path, family
):
    model = train_model(split, "numeric", family)
    model.save(spark, str(tmp_path))
    rows = [
        make_training_row(1, verified=None),
        make_training_row(2, verified="unseen"),
        make_training_row(3, retweets="n/a"),
    ]
    unlabeled_df = cast_lines(create_table_df(spark, "account_rows", rows).drop(LABEL))
    assert_same_rows(
        AccountModel.load(spark, str(tmp_path)).score(unlabeled_df),
        model.score(unlabeled_df),
        0,
    )
    scores_by_id = index_by_key(model.score(unlabeled_df), "id")
    assert 0 <= scores_by_id[1].p_human == scores_by_id[2].p_human <= 1
    assert (scores_by_id[3].p_human, scores_by_id[3].verdict) == (None, "unknown")


def test_save_replaces_existing_model(spark, split, tmp_path):
    for family in (FOREST, TREE):
        train_model(split, "numeric", family).save(spark, str(tmp_path))
    assert AccountModel.load(spark, str(tmp_path)).family == TREE
    metadata = CommitFolder(spark, str(tmp_path)).latest().notes
    assert (metadata["labels"], metadata["inputs"]) == (
        ["bot", "human"],
        [*FLAGS, *NUMBERS],
    )


@pytest.mark.parametrize("family", FAMILIES.values(), ids=FAMILIES)
def test_training_handles_single_class_and_high_cardinality_flag(spark, family):
    rows = [make_training_row(i, verified=f"value {i % 40}") for i in range(100)]
    split = split_train_test(prepare_rows(create_table_df(spark, "account_rows", rows)))
    predictions_df = predict_test_set(train_model(split, "numeric", family), split)
    assert {row.verdict for row in predictions_df.collect()} == {"bot"}


def test_high_cardinality_flag_stays_categorical_without_changing_numeric_bins(spark):
    def get_label(i: int) -> str:
        return "human" if i % 40 in (3, 17, 29) or i // 27 % 2 else "bot"

    rows = [
        make_training_row(
            i,
            verified=f"value {i % 40}",
            follower_count=str(i),
            account_type=get_label(i),
        )
        for i in range(800)
    ]
    split = split_train_test(prepare_rows(create_table_df(spark, "account_rows", rows)))
    tree_dump = train_model(
        split, "numeric", TREE, {"max_depth": 30}
    ).classifier.toDebugString
    assert "feature 1 in {" in tree_dump and "feature 1 <=" not in tree_dump
    assert 20 < len(set(re.findall(r"feature 5 <= (\S+)", tree_dump))) < 32


def test_flag_stays_categorical_with_fewer_rows_than_categories(spark):
    rows = [
        make_training_row(1, verified="True", account_type="human"),
        make_training_row(2),
    ]
    split = split_train_test(prepare_rows(create_table_df(spark, "account_rows", rows)))
    model = train_model(split, "numeric", TREE)
    assert "feature 1 in {" in model.classifier.toDebugString
    assert index_by_key(model.score(split.train), "id", "p_human") == {1: 1.0, 2: 0.0}
    forest = train_model(split, "numeric", FOREST)
    assert all(0 <= row.p_human <= 1 for row in forest.score(split.train).collect())


@pytest.mark.slow
def test_training_and_search_jobs_report_auc_matching_predictions(
    spark, small_dir, tmp_path
):
    def check_scores(job) -> None:
        predictions_df = job(spark, small_dir, f"{tmp_path}/{job.__name__}")
        reported_auc = (
            spark.read.parquet(f"{tmp_path}/{job.__name__}/areas").first().roc_area
        )
        assert reported_auc == pytest.approx(compute_pairwise_roc_auc(predictions_df))
        assert predictions_df.filter("(p_human > 0.5) != (verdict = 'human')").isEmpty()

    def check_search(job) -> None:
        report = job(spark, small_dir, f"{tmp_path}/{job.__name__}").collect()
        best = next(row for row in report if row.is_best)
        predictions_df = spark.read.parquet(f"{tmp_path}/{job.__name__}/predictions")
        assert best.mean_roc_area == pytest.approx(
            max(row.mean_roc_area for row in report)
        )
        assert best.test_roc_area == pytest.approx(
            compute_pairwise_roc_auc(predictions_df)
        )

    training_jobs = [
        *(training.combined_tree_scores, training.combined_forest_scores),
        *(training.combined_fm_scores, training.text_logistic_scores),
        *(training.text_tree_scores, training.text_fm_scores),
    ]
    map_concurrently(spark, check_scores, training_jobs)
    search_jobs = [tuning.numeric_logistic_search, tuning.numeric_forest_search]
    map_concurrently(spark, check_search, [*search_jobs, tuning.numeric_fm_search])


def test_empty_train_split_raises_value_error(spark, tables):
    with pytest.raises(ValueError, match="train split"):
        training.model_save_reload(spark, tables())


def test_grid_search_saves_best_model_and_hyperparameters(
    spark, medium_dir, split, tmp_path
):
    report = tuning.numeric_tree_search(
        spark, medium_dir, str(tmp_path), keep_folds=True
    ).collect()
    best = max(report, key=lambda row: row.mean_roc_area)
    assert len(report) == 30
    for row in report:
        assert (
            row.is_best
            == (row.setting_no == best.setting_no)
            == (row.test_pr_area is not None)
        )
        assert row.n_nodes < 2 ** (row.max_depth + 1)

    model = AccountModel.load(spark, f"{tmp_path}/model")
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions")
    assert_same_rows(predictions_df, predict_test_set(model, split))
    assert best.test_roc_area == pytest.approx(compute_pairwise_roc_auc(predictions_df))
    assert (
        model.notes["settings"][best.setting_no - 1]["mean_roc_area"]
        == best.mean_roc_area
    )
    fold_model = AccountModel.load(spark, f"{tmp_path}/fold_models/setting_6/fold_4")
    assert fold_model.classifier.numNodes == report[-1].n_nodes


def test_grid_search_on_single_account_returns_null_auc(spark, tables, prepared):
    data_dir = tables(
        account_rows=[make_training_row(1, id=prepared.filter(is_train()).first().id)]
    )
    report = tuning.numeric_tree_search(spark, data_dir).collect()
    assert {(row.mean_roc_area, row.test_roc_area) for row in report} == {(None, None)}
    assert {row.setting_no for row in report if row.is_best} == {1}
    weights = tuning.numeric_logistic_weights(spark, data_dir).collect()
    assert [row[3:] for row in weights] == [(1, None, None, None)] * 6


def test_logistic_weights_minimize_regularized_loss(spark, medium_dir, prepared):
    rows = (
        standardized_features(spark, medium_dir)
        .filter(is_train())
        .join(prepared, "id")
        .collect()
    )
    x = np.array([[1.0, *row.features] for row in rows])
    y = np.array([row.account_type == "human" for row in rows])
    step_size = 1 / (np.linalg.norm(x, 2) ** 2 / len(x) / 4 + 0.1)

    fitted_rows = tuning.numeric_logistic_weights(spark, medium_dir).collect()
    assert [row.setting_no for row in fitted_rows] == [4, 5, 6, 7, 8, 9]
    for row in fitted_rows:
        penalties = row.penalty * (np.arange(x.shape[1]) > 0)
        l1 = penalties * row.l1_share
        l2 = penalties * (1 - row.l1_share)
        w_ref = np.zeros(x.shape[1])
        for _ in range(5000):
            w_updated = w_ref - step_size * (
                x.T @ (1 / (1 + np.exp(-x @ w_ref)) - y) / len(x) + l2 * w_ref
            )
            w_ref = np.sign(w_updated) * np.maximum(
                np.abs(w_updated) - step_size * l1, 0
            )
        for w in (w_ref, np.array([row.intercept, *row.weights])):
            loss = (
                np.mean(np.logaddexp(0, x @ w) - y * (x @ w))
                + l1 @ np.abs(w)
                + l2 @ w**2 / 2
            )
            assert row.objective == pytest.approx(loss, abs=1e-8)


@pytest.mark.slow
def test_training_curves_match_brute_force_metrics(spark, small_dir):
    rows = tuning.logistic_training_curves(spark, small_dir).collect()
    scores = np.array([row.threshold for row in rows])
    is_human = np.array([row.account_type == "human" for row in rows])
    assert len(rows) > 50
    for row in rows:
        predicted_human = scores >= row.threshold
        expected = (
            predicted_human[~is_human].mean(),
            predicted_human[is_human].mean(),
            is_human[predicted_human].mean(),
        )
        assert (row.fpr, row.recall, row.precision) == pytest.approx(expected)


def test_crawl_to_model_end_to_end(spark, medium_dir, tmp_path):
    predictions_df = training.crawl_to_model(spark, medium_dir, str(tmp_path))
    roc_auc = spark.read.parquet(f"{tmp_path}/areas").first().roc_area
    assert (
        roc_auc == pytest.approx(compute_pairwise_roc_auc(predictions_df))
        and roc_auc > 0.7
    )
    dataset_df = spark.read.parquet(f"{tmp_path}/dataset")
    shared_columns = ["id", LABEL, "retweets", "avg_cosine"]
    assert (
        predictions_df.select(shared_columns)
        .subtract(dataset_df.select(shared_columns))
        .isEmpty()
    )
    assert AccountModel.load(spark, f"{tmp_path}/model").classifier.getNumTrees == 100


def test_site_forest_scores_are_unchanged_after_reload(spark, odd_dir):
    rows = training.model_save_reload(spark, odd_dir).collect()
    assert rows and all(row.p_human == row.p_reloaded for row in rows)
