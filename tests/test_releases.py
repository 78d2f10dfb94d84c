"""Tests for training options, scoring with saved models and model releases."""

from datetime import date

import numpy as np
import pytest

from botsieve.models.account_model import AccountModel, train_model
from botsieve.models.families import TREE
from botsieve.models.options import TrainingOptions
from botsieve.plans import releases
from botsieve.plans.datasets import online_feature_rows
from botsieve.plans.inputs import read_split
from botsieve.plans.tuning import train_with_options
from botsieve.storage.commits import CommitFolder
from tests.rows import make_training_row, node
from tests.support import index_by_key, compute_pairwise_roc_auc

LATER_DATE = date(2025, 3, 1)


def test_saved_text_model_scores_unlabelled_rows(spark, small_dir, tables, tmp_path):
    split = read_split(
        spark, small_dir, with_texts=True, options=TrainingOptions(LATER_DATE)
    )
    train_model(split, "combined", TREE).save(spark, str(tmp_path))
    data_dir = tables(
        account_rows=[
            make_training_row(1, account_type=None),
            make_training_row(2, retweets="n/a"),
        ]
    )
    scored_df = releases.score_with_model(
        spark, data_dir, str(tmp_path), from_account_rows=True
    )
    assert sorted(scored_df["line_no", "age_days", "scored"].collect()) == [
        (1, 1827, True),
        (2, 1827, False),
    ]


def test_options_propagate_to_folds_features_and_saved_model(
    spark, small_dir, tmp_path
):
    result_df = train_with_options(spark, small_dir, str(tmp_path)).checkpoint()
    saved_options = AccountModel.load(spark, f"{tmp_path}/model").options
    assert saved_options == TrainingOptions(date(2024, 7, 1), folds=4, centre=False)
    train_rows = result_df.filter("split = 'train'").collect()
    ages = np.array([row.age_days for row in train_rows])
    assert [row.features[-2] for row in train_rows] == pytest.approx(
        ages / ages.std(ddof=1)
    )
    default_ages = index_by_key(read_split(spark, small_dir).train, "id", "age_days")
    assert {row.age_days - default_ages[row.id] for row in train_rows} == {182}
    assert {row.fold for row in train_rows} == {0, 1, 2, 3}
    for subset_df in (result_df.filter("fold = 3"), result_df.filter("fold IS NULL")):
        assert subset_df.first().roc_area == pytest.approx(
            compute_pairwise_roc_auc(subset_df)
        )
    assert spark.read.parquet(f"{tmp_path}/model_scores.parquet").count() == len(
        train_rows
    )


def test_releases_forest_only_if_auc_improves(spark, tables, tmp_path):
    training_rows = [
        make_training_row(
            i, account_type=["bot", "human"][i % 2], follower_count=str(i % 2 * 50)
        )
        for i in range(80)
    ]
    data_dir = tables(account_rows=training_rows, forest_nodes=[node(0, 1, 0.5)])
    for shipped_auc, released in ((0.5, True), (1.0, False)):
        rows = releases.release_site_forest(spark, data_dir, str(tmp_path)).collect()
        assert {row[4:7] for row in rows} == {(shipped_auc, 1.0, released)}
        assert all(
            row.p_served == (row.p_candidate if released else row.p_shipped)
            for row in rows
        )
        assert CommitFolder(spark, f"{tmp_path}/served").numbers() == [0, 1]
