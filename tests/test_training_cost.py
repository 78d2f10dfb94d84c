"""Tests for optimizations that speed up model comparison on large tables without changing results."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from botsieve.models import selection
from botsieve.models.account_model import train_model
from botsieve.models.families import FOREST, LOGISTIC, TREE
from botsieve.models.options import TrainingOptions
from botsieve.models.split import TrainTestSplit, split_train_test
from botsieve.operators.training_rows import prepare_rows
from tests.rows import create_table_df, make_training_row


@pytest.fixture(scope="module")
def prepared(spark):
    labels = ["human" if i % 7 < i // 30 else "bot" for i in range(200)]
    rows = [
        make_training_row(
            i, account_type=label, follower_count=str(i), verified=str(i % 3 == 0)
        )
        for i, label in enumerate(labels)
    ]
    return prepare_rows(
        create_table_df(spark, "account_rows", rows), folds=2
    ).checkpoint()


@pytest.fixture(scope="module")
def split(prepared):
    return split_train_test(prepared, options=TrainingOptions(folds=2))


def test_node_id_caching_is_enabled_and_does_not_change_forest(split):
    cached_forest, uncached_forest = (
        train_model(split, "numeric", FOREST, params).classifier
        for params in ({}, {"cacheNodeIds": False})
    )
    assert cached_forest.getCacheNodeIds()
    assert (
        cached_forest.toDebugString.splitlines()[1:]
        == uncached_forest.toDebugString.splitlines()[1:]
    )


def test_families_with_same_partitioning_share_materialized_table(prepared):
    families = TREE, replace(TREE, rows_per_task=LOGISTIC.rows_per_task)
    with patch.object(
        TrainTestSplit, "arranged", autospec=True, side_effect=TrainTestSplit.arranged
    ) as arranged_spy:
        candidates = selection._fit_text_candidates(
            split_train_test(prepared, True), families, (), 1
        )
    assert (len(candidates), arranged_spy.call_count) == (4, 1)
