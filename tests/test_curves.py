"""Tests for exact, binned and downsampled ROC/PR curves, and for quantile edges."""

from random import Random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from botsieve.domain import NUMBERS
from botsieve.operators.curves import compute_auc
from botsieve.plans import evaluation
from botsieve.plans.exploration import feature_quantiles
from botsieve.plans.training_file import prepare_training_table
from tests.rows import create_table_df
from tests.support import assert_same_rows, index_by_key


def make_prediction_rows(model_name: str, label_score_pairs) -> list[dict]:
    return [
        {
            "account_id": i,
            "model_name": model_name,
            "fold": 0,
            "account_type": label,
            "score": score,
        }
        for i, (label, score) in enumerate(label_score_pairs)
    ]


@pytest.fixture(scope="module")
def many_scores() -> list[dict]:
    """Generate scores that are hard to bin: saturated, tightly clustered or class-imbalanced."""
    rng = Random(11)

    def sample_scores(human_fraction: float, transform):
        for _ in range(12_000):
            is_human = rng.random() < human_fraction
            signal = rng.gauss(0.6 if is_human else 0.4, 0.15)
            yield "human" if is_human else "bot", min(max(transform(signal), 0.0), 1.0)

    return [
        *make_prediction_rows("plain", sample_scores(0.4, lambda x: x)),
        *make_prediction_rows("piled", sample_scores(0.4, lambda x: 8 * x - 3.5)),
        *make_prediction_rows("crowded", sample_scores(0.4, lambda x: 0.5 + x * 1e-9)),
        *make_prediction_rows("rare_humans", sample_scores(0.003, lambda x: x)),
        *make_prediction_rows("rare_bots", sample_scores(0.997, lambda x: x)),
        *make_prediction_rows("coarse", sample_scores(0.4, lambda x: round(x, 2))),
        *make_prediction_rows("constant", sample_scores(0.4, lambda x: 0.3)),
        *make_prediction_rows("only_bots", sample_scores(0.0, lambda x: x)),
    ]


def test_curve_metrics_match_hand_computed_values(spark, tables):
    scores = make_prediction_rows(
        "m", [("human", 0.9), ("bot", 0.8), ("human", 0.8), ("bot", 0.1)]
    )
    data_dir = tables(model_scores=scores)
    metrics = evaluation.model_leaderboard(spark, data_dir).first()
    assert (metrics.roc_area, metrics.pr_area) == pytest.approx((0.875, 11 / 12))
    f_measures = index_by_key(
        evaluation.threshold_metrics(spark, data_dir), "threshold", "f_measure"
    )
    assert f_measures == pytest.approx({0.9: 2 / 3, 0.8: 0.8, 0.1: 2 / 3})


def test_auc_matches_spark_ml(spark, many_scores, as_if_large):
    scores_df = create_table_df(
        spark, "model_scores", [r for r in many_scores if r["model_name"] == "piled"]
    )
    actual = compute_auc(scores_df, []).first()
    labelled_df = scores_df.withColumn(
        "label", (F.col("account_type") == "human").cast("double")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    for auc, metric in [
        (actual.roc_area, "areaUnderROC"),
        (actual.pr_area, "areaUnderPR"),
    ]:
        assert auc == pytest.approx(
            evaluator.setMetricName(metric).evaluate(labelled_df), abs=1e-12
        )


def test_binned_auc_approximates_exact_auc(spark, tables, many_scores):
    data_dir = tables(model_scores=many_scores)
    exact = index_by_key(evaluation.model_leaderboard(spark, data_dir), "model_name")
    binned = index_by_key(evaluation.binned_areas(spark, data_dir), "model_name")
    assert binned.keys() == exact.keys()
    for name, row in binned.items():
        n_distinct_scores = len(
            {r["score"] for r in many_scores if r["model_name"] == name}
        )
        assert 1 <= row.n_bins <= min(n_distinct_scores, 1001)
        assert row.n_human + row.n_bot == exact[name].n_rows
        assert row.roc_area == pytest.approx(exact[name].roc_area, abs=0.002)
        assert row.pr_area == pytest.approx(exact[name].pr_area, abs=0.005)


def test_binned_auc_is_exact_for_few_scores_without_broadcast(
    spark, odd_dir, as_if_large
):
    binned_df = evaluation.binned_areas(spark, odd_dir).drop("n_bins")
    assert_same_rows(binned_df.drop("pr_area"), evaluation.roc_area(spark, odd_dir))
    assert_same_rows(binned_df.drop("roc_area"), evaluation.pr_area(spark, odd_dir))


def test_downsampled_curves_approximate_every_exact_point(spark, tables, many_scores):
    data_dir = tables(model_scores=many_scores)
    full_curves = evaluation.roc_curve(spark, data_dir).dropna().toPandas()
    downsampled = evaluation.thinned_curves(spark, data_dir).toPandas()
    for name, points in full_curves.sort_values("point_no").groupby("model_name"):
        sampled_points = downsampled[downsampled.model_name == name].sort_values(
            "threshold", ascending=False
        )
        assert list(sampled_points.point_no) == list(range(1, len(sampled_points) + 1))
        assert (
            len(sampled_points) == len(points)
            if len(points) <= 1000
            else len(sampled_points) <= 1000
        )
        exact = points[["threshold", "fpr", "tpr"]].to_numpy()
        sampled = sampled_points[["threshold", "fpr", "recall"]].to_numpy()
        assert (
            set(map(tuple, exact[[0, -1]]))
            <= set(map(tuple, sampled))
            <= set(map(tuple, exact))
        )
        assert (
            np.abs(exact[:, None, 1:] - sampled[:, 1:]).max(axis=2).min(axis=1).max()
            < 0.0021
        )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_quantile_edges_have_expected_ranks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    accounts = prepare_training_table(spark, data_dir).toPandas()
    edges = feature_quantiles(spark, data_dir).collect()
    assert len(edges) == 2 * len(NUMBERS) * 31
    for row in edges:
        values = accounts.loc[
            accounts.account_type == row.account_type, row.feature
        ].to_numpy()
        rank = row.edge_no / 32 * len(values)
        assert row.n_rows == len(values) and row.edge in values
        assert (values < row.edge).sum() - 1 <= rank <= (values <= row.edge).sum() + 1
