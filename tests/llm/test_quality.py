"""Tests for the quality classifier, measured by held-out accuracy. Low-quality text is synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from botsieve.llm import jobs
from botsieve.llm.corpus import read_corpus_table, materialize
from botsieve.llm.pu_learning import estimate_prior, fit_positive_unlabelled
from botsieve.llm.quality import (
    QualityModel,
    fit_quality_model,
    quality_signals,
    score_quality,
)
from botsieve.llm.quality_signals import SIGNALS, compute_signals
from botsieve.sources.tables import create_small_table
from tests.llm.documents import (
    create_documents,
    make_edge_case_rows,
    prose,
    generate_words,
)
from tests.support import index_by_key


def make_low_quality_text(seed: int) -> str:
    words = generate_words(seed, 60)
    return [" | ".join(words), "!!! ".join(words).upper(), " ".join(words[:3] * 20)][
        seed % 3
    ]


def test_signals_match_hand_computed_values():
    signals = dict(
        zip(SIGNALS, compute_signals(pa.array(["ab ab 12\nOK!!\nab ab 12"]))[0])
    )
    assert (
        signals["words_like_the_last"]
        == signals["words_without_letters"]
        == np.float32(2 / 7)
    )
    assert signals["words_in_capitals"] == np.float32(1 / 7)
    assert signals["repeated_lines"] == signals["repeated_pairs"] == np.float32(1 / 3)
    assert signals["digit_bytes"] == np.float32(4 / 23)


def test_signals_are_bounded_and_independent_of_batching():
    texts = [
        "",
        "a",
        "a",
        " \n",
        "\x00!",
        "é" * 500,
        "",
        make_low_quality_text(1),
        prose(1),
    ]
    batched = compute_signals(pa.array(texts))
    assert ((0 <= batched) & (batched <= 1)).all()
    assert np.array_equal(
        batched, np.concatenate([compute_signals(pa.array([text])) for text in texts])
    )


@pytest.mark.parametrize("prior", [0.2, 0.8])
def test_prior_estimate_is_a_tight_lower_bound(prior):
    positive = np.array([0.0, 0.1, 0.3, 0.6])
    negative = np.array([0.7, 0.3, 0.0, 0.0])
    unlabelled = prior * positive + (1 - prior) * negative
    assert 0.97 * prior < estimate_prior(1e6 * unlabelled, 1e5 * positive) < prior


def test_fit_minimizes_non_negative_risk(spark):
    rng = np.random.default_rng(1)
    is_positive = rng.random(3000) < 0.4
    features = rng.normal(is_positive[:, None] * [1.0, 0.0], 0.2)
    is_trusted = is_positive & (rng.random(3000) < 0.3)
    rows = (
        {"features": x, "trusted": t}
        for x, t in zip(features.tolist(), is_trusted.tolist())
    )
    train_df = materialize(
        create_small_table(
            spark, rows, "features array<double>, trusted boolean"
        ).coalesce(2)
    )
    weights, prior = fit_positive_unlabelled(train_df, 2, penalty=1e-4)

    def compute_risk(w: np.ndarray) -> float:
        margins = w[0] + features @ w[1:]
        negative_loss = np.logaddexp(0, margins)
        positive_loss = np.logaddexp(0, -margins)
        negative_risk = max(
            0, negative_loss.mean() - prior * negative_loss[is_trusted].mean()
        )
        return (
            prior * positive_loss[is_trusted].mean() + negative_risk + 1e-4 * w @ w / 2
        )

    assert 0.33 < prior < 0.42
    assert np.mean((weights[0] + features @ weights[1:] > 0) == is_positive) > 0.95
    assert (
        compute_risk(weights)
        < min(map(compute_risk, weights + rng.normal(0, 0.3, (200, 3)))) + 5e-4
    )


def test_training_uses_only_trusted_labels_outside_held_out_split(spark):
    rows = [
        (i, make_low_quality_text(i) if i % 4 == 0 else prose(i, 20 + i % 90))
        for i in range(800)
    ]
    docs_df = create_documents(
        spark,
        [
            *rows,
            *[(800, make_low_quality_text(0))] * 400,
            *make_edge_case_rows(prose(1)),
        ],
    )
    held_out_ids = [i for i in range(800) if zlib.crc32(b"%d" % i) % 5 == 0]
    trusted_labels = [(i, 1) for i in range(1, 800, 2)]
    noisy_labels = [
        *((i, 1) for i in held_out_ids),
        (2, 0),
        (6, None),
        (None, 1),
        *trusted_labels,
    ]

    def compute_scores(labels: list[tuple]) -> list[tuple]:
        scored_df = score_quality(
            docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
        )
        return sorted(
            ((row.key, row.score) for row in scored_df.collect()),
            key=lambda r: repr(r[0]),
        )

    scores = compute_scores(trusted_labels)
    assert [score for _, score in compute_scores(noisy_labels)] == pytest.approx(
        [s for _, s in scores]
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    rejected_ids = {key.doc_id for key, score in scores if score < 0.3}
    assert rejected_ids & set(range(801)) == set(range(0, 801, 4))


def test_score_is_one_half_without_trusted_documents(spark, tmp_path):
    empty_df = create_documents(spark, [])
    fit_quality_model(quality_signals(empty_df), empty_df).save(
        spark, f"{tmp_path}/model.json"
    )
    model = QualityModel.load(spark, f"{tmp_path}/model.json")
    assert (
        model.score(
            quality_signals(create_documents(spark, [(1, make_low_quality_text(1))]))
        )
        .first()
        .score
        == 0.5
    )


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    scored_df = jobs.quality_scores(spark, medium_dir).filter("held_out")
    labelled_df = scored_df.join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    positive_rates = index_by_key(
        labelled_df.groupBy("quality").avg("predicted"), "quality", "avg(predicted)"
    )
    assert positive_rates[1] > 0.98 and positive_rates[0] < 0.15
