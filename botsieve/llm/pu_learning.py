"""A linear classifier trained with positive-unlabelled (PU) learning.

Training minimises the non-negative PU risk (Kiryo et al., 2017) with the logistic loss:

    prior * loss(positives as 1) + max(0, loss(unlabelled as 0) - prior * loss(positives as 0))

The second term estimates the loss on the unlabelled negatives. For a linear model the risk is the
maximum of two convex functions, so Newton's method converges in a few iterations. Each iteration
makes one pass over the data and collects only fixed-size aggregates to the driver.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.batches import list_view

L2_PENALTY = 2e-4
MAX_PASSES = 30
# Training stops when a step's expected risk reduction falls below this value.
TOLERANCE = 1e-4

_SCORE_BINS = 1000
# Failure probability of each confidence bound used to estimate the class prior.
_BOUND_RISK = 0.1


class LinearModel(NamedTuple):
    """Model weights (intercept first, then one per feature) and the assumed positive class prior."""

    weights: np.ndarray
    prior: float


def fit_positive_unlabelled(
    df: DataFrame, n_features: int, penalty: float = L2_PENALTY
) -> LinearModel:
    """Fit on a materialized DataFrame of ``features`` and ``trusted``, which flags known positives.

    The unlabelled sample consists of all rows, including trusted ones. The trusted fraction is a
    guaranteed lower bound on the class prior, so the first fit uses it; the resulting scores are
    used to estimate the prior for the second fit. Returns zero weights if no rows are trusted.
    """
    n_rows, n_trusted = df.agg(F.count("*"), F.count_if("trusted")).first()
    weights = np.zeros(n_features + 1)
    if not n_trusted:
        return LinearModel(weights, 0.0)

    def minimise(initial: np.ndarray, prior: float) -> np.ndarray:
        return _minimise(
            lambda w: _compute_risks(df, w, prior, n_rows, n_trusted, penalty), initial
        )

    weights = minimise(weights, n_trusted / n_rows)
    prior = estimate_prior(*_score_histograms(df, weights))
    prior = max(prior, n_trusted / n_rows)
    return LinearModel(minimise(weights, prior), prior)


def estimate_prior(unlabelled: np.ndarray, positive: np.ndarray) -> float:
    """Estimate the positive class prior from the unlabelled and positive score histograms.

    Above a threshold that only positives reach, the unlabelled tail mass equals the prior times the
    positive tail mass. The threshold is chosen by an upper confidence bound (Garg et al., 2021).
    Overestimating the prior causes false positives, while underestimating it only lowers all
    scores, so the estimate is biased downwards by its margin of error.
    """
    tail_u, tail_p = (
        np.cumsum(bins[::-1]) / bins.sum() for bins in (unlabelled, positive)
    )
    tail_u = tail_u[tail_p > 0]
    tail_p = tail_p[tail_p > 0]
    margin = sum(
        np.sqrt(np.log(4 / _BOUND_RISK) / (2 * b.sum())) for b in (unlabelled, positive)
    )
    best_idx = np.argmin((tail_u + margin) / tail_p)
    return float(min(tail_u[best_idx] / (tail_p[best_idx] + margin), 1))


def _minimise(
    risk_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Minimise the maximum of two functions using Newton's method with step halving."""
    risks = risk_fn(weights)
    step, gain = _minimax_step(risks)
    for _ in range(MAX_PASSES):
        if gain < TOLERANCE:
            break
        trial_risks = risk_fn(weights + step)
        if trial_risks[:, 0, 0].max() < risks[:, 0, 0].max():
            weights, risks = weights + step, trial_risks
            step, gain = _minimax_step(risks)
        else:
            step, gain = step / 2, gain / 2
    return weights


def _minimax_step(risks: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two quadratic models, and its expected gain.

    By duality, this is the Newton step of the convex combination with the highest minimum.
    """
    alphas = np.linspace(0, 1, 1001)[:, None, None]
    combinations = alphas * risks[0] + (1 - alphas) * risks[1]
    gradients = combinations[:, 1:, :1]
    steps = -np.linalg.solve(combinations[:, 1:, 1:], gradients)
    minima = combinations[:, 0, 0] + (gradients * steps).sum(axis=(1, 2)) / 2
    return steps[minima.argmax(), :, 0], risks[:, 0, 0].max() - minima.max()


def _compute_risks(
    df: DataFrame,
    weights: np.ndarray,
    prior: float,
    n_rows: int,
    n_trusted: int,
    penalty: float,
) -> np.ndarray:
    """Compute the L2-regularised risk with and without the negative-class term.

    Both are returned in :func:`_pack_quadratic` format.
    """

    def compute_losses(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        groups = (-features[trusted], features[trusted], features)
        return np.stack([_negative_class_loss(group, weights) for group in groups])

    size = len(weights) + 1
    trusted_as_1, trusted_as_0, all_as_0 = _sum_over_batches(
        df, compute_losses, (3, size, size)
    )
    ridge = penalty * _pack_quadratic(
        weights @ weights / 2, weights, np.eye(len(weights))
    )
    pos_risk = prior * trusted_as_1 / n_trusted + ridge
    return np.stack(
        [pos_risk + all_as_0 / n_rows - prior * trusted_as_0 / n_trusted, pos_risk]
    )


def _negative_class_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    margins = features @ weights
    scores = _sigmoid(margins)
    hessian = (features.T * (scores * (1 - scores))) @ features
    return _pack_quadratic(np.logaddexp(0, margins).sum(), scores @ features, hessian)


def _pack_quadratic(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack a value, gradient and Hessian into one matrix so that quadratic models can be summed."""
    return np.block(
        [[np.full((1, 1), value), gradient[None]], [gradient[:, None], hessian]]
    )


def _score_histograms(df: DataFrame, weights: np.ndarray) -> np.ndarray:
    def compute_histograms(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        scores = _sigmoid(features @ weights)
        groups = scores, scores[trusted]
        return np.stack(
            [np.histogram(group, _SCORE_BINS, (0, 1))[0] for group in groups]
        )

    return _sum_over_batches(df, compute_histograms, (2, _SCORE_BINS))


def _sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn(features, trusted)`` over all batches, with an intercept column prepended."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            features = list_view(batch["features"])[1].reshape(len(batch), -1)
            trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            total += batch_fn(np.column_stack([np.ones(len(batch)), features]), trusted)
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    partial_sums = df.select("features", "trusted").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    total = np.zeros(shape)
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        total.flat[cell] = value
    return total


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
