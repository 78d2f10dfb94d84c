"""Tests for the AdaGrad update step in skip-gram training."""

import tracemalloc

import numpy as np
import pytest

from botsieve.functions.skip_gram import _LEARNING_RATE, DIMENSIONS, _adagrad_step


@pytest.mark.parametrize("n_tokens", [1, 30, 5000])
def test_adagrad_step_matches_naive_accumulation_with_bounded_memory(n_tokens):
    rng = np.random.default_rng(1)
    indices = rng.integers(n_tokens, size=1000)
    gradients = rng.standard_normal((len(indices), DIMENSIONS), np.float32)
    grad_sums = np.zeros((n_tokens, DIMENSIONS), np.float32)
    for index, gradient in zip(indices, gradients):
        grad_sums[index] += gradient
    expected = (
        1
        + grad_sums
        * (_LEARNING_RATE / np.sqrt(1 + np.einsum("ij,ij->i", grad_sums, grad_sums)))[
            :, None
        ]
    )

    weights = np.ones_like(grad_sums)
    accumulator = np.ones(n_tokens, np.float32)
    tracemalloc.start()
    _adagrad_step(weights, accumulator, indices, gradients)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(weights, expected)
    assert peak_bytes < 3 * gradients.nbytes
