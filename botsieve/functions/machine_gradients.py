"""Blockwise logistic loss gradients for factorization machines (Rendle, 2010).

A model's weights are a flat vector: each feature's factors, then the linear terms and the intercept.
A block has one column per example, containing its features followed by its label.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Sized so that a block fits in the CPU cache.
_BLOCK_VALUES = 1 << 16


def packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a column of equal-length numeric lists into binary blocks."""
    for batch in batches:
        values = (
            batch[0].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        )
        if not np.isfinite(values).all():
            raise ValueError("inputs and labels must be finite and not null")
        for rows in np.array_split(values, values.size // _BLOCK_VALUES + 1):
            yield pa.record_batch({"block": [rows.T.tobytes()]})


def split_weights(
    weights: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Split a weight vector into per-feature factors, linear terms and the intercept."""
    factors = weights[: -n_features - 1]
    linear = weights[-n_features - 1 : -1]
    return factors.reshape(n_features, -1), linear, float(weights[-1])


def gradient_sums(
    blocks: Iterable[bytes], model_weights: np.ndarray, n_features: int
) -> np.ndarray:
    """Return the summed gradient for each row of weights, followed by the example count."""
    sums = np.zeros((len(model_weights), model_weights.shape[1] + 1))
    for block in blocks:
        values = np.frombuffer(block).reshape(n_features + 1, -1)
        features = values[:-1]
        squares = values[:-1] ** 2
        labels = values[-1]
        for total, weights in zip(sums, model_weights):
            factors, linear, intercept = split_weights(weights, n_features)
            latent = factors.T @ features
            pairwise = (
                np.einsum("ij,ij->j", latent, latent)
                - (factors**2).sum(axis=1) @ squares
            )
            with np.errstate(over="ignore"):
                errors = (
                    1 / (1 + np.exp(-(intercept + linear @ features + pairwise / 2)))
                    - labels
                )
            factor_grads = (
                features @ (latent * errors).T - factors * (squares @ errors)[:, None]
            )
            total += np.concatenate(
                [factor_grads.ravel(), features @ errors, [errors.sum(), len(errors)]]
            )
    return sums
