"""Train skip-gram with negative sampling (Mikolov et al., 2013) for one epoch on a shard of texts."""

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DIMENSIONS = 100
WINDOW = 5

_NEGATIVES = 5
_LEARNING_RATE = 0.5
# Blocks per mini-batch and tokens per block. Tokens in a block share their negative samples,
# which reduces each training step to a few small matrix multiplications.
_WINDOWS_PER_BATCH = 32
_WINDOW_BLOCK_SIZE = 16
_NOISE_SAMPLES = 8
# Chunk size for initializing and yielding vectors. A multiple of the mini-batch size.
_TOKENS_AT_ONCE = 16 * _WINDOWS_PER_BATCH * _WINDOW_BLOCK_SIZE


class Shard(NamedTuple):
    """Dictionary-encoded texts.

    ``tokens`` is the vocabulary, ``uses`` the token counts, ``codes`` the token ID of each
    occurrence, and ``ends`` the end offset of each text.
    """

    tokens: pa.Array
    uses: np.ndarray
    codes: np.ndarray
    ends: np.ndarray


def read_shard(batches: Iterable[pa.Array]) -> Shard:
    """Dictionary-encode token lists batch by batch, storing four bytes per token occurrence."""
    vocab = {}
    id_buffer = bytearray()
    length_buffer = bytearray()
    for batch in batches:
        words = batch.flatten().dictionary_encode()
        vocab_ids = [
            vocab.setdefault(token, len(vocab))
            for token in words.dictionary.to_pylist()
        ]
        id_buffer += np.array(vocab_ids, np.int32)[words.indices.to_numpy()].tobytes()
        length_buffer += (
            pc.list_value_length(batch)
            .fill_null(0)
            .to_numpy()
            .astype(np.int32)
            .tobytes()
        )
    token_ids = np.frombuffer(id_buffer, np.int32)
    counts = np.zeros(len(vocab), np.int64)
    for chunk in _pieces(token_ids, _TOKENS_AT_ONCE):
        np.add.at(counts, chunk, 1)
    end_offsets = np.cumsum(np.frombuffer(length_buffer, np.int32))
    return Shard(pa.array(vocab.keys(), pa.string()), counts, token_ids, end_offsets)


def init_vectors(tokens: list[str], seed: int) -> np.ndarray:
    """Return small pseudorandom vectors determined only by the token and the seed."""
    digests = (
        hashlib.shake_128(f"{seed} {token}".encode()).digest(DIMENSIONS)
        for token in tokens
    )
    values = np.frombuffer(b"".join(digests), np.int8).reshape(-1, DIMENSIONS)
    return (values + np.float32(0.5)) / np.float32(256 * DIMENSIONS**0.5)


def train(
    shard: Shard, seed: int, shard_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of token IDs and their trained vectors, covering each token exactly once.

    Most distinct tokens occur only once, so their vectors are final after one step. These
    singletons reuse a small pool of scratch rows located after the rows of the repeated tokens.
    """
    tokens, counts, token_ids, end_offsets = shard
    rng = np.random.default_rng(seed + shard_id)
    repeated_ids = np.flatnonzero(counts > 1)
    vectors = np.zeros((len(repeated_ids) + _TOKENS_AT_ONCE, DIMENSIONS), np.float32)
    context_vectors = np.zeros((len(counts), DIMENSIONS), np.float32)
    grad_sq = np.ones(len(vectors), np.float32)
    context_grad_sq = np.ones(len(counts), np.float32)
    id_to_row = np.zeros(len(counts), np.int64)
    noise_cdf = np.cumsum(counts**0.75)
    window_offsets = np.arange(-WINDOW, _WINDOW_BLOCK_SIZE + WINDOW)
    distance = np.abs(window_offsets - np.arange(_WINDOW_BLOCK_SIZE)[:, None])
    # Weight closer tokens higher to emulate sampling the window size per token (dynamic window).
    window_weights = ((WINDOW + 1 - distance).clip(0) / WINDOW * (distance > 0)).astype(
        np.float32
    )

    def init_rows(new_ids: np.ndarray, rows: np.ndarray) -> None:
        id_to_row[new_ids], grad_sq[rows] = rows, 1
        vectors[rows] = init_vectors(tokens.take(new_ids).to_pylist(), seed)

    def train_step(starts: np.ndarray) -> None:
        positions = starts[:, None] + window_offsets
        context_ids = token_ids.take(positions, mode="clip")
        in_bounds = (0 <= positions) & (positions < len(token_ids))
        text_ids = np.where(in_bounds, end_offsets.searchsorted(positions, "right"), -1)
        center_rows = id_to_row[context_ids[:, WINDOW:-WINDOW]]
        center_text_ids = text_ids[:, WINDOW:-WINDOW, None]
        weights = window_weights * (
            (center_text_ids == text_ids[:, None]) & (center_text_ids >= 0)
        )
        negative_ids = noise_cdf.searchsorted(
            rng.random((len(context_ids), _NOISE_SAMPLES)) * noise_cdf[-1]
        )
        output_ids = np.concatenate([context_ids, negative_ids], axis=1)

        inputs = vectors.take(center_rows, axis=0)
        outputs = context_vectors.take(output_ids, axis=0)
        errors = (np.tanh(inputs @ outputs.transpose(0, 2, 1) / -2) - 1) / 2
        errors[:, :, :-_NOISE_SAMPLES] = weights * (1 + errors[:, :, :-_NOISE_SAMPLES])
        errors[:, :, -_NOISE_SAMPLES:] *= weights.sum(axis=2, keepdims=True) * (
            _NEGATIVES / _NOISE_SAMPLES
        )
        _adagrad_step(vectors, grad_sq, center_rows, errors @ outputs)
        _adagrad_step(
            context_vectors,
            context_grad_sq,
            output_ids,
            errors.transpose(0, 2, 1) @ inputs,
        )

    for rows in _pieces(np.arange(len(repeated_ids)), _TOKENS_AT_ONCE):
        init_rows(repeated_ids[rows], rows)
    block_starts = rng.permutation(np.arange(0, len(token_ids), _WINDOW_BLOCK_SIZE))
    for chunk in _pieces(block_starts, _TOKENS_AT_ONCE // _WINDOW_BLOCK_SIZE):
        chunk_token_ids = token_ids.take(
            chunk[:, None] + np.arange(_WINDOW_BLOCK_SIZE), mode="clip"
        )
        singleton_ids = np.unique(chunk_token_ids[counts[chunk_token_ids] == 1])
        init_rows(singleton_ids, len(repeated_ids) + np.arange(len(singleton_ids)))
        for starts in _pieces(chunk, _WINDOWS_PER_BATCH):
            train_step(starts)
        if len(singleton_ids):
            yield singleton_ids, vectors[id_to_row[singleton_ids]]
    for ids in _pieces(repeated_ids, _TOKENS_AT_ONCE):
        yield ids, vectors[id_to_row[ids]]


def _pieces(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _adagrad_step(
    matrix: np.ndarray, grad_sq: np.ndarray, rows: np.ndarray, grads: np.ndarray
) -> None:
    """Apply a row-wise AdaGrad update in place.

    The norm of a row's update never exceeds the learning rate, regardless of token frequency.
    """
    unique_rows, sums = _sum_gradients_by_row(
        rows.ravel(), grads.reshape(-1, DIMENSIONS)
    )
    grad_sq[unique_rows] += np.einsum("ij,ij->i", sums, sums)
    sums *= (_LEARNING_RATE / np.sqrt(grad_sq[unique_rows]))[:, None]
    sums += matrix.take(unique_rows, axis=0)
    matrix[unique_rows] = sums


def _sum_gradients_by_row(
    rows: np.ndarray, grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique row indices and each row's gradients summed in input order.

    Scatter-add is slow, so each row's first gradient is copied and the rest are viewed as
    complex numbers to add two values at a time.
    """
    unique_rows, first_idx, inverse = np.unique(
        rows, return_index=True, return_inverse=True
    )
    sums = grads.take(first_idx, axis=0)
    duplicate_idx = np.flatnonzero(first_idx[inverse] < np.arange(len(rows)))
    flat_idx = inverse[duplicate_idx, None] * (DIMENSIONS // 2) + np.arange(
        DIMENSIONS // 2
    )
    remaining_grads = grads.take(duplicate_idx, axis=0).view(np.complex64)
    np.add.at(
        sums.view(np.complex64).ravel(), flat_idx.ravel(), remaining_grads.ravel()
    )
    return unique_rows, sums
