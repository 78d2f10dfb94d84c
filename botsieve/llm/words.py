"""Compute 64-bit word and n-gram hashes for batches of text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from botsieve.llm.batches import byte_view, sizes_to_offsets, expand_runs

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into words and return the per-text offsets and the word hashes.

    A word is a lowercased run of Unicode letters, marks and digits.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    offsets, data = byte_view(pc.binary_join_element_wise(normalized, "", " "))
    starts, ends = find_runs(np.frombuffer(data.tobytes().translate(_WORD_BYTES), bool))
    return np.searchsorted(starts, offsets), span_hashes(data, starts, ends)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte chunks. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - start).view(np.uint64)
        return mix64(
            (uint64_view[start] << 64 - 8 * np.minimum(remaining, 8))
            + remaining * np.uint64(_BASE)
        )

    hashes = hash_chunks(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    span_indices, chunk_indices = expand_runs(
        (ends[long_spans] - starts[long_spans] - 1) // 8
    )
    span_indices = long_spans[span_indices]
    np.add.at(
        hashes,
        span_indices,
        hash_chunks(starts[span_indices] + 8 * (chunk_indices + 1), ends[span_indices]),
    )
    return hashes


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the Rabin-Karp rolling hash of each window of ``length`` values in linear time."""
    n_windows = max(len(hashes) - length + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _BASE, np.uint64)), out=prefix_sums[1:]
    )
    return (prefix_sums[length:] - prefix_sums[:n_windows]) * np.cumprod(
        np.full(n_windows, _BASE_INVERSE, np.uint64)
    )


def ngram_hashes(
    offsets: np.ndarray, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text offsets and the hashes of all word n-grams, in text order."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    ngram_offsets = sizes_to_offsets(counts)
    starts = np.arange(ngram_offsets[-1]) + np.repeat(
        (offsets - ngram_offsets)[:-1], counts
    )
    return ngram_offsets, mix64(window_hashes(hashes, n)[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
