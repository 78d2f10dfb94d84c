"""Shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from botsieve.llm.batches import sizes_to_offsets, weighted_ranges
from botsieve.llm.words import ngram_hashes, mix64, window_hashes, word_hashes

# Number of MinHash values compared between posterior checks.
_HASHES_PER_ROUND = 32
_SHINGLES_IN_CACHE = 1 << 15
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and error tolerance for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingle sets is at least ``threshold``. A pair exactly at the threshold misses all LSH bands
    with probability below ``tolerance``. A pair is pruned only when its posterior probability of
    meeting the threshold is also below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_values: int = 5
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("the threshold and the tolerance must be between 0 and 1")

    @property
    def bands(self) -> int:
        """Number of LSH bands required to meet the tolerance."""
        miss_prob = max(1 - self.threshold**self.band_values, self.tolerance)
        return math.ceil(math.log(self.tolerance) / math.log(miss_prob))

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and shingle hashes, including duplicates.

        A text shorter than the shingle size gets a single shingle: all its words, or the raw text
        if it has no words.
        """
        word_offsets, words = word_hashes(texts)
        offsets, shingles = ngram_hashes(word_offsets, words, self.shingle_words)
        short_rows = np.flatnonzero(np.diff(offsets) == 0)
        fallback_hashes = np.zeros(len(short_rows), np.uint64)
        for i, row in enumerate(short_rows):
            row_words = words[word_offsets[row] : word_offsets[row + 1]]
            if len(row_words):
                fallback_hashes[i] = window_hashes(row_words, len(row_words))[0]
            else:
                fallback_hashes[i] = xxhash.xxh3_64_intdigest(
                    texts[row].as_py().encode()
                )
        sizes = np.maximum(np.diff(offsets), 1)
        return sizes_to_offsets(sizes), np.insert(
            shingles, offsets[short_rows], mix64(fallback_hashes)
        )

    def signatures(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute one MinHash signature per text, keeping the low 16 bits of each value."""
        seeds = mix64(np.arange(1, self.bands * self.band_values + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        values = (shingles >> 32).astype(np.uint32)
        minhashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        for first, end in weighted_ranges(np.diff(offsets), _SHINGLES_IN_CACHE):
            chunk = np.maximum(values[offsets[first] : offsets[end]], 1)
            starts = offsets[first:end] - offsets[first]
            permuted = np.empty_like(chunk)
            for multiplier, row in zip(multipliers, minhashes[:, first:end]):
                np.minimum.reduceat(
                    np.multiply(chunk, multiplier, out=permuted), starts, out=row
                )
        return np.ascontiguousarray(minhashes.T, np.uint16)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute LSH bucket keys, with one row per text and one column per band."""
        bands = signatures.reshape(len(signatures), self.bands, self.band_values)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for i in range(self.band_values):
            keys = mix64(keys + bands[:, :, i])
        return keys.view(np.int64)

    def fewest_matches(self) -> dict[int, int]:
        """Map each number of hashes compared to the minimum matches needed to avoid pruning."""
        n_hashes = self.bands * self.band_values
        round_ends = [*range(_HASHES_PER_ROUND, n_hashes, _HASHES_PER_ROUND), n_hashes]
        return {
            n_compared: next(
                (
                    m
                    for m in range(n_compared)
                    if self.posterior(m, n_compared) >= self.tolerance
                ),
                n_compared,
            )
            for n_compared in round_ends
        }

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that a pair meets the threshold, given a uniform prior.

        This is the upper tail of a beta distribution, computed as the equivalent binomial sum.
        """
        trials = n_compared + 1
        p = min(self.threshold, 1 - 1e-12)
        return sum(
            math.exp(
                math.log(math.comb(trials, k))
                + k * math.log(p)
                + (trials - k) * math.log1p(-p)
            )
            for k in range(n_matches + 1)
        )


def prune_pairs(
    signatures: np.ndarray, pairs: np.ndarray, min_matches: dict[int, int]
) -> np.ndarray:
    """Return the candidate pairs that pass every pruning round, as two rows of text indices."""
    matches = np.zeros(pairs.shape[1], np.int64)
    for start, end in pairwise([0, *min_matches]):
        values = np.ascontiguousarray(signatures[:, start:end])
        matches += (values.take(pairs[0], axis=0) == values.take(pairs[1], axis=0)).sum(
            axis=1
        )
        keep_mask = matches >= min_matches[end]
        pairs = pairs.compress(keep_mask, axis=1)
        matches = matches.compress(keep_mask)
    return pairs


def exact_jaccard(
    offsets: np.ndarray, shingles: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each pair's shingle sets using binary matrix products."""
    n_docs = len(offsets) - 1
    _, codes = np.unique(shingles, return_inverse=True)
    cells = np.sort(codes * n_docs + np.arange(n_docs).repeat(np.diff(offsets)))
    codes, doc_idx = np.divmod(cells[np.diff(cells, prepend=-1) > 0], n_docs)
    sizes = np.bincount(doc_idx, minlength=n_docs)

    is_shared = np.bincount(codes) > 1
    doc_idx = doc_idx[is_shared[codes]]
    columns = sizes_to_offsets(is_shared)[codes[is_shared[codes]]]
    intersection = np.zeros(pairs.shape[1])
    width = max(min(_MATRIX_CELLS // n_docs, is_shared.sum()), 1)
    for first_col in range(0, is_shared.sum(), width):
        start, end = np.searchsorted(columns, [first_col, first_col + width])
        incidence = np.zeros((n_docs, width), np.float32)
        incidence[doc_idx[start:end], columns[start:end] - first_col] = 1
        intersection += (incidence @ incidence.T)[pairs[0], pairs[1]]
    return intersection / (sizes[pairs[0]] + sizes[pairs[1]] - intersection)
