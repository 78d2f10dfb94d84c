"""Stem sets of cleaned posts and their pairwise cosine similarity within a timeline.

Timelines have a fixed maximum length, so each fits in one row once truncated and grouped.
Computing similarity within that row avoids a second pass over the posts and gives bit-identical
results regardless of partitioning. For unbounded histories, see ``botsieve.operators.similarity``.
"""

import sys
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.functions.lancaster import Lexicon, lancaster_stem
from botsieve.functions.stemming import STEM_CACHE_SIZE

# Intermediate arrays are many times larger than the input text, so slice it to limit memory usage.
_SLICE_BYTES = 1 << 20
_BYTES_PER_TEXT = 8

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stem_set(cleaned_text: Column | str, lexicon: Lexicon) -> Column:
    """Return the sorted, distinct Lancaster stems of a cleaned post, excluding stop words."""

    @F.arrow_udf("array<string>")
    def stem_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stemmer = _content_stemmer(lexicon)
        for texts in batches:
            occurrences = _find_stems(texts, stemmer)
            offsets = np.searchsorted(occurrences.text_no, np.arange(len(texts) + 1))
            yield pa.ListArray.from_arrays(
                offsets, occurrences.stems.take(occurrences.stem_no)
            )

    return stem_sets(cleaned_text)


def mean_cosine(timeline_texts: Column | str, lexicon: Lexicon) -> Column:
    """Compute ``n_pairs`` and ``avg_cosine`` over ordered pairs of non-identical texts in an array.

    Pairs are never materialized. A text with m occurrences and k stems gives each stem a weight of
    m / sqrt(k). Each stem contributes (sum of weights)^2 - sum of weights^2 to the total similarity.
    """

    @F.arrow_udf("n_pairs bigint, avg_cosine double")
    def mean_cosines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stemmer = _content_stemmer(lexicon)
        for timelines in _slice_batches(batches):
            yield _mean_cosines(timelines, stemmer)

    return mean_cosines(timeline_texts)


def most_similar_pairs(
    timeline_texts: Column | str, lexicon: Lexicon, top_k: int
) -> Column:
    """Return the ``top_k`` most similar pairs of non-identical texts that share a stem.

    ``a`` and ``b`` are zero-based indices into the array and break ties in cosine similarity.
    """

    @F.arrow_udf(
        "array<struct<a: int, b: int, n_shared: int, size_a: int, size_b: int>>"
    )
    def top_pairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        stemmer = _content_stemmer(lexicon)
        pair_type = pa.struct(
            dict.fromkeys(("a", "b", "n_shared", "size_a", "size_b"), pa.int32())
        )
        for timelines in _slice_batches(batches):
            yield pa.array(
                _closest_pairs(timelines, stemmer, top_k), pa.list_(pair_type)
            )

    return top_pairs(timeline_texts)


class _Occurrences(NamedTuple):
    """Distinct (text, stem) index pairs, sorted by text and then by stem."""

    text_no: np.ndarray
    stem_no: np.ndarray
    stems: pa.Array


_Stemmer = Callable[[str], str | None]


def _content_stemmer(lexicon: Lexicon) -> _Stemmer:
    @lru_cache(STEM_CACHE_SIZE)
    def stem(word: str) -> str | None:
        if not word or word in lexicon.stop_words:
            return None
        return lancaster_stem(word, lexicon.stem_rules)[0]

    return stem


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into slices of about ``_SLICE_BYTES`` without splitting any timeline."""
    for timelines in batches:
        text_bytes = (
            pc.binary_length(timelines.flatten()).fill_null(0).to_numpy()
            + _BYTES_PER_TEXT
        )
        row_bytes = np.bincount(
            pc.list_parent_indices(timelines).to_numpy(), text_bytes, len(timelines)
        )
        starts = np.flatnonzero(
            np.diff((row_bytes.cumsum() - row_bytes) // _SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(timelines)]):
            yield timelines.take(np.arange(start, end))


def _find_stems(texts: pa.Array, stemmer: _Stemmer) -> _Occurrences:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    word_stems = pa.array(map(stemmer, words.dictionary.to_pylist()), pa.string())
    stems = word_stems.drop_null().unique().sort()
    stem_ids = pc.index_in(word_stems, stems).take(words.indices)
    text_ids = pc.list_parent_indices(word_lists).filter(stem_ids.is_valid())
    packed = np.sort(_pack(text_ids.to_numpy(), stem_ids.drop_null().to_numpy()))
    return _Occurrences(*_unpack(packed[np.diff(packed, prepend=-1) > 0]), stems)


def _mean_cosines(timelines: pa.Array, stemmer: _Stemmer) -> pa.Array:
    n_rows = len(timelines)
    texts = timelines.flatten()
    row_ids = pc.list_parent_indices(timelines).to_numpy()
    text_ranks = pc.rank(texts, tiebreaker="dense").to_numpy().astype(np.int64)
    _, first_idx, counts = np.unique(
        _pack(row_ids, text_ranks), return_index=True, return_counts=True
    )
    row_ids = row_ids[first_idx]
    n_pairs = np.bincount(row_ids, counts, n_rows) ** 2 - np.bincount(
        row_ids, counts**2, n_rows
    )

    text_ids, stem_ids, _ = _find_stems(texts.take(first_idx), stemmer)
    weights = counts[text_ids] / np.sqrt(np.bincount(text_ids)[text_ids])
    row_stem_keys, group_ids = np.unique(
        _pack(row_ids[text_ids], stem_ids), return_inverse=True
    )
    cross_terms = np.bincount(group_ids, weights) ** 2 - np.bincount(
        group_ids, weights**2
    )
    totals = np.bincount(_unpack(row_stem_keys)[0], cross_terms, n_rows)

    means = np.minimum(totals / np.maximum(n_pairs, 1), 1.0)
    return pa.StructArray.from_arrays(
        [n_pairs.astype(np.int64), means], ["n_pairs", "avg_cosine"]
    )


def _closest_pairs(
    timelines: pa.Array, stemmer: _Stemmer, top_k: int
) -> Iterator[list[tuple]]:
    text_ids, stem_ids, _ = _find_stems(timelines.values, stemmer)
    text_codes = timelines.values.dictionary_encode().indices.to_numpy()
    stem_set_sizes = np.bincount(text_ids, minlength=len(text_codes))
    offsets = timelines.offsets.to_numpy()
    stem_offsets = np.searchsorted(text_ids, offsets)
    for start, end, lo, hi in zip(offsets, offsets[1:], stem_offsets, stem_offsets[1:]):
        codes, sizes = text_codes[start:end], stem_set_sizes[start:end]
        shared_counts = _count_shared_stems(
            text_ids[lo:hi] - start, stem_ids[lo:hi], end - start
        )
        a, b = np.nonzero(np.triu(shared_counts * (codes[:, None] != codes)))
        n_shared = shared_counts[a, b].astype(np.int64)
        # Rank by squared cosine. It is a single ratio of integers, so equal values tie exactly.
        top_idx = np.argsort(-(n_shared**2) / (sizes[a] * sizes[b]), kind="stable")[
            :top_k
        ]
        a, b = a[top_idx], b[top_idx]
        yield list(
            zip(
                *(
                    field.tolist()
                    for field in (a, b, n_shared[top_idx], sizes[a], sizes[b])
                )
            )
        )


def _count_shared_stems(
    text_ids: np.ndarray, stem_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return a matrix of shared stem counts per text pair. Only off-diagonal entries are valid."""
    _, columns, doc_freqs = np.unique(stem_ids, return_inverse=True, return_counts=True)
    doc_term_matrix = np.zeros((n_texts, len(doc_freqs)), bool)
    doc_term_matrix[text_ids, columns] = True
    shared_terms = doc_term_matrix[:, doc_freqs > 1].astype(np.float32)
    return shared_terms @ shared_terms.T


def _pack(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high << 32) | low


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed >> 32, packed & 0xFFFFFFFF
