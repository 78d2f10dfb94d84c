"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from botsieve.llm.batches import sizes_to_offsets
from botsieve.llm.words import window_hashes


class Tile(NamedTuple):
    """A match of ``length`` words, at ``item_start`` in the item and ``text_start`` in the text."""

    item_start: int
    text_start: int
    length: int


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least ``min_length`` words.

    Tiles never overlap on either side. Ties in length are broken by the earliest position in the
    item, then the earliest position in the text.
    """
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles: list[Tile] = []
    search_length = min(len(item), len(text))
    while min(search_length, item_unmarked.sum()) >= min_length:
        matches = sorted(
            _maximal_matches(item, item_unmarked, text, text_unmarked, search_length)
        )
        max_length = max((match.length for match in matches), default=0)
        for match in matches:
            item_span = item_unmarked[match.item_start :][:max_length]
            text_span = text_unmarked[match.text_start :][:max_length]
            if match.length == max_length and item_span.all() and text_span.all():
                item_span[:] = text_span[:] = False
                tiles.append(match)
        if not matches:
            search_length = (
                max(search_length // 2, min_length) if search_length > min_length else 0
            )
    return tiles


def _maximal_matches(
    item: np.ndarray,
    item_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[Tile]:
    """Yield matches of at least ``search_length`` unmarked words that cannot be extended."""
    item_starts_by_hash = defaultdict(list)
    for start, window_hash in _unmarked_windows(item, item_unmarked, search_length):
        item_starts_by_hash[window_hash].append(start)
    for t, window_hash in _unmarked_windows(text, text_unmarked, search_length):
        for i in item_starts_by_hash.get(window_hash, ()):
            if (
                i
                and t
                and item_unmarked[i - 1]
                and text_unmarked[t - 1]
                and item[i - 1] == text[t - 1]
            ):
                continue
            max_length = min(len(item) - i, len(text) - t)
            is_match = item[i : i + max_length] == text[t : t + max_length]
            is_match &= (
                item_unmarked[i : i + max_length] & text_unmarked[t : t + max_length]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= search_length:
                yield Tile(i, t, length)


def _unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, length: int
) -> Iterator[tuple[int, int]]:
    """Return the start and hash of every window of ``length`` consecutive unmarked words."""
    marked_prefix_sums = sizes_to_offsets(~unmarked)
    starts = np.flatnonzero(marked_prefix_sums[length:] == marked_prefix_sums[:-length])
    return zip(starts.tolist(), window_hashes(words, length)[starts].tolist())
