"""An adaptive context-mixing range coder for one block of token ids.

Three contexts predict the next id: the last two ids (order 2), the last one (order 1) and none
(order 0). Each context interpolates its own counts with the lower-order prediction, which gets
more weight when the context is less predictable. The remaining probability mass goes to an escape
symbol, which covers all ids the context does not predict and backs off to the next lower order.
No frequency table is stored: each block starts with an empty model, and the encoder and decoder
both learn the counts from the ids already processed.

Arithmetic coding is sequential, so a block is split into lanes that share the model but have
their own coder state. Lanes advance in lockstep, one id per step, so each step is a few vectorized
operations. All arithmetic uses integers, which makes decoding deterministic across machines.
"""

import struct
from itertools import pairwise

import numpy as np

from botsieve.llm.batches import sizes_to_offsets

ID_BITS = 21
LANE_LENGTH = 512

_HEADER = "<II"
_CONTEXT_BITS = 19
# Ids and counts use ID_BITS bits each, so three fit in a 64-bit word and need one memory access.
_MASK = (1 << ID_BITS) - 1
# The highest value is the escape symbol, used for any id that the context does not predict.
_OTHER = _MASK
_PROBABILITY_BITS = 16
_WORD = 1 << 32
# Refit the model after these steps. Updates become less frequent as it converges.
_MODEL_UPDATE_STEPS = (1, 6, 24, 80, 224)

_ALL = slice(None)
_Lanes = slice | np.ndarray


def compress(ids: np.ndarray) -> bytes:
    """Compress token ids, which must be between 0 and ``2**ID_BITS - 2`` inclusive."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > _OTHER or ids.min(initial=0) < 0:
        raise ValueError(f"token ids must be from 0 to {_OTHER - 1}")
    n_steps, n_lanes = _lane_shape(len(ids))
    history = np.zeros((2 + n_steps, n_lanes), np.int32)
    history[2:] = (
        np.pad(ids, (0, n_steps * n_lanes - len(ids))).reshape(n_lanes, n_steps).T
    )
    encoder = _Encoder(*history.shape)
    for start, end in _model_intervals(history):
        models = _fit_context_models(history[:start])
        for step in range(start, end):
            lanes, (second_last, last, current) = _ALL, history[step - 2 : step + 1]
            for model in models:
                totals, starts, sizes, found = model.intervals(
                    second_last, last[lanes], current[lanes]
                )
                encoder.narrow(lanes, totals, starts, sizes)
                lanes = _select_lanes(lanes, ~found)
            literal_ids = current[lanes].astype(np.int64)
            encoder.narrow(lanes, np.int64(alphabet_size), literal_ids, np.int64(1))
    return struct.pack(_HEADER, len(ids), alphabet_size) + encoder.finish()


def decompress(data: bytes) -> np.ndarray:
    """Decode the output of :func:`compress` into an int32 array of token ids."""
    n_ids, alphabet_size = struct.unpack_from(_HEADER, data)
    n_steps, n_lanes = _lane_shape(n_ids)
    history = np.zeros((2 + n_steps, n_lanes), np.int32)
    decoder = _Decoder(data[struct.calcsize(_HEADER) :], n_lanes)
    for start, end in _model_intervals(history):
        models = _fit_context_models(history[:start])
        for step in range(start, end):
            lanes, (second_last, last, current) = _ALL, history[step - 2 : step + 1]
            for model in models:
                bases, totals, _ = _unpack(
                    model.rows.take(model.contexts(second_last, last[lanes]))
                )
                offsets, sizes, ids = _unpack(
                    model.entries_at(bases + decoder.slots(lanes, totals))
                )
                decoder.narrow(lanes, offsets - bases, sizes)
                current[lanes] = ids
                lanes = _select_lanes(lanes, ids == _OTHER)
            current[lanes] = literal_ids = decoder.slots(lanes, np.int64(alphabet_size))
            decoder.narrow(lanes, literal_ids, np.int64(1))
    return history[2:].T.ravel()[:n_ids]


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return ``(n_steps, n_lanes)`` for a block. Both are odd to avoid row cache conflicts."""
    n_lanes = -(-n_ids // LANE_LENGTH) | 1
    return -(-n_ids // n_lanes) | 1, n_lanes


def _model_intervals(history: np.ndarray) -> pairwise:
    """Return the row ranges between model updates. The first two rows are context only."""
    return pairwise(
        [
            2,
            *(2 + step for step in _MODEL_UPDATE_STEPS if 2 + step < len(history)),
            len(history),
        ]
    )


def _fit_context_models(history: np.ndarray) -> list["_Order"]:
    """Return one model per order, highest first, fitted on as many recent ids as a count holds."""
    shifted_views = history[:-2], history[1:-1], history[2:]
    second_last, last, ids = (view.ravel()[1 - _MASK :] for view in shifted_views)
    models: list[_Order] = []
    for order in range(3 if len(ids) else 0):
        models.insert(
            0, _Order(order, second_last, last, ids, models[0] if models else None)
        )
    return models


class _Order:
    """Frequency tables for all contexts of one order.

    Each context has a contiguous range of slots. Escape slots come first, and the rest are divided
    among the ids seen more than once in that context. A context's row packs its first slot, total
    size and escape size; an entry packs its first slot, size and id.
    """

    def __init__(
        self,
        order: int,
        second_last: np.ndarray,
        last: np.ndarray,
        ids: np.ndarray,
        backoff_model: "_Order | None",
    ):
        self._length = order
        ngrams, counts = self._count(second_last, last, ids)
        context_starts = _run_starts(ngrams >> 2 * ID_BITS)
        contexts = ngrams.take(context_starts) >> 2 * ID_BITS
        n_distinct = np.diff(context_starts, append=len(ngrams))
        totals = (
            np.diff(sizes_to_offsets(counts).take(context_starts), append=len(ids)) + 1
        )

        # Absolute discounting: subtract 1 from each count and redistribute it via the lower orders.
        repeated_idx = np.flatnonzero(counts > 1)
        context_idx = (
            np.arange(len(context_starts)).repeat(n_distinct).take(repeated_idx)
        )
        boundaries = sizes_to_offsets(
            np.bincount(context_idx, minlength=len(context_starts))
        )
        (_, ids, last), sizes = (
            _unpack(ngrams.take(repeated_idx)),
            counts.take(repeated_idx) - 1,
        )
        if backoff_model is not None:
            backoff_totals, _, backoff_sizes, found = backoff_model.intervals(
                last, last, ids
            )
            probs = (backoff_sizes * found << _PROBABILITY_BITS) // backoff_totals
            # Probabilities sum to more than 1 only when two contexts hash to the same index.
            normalizers = np.maximum(
                np.diff(sizes_to_offsets(probs).take(boundaries)),
                1 << _PROBABILITY_BITS,
            )
            sizes += (
                n_distinct.take(context_idx) * probs // normalizers.take(context_idx)
            )
        cumulative_sizes = sizes_to_offsets(sizes)
        escape_sizes = totals - np.diff(cumulative_sizes.take(boundaries))

        # All unseen contexts share slot 0, an escape that costs no bits to encode.
        self._bases = sizes_to_offsets(totals) + 1
        self.rows = np.full(1 << _CONTEXT_BITS if order else 1, _pack(0, 1, 1))
        self.rows[contexts] = _pack(self._bases[:-1], totals, escape_sizes)
        self._others = np.append(
            _pack(self._bases[:-1], escape_sizes, _OTHER), _pack(0, 1, _OTHER)
        )
        self._entries = _pack(
            cumulative_sizes[:-1] + np.cumsum(escape_sizes).take(context_idx) + 1,
            sizes,
            ids,
        )
        self._keys = ngrams.take(repeated_idx) >> ID_BITS
        self._by_hash = self._by_slot = None

    def contexts(self, second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the context index for each pair of preceding ids."""
        if self._length < 2:
            return (last & ((1 << _CONTEXT_BITS * self._length) - 1)).astype(np.int64)
        hashes = second_last * np.int32(0x2545F491) + last * np.int32(0x61C88647)
        return (hashes.view(np.uint32) >> (32 - _CONTEXT_BITS)).astype(np.int64)

    def intervals(
        self, second_last: np.ndarray, last: np.ndarray, ids: np.ndarray
    ) -> tuple:
        """Return each id's context total, interval start and size, and whether it has an entry.

        On a hash collision only the larger entry is found. The smaller one costs a few extra
        bits but still decodes correctly, since any id can be encoded through the escape interval.
        """
        hash_bits = len(self._keys).bit_length() + 2
        if self._by_hash is None:
            offsets, sizes, entry_ids = _unpack(self._entries)
            self._by_hash = np.full(1 << hash_bits, _OTHER, np.int64)
            size_first_entries = (
                sizes << 2 * ID_BITS + 1 | offsets << ID_BITS | entry_ids
            ).view(np.uint64)
            np.maximum.at(
                self._by_hash.view(np.uint64),
                _hash(self._keys, hash_bits),
                size_first_entries,
            )
        contexts = self.contexts(second_last, last)
        bases, totals, escape_sizes = _unpack(self.rows.take(contexts))
        entries = self._by_hash.take(_hash(contexts << ID_BITS | ids, hash_bits))
        starts = (entries >> ID_BITS & 2 * _MASK + 1) - bases
        found = (entries & _MASK == ids) & (
            starts.view(np.uint64) < totals.view(np.uint64)
        )
        found_mask = -found.astype(np.int64)
        sizes = escape_sizes + (
            (entries >> 2 * ID_BITS + 1 & _MASK) - escape_sizes & found_mask
        )
        return totals, starts & found_mask, sizes, found

    def entries_at(self, slots: np.ndarray) -> np.ndarray:
        """Return the entry containing each slot.

        Uses a rank directory: for every 32 slots, one word holds a bitmap of entry starts and the
        number of preceding entries. Unlike a full per-slot table, this fits in the CPU cache.
        """
        if self._by_slot is None:
            entries = np.sort(
                np.concatenate([self._entries, self._others]).view(np.uint64)
            )
            is_start = np.zeros(self._bases[-1] // 32 * 32 + 32, bool)
            is_start[(entries >> 2 * ID_BITS).view(np.int64)] = True
            bitmaps = np.packbits(is_start, bitorder="little").view("<u4")
            prev_entry_idx = sizes_to_offsets(np.bitwise_count(bitmaps))[:-1] - 1
            self._by_slot = entries.view(np.int64), prev_entry_idx << 32 | bitmaps
        entries, rank_directory = self._by_slot
        words = rank_directory.take(slots >> 5)
        prefix_bits = (words << 63 - (slots & 31)).view(np.uint64)
        return entries.take((words >> 32) + np.bitwise_count(prefix_bits))

    def _count(
        self, second_last: np.ndarray, last: np.ndarray, ids: np.ndarray
    ) -> tuple:
        """Return sorted distinct (context, id) pairs, packed with a preceding id, and counts."""
        if self._length == 0:
            counts = np.bincount(ids)
            return np.flatnonzero(counts) << ID_BITS, counts[counts > 0]
        ngrams = self.contexts(second_last, last)
        for field in (ids, last):
            ngrams <<= ID_BITS
            ngrams |= field
        ngrams.sort()
        group_starts = _run_starts(ngrams >> ID_BITS)
        return ngrams.take(group_starts), np.diff(group_starts, append=len(ngrams))


def _pack(
    offset: np.ndarray | int, count: np.ndarray | int, low_bits: np.ndarray | int
) -> np.ndarray:
    return offset << 2 * ID_BITS | count << ID_BITS | low_bits


def _unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    high_bits = (words.view(np.uint64) >> 2 * ID_BITS).view(np.int64)
    return high_bits, words >> ID_BITS & _MASK, words & _MASK


def _hash(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - bits)).view(
        np.int64
    )


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    )


def _select_lanes(lanes: _Lanes, mask: np.ndarray) -> np.ndarray:
    indices = mask.nonzero()[0]
    return indices if isinstance(lanes, slice) else lanes.take(indices)


class _Encoder:
    """Range encoder with a 64-bit range per lane, which emits words to keep at least 32 bits."""

    def __init__(self, n_steps: int, n_lanes: int):
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = ~self._low
        # Each id narrows the range at most four times, emitting at most one word each time.
        self._words = np.zeros((4 * n_steps, n_lanes), np.uint32)
        self._next = np.arange(n_lanes)

    def narrow(
        self, lanes: _Lanes, totals: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Narrow each lane's range to slots ``[starts, starts + sizes)`` out of ``totals``."""
        slot_widths = self._range[lanes] // totals.view(np.uint64)
        increments = slot_widths * starts.view(np.uint64)
        self._low[lanes] = low = self._low[lanes] + increments
        self._range[lanes] = ranges = slot_widths * sizes.view(np.uint64)
        words = self._words.ravel()
        carry_positions = self._next.take(_select_lanes(lanes, low < increments))
        while len(carry_positions):
            carry_positions -= len(self._low)
            words[carry_positions] = updated_words = words.take(carry_positions) + 1
            carry_positions = carry_positions[updated_words == 0]
        self._shift(_select_lanes(lanes, ranges < _WORD))

    def finish(self) -> bytes:
        """Flush and return the per-lane word counts, then the words interleaved across lanes."""
        for _ in range(2):
            self._shift(np.arange(len(self._low)))
        word_counts = self._next // len(self._low)
        words = self._words[: word_counts.max()][_written_mask(word_counts)]
        return word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()

    def _shift(self, lanes: np.ndarray) -> None:
        low = self._low.take(lanes)
        positions = self._next.take(lanes)
        self._words.ravel()[positions] = (low >> 32).astype(np.uint32)
        self._next[lanes] = positions + len(self._low)
        self._low[lanes] = low << 32
        self._range[lanes] = self._range.take(lanes) << 32


class _Decoder:
    """Decoder for :class:`_Encoder` that tracks each lane's code relative to its lower bound."""

    def __init__(self, data: bytes, n_lanes: int):
        is_written = _written_mask(np.frombuffer(data, "<u2", n_lanes))
        self._words = np.zeros(is_written.shape, np.uint32)
        self._words[is_written] = np.frombuffer(data, "<u4", offset=2 * n_lanes)
        self._above = self._words[0].astype(np.uint64) << 32 | self._words[1]
        self._range = ~np.zeros(n_lanes, np.uint64)
        self._next = np.arange(n_lanes) + 2 * n_lanes

    def slots(self, lanes: _Lanes, totals: np.ndarray) -> np.ndarray:
        """Divide each lane's range into ``totals`` slots and return the one containing its code."""
        self._units = self._range[lanes] // totals.view(np.uint64)
        return (self._above[lanes] // self._units).view(np.int64)

    def narrow(self, lanes: _Lanes, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Narrow each range to ``[starts, starts + sizes)`` of the last :meth:`slots` division."""
        self._above[lanes] -= self._units * starts.view(np.uint64)
        self._range[lanes] = ranges = self._units * sizes.view(np.uint64)
        lanes = _select_lanes(lanes, ranges < _WORD)
        positions = self._next.take(lanes)
        self._above[lanes] = self._above.take(lanes) << 32 | self._words.take(positions)
        self._range[lanes] = self._range.take(lanes) << 32
        self._next[lanes] = positions + len(self._range)


def _written_mask(word_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the populated cells in a word buffer with one column per lane."""
    return np.arange(word_counts.max())[:, None] < word_counts
