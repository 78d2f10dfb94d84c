"""Language-agnostic, document-level features that distinguish prose from low-quality text.

Every signal is in [0, 1] by construction, so no corpus statistics are needed for scaling.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from botsieve.llm.batches import byte_view, sizes_to_offsets
from botsieve.llm.words import ngram_hashes, find_runs, span_hashes

SIGNALS = (
    "is_blank",
    "shortness",
    "word_length",
    "capital_bytes",
    "digit_bytes",
    "symbol_bytes",
    "punctuation_bytes",
    "words_without_letters",
    "words_in_capitals",
    "words_ending_in_symbol",
    "words_ending_in_repeated_mark",
    "words_like_the_last",
    "repeated_pairs",
    "repeated_phrases",
    "repeated_lines",
    "lines_per_word",
    "unfinished_lines",
)

# One bit flag per character class. Non-ASCII bytes are treated as caseless letters.
_SPACE, _SMALL, _CAPITAL, _WIDE, _DIGIT, _PUNCTUATION, _SYMBOL = (
    1 << bit for bit in range(7)
)
_CHAR_CLASS_MEMBERS = {
    _SPACE: string.whitespace,
    _SMALL: string.ascii_lowercase,
    _CAPITAL: string.ascii_uppercase,
    _WIDE: "".join(map(chr, range(0x80, 0x100))),
    _DIGIT: string.digits,
    _PUNCTUATION: ".,;:!?'\"()-",
}
_BYTE_CLASSES = bytes(
    next(
        (flag for flag, members in _CHAR_CLASS_MEMBERS.items() if chr(byte) in members),
        _SYMBOL,
    )
    for byte in range(256)
)
_LONG_WORD = 32
_PHRASE_WORDS = 5


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` per text. Words are delimited by whitespace."""
    offsets, data = byte_view(pc.binary_join_element_wise(texts, "", "\n"))
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    starts, ends = find_runs(byte_classes != _SPACE)
    word_offsets = np.searchsorted(starts, offsets)
    word_hashes = span_hashes(data, starts, ends)
    word_classes = np.bitwise_or.reduceat(byte_classes, starts)
    last_class = byte_classes[ends - 1]
    line_starts, line_ends = find_runs((data != ord("\n")) & (data != ord("\r")))
    line_offsets = np.searchsorted(line_starts, offsets)
    n_words = np.diff(word_offsets)

    def byte_ratio(flag: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == flag), offsets)
        ) / np.diff(offsets)

    ends_in_punct_or_symbol = last_class >= _PUNCTUATION
    repeats_previous = word_hashes == np.roll(word_hashes, 1)
    repeats_previous[word_offsets[:-1][n_words > 0]] = False
    signals = {
        "is_blank": n_words == 0,
        "shortness": 1 / np.sqrt(1 + n_words),
        "word_length": _mean_per_text(
            word_offsets, np.minimum(ends - starts, _LONG_WORD)
        )
        / _LONG_WORD,
        "capital_bytes": byte_ratio(_CAPITAL),
        "digit_bytes": byte_ratio(_DIGIT),
        "symbol_bytes": byte_ratio(_SYMBOL),
        "punctuation_bytes": byte_ratio(_PUNCTUATION),
        "words_without_letters": _mean_per_text(
            word_offsets, word_classes & (_SMALL | _CAPITAL | _WIDE) == 0
        ),
        "words_in_capitals": _mean_per_text(
            word_offsets, word_classes & (_SMALL | _CAPITAL) == _CAPITAL
        ),
        "words_ending_in_symbol": _mean_per_text(word_offsets, last_class == _SYMBOL),
        "words_ending_in_repeated_mark": _mean_per_text(
            word_offsets, ends_in_punct_or_symbol & (data[ends - 1] == data[ends - 2])
        ),
        "words_like_the_last": _mean_per_text(word_offsets, repeats_previous),
        "repeated_pairs": _duplicate_ratio(*ngram_hashes(word_offsets, word_hashes, 2)),
        "repeated_phrases": _duplicate_ratio(
            *ngram_hashes(word_offsets, word_hashes, _PHRASE_WORDS)
        ),
        "repeated_lines": _duplicate_ratio(
            line_offsets, span_hashes(data, line_starts, line_ends)
        ),
        "lines_per_word": np.minimum(np.diff(line_offsets) / np.maximum(n_words, 1), 1),
        "unfinished_lines": _mean_per_text(
            line_offsets, byte_classes[line_ends - 1] & (_PUNCTUATION | _WIDE) == 0
        ),
    }
    return np.stack([signals[name] for name in SIGNALS], axis=1).astype(np.float32)


def _mean_per_text(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the mean of each text's values, or 0 if it has none."""
    return np.diff(sizes_to_offsets(values)[offsets]) / np.maximum(np.diff(offsets), 1)


def _duplicate_ratio(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in that text."""
    index_bits = len(offsets).bit_length()
    text_prefixes = np.arange(len(offsets) - 1, dtype=np.uint64) << 64 - index_bits
    sorted_keys = np.sort(text_prefixes.repeat(np.diff(offsets)) | hashes >> index_bits)
    return _mean_per_text(
        offsets, np.concatenate([[False], sorted_keys[1:] == sorted_keys[:-1]])
    )
