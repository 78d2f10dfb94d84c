"""Segment-level caching, so that each distinct text segment is tokenized once.

Texts are split into segments, roughly words with their leading space, at boundaries where the
tokenizer would split anyway. Most segments in a batch are duplicates, and most distinct ones are
already cached from earlier batches, so little text reaches the tokenizer.
"""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from botsieve.llm.batches import byte_view, from_bytes, to_list_array, to_objects

# Each entry takes about 150 bytes, and every Python worker has its own cache.
SEGMENT_CACHE_SIZE = 1_200_000
MAX_CACHED_SEGMENT_LENGTH = 40

# Latin, Greek and Cyrillic letters are below this code point; normalization never merges them.
_ALPHABETS_END = 0x530
# Covers every type of segment boundary and near miss, to check that a tokenizer is compatible.
_PROBE_TEXT = "One two,  three.\n\nIt's 4.5 \n é  x.y, z...\n!\n  'll \t a \u0301"
_WIDE_SPACES = [chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()] + [
    "\u180e"
]
_WIDE_SPACE_ENDS = [
    int.from_bytes(space.encode()[-2:], "big") for space in _WIDE_SPACES
]
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def read_tokenizer(path: str) -> str:
    """Load a ``tokenizers`` file and return its JSON with truncation and padding disabled.

    Raises ``ValueError`` if encoding a probe text by segment differs from encoding it whole.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = "  ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    _, segments = split_segments(pa.array([probe]))
    expected_ids, *ids_per_segment = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *to_objects(segments)]
    )
    if expected_ids != [token_id for ids in ids_per_segment for token_id in ids]:
        raise ValueError(f"the tokens of {path} span words, which is not supported")
    return tokenizer.to_str()


def split_segments(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts losslessly and return the per-text offsets and the flat array of segments.

    A segment starts at a space or newline that follows a non-whitespace character, or at a
    period or comma that follows an ASCII letter.
    """
    offsets, data = byte_view(texts)
    is_start = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_bytes = data.take(space_positions - 1, mode="clip")
    is_start[space_positions] = prev_bytes > ord(" ")
    after_multibyte = space_positions[prev_bytes >= 0x80]
    prev_byte_pairs = (
        data.take(after_multibyte - 2, mode="clip").astype(np.int32) << 8
        | data[after_multibyte - 1]
    )
    is_start[after_multibyte] = ~np.isin(prev_byte_pairs, _WIDE_SPACE_ENDS)
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_start[punct_positions] = _IS_LETTER[data.take(punct_positions - 1, mode="clip")]
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    return np.searchsorted(boundaries, offsets), from_bytes(boundaries, data)


class PreTokenizer:
    """Runs the stages before a tokenizer's model: added-token matching, normalizing, splitting."""

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder()
        if tokenizer.pre_tokenizer is None or any(
            token.single_word or (token.normalized and tokenizer.normalizer is not None)
            for token in added_tokens.values()
        ):
            raise ValueError(
                "a pre-tokenizer is needed, and added tokens must match literally"
            )
        self._added_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        normalizer = tokenizer.normalizer
        self._normalize = str if normalizer is None else normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        # Fast path: most segments are a space plus letters, so precompute each character's mapping.
        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        char_map = {letter: self._spelling("a", letter) for letter in letters}
        char_map = {letter: mapped for letter, mapped in char_map.items() if mapped}
        self._is_plain = re.compile(f" ?[{''.join(char_map)}]+").fullmatch
        self._spellings = str.maketrans(char_map | {" ": self._spelling("", " ")})
        if self._spellings[ord(" ")] is None:
            raise ValueError("a blank must be dropped, or be part of the word after it")

    def split(self, text: str) -> list[str | int]:
        """Split a text into pre-tokens, replacing each added token with its id."""
        if self._is_plain(text):
            return [text.translate(self._spellings)]
        pre_tokens: list[str | int] = []
        for i, part in enumerate(self._added.split(text)):
            pre_tokens += (
                [self._added_ids[part]] if i % 2 else self._split_ordinary(part)
            )
        return pre_tokens

    def _split_ordinary(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._split(self._normalize(text))]

    def _spelling(self, prefix: str, character: str) -> str | None:
        """Return a character's representation in a pre-token, or None if it splits the word."""
        first, *rest = self._split_ordinary(f"{prefix}{character}a")
        return None if rest else first[len(prefix) : -1]


class SegmentCache:
    """Caches the bytes returned by ``compute`` for up to roughly ``capacity`` segments."""

    def __init__(self, compute: Callable[[str], bytes], capacity: int):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def look_up(self, distinct_segments: pa.Array) -> pa.Array:
        """Return the bytes for each segment, computing them on a cache miss."""
        cache = self._known
        segments = to_objects(distinct_segments)
        results = list(map(cache.get, segments))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        # Evict the newest entries (LIFO), since frequent segments tend to be cached first.
        for _ in range(
            min(len(cache), len(cache) + len(miss_indices) - self._capacity)
        ):
            cache.popitem()
        for i in miss_indices:
            segment = segments[i]
            results[i] = result = self._compute(segment)
            if len(segment) <= MAX_CACHED_SEGMENT_LENGTH:
                cache[segment] = result
        return pa.array(results, pa.binary())

    def token_ids(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, interpreting the bytes of each segment as int32 ids."""
        segment_offsets, segments = split_segments(texts)
        encoded = segments.dictionary_encode()
        offsets, data = byte_view(
            self.look_up(encoded.dictionary).take(encoded.indices)
        )
        return to_list_array(offsets[segment_offsets] // 4, data.view(np.int32))


def cached_encoder(
    tokenizer: Tokenizer,
    encode: Callable[[str], Iterable[int]],
    capacity: int = SEGMENT_CACHE_SIZE,
) -> SegmentCache:
    """Build a cache of token ids per segment, where ``encode`` maps one pre-token to its ids."""
    split = PreTokenizer(tokenizer).split

    def encode_segment(segment: str) -> bytes:
        ids = array("i")
        for part in split(segment):
            ids.extend([part] if isinstance(part, int) else encode(part))
        return ids.tobytes()

    return SegmentCache(encode_segment, capacity)
