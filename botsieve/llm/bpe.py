"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

The library is only used for normalisation and pre-tokenization. The backtracking encoder produces
the ids, and decoding looks up each id's bytes in an offset table. Neither requires a shuffle.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from botsieve.llm.backtracking import BacktrackingEncoder
from botsieve.llm.batches import (
    SLICE_BYTES,
    map_batches,
    sizes_to_offsets,
    cache_per_worker,
    slice_text_batches,
    to_list_array,
    to_objects,
    weighted_ranges,
)
from botsieve.llm.corpus import select_id_and_text
from botsieve.llm.segments import SegmentCache, cached_encoder, read_tokenizer

# Smaller than usual because each worker also holds the encoder's lookup tables.
_SEGMENT_CACHE_SIZE = 300_000


def encode(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, plus ``decoded`` text if ``with_decoded``.

    Special tokens are not added, but any already in the text are encoded. Null or empty text
    produces no ids, and long text is not truncated. Duplicate rows and null document ids are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(tokenizer_file)
    get_encoder = cache_per_worker(spark, _backtracking_encoder, definition)
    get_decoder = cache_per_worker(spark, OffsetTable, definition)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": get_encoder().token_ids(batch["text"]),
            }
            if with_decoded:
                columns["decoded"] = get_decoder().decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_batches(select_id_and_text(docs), encode_batches, schema)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of each row's ``ids``, including special tokens.

    Null and unknown token ids are skipped, and a null list decodes to an empty string.
    """
    get_decoder = cache_per_worker(
        encoded.sparkSession, OffsetTable, read_tokenizer(tokenizer_file)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in weighted_ranges(_lengths(batch["ids"]), SLICE_BYTES // 4):
                decoded = get_decoder().decode(batch["ids"][start:end])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "decoded": decoded}
                )

    typed = encoded.select(
        encoded["doc_id"].cast("bigint"), encoded["ids"].cast("array<int>")
    )
    return map_batches(typed, decode_batches, "doc_id bigint, decoded string")


class OffsetTable:
    """Decoding table that stores all token bytes in one buffer, with offsets indexed by id."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        token_texts = {token: text for text, token in config["model"]["vocab"].items()}
        token_texts |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._byte_level = config["decoder"] is not None
        if self._byte_level and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("only the byte-level decoder, or none, is supported")
        pieces = _byte_level_pieces(token_texts) if self._byte_level else token_texts
        # Arrow binary arrays already use this layout. The last entry is a sentinel for unknown ids.
        self._pieces = pa.array(
            map(pieces.get, range(max(token_texts) + 2)), pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids. If no decoder is configured, join the tokens with spaces."""
        offsets = sizes_to_offsets(_lengths(id_lists))
        unknown_id = len(self._pieces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
        pieces = self._pieces.take(np.minimum(ids, unknown_id))
        if pieces.null_count:
            offsets = sizes_to_offsets(
                pieces.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            pieces = pieces.drop_null()
        if not self._byte_level:
            return pc.binary_join(to_list_array(offsets, pieces), b" ").cast(
                pa.string()
            )
        joined = to_objects(pc.binary_join(to_list_array(offsets, pieces), b""))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _backtracking_encoder(definition: str) -> SegmentCache:
    encoder = BacktrackingEncoder(json.loads(definition)["model"])
    return cached_encoder(
        Tokenizer.from_str(definition), encoder.encode, _SEGMENT_CACHE_SIZE
    )


def _byte_level_pieces(token_texts: dict[int, str]) -> dict[int, bytes]:
    """Invert the byte-to-Unicode mapping: printable bytes are unchanged, others start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    byte_map = {chr(byte): byte for byte in printable}
    byte_map |= {chr(0x100 + index): byte for index, byte in enumerate(remapped)}
    return {
        token: (
            bytes(map(byte_map.get, text))
            if byte_map.keys() >= set(text)
            else text.encode()
        )
        for token, text in token_texts.items()
    }


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
