"""Count tokens per document without materializing the token sequences.

A tokenizer never merges across pre-tokens, so a document's token count is the sum of frequency
times subword piece count over its distinct pre-tokens. Piece counts are computed once per
distinct pre-token in the corpus.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from botsieve.llm.batches import (
    list_view,
    map_batches,
    cache_per_worker,
    slice_text_batches,
    to_list_array,
    to_objects,
)
from botsieve.llm.corpus import select_key_and_text, materialize
from botsieve.llm.segments import (
    PreTokenizer,
    SegmentCache,
    read_tokenizer,
    split_segments,
)

BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 32
_SEGMENT_CACHE_SIZE = 600_000
# Sentinel bytes that never occur in UTF-8: a pre-token separator and an added-token placeholder.
_SEPARATOR = b"\xff"
_ADDED_TOKEN_MARKER = b"\xfe"
_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, matching ``tokenizers``.

    Piece counts for the most frequent pre-tokens are broadcast, up to ``broadcast_bytes``. Only
    the remaining pre-tokens go through a shuffle join, which keeps it small and avoids key skew.

    Null texts are treated as empty and have zero tokens; long texts are not truncated. Rows are
    deduplicated by id and text, a null id is treated as a regular id, and other columns are
    ignored. Empty input produces an empty result.
    """
    definition = read_tokenizer(tokenizer_file)
    get_splitter = cache_per_worker(docs.sparkSession, _cached_splitter, definition)
    texts = select_key_and_text(docs).select("key.*", "text")
    piece_counts = materialize(
        _with_piece_counts(_corpus_frequencies(texts, get_splitter), definition)
    )
    is_common = F.col("use_class") >= _min_broadcast_class(
        piece_counts, broadcast_bytes
    )
    common_df, rare_df = (
        piece_counts.filter(condition).drop("use_class")
        for condition in (is_common, ~is_common)
    )

    unmatched_pre_token = F.when(F.col("n_pieces").isNull(), F.col("pre_token")).alias(
        "pre_token"
    )
    partial_counts = (
        _document_frequencies(texts, get_splitter)
        .join(F.broadcast(common_df), "pre_token", "left")
        .groupBy(*_DOCUMENT_KEY_COLUMNS, unmatched_pre_token)
        .agg(
            F.sum(F.col("uses") * F.coalesce("n_pieces", F.lit(1))).alias("amount"),
            F.count("n_bytes").alias("copies"),
            F.max("n_bytes").alias("n_bytes"),
        )
    )
    # Every document has one row with a null join key. Salt it with a per-document value that
    # matches nothing, so those rows do not all land in one partition.
    salt_key = F.concat(
        F.lit(_SEPARATOR), F.unhex(F.hex(F.xxhash64(*_DOCUMENT_KEY_COLUMNS)))
    )
    salted_df = partial_counts.withColumn(
        "pre_token", F.coalesce("pre_token", salt_key)
    )
    return (
        salted_df.join(rare_df, "pre_token", "left")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.expr("sum(amount * coalesce(n_pieces, 1)) div sum(copies)").alias(
                "n_tokens"
            ),
        )
        .drop("text_hash")
    )


def _corpus_frequencies(
    texts: DataFrame, get_splitter: Callable[[], SegmentCache]
) -> DataFrame:
    """Return each distinct ``pre_token`` with its log-scale frequency bucket, ``use_class``."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            _, codes, dictionary = _pre_tokens(batch["text"], get_splitter())
            counts = np.bincount(codes, minlength=len(dictionary))
            yield pa.record_batch({"pre_token": dictionary, "uses": counts})

    batch_counts = map_batches(
        texts.select("text"), count_per_batch, "pre_token binary, uses bigint"
    )
    return batch_counts.groupBy("pre_token").agg(
        F.floor(4 * F.log2(F.sum("uses"))).alias("use_class")
    )


def _document_frequencies(
    texts: DataFrame, get_splitter: Callable[[], SegmentCache]
) -> DataFrame:
    """Count each ``pre_token`` per text as ``uses``, adding one ``n_bytes`` row per text."""

    def count_per_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            offsets, codes, dictionary = _pre_tokens(batch["text"], get_splitter())
            row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            packed_pairs, counts = np.unique(
                row_indices << 32 | codes, return_counts=True
            )
            doc_keys = batch.select(_DOCUMENT_KEY_COLUMNS)
            yield (
                doc_keys.take(packed_pairs >> 32)
                .append_column("pre_token", dictionary.take(packed_pairs & 0xFFFFFFFF))
                .append_column("uses", pa.array(counts))
                .append_column("n_bytes", pa.nulls(len(counts), pa.int64()))
            )
            yield (
                doc_keys.append_column("pre_token", pa.nulls(len(batch), pa.binary()))
                .append_column("uses", pa.repeat(0, len(batch)))
                .append_column(
                    "n_bytes", pc.binary_length(batch["text"]).cast(pa.int64())
                )
            )

    schema = (
        "doc_id bigint, text_hash bigint, pre_token binary, uses bigint, n_bytes bigint"
    )
    return map_batches(texts, count_per_document, schema)


def _with_piece_counts(pre_tokens: DataFrame, definition: str) -> DataFrame:
    get_model = cache_per_worker(
        pre_tokens.sparkSession, lambda d: Tokenizer.from_str(d).model, definition
    )

    @F.arrow_udf("int")
    def n_pieces(batch: pa.Array) -> pa.Array:
        tokenize = get_model().tokenize
        counts = (
            1 if t == _ADDED_TOKEN_MARKER else len(tokenize(t.decode()))
            for t in to_objects(batch)
        )
        return pa.array(counts, pa.int32())

    return pre_tokens.withColumn("n_pieces", n_pieces("pre_token"))


def _min_broadcast_class(piece_counts: DataFrame, byte_budget: int) -> int:
    """Return the ``use_class`` threshold at and above which pre-tokens fit in ``byte_budget``."""
    bucket_sizes = piece_counts.groupBy("use_class").agg(
        F.sum(F.length("pre_token") + _ROW_BYTES)
    )
    # Safe to collect: frequencies fit in 64 bits, so there are at most 256 buckets.
    for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        byte_budget -= size
        if byte_budget < 0:
            return bucket + 1
    return 0


def _cached_splitter(definition: str) -> SegmentCache:
    split = PreTokenizer(Tokenizer.from_str(definition)).split

    def split_segment(segment: str) -> bytes:
        parts = [
            _ADDED_TOKEN_MARKER if isinstance(part, int) else part.encode()
            for part in split(segment)
        ]
        return _SEPARATOR.join(parts)

    return SegmentCache(split_segment, _SEGMENT_CACHE_SIZE)


def _pre_tokens(
    texts: pa.Array, cache: SegmentCache
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return dictionary-encoded pre-tokens as per-text offsets, codes and the dictionary."""
    segment_offsets, segments = split_segments(texts)
    segments = segments.dictionary_encode()
    parts = pc.split_pattern(cache.look_up(segments.dictionary), _SEPARATOR)
    pre_tokens = parts.flatten().dictionary_encode()
    codes_per_segment = to_list_array(parts.offsets.to_numpy(), pre_tokens.indices)
    offsets, codes = list_view(codes_per_segment.take(segments.indices))
    return offsets[segment_offsets], codes, pre_tokens.dictionary
