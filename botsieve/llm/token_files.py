"""Store a corpus as compressed token ID files, sorted by ``doc_id``.

A token folder contains ``shards/part-<n>.tok`` and ``index``. A shard is a sequence of blocks, each
of which can be validated and decoded independently. All numbers are little-endian:

====== ==========================================================================================
bytes  content
====== ==========================================================================================
4      ``TOK1``
4, 4   sizes of the document table and the payload
4, 4   CRC-32 of the table plus payload, and CRC-32 of the decoded IDs as 32-bit integers
...    document table: three zlib-compressed rows of int64 (ID validity flag, ID, token count)
...    payload: token IDs of the block's documents, encoded by :mod:`botsieve.llm.range_coder`
====== ==========================================================================================

The index is a Parquet table with each block's location and global token offset. It is written
last, so its presence marks the folder as complete.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from botsieve.llm.batches import (
    from_bytes,
    list_view,
    map_batches,
    sizes_to_offsets,
    cache_per_worker,
    slice_text_batches,
    to_list_array,
)
from botsieve.llm.corpus import select_id_and_text, materialize
from botsieve.llm.files import open_input, task_output
from botsieve.llm.range_coder import compress, decompress
from botsieve.llm.segments import SegmentCache, cached_encoder, read_tokenizer
from botsieve.operators.running import with_running_totals
from botsieve.storage.folders import resolve_output_folder, qualify_path

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 4

_MAGIC = b"TOK1"
_HEADER = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_SCHEMA = (
    "file string, offset bigint, size bigint, n_docs bigint, n_tokens bigint"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the result to a new token folder.

    A null or empty text yields only ``end_id``. Documents are never split across blocks, so a long
    document can push its block past ``block_tokens``. All rows are written, including duplicates.
    Null IDs sort first, and rows with the same ID are ordered by text hash. Other columns are
    ignored. Empty input produces an empty index and no shards.
    """
    spark = docs.sparkSession
    folder = qualify_path(
        spark, resolve_output_folder(spark, folder, new=["shards", "index"])
    )
    get_encoder = cache_per_worker(
        spark, _library_encoder, read_tokenizer(tokenizer_file)
    )

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, ids = list_view(get_encoder().token_ids(batch["text"]))
        ids_with_eos = to_list_array(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_batches = _rebatch_by_tokens(
            map(tokenize, slice_text_batches(batches)), block_tokens
        )
        if (first_batch := next(token_batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.tok"
        index_rows = []
        with task_output(f"{folder}/shards", file_name) as shard:
            for batch in chain([first_batch], token_batches):
                location = {
                    "file": file_name,
                    "offset": shard.tell(),
                    "size": shard.write(_pack_block(batch)),
                }
                counts = {"n_docs": len(batch), "n_tokens": len(batch["ids"].flatten())}
                index_rows.append(location | counts)
        yield pa.RecordBatch.from_pylist(index_rows)

    # Include the text hash to spread a skewed doc_id across multiple range partitions.
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = materialize(map_batches(sorted_docs, write_shard, _BLOCK_SCHEMA))
    blocks_with_totals = with_running_totals(
        blocks.withColumn("corpus", F.lit(0)),
        ["corpus"],
        ["file", "offset"],
        {"end": F.col("n_tokens")},
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    blocks_with_totals.select(*blocks.columns, start).write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is set.
    The read fails if a block is corrupt.
    """
    shards_path = f"{qualify_path(spark, folder)}/shards"

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input(f"{shards_path}/{block['file']}") as shard:
                content = shard.read_at(block["size"], block["offset"])
            doc_ids, offsets, ids = _unpack_block(
                content, f"{block['file']} at {block['offset']}"
            )
            ids_column = (
                from_bytes(4 * offsets, ids, text=False)
                if packed
                else to_list_array(offsets, ids)
            )
            columns = [
                doc_ids,
                block["start"] + offsets[:-1],
                np.diff(offsets),
                ids_column,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    index = spark.read.schema(f"{_BLOCK_SCHEMA}, start bigint").parquet(
        f"{folder}/index"
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, index.count() // BLOCKS_PER_TASK
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    return index.repartitionByRange(n_partitions, "start").mapInArrow(
        read_blocks, schema
    )


def _library_encoder(definition: str) -> SegmentCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenize = tokenizer.model.tokenize
    return cached_encoder(
        tokenizer, lambda pre_token: [token.id for token in tokenize(pre_token)]
    )


def _rebatch_by_tokens(
    batches: Iterable[pa.RecordBatch], target_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting each batch as soon as it has at least ``target_tokens`` tokens."""
    buffer, remaining = [], target_tokens
    for batch in batches:
        while len(batch):
            offsets, _ = list_view(batch["ids"])
            n_rows = min(int(np.searchsorted(offsets, remaining)), len(batch))
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining = remaining - offsets[n_rows]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], target_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_block(documents: pa.RecordBatch) -> bytes:
    doc_ids, (offsets, ids) = documents["doc_id"], list_view(documents["ids"])
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    rows = np.array([has_id, doc_ids.fill_null(0).to_numpy(), np.diff(offsets)], "<i8")
    table = zlib.compress(rows)
    payload = compress(ids)
    checksums = zlib.crc32(table + payload), zlib.crc32(ids.astype("<i4", copy=False))
    return (
        struct.pack(_HEADER, _MAGIC, len(table), len(payload), *checksums)
        + table
        + payload
    )


def _unpack_block(
    block: bytes, location: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Validate a block and return its document IDs, token offsets and token IDs."""
    header = block[:_HEADER_BYTES].ljust(_HEADER_BYTES)
    body = block[_HEADER_BYTES:]
    magic, table_size, payload_size, body_checksum, ids_checksum = struct.unpack(
        _HEADER, header
    )
    if (magic, table_size + payload_size, body_checksum) != (
        _MAGIC,
        len(body),
        zlib.crc32(body),
    ):
        raise ValueError(f"the token block in {location} is damaged")
    ids = decompress(body[table_size:]).astype("<i4", copy=False)
    if zlib.crc32(ids) != ids_checksum:
        raise ValueError(
            f"the token block in {location} does not decode to the ids written"
        )
    table = np.frombuffer(zlib.decompress(body[:table_size]), "<i8")
    has_id, doc_ids, sizes = table.reshape(3, -1)
    return pa.array(doc_ids, mask=has_id == 0), sizes_to_offsets(sizes), ids
