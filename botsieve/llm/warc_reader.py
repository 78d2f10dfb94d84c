"""Read WARC archives in parallel, splitting large files across tasks.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, such as
a nested archive. However, each record determines the offset of the next, and the first is at
offset 0, so the reader works in three steps:

1. Each task scans one split for candidate records and computes each candidate's successor offset.
2. Pointer jumping follows those links: first within each split, until a chain exits it, and then
   across splits, in O(log n) rounds for a file with n splits.
3. Each task reads the records in its split that are reachable from offset 0. All other candidates
   are dropped.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from botsieve.llm.batches import SLICE_BYTES
from botsieve.llm.corpus import materialize
from botsieve.llm.files import open_input
from botsieve.llm.warc_records import (
    GZIP_MAGIC,
    WARC_MAGIC,
    Reader,
    gzip_member_end,
    parse_record,
    plain_record_end,
)
from botsieve.storage.folders import checkpoint

SPLIT_BYTES = 4 << 20
SPLITS_PER_TASK = 16

_CANDIDATE_SCHEMA = """
    path string, length bigint, split bigint,
    offsets array<bigint>, successors array<bigint>, exits array<bigint>
"""
_RECORD_SCHEMA = """
    path string, offset bigint, record_type string, record_id string, target_uri string,
    headers map<string, string>, payload binary
"""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` records from a file, folder or glob pattern.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``target_uri``,
    ``headers`` (keyed by lowercase name) and ``payload`` (with any HTTP header stripped).

    The read fails if a file is corrupt or truncated. If ``strict`` is false, the records before
    the corruption are returned instead. Empty files yield no records.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    last_split = F.expr(f"(length - 1) div {split_bytes}").alias("last")
    files = checkpoint(files.where("length > 0").select("path", "length", last_split))
    n_splits, max_split_index = files.agg(
        F.sum(F.col("last") + 1), F.max("last")
    ).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, (n_splits or 0) // SPLITS_PER_TASK
    )
    splits = files.select(
        "path", "length", F.explode(F.sequence(F.lit(0), "last")).alias("split")
    )

    candidates = materialize(
        _find_candidates(splits.repartition(n_partitions), split_bytes)
    )
    entry_offsets = _find_entry_offsets(
        candidates, files, rounds=(max_split_index or 0).bit_length()
    )
    entries = entry_offsets.select(
        "path", F.expr(f"offset div {split_bytes}").alias("split"), "offset"
    )
    aligned_splits = (
        candidates.drop("exits")
        .join(entries, ["path", "split"])
        .where("offset < length")
    )
    return _read_records(aligned_splits.repartition(n_partitions), split_bytes, strict)


def _find_candidates(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Return the ``offsets``, ``successors`` and ``exits`` of each split's candidate records."""
    schema = to_arrow_schema(StructType.fromDDL(_CANDIDATE_SCHEMA))

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input(split["path"]) as file:
                bounds = _find_record_bounds(
                    file, split["split"] * split_bytes, split_bytes
                )
            offsets, successors = np.array(bounds, np.int64).reshape(-1, 2).T
            exits = _chain_exits(offsets, successors)
            row = split | {"offsets": offsets, "successors": successors, "exits": exits}
            yield pa.RecordBatch.from_pylist([row], schema)

    return splits.mapInArrow(scan_splits, _CANDIDATE_SCHEMA)


def _find_record_bounds(
    file: pa.NativeFile, start: int, size: int
) -> list[tuple[int, int]]:
    """Return the start and end offsets of each well-formed candidate that begins in the split."""
    if file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC:
        magic, find_end = re.escape(GZIP_MAGIC), gzip_member_end
    else:
        magic, find_end = re.escape(WARC_MAGIC) + rb"[0-9]\r\n", plain_record_end
    read = _buffered_reader(file, start, size + len(magic))
    positions = (
        match.start() for match in re.finditer(magic, read(start, size + len(magic)))
    )
    bounds = (
        (start + pos, find_end(read, start + pos)) for pos in positions if pos < size
    )
    return [(offset, end) for offset, end in bounds if end is not None]


def _buffered_reader(file: pa.NativeFile, start: int, size: int) -> Reader:
    """Return a random-access reader with ``size`` bytes prefetched from ``start``."""
    file_size = file.size()
    buffer = file.read_at(min(size, file_size - start), start)

    def read(offset: int, n_bytes: int) -> bytes:
        n_bytes = max(min(n_bytes, file_size - offset), 0)
        if n_bytes and not start <= offset <= start + len(buffer) - n_bytes:
            return file.read_at(n_bytes, offset)
        return buffer[offset - start : offset - start + n_bytes]

    return read


def _chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not a candidate in this split."""
    next_indices = np.searchsorted(offsets, successors).clip(
        max=max(len(offsets) - 1, 0)
    )
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _find_entry_offsets(
    candidates: DataFrame, files: DataFrame, rounds: int
) -> DataFrame:
    """Return each ``path`` and ``offset`` where the record chain from offset 0 enters a split."""
    reachable = files.select("path", F.lit(0).cast("bigint").alias("offset"))
    zipped = F.arrays_zip(
        F.col("offsets").alias("offset"), F.col("exits").alias("target")
    )
    targets = candidates.select(
        "path", F.explode(F.array_distinct("exits")).alias("offset")
    )
    join_keys = ["path", "offset"]
    edges = candidates.select("path", F.inline(zipped)).join(
        reachable.union(targets), join_keys, "semi"
    )
    for round_no in range(rounds):
        if round_no:
            next_edges = edges.toDF("path", "target", "next")
            edges = edges.join(next_edges, ["path", "target"]).selectExpr(
                *join_keys, "next AS target"
            )
        edges = checkpoint(edges)
        reachable = checkpoint(
            reachable.union(reachable.join(edges, join_keys).select("path", "target"))
        )
    return reachable


def _read_records(
    aligned_splits: DataFrame, split_bytes: int, strict: bool
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def iter_records(split: dict) -> Iterator[dict]:
        path, offset = split["path"], split["offset"]
        end = min((split["split"] + 1) * split_bytes, split["length"])
        successors = dict(zip(split["offsets"], split["successors"]))
        with open_input(path) as file:
            read = _buffered_reader(file, offset, end - offset)
            while offset in successors:
                headers, payload = parse_record(
                    read(offset, successors[offset] - offset)
                )
                header_names = ("warc-type", "warc-record-id", "warc-target-uri")
                values = [
                    path,
                    offset,
                    *map(headers.get, header_names),
                    headers,
                    payload,
                ]
                yield dict(zip(schema.names, values))
                offset = successors[offset]
        if strict and offset < end:
            raise ValueError(
                f"{path} is damaged: no whole record starts at offset {offset}"
            )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(iter_records, splits)):
            rows.append(row)
            batch_bytes += len(row["payload"]) + sum(map(len, row["headers"].values()))
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return aligned_splits.mapInArrow(read_splits, _RECORD_SCHEMA)
