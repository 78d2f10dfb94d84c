"""Vectorised helpers for processing Arrow batches in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Built = TypeVar("Built")

# Bytes of text processed at a time. Kept small because intermediate arrays are many times larger.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on large rows, lowering the session's batch size unless already set.

    The executor and its Python worker hold several off-heap copies of each batch. At Spark's
    default of 64 MB, those copies would use most of a task's off-heap memory.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    return rows.mapInArrow(function, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes of ``text``."""
    for batch in batches:
        for start, end in weighted_ranges(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def weighted_ranges(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose weights, excluding the last, sum to under ``limit``."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(weights)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and raw bytes of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def from_bytes(
    offsets: np.ndarray, data: np.ndarray | bytes, text: bool = True
) -> pa.Array:
    """Build a string or binary array from offsets and raw bytes without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.string() if text else pa.binary(), len(offsets) - 1, buffers
    )


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and flattened values of a numeric list array without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], lists.flatten().to_numpy()


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build a list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_objects(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily computes ``factory(source)`` once per Python worker.

    ``source`` is broadcast, so it must be plain data of a fixed size. The result stays cached
    for as long as the worker runs tasks of the same job.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_create
