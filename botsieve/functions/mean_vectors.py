"""Compute the mean word vector of each token list in an Arrow batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from botsieve.functions.skip_gram import DIMENSIONS

MEAN_TYPE = "n_known int, vector array<double>"

# Sized so that a chunk's vectors fit in the CPU cache.
_TOKENS_AT_ONCE = 1 << 10


def mean_of_known(lists: pa.Array, known: pa.Table) -> pa.Array:
    """Return the in-vocabulary token count and the mean vector of each list.

    Tokens missing from ``known`` count as zero vectors in the mean.
    """
    embeddings = (
        _as_contiguous_array(known["vector"])
        .flatten()
        .to_numpy()
        .reshape(-1, DIMENSIONS)
    )
    token_ids = pc.index_in(lists.flatten(), _as_contiguous_array(known["token"]))
    list_ids = pc.list_parent_indices(lists).filter(token_ids.is_valid()).to_numpy()
    token_ids = token_ids.drop_null().to_numpy()
    sums = np.zeros((len(lists), DIMENSIONS))
    for start in range(0, len(token_ids), _TOKENS_AT_ONCE):
        chunk = slice(start, start + _TOKENS_AT_ONCE)
        rows, offsets = np.unique(list_ids[chunk], return_index=True)
        sums[rows] += np.add.reduceat(
            embeddings[token_ids[chunk]].astype(np.float64), offsets
        )
    lengths = np.maximum(pc.list_value_length(lists).fill_null(0).to_numpy(), 1)
    n_known = np.bincount(list_ids, minlength=len(lists)).astype(np.int32)
    columns = [n_known, to_list_array(np.divide(sums, lengths[:, None], out=sums))]
    return pa.StructArray.from_arrays(columns, ["n_known", "vector"])


def to_list_array(vectors: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * DIMENSIONS
    return pa.ListArray.from_arrays(offsets, vectors.ravel())


def _as_contiguous_array(column: pa.ChunkedArray) -> pa.Array:
    """Return the column as one array, avoiding the copy ``combine_chunks`` makes of a single chunk."""
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
