"""Exact top-k inner product search over M-trees stored as a table of pages.

Vectors are hash-partitioned into fixed-size shards, with one tree per shard. Queries are
hash-partitioned into fixed-size blocks. A task searches one tree for one block, so its memory use
is independent of both table sizes, and it emits only ``k`` rows per query.

Vectors of different dimensions are compared as if zero-padded. Rows with a null ID are skipped.
Duplicate rows count as separate candidates, while queries are deduplicated by ID, keeping the
smallest vector. Other columns are ignored. The result is empty if either input is empty.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.llm.batches import list_view, expand_runs
from botsieve.llm.corpus import materialize
from botsieve.llm.mtree import MTree, Page

SCALE = 1024
SHARD_ROWS = 8000
QUERY_BLOCK_SIZE = 2000
PAGE_CAPACITY = 128

_PAGE_SCHEMA = """
    shard bigint, page bigint, longest bigint, is_leaf boolean, links array<bigint>,
    vectors array<bigint>, radii array<double>, parent_distances array<double>
"""


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Quantize each valid ``embedding`` to ``floor(scale * x)``; return ``vec_id`` and ``vector``.

    An embedding is dropped if it is null, has a null or non-finite component, or is large enough
    that its squared norm would overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # The sum is null or NaN exactly when a component is, and both fail the comparison below.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm_bound < 2.0**63)
    )
    vector = F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    return valid_embeddings.select(F.col("vec_id").cast("bigint"), vector)


def build_index(
    vectors: DataFrame, shard_rows: int = SHARD_ROWS, capacity: int = PAGE_CAPACITY
) -> DataFrame:
    """Build one M-tree per shard of :func:`quantize` output and return the materialized pages."""
    if capacity < 2:
        raise ValueError("a page must hold at least two entries")

    def build_shard(key: tuple, rows: pa.Table) -> pa.Table:
        tree = MTree.build(
            rows["vec_id"].to_numpy(), _to_matrix(rows["vector"]), capacity
        )
        return pa.Table.from_pylist(
            [
                {"shard": key[0].as_py(), "page": page_id, "longest": tree.longest}
                | page._replace(vectors=page.vectors.ravel())._asdict()
                for page_id, page in enumerate(tree.pages)
            ]
        )

    vectors = materialize(vectors.select("vec_id", "vector"))
    # Hash the physical row position so that duplicate rows also spread evenly across shards.
    row_position = F.struct("_metadata.file_name", "_metadata.row_index")
    shard = F.pmod(F.xxhash64(row_position), _num_partitions(vectors, shard_rows))
    sharded = vectors.select("vec_id", "vector", shard.alias("shard"))
    return materialize(sharded.groupBy("shard").applyInArrow(build_shard, _PAGE_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, with ties broken by ascending ID. With ``exclude_self``, a query never
    matches its own ID.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(pages: pa.Table, block: pa.Table) -> pa.Table:
        results = [[np.zeros(0, np.int64)] * 3]
        if len(pages) and len(block):
            tree = _load_tree(pages.sort_by("page"))
            vectors = _to_matrix(block["vector"], width=tree.pages[0].vectors.shape[1])
            for query_id, query in zip(block["query_id"].to_pylist(), vectors):
                ids, scores, _ = tree.search(
                    query, k, query_id if exclude_self else None
                )
                results.append([np.full(len(ids), query_id), ids, scores])
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    queries_by_id = queries.groupBy(F.col("vec_id").alias("query_id"))
    queries = materialize(queries_by_id.agg(F.min("vector").alias("vector")))
    n_blocks = _num_partitions(queries, query_block)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    pages = index.withColumn("block", _explode_range(n_blocks - 1))
    shard_queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), n_blocks)
    ).withColumn("shard", _explode_range(last_shard))
    # The search is CPU-bound, so set the partition count to stop Spark coalescing small partitions.
    n_partitions = min(
        n_blocks * (last_shard + 1),
        16 * index.sparkSession.sparkContext.defaultParallelism,
    )
    group_keys = ["shard", "block"]
    pages, shard_queries = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
        for df in (pages, shard_queries)
    )
    candidates = pages.cogroup(shard_queries).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_partition))


def _explode_range(last: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(last).cast("bigint")))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows of a zero-padded matrix, truncated to ``width`` columns if given."""
    offsets, values = list_view(vectors.combine_chunks())
    matrix = np.zeros(
        (len(vectors), np.diff(offsets).max(initial=width or 1)), np.int64
    )
    matrix[expand_runs(np.diff(offsets))] = values
    return matrix[:, :width]


def _load_tree(rows: pa.Table) -> MTree:
    pages = []
    for is_leaf, *list_fields in zip(*(rows[name] for name in Page._fields)):
        links, vectors, radii, parent_distances = (
            field.values.to_numpy() for field in list_fields
        )
        vectors = vectors.reshape(len(links), -1)
        pages.append(Page(is_leaf.as_py(), links, vectors, radii, parent_distances))
    return MTree(pages, rows["longest"][0].as_py())
