"""Tests for top-k vector search against a brute-force baseline."""

import numpy as np
import pytest

from botsieve.llm import jobs
from botsieve.llm.mtree import MTree
from botsieve.llm.statements import NEAREST_VECTORS
from botsieve.llm.vector_search import build_index, quantize, search_index
from tests.llm.documents import sort_rows, with_clashing_columns
from tests.llm.statements import run_statement
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def best(ids, vectors, query, k: int, excluded_id: int) -> list[tuple[int, int]]:
    scored = (
        (int(vec_id), int(vector @ query))
        for vec_id, vector in zip(ids, vectors)
        if vec_id != excluded_id
    )
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]


@pytest.mark.parametrize("capacity", [2, 5, 64, 1000])
@pytest.mark.parametrize("spread", [0, 1, 3, 10**9])
def test_mtree_finds_top_k_with_ties_and_large_components(capacity, spread):
    rng = np.random.default_rng(capacity)
    vectors = rng.integers(-spread, spread + 1, (300, 3))
    ids = rng.permutation(300)
    tree = MTree.build(ids, vectors, capacity)
    assert max(len(page.links) for page in tree.pages) <= capacity
    for query_id, query in zip(ids[:25], vectors):
        result = tree.search(query, 7, query_id)
        assert list(zip(result.ids, result.scores)) == best(
            ids, vectors, query, 7, query_id
        )


def test_bounds_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (centroids.repeat(200, axis=0) + rng.normal(0, 15, (8000, 16))).astype(
        np.int64
    )
    tree = MTree.build(np.arange(8000), vectors, 32)
    results = [tree.search(query, 10) for query in vectors[::400]]
    assert np.mean([result.n_scored for result in results]) < 0.25 * len(vectors)
    assert results[0].scores.tolist() == sorted(vectors @ vectors[0], reverse=True)[:10]


def test_sharded_search_with_query_blocks_matches_brute_force(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (300, 4))
    vectors[::3] = vectors[0]
    vectors_df = quantize(
        spark.createDataFrame(enumerate((vectors / 1024).tolist()), SCHEMA)
    )
    index = build_index(vectors_df, shard_rows=70, capacity=4)
    result_df = search_index(
        index, vectors_df.filter("vec_id < 20"), k=5, query_block=8
    )
    assert sort_rows(result_df) == sort_rows(
        (query_id, rank, *pair)
        for query_id in range(20)
        for rank, pair in enumerate(
            best(range(300), vectors, vectors[query_id], 5, query_id), 1
        )
    )


def test_handles_edge_case_vectors(spark):
    invalid_embeddings = [None, [None], [float("nan")], [1.0, float("inf")], [1e300]]
    rows = [(1, [1.0, -0.0001]), (2, [1.0]), (2, [1.0]), (3, []), (None, [9.0])]
    embeddings_df = spark.createDataFrame(
        [*rows, *enumerate(invalid_embeddings, 4)], SCHEMA
    )
    vectors_df = quantize(with_clashing_columns(embeddings_df))
    assert vectors_df.filter("vec_id = 1").first().vector == [1024, -1]
    result_df = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id < 3"), k=10
    )
    assert sort_rows(result_df) == [
        *[(1, 1, 2, 2**20), (1, 2, 2, 2**20), (1, 3, 3, 0)],
        *[(2, 1, 1, 2**20), (2, 2, 3, 0)],
    ]
    assert search_index(build_index(vectors_df.limit(0)), vectors_df, k=1).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_statement(NEAREST_VECTORS, medium_dir)
    assert_same_rows(jobs.nearest_vectors(spark, medium_dir), expected)
