"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from botsieve.llm import jobs
from botsieve.llm.components import connected_components, local_roots
from botsieve.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from botsieve.llm.minhash import SimilarityConfig, prune_pairs
from tests.llm.documents import (
    CLASHING_COLUMNS,
    create_documents,
    make_edge_case_rows,
    sort_rows,
    prose,
    generate_words,
)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[i:] for i in range(5)))) or {tuple(words) or text or ""}


def find_connected_components(num_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    return [
        (
            doc_id,
            min({rows[node][0] for node in component} - {None}, default=None),
            degree,
        )
        for (doc_id, _), component, degree in zip(
            rows, find_connected_components(len(rows), edges), degrees
        )
    ]


def apply_random_edits(words: list[str], rng: Random, num_edits: int) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


@pytest.mark.parametrize("block_nodes", [7, 512])
def test_clusters_and_degrees_match_brute_force(spark, monkeypatch, block_nodes):
    monkeypatch.setattr("botsieve.llm.jaccard_join.BLOCK_NODES", block_nodes)
    rng, chain = Random(1), [generate_words(2, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    cluster = [
        apply_random_edits(generate_words(1, 150), rng, rng.randrange(4))
        for _ in range(60)
    ]
    at_threshold = [generate_words(3, 104)[:count] for count in (104, 84, 83)]
    shared_passage = [
        generate_words(4, 60) + generate_words(seed, 25) for seed in range(10, 40)
    ]
    texts = [
        *map(" ".join, cluster + chain + at_threshold + shared_passage),
        "A b",
        "a, B",
        "?",
        "!",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(" ".join(cluster[0]))]
    docs = create_documents(spark, rows)
    expected = brute_force_clusters(rows)
    assert sort_rows(cluster_near_duplicates(docs)) == sort_rows(expected)
    if block_nodes < len(cluster):
        representatives = {(cluster_id,) for _, cluster_id, _ in expected}
        assert sort_rows(drop_near_duplicates(docs).select("doc_id")) == sort_rows(
            representatives
        )


def test_deduplicates_small_clusters_in_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr("botsieve.llm.jaccard_join.BLOCK_NODES", 3)
    variants = [
        prose(i // 2, 10) + " " + prose(99, 300) + "!" * (i % 2) for i in range(40)
    ]
    deduplicated = drop_near_duplicates(
        create_documents(spark, enumerate(variants)), SimilarityConfig(threshold=1.0)
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(0, 40, 2))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (950, prose(1) + " Extra"),
        (2, prose(2)),
        (3, prose(2).upper()),
        *make_edge_case_rows(prose(1)),
    ]
    expected = [
        (2, prose(2)),
        (901, None),
        (903, " \n\t"),
        (904, prose(1)),
        (904, prose(904)),
    ]
    deduplicated = drop_near_duplicates(create_documents(spark, rows))
    assert sort_rows(deduplicated) == sort_rows(
        (*row, *CLASHING_COLUMNS) for row in [*expected, rows[-1]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents(spark, [])).isEmpty()


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 20, 30):
        density = grid**matches * (1 - grid) ** (32 - matches)
        expected = density[grid >= 0.8].sum() / density.sum()
        assert SimilarityConfig().posterior(matches, 32) == pytest.approx(
            expected, rel=1e-4
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    config = SimilarityConfig()
    texts = [
        " ".join(generate_words(seed, 104)[:count])
        for seed in range(500)
        for count in (104, 84, 44)
    ]
    signatures = config.signatures(*config.shingles(pa.array(texts)))
    full_indices = np.arange(0, len(texts), 3)
    buckets = config.buckets(signatures)
    assert (
        signatures[full_indices] == signatures[full_indices + 1]
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert (buckets[full_indices] == buckets[full_indices + 1]).any(axis=1).all()
    for prefix_indices, expected_count in (
        (full_indices + 1, 500),
        (full_indices + 2, 0),
    ):
        pairs = prune_pairs(
            signatures,
            np.stack([full_indices, prefix_indices]),
            config.fewest_matches(),
        )
        assert pairs.shape[1] == expected_count


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = Random(2).sample(range(30), 30)
    edges = [*zip(path, path[1:]), *((59, leaf) for leaf in range(30, 58))]
    expected = [min(component) for component in find_connected_components(60, edges)]
    assert local_roots(60, np.array(edges).T).tolist() == expected
    edges_df = spark.createDataFrame(map(sorted, edges), "root long, node long")
    root_by_node = dict(connected_components(edges_df).collect())
    assert [root_by_node.get(node, node) for node in range(60)] == expected


def test_job_matches_brute_force_on_sample_data(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    rows = [tuple(row.values()) for row in table.to_pylist()]
    assert sort_rows(jobs.near_duplicates(spark, small_dir)) == sort_rows(
        brute_force_clusters(rows)
    )
