"""Tests for greedy string tiling and overlap detection against a brute-force reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from botsieve.llm.decontamination import (
    find_benchmark_overlaps,
    flag_contaminated,
    drop_contaminated,
)
from botsieve.llm.tiling import greedy_tiles
from tests.llm.documents import (
    CLASHING_COLUMNS,
    create_documents,
    make_edge_case_rows,
    sort_rows,
    prose,
    generate_words,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(
    item: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    item = [*item, "end of item"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = (0, 0, min_length - 1)
        for i in range(len(item)):
            for t in range(len(text)):
                length = 0
                while item[i + length] == text[t + length]:
                    length += 1
                if length > longest_match[2]:
                    longest_match = (i, t, length)
        i, t, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        item[i : i + length], text[t : t + length] = (
            item[-1:] * length,
            text[-1:] * length,
        )


def create_benchmark(spark, rows):
    return create_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None)
@given(item=SEQUENCES, text=SEQUENCES, shortest=st.integers(1, 4))
def test_running_karp_rabin_matches_reference_tiling(item, text, shortest):
    actual = greedy_tiles(
        np.array(item, np.uint64), np.array(text, np.uint64), shortest
    )
    assert actual == reference_tiles(item, text, shortest)


@pytest.mark.parametrize("broadcast", [True, False])
def test_overlaps_match_reference_with_shared_template(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr("botsieve.llm.decontamination.BROADCAST_KEYS", 0)
        monkeypatch.setattr("botsieve.llm.decontamination._FILTER_BITS", (4, 4))
    rng, template = Random(1), generate_words(99, 12)
    items = [template + generate_words(i, rng.randint(3, 25)) for i in range(20)]
    texts = []
    for i in range(30):
        item, text = rng.choice(items), []
        for _ in range(3):
            start = rng.randrange(len(item)) * rng.randrange(2)
            text += item[start : start + rng.randint(3, 16)]
            text += generate_words(100 + i, rng.randrange(3))
        texts.append(text)
    tile_lengths = {
        (doc_id, item_id): [length for *_, length in reference_tiles(item, text, 5)]
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    actual = find_benchmark_overlaps(
        create_documents(spark, enumerate(map(" ".join, texts))),
        create_benchmark(spark, enumerate(map(" ".join, items))),
    )
    expected = [
        (*pair, lengths)
        for pair, lengths in tile_lengths.items()
        if 2 * sum(lengths) >= len(items[pair[1]])
    ]
    assert sort_rows(actual.select("key.doc_id", "item_id", "tiles")) == sort_rows(
        expected
    )
    assert 0 < len(expected) < len(tile_lengths) / 2


def test_detects_reordered_passages_and_handles_edge_cases(spark):
    item = generate_words(1, 30)
    reordered = " AND THEN ".join(
        ", ".join(item[i : i + 6]).upper() for i in (24, 6, 18, 0)
    )
    repeated_fragment = " ".join(item[:8] * 10)
    rows = [(1, repeated_fragment), (2, "too short"), *make_edge_case_rows(reordered)]
    items = [(8, " ".join(item)), (7, " ".join(item)), (9, None), (None, "too short")]
    docs = create_documents(spark, rows)
    items = create_benchmark(spark, items)
    assert sort_rows(flag_contaminated(docs, items)) == sort_rows(
        (
            (doc_id, True, 1, 7, 0.8)
            if reordered in (text or "")
            else (doc_id, False, 0, None, None)
        )
        for doc_id, text in rows
    )
    clean_rows = [
        (*row, *CLASHING_COLUMNS) for row in rows if reordered not in (row[1] or "")
    ]
    assert sort_rows(drop_contaminated(docs, items)) == sort_rows(clean_rows)


def test_empty_tables(spark):
    rows = [(1, prose(1))]
    assert (
        drop_contaminated(
            create_documents(spark, rows), create_benchmark(spark, [])
        ).count()
        == 1
    )
    assert flag_contaminated(
        create_documents(spark, []), create_benchmark(spark, rows)
    ).isEmpty()
