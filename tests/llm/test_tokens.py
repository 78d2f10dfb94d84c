"""Tests for token encoding, decoding, counting and storage against the tokenizers library."""

import json
import shutil
import zlib
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from botsieve.llm import bpe, jobs
from botsieve.llm.backtracking import BacktrackingEncoder
from botsieve.llm.range_coder import ID_BITS, compress, decompress
from botsieve.llm.segments import cached_encoder, read_tokenizer, tokenizer_path
from botsieve.llm.token_counts import count_tokens
from botsieve.llm.token_files import read_token_files, write_token_files
from tests.llm.documents import create_documents, make_edge_case_rows, sort_rows, prose
from tests.support import get_physical_plan

TEXT_FRAGMENTS = [
    *" \n\t\r.,'!1aZ\x00\x1c\x85\xa0  　᠎́KİßΣéẞǅ中😀",
    *[
        "  ",
        "'s",
        "'LL",
        "ΟΔΟΣ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
]
EDGE_CASE_TEXT = "".join(Random(1).choices(TEXT_FRAGMENTS, k=3000))
ROWS = [
    (1, prose(1)),
    (2, "a" * 30_000),
    (3, "é" * 999 + "!" * 999),
    *make_edge_case_rows(EDGE_CASE_TEXT),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=[jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER])
def path(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(library):
    backtracking_encoder = BacktrackingEncoder(json.loads(library.to_str())["model"])
    return cached_encoder(library, backtracking_encoder.encode)


def encode_with_reference(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoding_matches_reference_for_arbitrary_text(library, encoder, texts):
    encoded = encoder.token_ids(pa.array(texts)).to_pylist()
    assert encoded == [encode_with_reference(library, text) for text in texts]


def test_encoding_matches_reference_across_code_points(library, encoder):
    texts = [f"{c} x{c}{c} {c}\n{c}." for c in map(chr, range(0x3100))]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.token_ids(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_with_random_merges(seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 6:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    reference_bpe = models.BPE(vocabulary, merges)
    backtracking_encoder = BacktrackingEncoder(
        {"type": "BPE", "vocab": vocabulary, "merges": merges}
    )
    for word in map("".join, product("ab", repeat=9)):
        assert backtracking_encoder.encode(word) == [
            token.id for token in reference_bpe.tokenize(word)
        ]


def test_full_cache_does_not_affect_encoding(library):
    encoder = cached_encoder(
        library, lambda word: [t.id for t in library.model.tokenize(word)], 50
    )
    for text in map(prose, [1, 2, 3, 1]):
        assert encoder.token_ids(pa.array([text])).to_pylist() == [
            encode_with_reference(library, text)
        ]


def test_rejects_tokenizer_whose_tokens_span_words(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixed.json")
    with pytest.raises(ValueError, match="span words"):
        read_tokenizer(f"{tmp_path}/prefixed.json")


def test_edge_case_rows_encode_and_decode_without_shuffle(spark, path, library):
    encoded_df = bpe.encode(create_documents(spark, ROWS), path, with_decoded=True)
    expected = [(doc_id, encode_with_reference(library, text)) for doc_id, text in ROWS]
    assert sort_rows(encoded_df) == sort_rows(
        (*row, library.decode(row[1], False)) for row in expected
    )
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_decoding_matches_reference_for_arbitrary_ids(spark, path, library):
    ids = [*Random(2).choices(range(52_000), k=2000), *range(256)]
    rows = [(1, ids), (2, None), (3, []), (4, [None, 70, -1])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), path
    )
    expected = [library.decode(ids, False), "", "", library.decode([70], False)]
    assert sort_rows(decoded_df) == list(enumerate(expected, 1))


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_token_counts_match_reference(
    spark, path, library, as_if_large, broadcast_bytes
):
    counts_df = count_tokens(create_documents(spark, ROWS), path, broadcast_bytes)
    assert sort_rows(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(encode_with_reference(library, text)))
        for doc_id, text in set(ROWS)
    )


@pytest.mark.parametrize("count", [0, 1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, 2**ID_BITS - 1])
def test_range_coder_round_trip(count, alphabet):
    ids = ((np.random.default_rng(count).zipf(1.3, count) * 7919) % alphabet).astype(
        np.int32
    )
    assert np.array_equal(decompress(compress(ids)), ids)


def test_range_coder_adapts_to_each_context_order():
    def measure_bits_per_id(next_id) -> float:
        rng, ids = Random(3), [0, 1]
        for _ in range(200_000):
            ids.append(
                next_id(*ids[-2:]) % 16 if rng.random() < 0.95 else rng.randrange(16)
            )
        return len(compress(np.array(ids))) * 8 / len(ids)

    noise_rng = Random(4)
    assert (
        4 < measure_bits_per_id(lambda second_last, last: noise_rng.randrange(16)) < 4.5
    )
    assert measure_bits_per_id(lambda second_last, last: 3) < 1
    assert measure_bits_per_id(lambda second_last, last: last + 1) < 1
    assert measure_bits_per_id(lambda second_last, last: second_last + last) < 1


@pytest.mark.parametrize("token", [-1, 2**ID_BITS - 1])
def test_range_coder_rejects_out_of_range_ids(token):
    with pytest.raises(ValueError, match="token ids"):
        compress(np.array([token]))


def test_token_files_round_trip_in_order_and_detect_corruption(
    spark, tmp_path, as_if_large
):
    path = tokenizer_path(jobs.BYTE_TOKENIZER)
    output_dir = tmp_path / "with blank"
    library = Tokenizer.from_file(path)
    write_token_files(
        create_documents(spark, ROWS), str(output_dir), path, end_id=7, block_tokens=100
    )
    shards = sorted(output_dir.glob("shards/*.tok"))
    shutil.copy(shards[0], output_dir / "shards/_draft-of-a-lost-task")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(
        (doc_id, [*encode_with_reference(library, text), 7]) for doc_id, text in ROWS
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        -905,
        1,
        2,
        3,
        901,
        902,
        903,
        *[904] * 3,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert len(shards) > 1
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents(spark, ROWS), str(output_dir), path, end_id=7
        )

    # Flip one bit to simulate a corrupt shard.
    content = shards[-1].read_bytes()
    shards[-1].write_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(Exception, match="is damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    path = tokenizer_path(jobs.BYTE_TOKENIZER)
    empty_df = create_documents(spark, [])
    write_token_files(empty_df, str(tmp_path), path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert (
        bpe.encode(empty_df, path).isEmpty() and count_tokens(empty_df, path).isEmpty()
    )


def test_jobs_match_reference_on_sample_data(spark, small_dir):
    library = Tokenizer.from_file(tokenizer_path(jobs.BYTE_TOKENIZER))
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    expected_ids = [
        encode_with_reference(library, text) for text in table["text"].to_pylist()
    ]
    counts = sorted(jobs.token_counts(spark, small_dir).collect())
    assert [row[2:] for row in counts] == [
        (len(ids), len(ids) > 512) for ids in expected_ids
    ]
    stored_rows = sorted(jobs.token_files(spark, small_dir).collect())
    assert [row.ids_crc32 for row in stored_rows] == [
        zlib.crc32(np.array([*ids, 2], "<u4")) for ids in expected_ids
    ]
