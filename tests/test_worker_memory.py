"""Tests that Python worker memory stays bounded regardless of partition size. All text is synthetic."""

import tracemalloc
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from botsieve.functions.batches import BATCH_BYTES, BATCH_BYTES_CONF
from botsieve.functions.mean_vectors import to_list_array, mean_of_known
from botsieve.functions.skip_gram import DIMENSIONS, read_shard, train
from botsieve.functions.stem_sets import mean_cosine
from botsieve.functions.stemming import porter_stems_udf
from botsieve.models.word_vectors import WordVectors
from botsieve.operators.timeline import with_similarity
from botsieve.operators.tokens import with_tokens
from tests.rows import LEXICON
from tests.support import get_physical_plan


def measure_peak_memory_mb(iterator) -> float:
    """Return the peak Python and NumPy memory usage, in MB, while consuming an iterator."""
    tracemalloc.start()
    try:
        deque(iterator, 0)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def measure_max_batch_bytes(df, column: str) -> int:
    """Return the size in bytes of the largest Arrow batch sent to Python for a column."""

    @F.arrow_udf("bigint")
    def get_batch_bytes(values: pa.Array) -> pa.Array:
        return pa.repeat(values.nbytes, len(values))

    return df.select(F.max(get_batch_bytes(column))).first()[0]


def create_long_text_df(spark):
    text = F.repeat(F.concat(F.lit("word" * 10), "id", F.lit(" ")), 100)
    return spark.range(0, 2000, 1, 1).select(
        text.alias("tweet_text"), text.alias("description")
    )


def test_token_arrow_batch_size_is_bounded(spark):
    tokenized_df = with_tokens(create_long_text_df(spark.newSession()), ["the"])
    assert measure_max_batch_bytes(tokenized_df, "post_tokens") < 1.1 * BATCH_BYTES


def test_session_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "5000000")
    with_tokens(create_long_text_df(session), ["the"])
    assert session.conf.get(BATCH_BYTES_CONF) == "5000000"


def test_stemmer_memory_is_bounded_for_unique_words():
    batches = (
        pa.array([[f"{batch_index}x{i}" for i in range(5000)]])
        for batch_index in range(40)
    )
    assert measure_peak_memory_mb(porter_stems_udf().func(batches)) < 20


def test_batch_averaging_does_not_copy_word_vectors():
    vectors = np.ones((100_000, DIMENSIONS), np.float32)
    vector_table = pa.table(
        {"token": [f"w{i}" for i in range(100_000)], "vector": to_list_array(vectors)}
    )
    bytes_before = pa.default_memory_pool().total_bytes_allocated()
    means = mean_of_known(pa.array([["w7", "unknown"]]), vector_table)
    assert (
        pa.default_memory_pool().total_bytes_allocated() - bytes_before
        < vectors.nbytes / 2
    )
    assert means.to_pylist() == [{"n_known": 1, "vector": [0.5] * DIMENSIONS}]


def generate_token_batches(n_batches: int):
    """Yield batches of 10,000 tokens in which every second token occurs only once."""
    for batch_index in range(n_batches):
        tokens = [
            f"once{batch_index}x{i}" if i % 2 else f"often{i % 90}"
            for i in range(10_000)
        ]
        yield pa.array([tokens[:7], None, [], tokens[7:]])


def test_shard_allocates_one_vector_per_singleton_token():
    shard = read_shard(generate_token_batches(20))
    assert (shard.codes.nbytes, shard.uses.sum(), shard.ends[-1]) == (
        800_000,
        200_000,
        200_000,
    )
    vectors_mb = len(shard.tokens) * DIMENSIONS * 4 / 1e6
    assert measure_peak_memory_mb(train(shard, 1, 0)) < 1.5 * vectors_mb


def test_reusing_scratch_rows_does_not_change_vectors(monkeypatch):
    def train_vectors() -> list[tuple[int, bytes]]:
        chunks = train(read_shard(generate_token_batches(2)), 1, 0)
        return sorted(
            (token_id, vector.tobytes())
            for chunk in chunks
            for token_id, vector in zip(*chunk)
        )

    vectors_with_reuse = train_vectors()
    monkeypatch.setattr("botsieve.functions.skip_gram._TOKENS_AT_ONCE", 1 << 15)
    assert vectors_with_reuse == train_vectors()
    assert [token_id for token_id, _ in vectors_with_reuse] == list(range(10_045))


def test_timeline_arrow_batch_size_is_bounded(spark):
    summary_df = create_long_text_df(spark.newSession()).select(
        F.array("tweet_text").alias("texts")
    )
    assert (
        measure_max_batch_bytes(with_similarity(summary_df, LEXICON), "texts")
        < 1.1 * BATCH_BYTES
    )


def test_mean_cosine_processes_large_batch_in_chunks(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda function: function)
    words = " ".join(f"w{i}" for i in range(20))
    timelines = [
        [f"{words} x{i}" for i in range(n_posts)] for n_posts in (0, 1, 200, 130)
    ]
    baseline = next(mean_cosine([pa.array(timelines)], LEXICON)).to_pylist()
    batch, results = pa.array(timelines * 500), []
    assert (
        measure_peak_memory_mb(map(results.append, mean_cosine([batch], LEXICON))) < 40
    )
    assert pa.concat_arrays(results).to_pylist() == baseline * 500


def test_both_text_columns_are_stemmed_by_one_worker(spark):
    texts = [("running dogs", "the cats jumped"), (None, "")]
    tokenized_df = with_tokens(
        spark.createDataFrame(texts, ["description", "tweet_text"]), ["the"]
    )
    assert get_physical_plan(tokenized_df).count("ArrowEvalPython") == 1
    assert [row[2:] for row in tokenized_df.collect()] == [
        (["run", "dog"], ["cat", "jump"]),
        ([], []),
    ]


def test_short_text_block_size_accounts_for_means_and_other_columns(spark, monkeypatch):
    def report_block_size(token_lists: pa.Array, _: pa.Table) -> pa.Array:
        sizes = np.full(len(token_lists), len(token_lists), np.int32)
        means = to_list_array(np.zeros((len(token_lists), DIMENSIONS)))
        return pa.StructArray.from_arrays([sizes, means], ["n_known", "vector"])

    def get_max_block_size(df) -> int:
        return (
            vectors.average(df, "tokens", "mean")
            .select(F.max("mean.n_known"))
            .first()[0]
        )

    monkeypatch.setattr("botsieve.models.word_vectors.BROADCAST_TOKENS", 0)
    monkeypatch.setattr("botsieve.models.word_vectors.BLOCK_TOKENS", 20_000)
    monkeypatch.setattr("botsieve.models.word_vectors.mean_of_known", report_block_size)
    vectors = WordVectors(spark.range(1).select(F.lit("word").alias("token")))
    tokens_df = spark.range(1000).withColumn("tokens", F.lit(["word"]))
    assert get_max_block_size(tokens_df) < 250
    assert (
        get_max_block_size(
            tokens_df.withColumn("others", F.array_repeat(F.lit("word"), 900))
        )
        < 50
    )
    assert (
        get_max_block_size(tokens_df.withColumn("text", F.repeat(F.lit("word "), 1800)))
        < 50
    )


def test_averaging_peak_memory_is_close_to_output_size():
    vector_table = pa.table(
        {
            "token": ["word"],
            "vector": to_list_array(np.ones((1, DIMENSIONS), np.float32)),
        }
    )
    token_lists = pa.array([["word"] * 10] * 10_000)
    output_mb = len(token_lists) * DIMENSIONS * 8 / 1e6
    assert (
        measure_peak_memory_mb(map(mean_of_known, [token_lists], [vector_table]))
        < 1.5 * output_mb
    )
