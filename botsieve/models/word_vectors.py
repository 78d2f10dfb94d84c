"""Skip-gram word vectors for a token array column, stored as a table with one row per token.

Texts are hash-partitioned into shards. Each shard starts from the same seeded vectors and trains
for one epoch on its own texts. A token's final vector is the mean across shards, weighted by its
frequency in each. No process holds the full vocabulary and tasks share no state, so the same
texts produce the same vectors on any cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botsieve.domain import SEED
from botsieve.functions import mean_vectors, skip_gram
from botsieve.functions.batches import with_arrow_batch_limit
from botsieve.functions.mean_vectors import MEAN_TYPE, to_list_array, mean_of_known
from botsieve.functions.skip_gram import DIMENSIONS, read_shard, train
from botsieve.storage.folders import checkpoint

MIN_TOKEN_COUNT = 5
SHARD_TOKENS = 8_000_000
MIN_SHARDS = 4
# Maximum number of vectors to broadcast (100 MB). Larger vocabularies use a block join instead.
BROADCAST_TOKENS = 250_000
BLOCK_TOKENS = 4_000_000

_BYTES_PER_TOKEN = 10
_TABLE_SCHEMA = "token string, n_uses bigint, vector array<float>"

# Pickle the kernel modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(skip_gram)
cloudpickle.register_pickle_by_value(mean_vectors)


@dataclass(frozen=True)
class WordVectors:
    """A materialized ``table`` of ``token``, ``n_uses`` and ``vector``, excluding rare tokens."""

    table: DataFrame

    def average(self, df: DataFrame, tokens_col: str, output_col: str) -> DataFrame:
        """Add a struct column of ``n_known`` (the in-vocabulary token count) and ``vector``.

        ``vector`` is the sum of the in-vocabulary token vectors divided by the total token count.
        """
        df = with_arrow_batch_limit(df)
        broadcast_vocab = self._broadcast
        if broadcast_vocab is None:
            return self._average_by_blocks(df, tokens_col, output_col)

        @F.arrow_udf(MEAN_TYPE)
        def average_batch(token_lists: pa.Array) -> pa.Array:
            return mean_of_known(token_lists, broadcast_vocab.value)

        return df.withColumn(output_col, average_batch(tokens_col))

    def save(self, path: str) -> None:
        """Write the table as Parquet to a new directory."""
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordVectors":
        """Load word vectors written by :meth:`save`."""
        return cls(spark.read.schema(_TABLE_SCHEMA).parquet(path))

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        if self.table.count() > BROADCAST_TOKENS:
            return None
        vocab = self.table.select("token", "vector").toArrow().combine_chunks()
        return self.table.sparkSession.sparkContext.broadcast(vocab)

    def _average_by_blocks(
        self, df: DataFrame, tokens_col: str, output_col: str
    ) -> DataFrame:
        """Average vectors with a block join, deduplicating tokens per block to avoid hot keys."""

        def average_block(block: pa.Table, vocab: pa.Table) -> pa.Table:
            means = mean_of_known(block[tokens_col].combine_chunks(), vocab)
            return block.drop_columns("_block").append_column(output_col, means)

        df = checkpoint(df)
        n_blocks = _estimate_partition_count(df, _estimate_row_tokens(df), BLOCK_TOKENS)
        blocks = df.withColumn("_block", F.pmod(F.xxhash64(*df.columns), n_blocks))
        block_tokens = blocks.select(
            F.col("_block").alias("asker"), F.explode(tokens_col).alias("token")
        )
        vocab = block_tokens.distinct().join(self.table, "token")
        schema = StructType(list(df.schema)).add(
            output_col, StructType.fromDDL(MEAN_TYPE)
        )
        return (
            blocks.groupBy("_block")
            .cogroup(vocab.groupBy("asker"))
            .applyInArrow(average_block, schema)
        )


def fit_word_vectors(df: DataFrame, tokens_col: str, seed: int = SEED) -> WordVectors:
    """Train word vectors for one epoch. ``df`` must be materialized and have a unique ``id``."""

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = read_shard(batch[tokens_col] for batch in batches)
        for token_ids, vectors in train(shard, seed, TaskContext.get().partitionId()):
            columns = [
                shard.tokens.take(token_ids),
                shard.uses[token_ids],
                to_list_array(vectors),
            ]
            yield pa.record_batch(columns, ["token", "n_uses", "vector"])

    n_shards = max(
        _estimate_partition_count(df, F.size(tokens_col) + 1, SHARD_TOKENS), MIN_SHARDS
    )
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector("vector"), F.col("n_uses") * 1.0)
    )
    table = (
        with_arrow_batch_limit(df)
        .select("id", tokens_col)
        .repartitionById(n_shards, F.pmod(F.xxhash64("id"), n_shards).cast("int"))
        .sortWithinPartitions("id")
        .mapInArrow(fit_shard, _TABLE_SCHEMA)
        .groupBy("token")
        .agg(F.sum("n_uses").alias("n_uses"), weighted_mean.alias("vector"))
        .filter(F.col("n_uses") >= MIN_TOKEN_COUNT)
        # Round off floating-point differences caused by summation order.
        .withColumn(
            "vector", F.expr("transform(vector, x -> float(rint(x * 1e6) / 1e6))")
        )
    )
    return WordVectors(checkpoint(table))


def _estimate_row_tokens(df: DataFrame) -> Column:
    """Estimate row size in tokens, counting all array and string columns plus the output vector."""
    array_sizes = [
        F.array_size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    byte_lengths = [
        F.octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    ]
    sizes = [*array_sizes, *(length / _BYTES_PER_TOKEN for length in byte_lengths)]
    return sum(map(F.zeroifnull, sizes), F.lit(DIMENSIONS))


def _estimate_partition_count(
    df: DataFrame, row_tokens: Column, tokens_per_partition: int
) -> int:
    """Estimate the number of partitions needed, given each row's size in tokens."""
    return math.ceil((df.agg(F.sum(row_tokens)).first()[0] or 1) / tokens_per_partition)
