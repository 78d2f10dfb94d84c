"""Helpers for reading file streams and running streaming queries from their checkpoints."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from botsieve.sources import schemas
from botsieve.storage.commits import CommitFolder

FILES_PER_BATCH = 1000
# By default Spark skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

# These jobs accept arbitrarily late data, so there is no watermark to evict state. RocksDB keeps
# the state on disk, and changelog checkpointing writes only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    inbox: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox``, using the table's declared schema."""
    return (
        spark.readStream.schema(schemas.TABLES[table_name])
        .options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
        .parquet(inbox)
    )


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late a duplicate arrives.

    Unlike in a batch query, streaming ``dropDuplicates`` shuffles every duplicate. Each task
    therefore deduplicates its Arrow batches first, so a hot key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    every: str | None = None,
) -> None:
    """Resume from the checkpoint in ``output_dir`` and process all available input.

    If ``every`` is a trigger interval such as ``"1 minute"``, keep polling for new input instead.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with _use_rocksdb_state_store(spark):
        query = (
            writer.option("checkpointLocation", f"{output_dir}/progress")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_exactly_once(
    df: DataFrame, output_dir: str, table_name: str, every: str | None = None
) -> DataFrame:
    """Append a stream to a Parquet table exactly once via the sink's log, and return the table."""
    spark = df.sparkSession
    path = f"{output_dir}/{table_name}"
    run_stream(
        spark, df.writeStream.format("parquet").option("path", path), output_dir, every
    )
    return spark.read.schema(df.schema).parquet(path)


def append_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    output_dir: str,
    table_name: str,
    every: str | None = None,
) -> DataFrame:
    """Like :func:`append_exactly_once`, for a ``transform`` that needs a static DataFrame.

    Each result is committed under its batch id, so a replayed batch is not appended again.
    """
    spark = df.sparkSession
    columns = StructType.fromDDL(schema).names
    commits = CommitFolder(spark, f"{output_dir}/{table_name}")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if commits.has(batch_id):
            # An already committed batch must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with commits.writing(batch_id) as path:
            transform(batch_df).select(*columns).write.parquet(path)

    run_stream(spark, df.writeStream.foreachBatch(append_batch), output_dir, every)
    return spark.read.schema(schema).parquet(*(commit.path for commit in commits.all()))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset state store settings to the session while a query starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
