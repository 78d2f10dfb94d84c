"""A Parquet table with one row per key that supports inserts, updates and deletes."""

from collections.abc import Collection
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from botsieve.operators import keyed
from botsieve.storage.commits import Commit, CommitFolder
from botsieve.storage.folders import list_names

CHANGE_KIND = "change_kind"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
KEEP = "keep"

_BUCKET = "key_bucket"


@dataclass
class _Bucket:
    """The snapshot and change set paths that make up a bucket's current state."""

    snapshots: list[str] = field(default_factory=list)
    change_sets: list[str] = field(default_factory=list)


class KeyedTable:
    """A merge-on-read table, hash-bucketed by key, with a snapshot and change sets per bucket.

    Merges write only the changed rows, and key lookups scan only the matching buckets. A bucket is
    compacted into a new snapshot once it has more than ``max_change_sets`` change sets. Compaction
    runs earlier if the changed keys are too large to broadcast, so reads never shuffle a snapshot.

    ``buckets`` is fixed on the first write and defaults to one bucket per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: str,
        max_change_sets: int = 16,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._max_change_sets = max_change_sets
        self.key = key
        self.commits = CommitFolder(spark, root)
        if self.exists():
            buckets = self.commits.latest().notes["n_buckets"]
        self._n_buckets = buckets or spark.sparkContext.defaultParallelism

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits.numbers())

    def read(self) -> DataFrame:
        """Read the latest committed state. Later commits do not affect the returned DataFrame."""
        return self._current(range(self._n_buckets))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows whose key is in ``keys_df``, which should already be materialised."""
        keys = keys_df.select(F.col(self.key).cast(self._schema[self.key].dataType))
        bucket_ids = [
            row[0] for row in keys.select(self._bucket()).distinct().collect()
        ]
        return keyed.filter_by_keys(self._current(bucket_ids), keys, self.key)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write_snapshot(df, range(self._n_buckets))

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. ``df`` must have one row per key."""
        self.apply(df.withColumn(CHANGE_KIND, F.lit(UPDATE)))

    def merge(self, changes: DataFrame) -> DataFrame:
        """Apply changes and return them along with all unchanged rows, which are marked ``keep``."""
        existing_df = self.read()
        return apply_changes(existing_df, self.apply(changes), self.key)

    def apply(self, changes: DataFrame) -> DataFrame:
        """Commit and return a change set. Expects one row per key, each with a ``change_kind``."""
        staged = self.commits.stage(replaces=[])
        commit_no_col = F.lit(staged.number).cast("bigint").alias("commit_no")
        staged = self._write(
            staged, changes.select(*self._schema.names, CHANGE_KIND, commit_no_col)
        )
        if staged.notes["filled"]:
            self.commits.commit(staged)
            self._fold_what_is_due()
        saved_changes = self._change_rows(
            [_bucket_path(staged, bucket_id) for bucket_id in staged.notes["filled"]]
        )
        return saved_changes.drop("commit_no")

    def _fold_what_is_due(self) -> None:
        pending_paths = {
            bucket_id: b.change_sets
            for bucket_id, b in self._live(range(self._n_buckets)).items()
        }
        changes = self._change_rows(
            [path for paths in pending_paths.values() for path in paths]
        )
        max_pending = self._max_change_sets if keyed.fits_broadcast(changes) else 0
        if to_compact := [
            bucket_id
            for bucket_id, paths in pending_paths.items()
            if len(paths) > max_pending
        ]:
            self._write_snapshot(self._current(to_compact), to_compact)

    def _current(self, bucket_ids: Collection[int]) -> DataFrame:
        buckets = self._live(bucket_ids).values()
        reader = self._spark.read.schema(self._schema)
        snapshot = reader.parquet(
            *(path for bucket in buckets for path in bucket.snapshots)
        )
        max_change_set_count = max(
            (len(bucket.change_sets) for bucket in buckets), default=0
        )
        if max_change_set_count == 0:
            return snapshot
        changes = self._change_rows(
            [path for bucket in buckets for path in bucket.change_sets]
        )
        can_broadcast = keyed.fits_broadcast(changes)
        if max_change_set_count > 1:
            changes = keyed.last_per_key(changes, self.key, ["commit_no"])
        merged = apply_changes(
            snapshot, changes.drop("commit_no"), self.key, can_broadcast
        )
        return merged.filter(F.col(CHANGE_KIND) != DELETE).select(*self._schema.names)

    def _live(self, bucket_ids: Collection[int]) -> dict[int, _Bucket]:
        """Return the paths of each given bucket's latest snapshot and subsequent change sets."""
        buckets = {bucket_id: _Bucket() for bucket_id in bucket_ids}
        unresolved_ids = set(bucket_ids)
        for commit_no in reversed(self.commits.numbers()):
            if not unresolved_ids:
                break
            commit = self.commits.get(commit_no)
            for bucket_id in unresolved_ids.intersection(commit.notes["filled"]):
                bucket = buckets[bucket_id]
                paths = (
                    bucket.snapshots if commit.notes["replaces"] else bucket.change_sets
                )
                paths.append(_bucket_path(commit, bucket_id))
            unresolved_ids.difference_update(commit.notes["replaces"])
        return buckets

    def _change_rows(self, paths: list[str]) -> DataFrame:
        schema = StructType(list(self._schema))
        schema.add(CHANGE_KIND, StringType()).add("commit_no", LongType())
        return self._spark.read.schema(schema).parquet(*paths)

    def _write_snapshot(self, df: DataFrame, buckets: Collection[int]) -> None:
        staged = self.commits.stage(replaces=list(buckets))
        self.commits.commit(self._write(staged, df.select(*self._schema.names)))

    def _write(self, staged: Commit, df: DataFrame) -> Commit:
        bucketed_df = df.withColumn(_BUCKET, self._bucket()).hint("rebalance", _BUCKET)
        bucketed_df.write.partitionBy(_BUCKET).parquet(staged.path)
        partition_specs = (
            name.partition("=") for name in list_names(self._spark, staged.path)
        )
        written_buckets = [
            int(bucket_id)
            for column, _, bucket_id in partition_specs
            if column == _BUCKET
        ]
        bucket_metadata = {"n_buckets": self._n_buckets, "filled": written_buckets}
        return replace(staged, notes=staged.notes | bucket_metadata)

    def _bucket(self) -> Column:
        key = F.col(self.key).cast(self._schema[self.key].dataType)
        return F.pmod(F.xxhash64(key), self._n_buckets)


def apply_changes(
    df: DataFrame, changes: DataFrame, key: str, broadcast_keys: bool = False
) -> DataFrame:
    """Union ``changes`` with the unchanged rows of ``df``, which are marked ``keep``."""
    changed_keys = changes.select(key)
    unchanged_df = df.join(
        F.broadcast(changed_keys) if broadcast_keys else changed_keys, key, "left_anti"
    )
    return changes.unionByName(unchanged_df.withColumn(CHANGE_KIND, F.lit(KEEP)))


def _bucket_path(commit: Commit, bucket_id: int) -> str:
    return f"{commit.path}/{_BUCKET}={bucket_id}"
