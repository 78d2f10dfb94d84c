"""File system helpers for checkpoints, job outputs and small files on shared storage."""

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def get_shared_folder(spark: SparkSession) -> str:
    """This session's folder below ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then uses Spark's own scratch
    space, which Spark clears when the session stops.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        if active_dir is None or not active_dir.startswith(
            qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif active_dir is None:
        if not _LOCAL_MASTER.fullmatch(sc.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(f"file:{SparkFiles.getRootDirectory()}/checkpoints")
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None = None, new: Sequence[str] = ()
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path on shared storage.

    Long-running jobs list their outputs in ``new`` to fail fast if any already exist.
    """
    if output_dir is None:
        return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    for name in new:
        if exists(spark, f"{output_dir}/{name}"):
            raise FileExistsError(
                f"{output_dir}/{name} exists already and is not overwritten"
            )
    return output_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file atomically. Fails if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by :func:`write_json`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, which support any scheme Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
