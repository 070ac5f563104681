"""Utilities for accessing the cluster's shared storage through the Hadoop FileSystem API."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_READ_CHUNK_BYTES = 16 * 1024 * 1024


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of ``folder``'s direct children, or an empty list if it's missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file. Use only for files needed in driver memory, such as a model."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_READ_CHUNK_BYTES)), b""))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source = _resolve_hadoop_path(spark, path)
    if not fs.rename(source, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="issueclock-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/issueclock/{purpose}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so a plan that reuses them computes them only once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class OwnedFolder:
    """A uniquely named directory under ``parent`` that this object owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.path = f"{parent}/{uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of ``rows`` that is deleted when the context exits.

    Unlike a cache it survives executor loss, and unlike a checkpoint it supports column pruning.
    """
    spark = rows.sparkSession
    staging_dir = OwnedFolder(spark, f"{get_checkpoint_dir(spark)}/issueclock/staged")
    try:
        rows.write.parquet(staging_dir.path)
        yield spark.read.schema(rows.schema).parquet(staging_dir.path)
    finally:
        staging_dir.remove()
