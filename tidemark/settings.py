"""Session settings the operators rely on, and where jobs keep their files."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times without an offset are read as UTC and window bounds are shown
    in UTC, whatever the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def tune_for_scale(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Settings for large inputs: adaptive execution re-plans joins and
    shuffle widths from measured sizes and splits skewed join partitions;
    ``shuffle_partitions`` sets the width before coalescing (size it so one
    partition holds roughly 100-200 MB of shuffled data)."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(int(shuffle_partitions)))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state (open sessions, windows, running counts) in
    RocksDB on local disk with checkpointed changes, instead of executor heap.
    Set before a query first starts; its checkpoint records the provider."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


@contextmanager
def _setting(spark: SparkSession, key: str, change: Callable[[], None]) -> Iterator[None]:
    before = spark.conf.get(key)
    change()
    try:
        yield
    finally:
        spark.conf.set(key, before)


def rocksdb_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries first started inside this block keep their state in RocksDB (see
    :func:`use_rocksdb_state`); the session's own setting comes back after it."""
    return _setting(spark, "spark.sql.streaming.stateStore.providerClass", lambda: use_rocksdb_state(spark))


def small_state(spark: SparkSession, partitions: int = 2) -> AbstractContextManager[None]:
    """Queries first started inside this block keep their state in so few
    partitions, however wide the session's shuffles are.

    Every micro-batch runs a task for each state partition.  For a query of many
    micro-batches with few keys, such as a count per department, those tasks
    would be nearly all of its work."""
    key = "spark.sql.shuffle.partitions"
    return _setting(spark, key, lambda: spark.conf.set(key, str(int(partitions))))


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Sinks, checkpoints and lineage cuts go below it, so that every executor
    and a restarted driver see the same files.  Where none is set, a session
    that runs on one machine gets a temporary folder; a cluster is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", context.master):
        root = f"file://{tempfile.mkdtemp(prefix='tidemark-')}"
        context.setCheckpointDir(root)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "their output and progress"
        )
    return open_path(spark, root)[1].toString().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tidemark/{name}-{uuid.uuid4().hex}"


def open_path(spark: SparkSession, path: str):
    """The file system that Spark uses for ``path``, and the full path on it.

    A path without a scheme is on the cluster's default file system, for this
    as for Spark's readers and writers."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(found)
