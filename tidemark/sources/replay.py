"""Recorded arrivals as a stream of many micro-batches, in the order they came."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.settings import open_path

#: Part files are dated this far apart, as a file stream takes the oldest first.
STEP_MS = 1000


def record_arrivals(rows: DataFrame, path: str, order: Sequence[str], batches: int = 8) -> None:
    """Store rows below ``path`` in up to ``batches`` files, each with the rows
    that came after those of the file before.

    Rows equal in ``order`` share a file, so that with the name of a delivered
    file in it no delivery is split.  The files' dates follow the same order; on
    a store that doesn't keep dates, files of one run arrive in any order.
    """
    spark = rows.sparkSession
    keys = [F.col(c).asc_nulls_first() for c in order]
    rows.repartitionByRange(batches, *keys).write.parquet(path)
    files, folder = open_path(spark, path)
    parts = sorted((s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    first = files.getFileStatus(folder).getModificationTime() - STEP_MS * len(parts)
    for i, part in enumerate(parts):
        files.setTimes(part, first + i * STEP_MS, -1)


def replay_arrivals(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """The stream of what :func:`record_arrivals` stored, so many files a micro-batch.

    The source keeps its own position in the query's checkpoint: a query that
    is stopped goes on with the first file that it hasn't finished.
    """
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", int(files_per_batch)).parquet(path)
