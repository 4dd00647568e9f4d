"""Generated load: Spark's rate sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_rate(spark: SparkSession, rows_per_second: int = 10, partitions: int = 2) -> DataFrame:
    """Timestamped consecutive integers from 0, spread over ``partitions``."""
    return (
        spark.readStream.format("rate")
        .option("rowsPerSecond", int(rows_per_second))
        .option("numPartitions", int(partitions))
        .load()
    )


def source_rate_batches(spark: SparkSession, rows_per_batch: int = 10, partitions: int = 2) -> DataFrame:
    """Like :func:`source_rate`, but a fixed number of rows per micro-batch,
    so runs are repeatable and bounded triggers deliver data."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", int(rows_per_batch))
        .option("numPartitions", int(partitions))
        .load()
    )
