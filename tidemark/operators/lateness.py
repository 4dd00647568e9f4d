"""Watermark cut-offs for files that arrive one per micro-batch.

A file stream with ``maxFilesPerTrigger=1`` and a watermark ``delay`` treats
the k-th arriving file as batch k.  Batch k filters with the watermark that
batch k-1 computed, which itself was based on event times seen through batch
k-2: with ``M(j)`` the latest event time in files 1..j, file k has the cut-off
``M(k-2) - delay`` and the first two files have none.  A stateful operator then
drops a row of file k when its lateness time (``t + gap`` for sessions, the
window end for windows) is at or before that cut-off.  After the last file,
the final watermark ``M(last) - delay`` decides which windows and sessions are
final in append mode.

This module computes the same cut-offs for a recorded table of arrivals, so a
backfill over history gives what the live stream gave.  Files are ordered by
arrival time, then by name.  The running maximum over files is a two-level
scan: within each arrival hour in parallel, then over a table of one row per
hour, so no task holds the whole file sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.settings import fresh_folder

_UNBOUNDED = Window.unboundedPreceding


def file_cutoffs(
    rows: DataFrame,
    time: str,
    file: str = "src_file",
    arrival: str = "received",
    delay: str = "30 seconds",
    lag: int = 2,
    bucket: str = "hour",
    files_per_batch: int = 1,
    newest_first: bool = False,
) -> DataFrame:
    """One row per file: ``file``, its arrival, its admission position ``seq``
    (1 = first), its micro-batch ``batch``, ``max_time_us`` (latest event time
    in it, microseconds) and ``cutoff_us`` (null when its batch has none).

    Files are admitted ``files_per_batch`` at a time, oldest first, or newest
    first with ``newest_first``.  The cut-off of batch b is the latest event
    time through batch ``b - lag`` minus ``delay``.
    """
    delay_us = to_micros(delay)
    files = rows.groupBy(file).agg(
        F.min(arrival).alias("_arrival"), F.max(F.unix_micros(F.col(time))).alias("_fmax")
    )
    files = files.withColumn("_b", F.date_trunc(bucket, F.col("_arrival")))
    if newest_first:
        order = [F.col("_arrival").desc(), F.col(file).desc()]
        bucket_order = F.col("_b").desc()
    else:
        order = [F.col("_arrival").asc(), F.col(file).asc()]
        bucket_order = F.col("_b").asc()
    in_bucket = Window.partitionBy("_b").orderBy(*order)
    files = files.withColumn("_rn", F.row_number().over(in_bucket)).withColumn(
        "_pmax", F.max("_fmax").over(in_bucket.rowsBetween(_UNBOUNDED, 0))
    )
    # One row per arrival hour: tiny whatever the data volume.
    buckets = files.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"), F.max("_fmax").alias("_bmax"))
    earlier_buckets = Window.orderBy(bucket_order).rowsBetween(_UNBOUNDED, -1)
    buckets = buckets.select(
        F.col("_b").alias("_bb"),
        F.coalesce(F.sum("_n").over(earlier_buckets), F.lit(0)).alias("_off"),
        F.max("_bmax").over(earlier_buckets).alias("_prev"),
    )
    files = files.join(buckets, F.col("_b") == F.col("_bb"))
    seq = F.col("_off") + F.col("_rn")
    n = int(files_per_batch)
    files = files.select(
        F.col(file),
        F.col("_arrival").alias(arrival),
        seq.alias("seq"),
        (F.floor((seq - 1) / F.lit(n)) + 1).cast("long").alias("batch"),
        F.col("_fmax").alias("max_time_us"),
        F.greatest(F.col("_prev"), F.col("_pmax")).alias("_upto"),
    )
    # One row per file, read twice below: written once to the shared
    # folder, so the rows are scanned and shuffled for it only once.
    files = _materialise(files, "file-positions")
    # The cut-off of a batch is read at the last file of batch (b - lag).
    earlier = files.select(
        F.col("seq").alias("_seq"), (F.col("_upto") - F.lit(delay_us)).alias("cutoff_us")
    )
    target = (F.col("batch") - F.lit(lag)) * F.lit(n)
    return files.join(earlier, target == F.col("_seq"), "left").select(
        file, arrival, "seq", "batch", "max_time_us", "cutoff_us"
    )


def _materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a small derived table below ``spark.checkpoint.dir`` and read it
    back, cutting its lineage."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def final_watermark_us(rows: DataFrame, time: str, delay: str = "30 seconds") -> DataFrame:
    """One row, ``watermark_us``: latest event time of all rows minus ``delay``."""
    return rows.agg((F.max(F.unix_micros(F.col(time))) - F.lit(to_micros(delay))).alias("watermark_us"))


@dataclass
class Replay:
    """The watermark replayed over recorded arrivals."""

    rows: DataFrame
    """The input rows with a boolean column ``late``."""
    final_watermark_us: Column
    """Scalar: the watermark after the last file, latest event time minus the
    delay; append mode emits only windows and sessions ending at or before it."""

    def kept(self) -> DataFrame:
        """The rows the watermark keeps."""
        return self.rows.where(~F.col("late")).drop("late")


def replay(
    rows: DataFrame,
    time: str,
    lateness_us: Column,
    file: str = "src_file",
    arrival: str = "received",
    delay: str = "30 seconds",
    files_per_batch: int = 1,
    newest_first: bool = False,
) -> Replay:
    """Mark the rows that the watermark of their micro-batch drops.

    ``lateness_us`` is the row's lateness time in microseconds, such as
    ``unix_micros(t) + gap`` or a window end.  Rows without a time are never
    late here; filter them out first if they are not wanted.
    """
    files = file_cutoffs(
        rows, time, file, arrival, delay, files_per_batch=files_per_batch, newest_first=newest_first
    )
    final = files.agg((F.max("max_time_us") - F.lit(to_micros(delay))).alias("w")).scalar()
    # One row per file, of known size: Spark broadcasts it while it is small.
    cut = files.select(F.col(file).alias("_file"), "cutoff_us")
    out = rows.join(cut, rows[file] == cut["_file"], "left")
    late = F.coalesce(
        F.col("cutoff_us").isNotNull() & (lateness_us <= F.col("cutoff_us")), F.lit(False)
    )
    return Replay(out.withColumn("late", late).drop("_file", "cutoff_us"), final)


def mark_late(
    rows: DataFrame,
    time: str,
    lateness_us: Column,
    file: str = "src_file",
    arrival: str = "received",
    delay: str = "30 seconds",
    name: str = "late",
    files_per_batch: int = 1,
    newest_first: bool = False,
) -> DataFrame:
    """Add ``name``: whether the watermark of the row's batch drops the row."""
    marked = replay(rows, time, lateness_us, file, arrival, delay, files_per_batch, newest_first).rows
    return marked.withColumnRenamed("late", name) if name != "late" else marked


def drop_late(
    rows: DataFrame,
    time: str,
    lateness_us: Column,
    file: str = "src_file",
    arrival: str = "received",
    delay: str = "30 seconds",
    files_per_batch: int = 1,
    newest_first: bool = False,
) -> DataFrame:
    """The rows that the watermark keeps (see :func:`replay`)."""
    return replay(rows, time, lateness_us, file, arrival, delay, files_per_batch, newest_first).kept()


def window_end_us(time: str, size: str) -> Column:
    """End of the epoch-aligned tumbling window holding ``time``, microseconds."""
    size_us = to_micros(size)
    t = F.unix_micros(F.col(time))
    return (F.floor(t / F.lit(size_us)) + 1) * F.lit(size_us)
