"""Event-time windows: tumbling and sliding counts.

Windows are epoch-aligned ``[start, end)`` intervals.  A row with a null
time belongs to no window.  Sliding windows expand each row into
``size / slide`` copies before the partial aggregate, so their shuffle carries
that many partial rows per window and key, not per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros
from tidemark.operators.records import window_bounds


def _counter(count_of: str | None, name: str) -> Column:
    return F.count(F.col(count_of) if count_of else F.lit(1)).alias(name)


def tumbling_counts(
    df: DataFrame,
    time: str,
    size: str,
    keys: Sequence[str] = (),
    count_of: str | None = None,
    name: str = "count",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Rows per tumbling window of ``size`` (and per key).

    With ``count_of``, only rows where that column is not null are counted;
    a window with timed rows but no such value reports 0.  ``extra`` adds more
    aggregate columns.
    """
    out = df.groupBy(F.window(F.col(time), size), *keys).agg(_counter(count_of, name), *extra)
    return window_bounds(out)


def sliding_counts(
    df: DataFrame,
    time: str,
    size: str,
    slide: str,
    keys: Sequence[str] = (),
    count_of: str | None = None,
    name: str = "count",
) -> DataFrame:
    """Rows per overlapping window of ``size`` starting every ``slide``."""
    out = df.groupBy(F.window(F.col(time), size, slide), *keys).agg(_counter(count_of, name))
    return window_bounds(out)


def busiest_windows(df: DataFrame, time: str, size: str, slide: str, keys: Sequence[str] = (), period: str = "1 day") -> DataFrame:
    """For each key and ``period``, the window with the most rows: ``period_start``,
    ``peak_start`` (the earliest, if several have as many) and ``count``.

    Windows of ``size`` begin every ``slide``, and belong to the period in which
    they begin.  Rows are counted once per pane of ``slide``, where Spark's
    sliding windows would copy each into all the windows that hold it.  A
    window's count can only rise at a start that takes in a new pane, so only
    these and the period's first window are compared.
    """
    size_us, slide_us, period_us = to_micros(size), to_micros(slide), to_micros(period)
    if size_us % slide_us or period_us % slide_us or size_us > period_us:
        raise ValueError("size and period must be multiples of slide, and size at most period")
    reach = size_us - slide_us
    pane = F.unix_micros(F.col(time)) - F.pmod(F.unix_micros(F.col(time)), F.lit(slide_us))
    panes = df.where(F.col(time).isNotNull()).groupBy(*keys, pane.alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))

    # The first panes of a period are also held by windows that began in the one before.
    first = F.col("_pane") - F.pmod(F.col("_pane"), F.lit(period_us))
    periods = F.when(F.col("_pane") - reach < first, F.array(first, first - period_us)).otherwise(F.array(first))
    held = panes.select(*keys, "_pane", "_n", F.explode(periods).alias("_period"))
    starts = F.array(F.struct(F.col("_pane").alias("_at"), F.col("_n")), F.struct(F.greatest(F.col("_pane") - reach, "_period").alias("_at"), F.lit(0).cast("long").alias("_n")))
    marks = held.select(*keys, "_period", F.inline(starts))
    ahead = Window.partitionBy(*keys, "_period").orderBy("_at").rangeBetween(0, reach)
    counts = marks.withColumn("_rows", F.sum("_n").over(ahead)).where(F.col("_at") < F.col("_period") + period_us)
    best = counts.groupBy(*keys, "_period").agg(F.max(F.struct("_rows", (-F.col("_at")).alias("_at"))).alias("_best"))
    return best.select(*keys, F.timestamp_micros("_period").alias("period_start"), F.timestamp_micros(-F.col("_best._at")).alias("peak_start"), F.col("_best._rows").alias("count"))
