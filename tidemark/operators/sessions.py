"""Session windows: bursts of activity per key.

Each timed row covers ``[t, t + gap)``.  Covers of one key that overlap or
touch merge, also through a row that bridges two of them; a session runs from
its first ``t`` to its largest ``t + gap``.  Rows with a null time or a null,
zero or negative gap belong to no session.

On a stream, :func:`sessions` uses Spark's ``session_window`` and its state
store.  On a table it uses :func:`sessionize`, which does not hash a whole key
into one task: it cuts every key's timeline into chunks, reduces each chunk to
its own sessions in parallel, and then joins those that meet across chunk
borders.  A key holding a third of all rows is therefore spread over as many
tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros

_UNBOUNDED = Window.unboundedPreceding


def _gap_micros(gap: str | int | float | Column) -> Column:
    """A gap as microseconds: a duration string, a number of seconds, or a
    column of seconds."""
    if isinstance(gap, Column):
        return (gap * F.lit(1_000_000).cast("long")).cast("long")
    return F.lit(to_micros(gap)).cast("long")


def _gap_duration(gap: str | int | float | Column) -> str | Column:
    """A gap in the form ``session_window`` takes."""
    if isinstance(gap, Column):
        return F.when(gap > 0, F.concat(gap.cast("string"), F.lit(" seconds")))
    if isinstance(gap, (int, float)):
        return f"{to_micros(gap)} microseconds"
    return gap


def _with_session_start(rows: DataFrame, keys: Sequence[str], start: str, end: str, name: str) -> DataFrame:
    """Add ``name``: where the session begins that a row's cover, ``start`` to
    ``end``, belongs to."""
    in_order = Window.partitionBy(*keys).orderBy(start)
    reach = F.max(end).over(in_order.rowsBetween(_UNBOUNDED, -1))
    opened = rows.withColumn("_new", reach.isNull() | (F.col(start) > reach))
    # A range frame takes in every row with the same time, so repeated rows
    # agree on their session whatever order the sort left them in.
    so_far = in_order.rangeBetween(_UNBOUNDED, Window.currentRow)
    return opened.withColumn(name, F.max(F.when(F.col("_new"), F.col(start))).over(so_far))


def sessionize(
    df: DataFrame,
    time: str,
    gap: str | int | float | Column,
    keys: Sequence[str],
    aggs: Sequence[Column] = (),
    chunk: str = "1 hour",
    start: str = "session_start",
    end: str = "session_end",
    merge: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Sessions of a table, one row per key and session.

    ``gap`` is a duration string, seconds, or a column of seconds per row.
    ``aggs`` are named aggregates over the session's rows; the result holds
    ``keys``, ``start``, ``end`` and the aggregates.  A session that crosses
    chunks has one partial result in each.  Counts and sums are added up; for
    any other aggregate, ``merge`` gives by its name the aggregate that joins
    the partial results.  ``chunk`` bounds the time span one task sorts for
    one key.

    Plan: one shuffle of the rows by key and chunk, which ends in the chunk's
    own sessions, and one of these by key.  A key has no more of them than
    its chunks have room for gaps, however many rows it has.
    """
    keys = list(keys)
    rows = (
        df.withColumn("_t", F.unix_micros(F.col(time)))
        .withColumn("_e", F.col("_t") + _gap_micros(gap))
        .where(F.col("_t").isNotNull() & (F.col("_e") > F.col("_t")))
        .withColumn("_c", F.floor(F.col("_t") / F.lit(to_micros(chunk))))
    )
    rows = _with_session_start(rows, [*keys, "_c"], "_t", "_e", "_from")
    parts = rows.groupBy(*keys, "_c", "_from").agg(F.max("_e").alias("_to"), *aggs)

    types = {f.name: f.dataType for f in parts.schema.fields}
    names = parts.columns[len(keys) + 3:]
    merged = [
        (merge[n](n) if merge and n in merge else F.sum(n).cast(types[n])).alias(n) for n in names
    ]
    whole = _with_session_start(parts, keys, "_from", "_to", "_start")
    return whole.groupBy(*keys, "_start").agg(F.max("_to").alias("_end"), *merged).select(
        *keys,
        F.timestamp_micros("_start").alias(start),
        F.timestamp_micros("_end").alias(end),
        *names,
    )


def session_window_stream(
    df: DataFrame,
    time: str,
    gap: str | int | float | Column,
    keys: Sequence[str],
    aggs: Sequence[Column],
    start: str = "session_start",
    end: str = "session_end",
) -> DataFrame:
    """Sessions with Spark's ``session_window``; required for streams, which
    keep open sessions in the state store between micro-batches."""
    out = df.groupBy(F.session_window(F.col(time), _gap_duration(gap)), *keys).agg(*aggs)
    rest = [c for c in out.columns if c != "session_window"]
    return out.select(
        *keys,
        F.col("session_window.start").alias(start),
        F.col("session_window.end").alias(end),
        *[c for c in rest if c not in keys],
    )


def sessions(
    df: DataFrame,
    time: str,
    gap: str | int | float | Column,
    keys: Sequence[str],
    aggs: Sequence[Column] | None = None,
    chunk: str = "1 hour",
) -> DataFrame:
    """Sessions per key, counted in ``count`` unless ``aggs``, which are counts
    and sums, are given.

    Picks :func:`session_window_stream` for a stream and :func:`sessionize`
    for a table; both give the same sessions.
    """
    if aggs is None:
        aggs = [F.count(F.lit(1)).alias("count")]
    if df.isStreaming:
        return session_window_stream(df, time, gap, keys, aggs)
    return sessionize(df, time, gap, keys, aggs, chunk=chunk)
