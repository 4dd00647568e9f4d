"""Visits as a stream closes them, and those that a stopped stream left open."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.durations import to_micros

#: Start and end in milliseconds, and rows.
Visit = tuple[int, int, int]


def add_rows(visits: list[Visit], moments: list[tuple[int, int]], gap: int) -> list[Visit]:
    """Open visits with further (moment, rows) merged in.  A moment covers
    ``gap`` from then on; covers that overlap or touch are one visit."""
    out: list[Visit] = []
    for start, end, rows in sorted(visits + [(at, at + gap, n) for at, n in moments]):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end), out[-1][2] + rows)
        else:
            out.append((start, end, rows))
    return out


class VisitLog(StatefulProcessor):
    """Keeps a key's open visits, and gives each visit once, when it is final.

    Rows carry the cut-off of the file that brought them.  It drops late rows,
    and closes the visits that ended by then before the file's rows are merged.
    Timers close visits that no further row comes after.
    """

    def __init__(self, key: str, gap: int):
        self.key, self.gap = key, gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "starts array<bigint>, ends array<bigint>, counts array<bigint>")

    def _visits(self) -> list[Visit]:
        return list(zip(*self.open.get())) if self.open.exists() else []

    def _keep(self, key, visits: list[Visit], cutoff: int | None) -> tuple[list[Visit], list[Row]]:
        final = [v for v in visits if cutoff is not None and v[1] <= cutoff]
        return [v for v in visits if v not in final], [Row(**{self.key: key[0], "first": v[0], "last": v[1], "count": v[2]}) for v in final]

    def _store(self, visits: list[Visit]) -> None:
        if visits:
            self.open.update(tuple([v[i] for v in visits] for i in range(3)))
        else:
            self.open.clear()

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        visits = self._visits()
        timed = {v[1] for v in visits}
        for (_, cutoff), group in groupby(sorted((r.seq, r.cutoff, r.at, r.n) for r in rows), key=lambda r: r[:2]):
            visits, final = self._keep(key, visits, cutoff)
            yield from final
            visits = add_rows(visits, [(at, n) for *_, at, n in group if cutoff is None or at + self.gap > cutoff], self.gap)
        self._store(visits)
        ends = {v[1] for v in visits}
        for end in timed - ends:
            self.handle.deleteTimer(end)
        for end in ends - timed:
            self.handle.registerTimer(end)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        visits, final = self._keep(key, self._visits(), expiredTimerInfo.getExpiryTimeInMs())
        self._store(visits)
        yield from final

    def close(self) -> None:
        pass


def final_visits(rows: DataFrame, key: str, time: str, gap: str, delay: str) -> DataFrame:
    """Visits of a stream, each once, when the watermark has passed its end:
    ``key``, ``visit_start``, ``visit_end`` and ``count``.

    ``rows`` has the time, the position ``seq`` of its file and the file's
    ``cutoff_us``, as :func:`tidemark.operators.lateness.file_cutoffs` gives
    them, and ``n``, for how many equal rows it stands.  Times count in whole
    milliseconds.  The query needs RocksDB state.
    """
    moments = rows.withWatermark(time, delay).select(
        key, "seq", F.floor(F.col("cutoff_us") / 1000).alias("cutoff"), F.unix_millis(time).alias("at"), "n")
    schema = StructType([rows.schema[key], *[StructField(c, LongType()) for c in ("first", "last", "count")]])
    found = moments.groupBy(key).transformWithState(VisitLog(key, to_micros(gap) // 1000), schema, "Append", "EventTime")
    return found.select(key, F.timestamp_millis("first").alias("visit_start"), F.timestamp_millis("last").alias("visit_end"), "count")


def open_visits(spark: SparkSession, checkpoint: str, key: str) -> DataFrame:
    """Visits that a stopped query of :func:`final_visits` had not closed, read
    from the state in its checkpoint."""
    state = spark.read.format("statestore").option("stateVarName", "open").load(checkpoint)
    visit = F.explode(F.arrays_zip("value.starts", "value.ends", "value.counts")).alias("v")
    return state.select(F.col(f"key.{key}").alias(key), visit).select(
        key, F.timestamp_millis("v.starts").alias("visit_start"), F.timestamp_millis("v.ends").alias("visit_end"), F.col("v.counts").alias("count"))
