"""The next event after each start, from two live streams."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.durations import to_micros

Moment = tuple[int, object]


def settle(starts: list[Moment], events: list[Moment], within: int, clock: int) -> tuple[list[tuple[Moment, Moment | None]], list[tuple[int, Moment]]]:
    """Starts whose next event is certain by ``clock``, and those that wait.

    Nothing at or before ``clock`` can still arrive.  A settled start comes with
    its event, or None if there was none ``within`` the time allowed; a waiting
    one with the moment at which it will be certain.  ``events`` are in order."""
    times = [at for at, _ in events]
    settled, waiting = [], []
    for start in starts:
        place = bisect_right(times, start[0])
        found = events[place] if place < len(events) and times[place] <= start[0] + within else None
        due = found[0] if found else start[0] + within
        if due <= clock:
            settled.append((start, found))
        else:
            waiting.append((due, start))
    return settled, waiting


class FollowUp(StatefulProcessor):
    """Keeps a key's waiting starts and the events that they or later starts may
    need, with one timer for the start that is certain first."""

    def __init__(self, key: str, value_type: str, within: int):
        self.key, self.value_type, self.within = key, value_type, within

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        moments = f"array<struct<at: bigint, value: {self.value_type}>>"
        self.kept = handle.getValueState("kept", f"starts {moments}, events {moments}, timer bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        clock = timerValues.getCurrentWatermarkInMs()
        starts, events, timer = self._load()
        for row in rows:
            if row.at > clock * 1000:
                (starts if row.begins else events).append((row.at, row.value))
        yield from self._advance(key, starts, events, timer, clock)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        starts, events, _ = self._load()
        yield from self._advance(key, starts, events, None, timerValues.getCurrentWatermarkInMs())

    def _load(self) -> tuple[list[Moment], list[Moment], int | None]:
        starts, events, timer = self.kept.get() if self.kept.exists() else ([], [], None)
        return [tuple(s) for s in starts], [tuple(e) for e in events], timer

    def _advance(self, key, starts: list[Moment], events: list[Moment], timer: int | None, clock: int) -> Iterator[Row]:
        events.sort(key=lambda e: (e[0], e[1] is None, e[1]))
        settled, waiting = settle(starts, events, self.within, clock * 1000)
        for (at, value), found in settled:
            next_at, next_value = found or (None, None)
            yield Row(**{self.key: key[0], "at": at, "value": value, "next_at": next_at, "next_value": next_value})
        due = -(-min(waiting, key=lambda w: w[0])[0] // 1000) if waiting else None
        if timer is not None and timer != due:
            self.handle.deleteTimer(timer)
        if due is not None and timer != due:
            self.handle.registerTimer(due)
        since = min([clock * 1000, *(start[0] for _, start in waiting)])
        events = [e for e in events if e[0] > since]
        if waiting or events:
            self.kept.update(([start for _, start in waiting], events, due))
        else:
            self.kept.clear()

    def close(self) -> None:
        pass


def next_events(starts: DataFrame, events: DataFrame, key: str, time: str, value: str, within: str = "24 hours", delay: str = "30 seconds") -> DataFrame:
    """Each row of the stream ``starts`` once, with the first row of the stream
    ``events`` that has the same ``key`` and comes later, by ``within`` at most:
    ``key``, ``time``, ``value``, ``next_time`` and ``next_value``.

    A start is given out once both streams have passed the moment that decides
    it by ``delay``; without an event, the last two columns are null.  Of events
    at one time the lowest ``value`` counts.  Rows that come later than ``delay``
    or lack a key or a time are left out.  No pairs of rows are formed, so a
    busy key costs its waiting rows and not their product.  Both streams need a
    ``value`` column of one type, and the query needs RocksDB state
    (:func:`tidemark.settings.rocksdb_state`).
    """
    def moments(rows: DataFrame, begins: bool) -> DataFrame:
        clock = rows.withWatermark(time, delay)
        # Not a filter: Spark would apply one on the key before it reads the clock.
        usable = F.when(F.col(key).isNotNull(), F.array(F.unix_micros(time)))
        return clock.select(key, F.col(value).alias("value"), F.lit(begins).alias("begins"), F.explode(usable).alias("at")).where("at is not null")

    kind = starts.schema[value].dataType
    schema = StructType([starts.schema[key], StructField("at", LongType()), StructField("value", kind),
                         StructField("next_at", LongType()), StructField("next_value", kind)])
    found = moments(starts, True).unionByName(moments(events, False)).groupBy(key).transformWithState(
        FollowUp(key, kind.simpleString(), to_micros(within)), schema, "Append", "EventTime")
    return found.select(key, F.timestamp_micros("at").alias(time), F.col("value").alias(value),
                        F.timestamp_micros("next_at").alias("next_time"), "next_value")
