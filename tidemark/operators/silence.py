"""Alerts about keys that have been silent for too long, kept right by late rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tidemark.functions.durations import to_micros


def add_moment(spells: list[tuple[int, int]], at: int, silence: int) -> list[tuple[int, int]]:
    """Spells of activity with a moment added.  A spell is its first and last
    moment; spells at most ``silence`` apart are one."""
    out, first, last = [], at, at
    for spell in spells:
        if spell[1] + silence < first or last + silence < spell[0]:
            out.append(spell)
        else:
            first, last = min(first, spell[0]), max(last, spell[1])
    return sorted([*out, (first, last)])


def alerts(spells: list[tuple[int, int]], silence: int, clock: int) -> dict[int, int | None]:
    """Last moment before each silence that is over or has lasted long enough
    by ``clock``, with the moment that ended it."""
    ends = {last: after for (_, last), (after, _) in zip(spells, spells[1:])}
    if spells and spells[-1][1] + silence <= clock:
        ends[spells[-1][1]] = None
    return ends


class SilenceWatch(StatefulProcessor):
    """Keeps a key's spells of activity, and a timer for the silence after the last.

    All times are in milliseconds, as Spark's timers are.  A key's state has one
    entry for each silence, however many rows it had.
    """

    def __init__(self, key: str, silence: int):
        self.key, self.silence = key, silence

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spells = handle.getValueState("spells", "firsts array<bigint>, lasts array<bigint>, timer bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        firsts, lasts, timer = self.spells.get() if self.spells.exists() else ([], [], None)
        before = list(zip(firsts, lasts))
        spells = before
        for row in rows:
            spells = add_moment(spells, row.at, self.silence)
        if spells == before:
            return
        clock = timerValues.getCurrentWatermarkInMs()
        told, now = alerts(before, self.silence, clock), alerts(spells, self.silence, clock)
        for last in told.keys() - now.keys():
            yield self._row(key, last, None, True)
        for last, returned in now.items():
            if last not in told or told[last] != returned:
                yield self._row(key, last, returned, False)
        due = spells[-1][1] + self.silence
        if timer is not None and timer != due:
            self.handle.deleteTimer(timer)
        if due > clock and timer != due:
            self.handle.registerTimer(due)
        self.spells.update(([s[0] for s in spells], [s[1] for s in spells], due if due > clock else None))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        firsts, lasts, _ = self.spells.get()
        self.spells.update((firsts, lasts, None))
        yield self._row(key, lasts[-1], None, False)

    def _row(self, key, last: int, returned: int | None, withdrawn: bool) -> Row:
        return Row(**{self.key: key[0], "last": last, "returned": returned, "withdrawn": withdrawn})

    def close(self) -> None:
        pass


def silence_alerts(rows: DataFrame, key: str, time: str, silence: str = "24 hours") -> DataFrame:
    """Changes to the alerts of a stream: ``key``, ``last_seen``, ``alert_time``,
    ``returned`` (null while the key is silent) and ``withdrawn``.

    An alert is raised once the latest ``time`` of all rows has reached
    ``last_seen`` plus ``silence``, without waiting for the key's next row.  A
    late row can move an alert, close it, or withdraw it; merge the changes by
    ``key`` and ``last_seen``.  Rows without a time are left out, those without a
    key only move the clock.  Times count in whole milliseconds.  The query
    needs RocksDB state (:func:`tidemark.settings.rocksdb_state`).
    """
    clock = rows.withWatermark(time, "0 seconds")
    # Not a filter: Spark would apply one on the key before it reads the clock.
    usable = F.when(F.col(key).isNotNull(), F.array(F.unix_millis(time)))
    moments = clock.select(key, F.explode(usable).alias("at")).where("at is not null")
    schema = StructType([rows.schema[key], StructField("last", LongType()), StructField("returned", LongType()), StructField("withdrawn", BooleanType())])
    length = to_micros(silence) // 1000
    changes = moments.groupBy(key).transformWithState(SilenceWatch(key, length), schema, "Update", "EventTime")
    return changes.select(
        key, F.timestamp_millis("last").alias("last_seen"), F.timestamp_millis(F.col("last") + length).alias("alert_time"),
        F.timestamp_millis("returned").alias("returned"), "withdrawn")
