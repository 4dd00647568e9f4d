"""Session windows: the chunked table plan against a brute-force merge of
intervals, hand-worked cases, and Spark's streaming session windows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.sessions import session_window_stream, sessionize, sessions

EPOCH = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
SCHEMA = "k string, t timestamp, gap int, v int"


def _ts(sec):
    return None if sec is None else EPOCH + dt.timedelta(seconds=sec)


def _frame(spark, rows):
    return spark.createDataFrame([(k, _ts(s), g, v) for k, s, g, v in rows], SCHEMA)


def brute_force(rows):
    """Sessions by sorting each key's covers and merging overlapping or
    touching ones."""
    by_key = {}
    for k, s, g, v in rows:
        if s is None or g is None or g <= 0:
            continue
        by_key.setdefault(k, []).append((s, s + g, v))
    out = set()
    for k, covers in by_key.items():
        covers.sort()
        start, end, n, total = None, None, 0, 0
        for lo, hi, v in covers:
            if start is not None and lo <= end:
                end, n, total = max(end, hi), n + 1, total + v
            else:
                if start is not None:
                    out.add((k, start, end, n, total))
                start, end, n, total = lo, hi, 1, v
        out.add((k, start, end, n, total))
    return out


def _result(df):
    return {
        (r.k, (r.session_start - EPOCH.replace(tzinfo=None)).total_seconds(),
         (r.session_end - EPOCH.replace(tzinfo=None)).total_seconds(), r["count"], r["total"])
        for r in df.collect()
    }


def aggs():
    return [F.count(F.lit(1)).alias("count"), F.sum("v").alias("total")]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk", ["20 seconds", "1 hour"])
def test_chunked_sessions_equal_brute_force(spark, seed, chunk):
    rnd = random.Random(seed)
    rows = []
    for _ in range(600):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        sec = rnd.choice([rnd.randint(0, 900), rnd.randint(0, 900), None if rnd.random() < 0.03 else 5])
        gap = rnd.choice([10, 10, 30, 60, 0, -5, None]) if rnd.random() < 0.2 else 10
        rows.append((key, sec, gap, rnd.randint(1, 9)))
    rows += rows[:40]  # repeated rows
    df = _frame(spark, rows)
    got = _result(sessionize(df, "t", F.col("gap"), ["k"], aggs(), chunk=chunk))
    assert got == brute_force(rows)


@pytest.mark.parametrize(
    "rows, want",
    [
        ([("b", 0, 10, 1), ("b", 10, 10, 1)], {("b", 0, 20, 2, 2)}),
        ([("a", 0, 10, 1), ("a", 18, 10, 1), ("a", 9, 10, 1)], {("a", 0, 28, 3, 3)}),
        ([("a", 0, 60, 1), ("a", 5, 10, 1), ("a", 40, 10, 1)], {("a", 0, 60, 3, 3)}),
        ([("a", None, 10, 1), ("a", 3, None, 1), ("a", 4, 0, 1), ("a", 5, -1, 1)], set()),
        ([(None, 0, 10, 1), (None, 5, 10, 1), ("x", 0, 10, 1)], {(None, 0, 15, 2, 2), ("x", 0, 10, 1, 1)}),
    ],
)
def test_session_cases(spark, rows, want):
    df = _frame(spark, rows)
    assert _result(sessions(df, "t", F.col("gap"), ["k"], aggs(), chunk="7 seconds")) == want


def test_sessions_across_many_chunks_chain(spark):
    # One burst every 8 seconds for ten minutes with a 10-second gap: a
    # single session crossing 60 chunks of 10 seconds.
    rows = [("k", s, 10, 1) for s in range(0, 600, 8)]
    got = _result(sessionize(_frame(spark, rows), "t", 10, ["k"], aggs(), chunk="10 seconds"))
    assert got == {("k", 0, 602, 75, 75)}


def test_stream_sessions_equal_table_sessions(spark, scratch):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randint(0, 300), 10, 1) for _ in range(200)]
    table = _frame(spark, rows)
    table.write.mode("overwrite").parquet(f"{scratch}/in")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
    live = session_window_stream(stream, "t", "10 seconds", ["k"], aggs())
    q = (live.writeStream.outputMode("complete").format("memory").queryName("sessions_live")
         .trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = _result(spark.table("sessions_live"))
    assert got == _result(sessionize(table, "t", "10 seconds", ["k"], aggs()))
    assert got == brute_force(rows)


def test_timestamp_and_binary_keys_keep_nulls(spark):
    rows = [(_ts(0), b"a", _ts(0)), (_ts(0), b"a", _ts(5)), (None, None, _ts(1)), (None, None, _ts(30))]
    df = spark.createDataFrame(rows, "day timestamp, dev binary, t timestamp")
    out = sessionize(df, "t", "10 seconds", ["day", "dev"], [F.count(F.lit(1)).alias("count")], chunk="7 seconds")
    got = sorted((r.day is None, r["count"]) for r in out.collect())
    assert got == [(False, 2), (True, 1), (True, 1)]
