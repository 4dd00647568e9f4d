"""Windows and sessions over a few admissions whose results were worked out
by hand.  The rows are made up for the test: times are whole seconds after
2024-05-14T09:30:00.500Z."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.times import parse_admission_time
from tidemark.operators.sessions import sessions
from tidemark.operators.windows import sliding_counts, tumbling_counts

FIRST = dt.datetime(2024, 5, 14, 9, 30, 0, 500_000)
TIMES = {7: [0, 4, 15, 31, 40], 8: [3, 13, 60]}
# Seconds that each row keeps its session open, where they differ by row.
GAPS = {0: 20, 4: 5, 15: 17, 31: 1, 40: 5, 3: 9, 13: 48, 60: 2}


def _rows(spark):
    rows = [("7311", "Bo Example", did, f"Ward {did}", (FIRST + dt.timedelta(seconds=s)).isoformat(timespec="milliseconds") + "Z", GAPS[s])
            for did, times in TIMES.items() for s in times]
    df = spark.createDataFrame(rows, "NSS string, Nom string, DID int, DNom string, Fecha string, gap int")
    return df.withColumn("t", parse_admission_time("Fecha"))


def _starts(df):
    base = dt.datetime(2024, 5, 14, 9, 30)
    return {int((r.window_start - base).total_seconds()): r["n"] for r in df.collect()}


def _sessions(df):
    seconds = lambda t: round((t - FIRST).total_seconds())
    return sorted((r.DID, seconds(r.session_start), seconds(r.session_end), r["count"]) for r in df.collect())


def test_tumbling_ten_seconds(spark):
    got = _starts(tumbling_counts(_rows(spark), "t", "10 seconds", count_of="DNom", name="n"))
    assert got == {0: 3, 10: 2, 30: 1, 40: 1, 60: 1}


def test_sliding_ten_by_five(spark):
    got = _starts(sliding_counts(_rows(spark), "t", "10 seconds", "5 seconds", count_of="DID", name="n"))
    assert got == {-5: 3, 0: 3, 5: 1, 10: 2, 15: 1, 25: 1, 30: 1, 35: 1, 40: 1, 55: 1, 60: 1}


def test_fixed_gap_sessions(spark):
    got = _sessions(sessions(_rows(spark), "t", "10 seconds", ["DID"], chunk="15 seconds"))
    assert got == [(7, 0, 14, 2), (7, 15, 25, 1), (7, 31, 50, 2), (8, 3, 23, 2), (8, 60, 70, 1)]


def test_sessions_with_a_gap_per_row(spark):
    got = _sessions(sessions(_rows(spark), "t", F.col("gap"), ["DID"], chunk="15 seconds"))
    assert got == [(7, 0, 32, 4), (7, 40, 45, 1), (8, 3, 12, 1), (8, 13, 62, 2)]


def test_whole_hours_as_gap(spark):
    got = _sessions(sessions(_rows(spark).withColumn("gap", F.lit(3600)), "t", F.col("gap"), ["DID"], chunk="1 hour"))
    assert got == [(7, 0, 3640, 5), (8, 3, 3660, 3)]
