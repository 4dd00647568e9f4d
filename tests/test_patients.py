"""Silences, transfers, patients' reach and the merged feed, against plain Python."""

import datetime as dt
import os
import random
from collections import defaultdict

import oracle
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tidemark.functions.records import parse_json, to_text
from tidemark.functions.times import parse_admission_time
from tidemark.operators.silence import silence_alerts
from tidemark.operators.windows import busiest_windows
from tidemark.plans import messages, patients, patients_sql
from tidemark.plans._common import admissions, timed_admissions
from tidemark.schemas import ADMISSION
from tidemark.settings import rocksdb_state
from tidemark.sources.replay import record_arrivals, replay_arrivals
from tidemark.streaming.run import AVAILABLE_NOW, drain
from tidemark.streaming.sinks import read_batches, sink_change_log

FIELDS = ADMISSION.fieldNames()
START = dt.datetime(2025, 3, 3)


def _folder(scale):
    return os.path.join(data_dir(), scale)


def _hours(n):
    return START + dt.timedelta(hours=n)


def test_late_rows_close_and_withdraw_alerts(spark, scratch):
    # Made-up arrivals: batch, patient, hour.
    rows = [(0, "a", 0), (0, "b", 0), (0, "c", 0), (1, None, 30), (2, None, 31), (3, "c", 24), (3, "b", 40), (4, "a", 10), (5, None, 200)]
    arrivals = spark.createDataFrame([(n, k, _hours(h)) for n, k, h in rows], "n int, k string, t timestamp")
    record_arrivals(arrivals, f"{scratch}/arrivals", ["n"], 6)
    with rocksdb_state(spark):
        query = sink_change_log(silence_alerts(replay_arrivals(spark, f"{scratch}/arrivals"), "k", "t"), f"{scratch}/log", f"{scratch}/progress", AVAILABLE_NOW)
    drain(query)
    log = sorted(read_batches(spark, f"{scratch}/log").collect(), key=lambda r: r.batch_id)
    told = defaultdict(list)
    for r in log:
        told[r.k, r.last_seen].append((r.returned, r.withdrawn))
    # Rows without a patient move the clock: all three had been silent for a day when hour 31 came.
    assert told["a", _hours(0)] == [(None, False), (None, True)]  # seen at hour 10 after all
    assert told["b", _hours(0)] == [(None, False), (_hours(40), False)]
    assert told["c", _hours(0)] == [(None, False), (None, True)]  # back after exactly 24 hours
    assert told["a", _hours(10)][-1] == told["b", _hours(40)][-1] == told["c", _hours(24)][-1] == (None, False)


def test_alert_is_due_at_the_very_moment(spark, scratch):
    for name, last, expected in (("at", 24 * 3600_000, 1), ("before", 24 * 3600_000 - 1, 0)):
        rows = [("a", START), (None, START + dt.timedelta(milliseconds=last))]
        record_arrivals(spark.createDataFrame(rows, "k string, t timestamp"), f"{scratch}/{name}", ["t"], 1)
        with rocksdb_state(spark):
            query = sink_change_log(silence_alerts(replay_arrivals(spark, f"{scratch}/{name}"), "k", "t"), f"{scratch}/{name}-log", f"{scratch}/{name}-progress", AVAILABLE_NOW)
        drain(query)
        assert read_batches(spark, f"{scratch}/{name}-log").count() == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfer_watch(spark, scale):
    recs = messages.records(spark, _folder(scale)).where(F.col("topic") == messages.TRANSFERS_TOPIC)
    parsed = recs.select("partition", "offset", parse_json(to_text("value"), ADMISSION).alias("r")).select("partition", "offset", "r.*")
    moves = defaultdict(list)
    for r in timed_admissions(parsed).where("NSS is not null").collect():
        moves[r.NSS].append((r.event_time, r.partition, r.offset, r.DID))
    want = set()
    for r in timed_admissions(admissions(spark, _folder(scale))).where("NSS is not null").collect():
        near = min((m for m in moves[r.NSS] if r.event_time < m[0] <= r.event_time + dt.timedelta(hours=24)), default=(None,) * 4, key=lambda m: m[:3])
        want.add((r.NSS, r.DID, r.event_time, near[0], near[3]))
    got = list(map(tuple, patients.transfer_watch(spark, _folder(scale)).collect()))
    assert len(got) == len(want) and set(got) == want and (scale == "odd" or any(row[3] for row in got))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_is_close_to_the_exact_number(spark, scale):
    exact = {r[:3]: r[3:] for r in oracle.duck(_folder(scale)).sql(patients_sql.REACH_BY_PERIOD).fetchall()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in patients.reach_by_period(spark, _folder(scale)).collect()}
    assert got.keys() == exact.keys()
    for span, (about, rows) in got.items():
        assert rows == exact[span][1] and abs(about - exact[span][0]) <= max(1, 0.05 * exact[span][0])


def test_busiest_windows_try_every_start(spark):
    draw = random.Random(2)
    # Made-up moments in seconds, many close to the borders of two ten-minute periods.
    rows = [(draw.choice("ab"), draw.choice([draw.randrange(1800), draw.randrange(590, 640), 599, 600, 1200])) for _ in range(150)]
    df = spark.createDataFrame(rows, "k string, s int").select("k", F.timestamp_seconds("s").alias("t"))
    got = {(r.k, int(r.a), int(r.b), r["count"]) for r in busiest_windows(df, "t", "1 minute", "5 seconds", ["k"], "10 minutes").select(
        "k", F.unix_seconds("period_start").alias("a"), F.unix_seconds("peak_start").alias("b"), "count").collect()}
    want = set()
    for k in "ab":
        for period in range(-600, 1800, 600):
            counts = [(-sum(x == k and s <= at < s + 60 for x, at in rows), s) for s in range(period, period + 600, 5)]
            if min(counts)[0]:
                want.add((k, period, min(counts)[1], -min(counts)[0]))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_visits_left_open(spark, scale):
    """One file after the other, with every cut-off applied as it comes."""
    rows = admissions(spark, _folder(scale)).withColumn("t", parse_admission_time("Fecha")).select("received", "src_file", "NSS", "t").collect()
    files = defaultdict(list)
    for r in rows:
        files[r.received, r.src_file].append((r.NSS, r.t))
    gap, delay, visits, cutoffs = dt.timedelta(minutes=30), dt.timedelta(seconds=30), defaultdict(list), [dt.datetime.min, dt.datetime.min]
    latest = dt.datetime.min + delay
    for name in sorted(files):
        for patient, t in files[name]:
            if t is None or t + gap <= cutoffs[-2]:
                continue
            new = [t, t + gap, 1]
            for v in [v for v in visits[patient] if v[0] <= new[1] and new[0] <= v[1]]:
                visits[patient].remove(v)
                new = [min(v[0], new[0]), max(v[1], new[1]), v[2] + new[2]]
            visits[patient].append(new)
        for patient in visits:
            visits[patient] = [v for v in visits[patient] if v[1] > cutoffs[-1]]
        latest = max([latest, *[t for _, t in files[name] if t]])
        cutoffs.append(latest - delay)
    want = sorted((repr(p), *v) for p, open_ones in visits.items() for v in open_ones if v[1] > cutoffs[-1])
    assert sorted((repr(r.NSS), r.visit_start, r.visit_end, r["count"]) for r in patients.visits_left_open(spark, _folder(scale)).collect()) == want
