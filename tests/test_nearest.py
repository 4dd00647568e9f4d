"""Nearest rows in time, and the jobs on broker records that use them."""

import datetime as dt
import os
import random

import pytest
from conftest import data_dir

from tidemark.operators.nearest import join_nearest
from tidemark.plans import messages

START = dt.datetime(2031, 5, 4, 22, 0)


@pytest.mark.parametrize("later", [False, True])
def test_nearest_equals_brute_force(spark, later):
    rng = random.Random(5)
    # One key holds most rows, over many chunks; times repeat.
    def row(i):
        return (rng.choice(["hot"] * 6 + ["a", "b", None]), START + dt.timedelta(minutes=rng.randrange(600)) if i % 17 else None, i)

    left, right = [row(i) for i in range(300)], [row(i) for i in range(120)]
    got = join_nearest(
        spark.createDataFrame(left, "k string, t timestamp, n int"), spark.createDataFrame(right, "k string, u timestamp, m int"),
        "k", "t", "u", values=["m"], ties=["m"], later=later).collect()

    def partner(k, t):
        found = [(u, m) for key, u, m in right if None not in (k, t, u) and key == k and (u > t if later else u <= t)]
        if not found:
            return None, None
        return min(found, key=lambda f: (f[0], -f[1])) if later else max(found)

    assert sorted(map(str, got)) == sorted(str(type(got[0])(k=k, t=t, n=n, u=u, m=m)) for k, t, n in left for u, m in [partner(k, t)])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_transfers_equal_brute_force(spark, scale):
    folder = os.path.join(data_dir(), scale)
    rows = messages.subscribe_topics(spark, folder).select("topic", "partition", "offset", "value")
    parsed = rows.select("topic", "partition", "offset", messages.parse_json("value", messages.ADMISSION).alias("r")).select(
        "topic", "partition", "offset", "r.NSS", "r.DID", messages.parse_admission_time("r.Fecha").alias("t")).collect()
    sound = [r for r in parsed if r.NSS is not None and r.t is not None]
    admitted = {}
    for r in sound:
        if r.topic == messages.ADMISSIONS_TOPIC:
            admitted.setdefault(r.NSS, []).append((r.t, r.partition, r.offset, r.DID))
    want = set()
    for r in sound:
        if r.topic == messages.TRANSFERS_TOPIC:
            last = max((a for a in admitted.get(r.NSS, []) if a[0] <= r.t), key=lambda a: a[:3], default=None)
            want.add((r.partition, r.offset, r.NSS, r.t, r.DID, last and last[0], last and last[3],
                      last and (r.t - last[0]).total_seconds()))
    got = messages.patient_transfers(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_relay_publishes_every_record_once(spark, scale):
    folder = os.path.join(data_dir(), scale)
    got = messages.ward_relay(spark, folder)
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()
    assert got.count() == messages.records(spark, folder).where("topic like 'ward-%'").count()
    assert got.where("reason is null").count() > 0
