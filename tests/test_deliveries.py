"""Jobs whose answer is checked against the recorded tables directly."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from pyspark.sql import functions as F
from tidemark.plans import admissions as A
from tidemark.plans import deliveries as D
from tidemark.plans import messages as M

FIELDS = ["NSS", "Nom", "DID", "DNom", "Fecha"]


def _table(scale, name):
    return pq.read_table(os.path.join(data_dir(), scale, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_admission_records(spark, scale):
    want = Counter()
    for r in _table(scale, "admissions"):
        obj = {k: r[k] for k in FIELDS if r[k] is not None}
        want[(r["NSS"], json.dumps(obj, ensure_ascii=False, separators=(",", ":")))] += 1
    got = Counter((r.key, r.value) for r in A.kafka_records(spark, os.path.join(data_dir(), scale)).collect())
    assert got == want


def test_row_writers_deliver_every_row(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    want = Counter(tuple(r[k] for k in FIELDS) for r in _table("sf0.01", "admissions"))
    rows = D.admission_row_writer(spark, folder).collect()
    assert Counter(tuple(r[k] for k in FIELDS) for r in rows) == want
    assert all(r.epoch_id >= 0 and r.partition_id >= 0 for r in rows)
    ticks = D.rate_to_row_writer(spark, folder).collect()
    assert sorted(r.value for r in ticks) == sorted(r["value"] for r in _table("sf0.01", "ticks"))


def test_partition_tags(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    rows = D.rate_partition_tag(spark, folder).collect()
    assert sorted(r.value for r in rows) == sorted(r["value"] for r in _table("sf0.01", "ticks"))
    assert {r.partition_id for r in rows} <= {0, 1, 2, 3}


def test_broker_archive(spark):
    folder = os.path.join(data_dir(), "sf0.01")

    def text(b):
        return None if b is None else b.decode("utf-8", errors="replace")

    want = Counter(
        (r["topic"], r["partition"], r["offset"], text(r["key"]), text(r["value"]),
         r["timestamp"].replace(tzinfo=None))
        for r in _table("sf0.01", "messages")
    )
    got = Counter(tuple(r) for r in D.kafka_archive_json(spark, folder).collect())
    assert got == want


def test_admission_topic_windows(spark):
    import re

    folder = os.path.join(data_dir(), "sf0.01")
    want = Counter()
    for r in _table("sf0.01", "messages"):
        if r["topic"] != "ward-admissions" or r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8", errors="replace"))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        fecha = obj.get("Fecha")
        if not isinstance(fecha, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}(\d{2})?)", fecha):
            continue
        try:
            offset = fecha[23:]
            offset = "+0000" if offset == "Z" else offset + "00" * (len(offset) == 3)
            t = dt.datetime.strptime(fecha[:23] + offset, "%Y-%m-%dT%H:%M:%S.%f%z")
        except ValueError:
            continue
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        did = obj.get("DID")
        did = did if isinstance(did, int) and not isinstance(did, bool) else None
        want[(t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0), did)] += 1
    got = {(r.window_start, r.DID): r["count"] for r in M.admission_window_counts(spark, folder).collect()}
    assert got == dict(want)


def test_change_log_and_preview(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    counts = Counter(r["DID"] for r in _table("sf0.01", "admissions"))
    log = D.department_counts_change_log(spark, folder).collect()
    latest = {}
    for r in sorted(log, key=lambda r: r.batch_id):
        latest[r.DID] = r["count"]
    assert latest == dict(counts)
    preview = D.admission_batch_preview(spark, folder).collect()
    by_batch = Counter(r.batch_id for r in preview)
    assert by_batch and max(by_batch.values()) <= 50
    last = max(by_batch)
    ranked = sorted(((c if d is not None else 0), d) for d, c in counts.items())
    top = sorted(((r.Accumulated, r.DID) for r in preview if r.batch_id == last), key=str)
    assert len(top) == min(50, len(ranked))
    assert all(a == (counts[d] if d is not None else 0) for a, d in top)


@pytest.mark.parametrize("job", [D.department_counts_change_log, D.admission_batch_preview])
def test_department_counts_keep_a_small_state(spark, scratch, monkeypatch, job):
    """However wide the session's shuffles are, a micro-batch has few state tasks."""
    spark.range(90).selectExpr("cast(id % 30 as int) DID").write.parquet(f"{scratch}/in/admissions.parquet")
    monkeypatch.setattr(D, "fresh_folder", lambda spark, name: f"{scratch}/out")
    width = spark.conf.get("spark.sql.shuffle.partitions")
    last = job(spark, f"{scratch}/in").groupBy("DID").agg(F.max_by(F.struct("*"), "batch_id").alias("r")).select("r.*").drop("DID", "batch_id")
    assert [tuple(r) for r in last.collect()] == [(3,)] * 30
    assert 1 <= sum(name.isdigit() for name in os.listdir(f"{scratch}/out/checkpoint/state/0")) <= 2 < int(width)
    assert spark.conf.get("spark.sql.shuffle.partitions") == width


def test_subscriptions(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    recs = _table("sf0.01", "messages")
    by_topic = Counter(r["topic"] for r in recs)
    topics = Counter(r.topic for r in M.subscribe_topics(spark, folder).collect())
    assert topics == {t: by_topic[t] for t in ("ward-admissions", "ward-transfers")}
    started = M.start_offsets(spark, folder).count()
    assert started == by_topic["ward-admissions"]
    late_start = M.start_offsets(spark, folder, offsets={p: 100 for p in range(6)})
    assert late_start.count() == sum(1 for r in recs if r["topic"] == "ward-admissions" and r["offset"] >= 100)
