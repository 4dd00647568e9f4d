"""Broker record selection and decoding, on records made up here and on
the recorded topics."""

import json
import os

import pyarrow.parquet as pq
import pytest

import oracle
from conftest import data_dir
from tidemark.operators import broker
from tidemark.operators.records import encode_messages
from tidemark.plans import messages as M
from tidemark.sources.kafka import kafka_options

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


@pytest.fixture()
def recs(spark):
    rows = []
    for topic, parts in (("ward-admissions", 3), ("ward-transfers", 1), ("rate-ticks", 1), ("Ward-x", 1)):
        for p in range(parts):
            for off in range(0, 10, 2):
                rows.append((f"k{off}".encode(), b'{"v":1}', topic, p, off, None, 0))
    rows.append((None, None, "ward-admissions", 0, 11, None, 0))  # a tombstone
    return spark.createDataFrame(rows, SCHEMA)


def test_subscribe_by_names_and_pattern(recs):
    assert broker.subscribe(recs, "ward-admissions").count() == 16
    assert broker.subscribe(recs, ["ward-admissions", "ward-transfers"]).count() == 21
    assert {r.topic for r in broker.subscribe_pattern(recs, "ward-.*").select("topic").distinct().collect()} == {
        "ward-admissions", "ward-transfers"}
    assert broker.subscribe_pattern(recs, "ward").count() == 0


def test_start_offsets_per_partition(spark, recs):
    got = broker.from_offsets(recs, "ward-admissions", {0: 4, 1: -1, 2: -2})
    by_part = {}
    for r in got.collect():
        by_part.setdefault(r.partition, []).append(r.offset)
    assert sorted(by_part[0]) == [4, 6, 8, 11]
    assert 1 not in by_part
    assert sorted(by_part[2]) == [0, 2, 4, 6, 8]


def test_start_offsets_must_cover_every_partition(recs):
    with pytest.raises(Exception, match="no starting offset for partition"):
        broker.from_offsets(recs, "ward-admissions", {0: -2, 1: -2}).collect()
    with pytest.raises(ValueError):
        broker.from_offsets(recs, "ward-admissions", {})


def test_kafka_options():
    assert kafka_options("h:9092", topic="t") == {
        "kafka.bootstrap.servers": "h:9092", "subscribe": "t", "startingOffsets": "earliest"}
    assert kafka_options("h:9092", topics=["a", "b"])["subscribe"] == "a,b"
    assert kafka_options("h:9092", pattern="w.*")["subscribePattern"] == "w.*"
    opts = kafka_options("h:9092", topic="t", offsets={0: 23, 1: -2})
    assert json.loads(opts["startingOffsets"]) == {"t": {"0": 23, "1": -2}}
    with pytest.raises(ValueError):
        kafka_options("h:9092", topic="t", pattern="x")


def test_encode_rate_ticks(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2025, 3, 3, 0, 0, 1, 250000), 7)], "timestamp timestamp, value bigint")
    r = encode_messages(df, "value", ["timestamp", "value"], "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").first()
    assert (r.key, r.value) == ("7", '{"timestamp":"2025-03-03T00:00:01.250Z","value":7}')


def test_encode_admission_escapes_and_drops_nulls(spark):
    # Made-up admission with characters that need escaping.
    df = spark.createDataFrame([("1009", 'Ana "Ñ"\\\n', None, "Urgencias", None)],
                               "NSS string, Nom string, DID int, DNom string, Fecha string")
    r = encode_messages(df, "NSS", ["NSS", "Nom", "DID", "DNom", "Fecha"]).first()
    assert r.value == '{"NSS":"1009","Nom":"Ana \\"Ñ\\"\\\\\\n","DNom":"Urgencias"}'


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoded_topic_matches_python_decoding(spark, scale):
    folder = os.path.join(data_dir(), scale)
    table = pq.read_table(f"{folder}/messages.parquet").to_pylist()
    want = oracle.Counter(
        (r["partition"], r["offset"],
         None if r["key"] is None else r["key"].decode("utf-8", errors="replace"),
         None if r["value"] is None else r["value"].decode("utf-8", errors="replace"))
        for r in table if r["topic"] == "ward-admissions"
    )
    got = oracle.spark_rows(M.decode_topic(spark, folder))
    assert got == want
    pattern = oracle.spark_rows(M.subscribe_pattern(spark, folder).select("topic"))
    assert {t[0] for t in pattern} == {"ward-admissions", "ward-transfers", "device-actions"}


def test_topic_stats_exact_parts(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    con = oracle.duck(folder)
    want = {
        (t, p): (n, s, mn, mx, k)
        for t, p, n, s, mn, mx, k in con.sql(
            'SELECT topic, partition, count(*), sum(octet_length(value)), min("offset"), max("offset"), '
            "count(DISTINCT key) FROM messages GROUP BY ALL").fetchall()
    }
    for r in M.topic_stats(spark, folder).collect():
        n, s, mn, mx, k = want[(r.topic, r.partition)]
        assert (r.records, r.bytes_sum, r.min_offset, r.max_offset) == (n, s, mn, mx)
        assert abs(r.distinct_keys - k) <= 0.15 * k


def _payload(raw):
    """A payload as Spark's declared-schema parse sees it: one complete JSON
    object or nothing."""
    if raw is None:
        return {}
    text = raw.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return {}
    return obj if isinstance(obj, dict) else {}


def _int_field(obj, name):
    v = obj.get(name)
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ward_department_counts_match_python(spark, scale):
    folder = os.path.join(data_dir(), scale)
    want = oracle.Counter()
    for r in pq.read_table(f"{folder}/messages.parquet").to_pylist():
        if r["topic"] in ("ward-admissions", "ward-transfers"):
            want[(r["topic"], _int_field(_payload(r["value"]), "DID"))] += 1
    got = {(r.topic, r.DID): r["count"] for r in M.ward_department_counts(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_admission_records_match_python(spark, scale):
    folder = os.path.join(data_dir(), scale)
    want = oracle.Counter()
    for r in pq.read_table(f"{folder}/messages.parquet").to_pylist():
        if r["topic"] != "ward-admissions":
            continue
        obj = _payload(r["value"])
        text = [obj.get(k) if isinstance(obj.get(k), str) else None for k in ("NSS", "Nom", "DNom", "Fecha")]
        want[(r["partition"], r["offset"], text[0], text[1], _int_field(obj, "DID"), text[2], text[3])] += 1
    got = oracle.Counter(
        (r.partition, r.offset, r.NSS, r.Nom, r.DID, r.DNom, r.Fecha)
        for r in M.admission_records(spark, folder).collect()
    )
    assert got == want


def _device_time(ts):
    import datetime as dt
    import re

    if not isinstance(ts, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?", ts):
        return None
    bare = ts.rstrip("Z")
    if len(bare) == 16:
        bare += ":00"
    whole, _, frac = bare.partition(".")
    try:
        t = dt.datetime.strptime(whole, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    return t + dt.timedelta(microseconds=int((frac + "000000")[:6])) if frac else t


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_device_action_windows_match_python(spark, scale):
    import datetime as dt

    folder = os.path.join(data_dir(), scale)
    want = oracle.Counter()
    for r in pq.read_table(f"{folder}/messages.parquet").to_pylist():
        if r["topic"] != "device-actions":
            continue
        obj = _payload(r["value"])
        t = _device_time(obj.get("ts") if isinstance(obj.get("ts"), str) else None)
        if t is None:
            continue
        action = obj.get("action") if isinstance(obj.get("action"), str) else None
        start = t.replace(minute=t.minute - t.minute % 10, second=0, microsecond=0)
        want[(start, action)] += 1
    got = {(r.window_start, r.action): r["count"] for r in M.device_action_windows(spark, folder).collect()}
    assert got == dict(want)
    assert all(r.window_end - r.window_start == dt.timedelta(minutes=10)
               for r in M.device_action_windows(spark, folder).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tick_records_match_python(spark, scale):
    import datetime as dt
    import re

    folder = os.path.join(data_dir(), scale)
    want = oracle.Counter()
    for r in pq.read_table(f"{folder}/messages.parquet").to_pylist():
        if r["topic"] != "rate-ticks":
            continue
        obj = _payload(r["value"])
        text = obj.get("timestamp") if isinstance(obj.get("timestamp"), str) else None
        tick = None
        if text and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", text):
            try:
                tick = dt.datetime.strptime(text[:-1], "%Y-%m-%dT%H:%M:%S.%f")
            except ValueError:
                tick = None
        key = None if r["key"] is None else r["key"].decode("utf-8", errors="replace")
        value = obj.get("value")
        value = value if isinstance(value, int) and not isinstance(value, bool) else None
        want[(r["partition"], r["offset"], key, tick, value)] += 1
    got = oracle.Counter((r.partition, r.offset, r.key, r.tick_time, r.value)
                         for r in M.tick_records(spark, folder).collect())
    assert got == want
