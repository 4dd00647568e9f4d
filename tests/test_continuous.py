"""Continuous queries on admission files made up for the test: the live
result equals the batch job over the same rows."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tidemark.operators.lateness import drop_late, final_watermark_us
from tidemark.operators.sessions import sessions
from tidemark.streaming import continuous as P
from tidemark.schemas import TICK
from tidemark.streaming.run import AVAILABLE_NOW, drain, stop_after
from tidemark.streaming.sinks import read_batches, read_json_output, read_snapshot
from tidemark.streaming.writers import JsonLinesRowWriter

EPOCH = dt.datetime(2025, 3, 3, 8, 0, tzinfo=dt.timezone.utc)

# Made-up admissions, one file per list: (patient, department, second).
FILES = [
    [("1009", 101, 0), ("2001", 101, 4), ("7000", 102, 1)],
    [("5000", 101, 12), ("7000", 102, 30)],
    [("1009", 101, 2), ("8000", 103, 50), ("8000", 103, 50)],
    [("9000", 102, 200), ("1009", None, 201)],
    [("9000", 101, 3)],
]


def _land(folder):
    os.makedirs(folder, exist_ok=True)
    rows = []
    for i, batch in enumerate(FILES):
        name = f"adm-{i:03d}.json"
        received = EPOCH + dt.timedelta(minutes=i)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            for nss, did, sec in batch:
                fecha = (EPOCH + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
                f.write(json.dumps({"NSS": nss, "Nom": "Ana Núñez", "DID": did, "DNom": "x", "Fecha": fecha}) + "\n")
                rows.append((nss, did, EPOCH + dt.timedelta(seconds=sec), name, received))
        os.utime(os.path.join(folder, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return rows


def _sessions_of(df):
    return sorted(((r.DID, r.session_start.isoformat(), r["count"]) for r in df.collect()), key=str)


def test_ranked_counts_live(spark, scratch):
    _land(f"{scratch}/in")
    q = P.ranked_department_counts(spark, f"{scratch}/in", f"{scratch}/pv", f"{scratch}/cp", trigger=AVAILABLE_NOW,
                                   max_files=2)
    drain(q)
    final = read_snapshot(spark, f"{scratch}/pv").orderBy(F.desc("Accumulated")).collect()
    assert [(r.DID, r.Accumulated) for r in final] == [(101, 5), (102, 3), (103, 2), (None, 0)]


def test_watermarked_live_equals_replay(spark, scratch):
    rows = _land(f"{scratch}/in")
    table = spark.createDataFrame(rows, "NSS string, DID int, t timestamp, src_file string, received timestamp")
    for finalized in (False, True):
        q = P.watermarked_sessions(spark, f"{scratch}/in", f"{scratch}/pv{finalized}", f"{scratch}/cp{finalized}",
                                   rows=1000, trigger=AVAILABLE_NOW, finalized=finalized)
        drain(q)
        out = read_batches(spark, f"{scratch}/pv{finalized}")
        if finalized:
            live = out
        else:
            live = out.where(F.col("batch_id") == out.agg(F.max("batch_id")).first()[0])
        kept = drop_late(table, "t", F.unix_micros("t") + F.lit(10_000_000))
        replay = sessions(kept, "t", "10 seconds", ["DID"])
        if finalized:
            replay = replay.where(F.unix_micros("session_end") <= final_watermark_us(table, "t").scalar())
        assert _sessions_of(live) == _sessions_of(replay)


def test_dynamic_gap_live(spark, scratch):
    _land(f"{scratch}/in")
    drain(P.department_sessions(spark, f"{scratch}/in", f"{scratch}/pv", f"{scratch}/cp", rows=1000,
                                trigger=AVAILABLE_NOW, dynamic_gap=True))
    got = _sessions_of(read_batches(spark, f"{scratch}/pv"))
    base = EPOCH.replace(tzinfo=None)
    want = [(None, (base + dt.timedelta(seconds=201)).isoformat(), 1),
            (101, base.isoformat(), 5),
            (102, (base + dt.timedelta(seconds=1)).isoformat(), 2),
            (102, (base + dt.timedelta(seconds=200)).isoformat(), 1),
            (103, (base + dt.timedelta(seconds=50)).isoformat(), 2)]
    assert got == sorted(want, key=str)


def test_department_stats_live_equals_table(spark, scratch):
    from tidemark.operators.aggregates import group_stats

    rows = _land(f"{scratch}/in")
    drain(P.department_stats(spark, f"{scratch}/in", f"{scratch}/pv", f"{scratch}/cp", rows=1000, trigger=AVAILABLE_NOW))
    live = read_batches(spark, f"{scratch}/pv").drop("batch_id", "DNom")
    table = spark.createDataFrame([(r[1], "x") for r in rows], "DID int, DNom string")
    want = group_stats(table, ["DID", "DNom"], "DID").drop("DNom")
    assert sorted(map(str, live.collect())) == sorted(map(str, want.select(*live.columns).collect()))


def test_live_upsert_table_equals_replay(spark, scratch):
    from tidemark.operators.lateness import window_end_us
    from tidemark.operators.windows import tumbling_counts
    from tidemark.streaming.sinks import read_upserted

    rows = _land(f"{scratch}/in")
    # Resume on the same checkpoint after all files: nothing is counted twice.
    for _ in range(2):
        drain(P.window_counts_upsert(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp", trigger=AVAILABLE_NOW))
    live = read_upserted(spark, f"{scratch}/table", ["window_start", "DID"])
    table = spark.createDataFrame(rows, "NSS string, DID int, t timestamp, src_file string, received timestamp")
    kept = drop_late(table, "t", window_end_us("t", "10 seconds"))
    replay = tumbling_counts(kept, "t", "10 seconds", keys=["DID"])

    def norm(df):
        return sorted((str(r.window_start), str(r.DID), r["count"]) for r in df.collect())

    assert norm(live) == norm(replay)


def test_live_append_windows_equal_replay(spark, scratch):
    from tidemark.operators.lateness import window_end_us
    from tidemark.operators.windows import tumbling_counts

    rows = _land(f"{scratch}/in")
    drain(P.watermarked_window_counts(spark, f"{scratch}/in", f"{scratch}/pv", f"{scratch}/cp", rows=1000,
                                      trigger=AVAILABLE_NOW))
    live = read_batches(spark, f"{scratch}/pv")
    table = spark.createDataFrame(rows, "NSS string, DID int, t timestamp, src_file string, received timestamp")
    kept = drop_late(table, "t", window_end_us("t", "10 seconds"))
    replay = tumbling_counts(kept, "t", "10 seconds", keys=["DID"]).where(
        F.unix_micros("window_end") <= final_watermark_us(table, "t").scalar())

    def norm(df):
        return sorted((str(r.window_start), str(r.DID), r["count"]) for r in df.collect())

    assert norm(live) == norm(replay)


def _final_batch(spark, path):
    out = read_batches(spark, path)
    last = out.agg(F.max("batch_id")).first()[0]
    return out.where(F.col("batch_id") == last).drop("batch_id")


def _same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def test_more_live_queries_equal_table_jobs(spark, scratch):
    from tidemark.operators import aggregates as agg
    from tidemark.operators.text import word_count
    from tidemark.operators.windows import sliding_counts, tumbling_counts
    from tidemark.plans.text_lines import parse_admission_lines

    _land(f"{scratch}/in")
    admissions = spark.read.schema("NSS string, Nom string, DID int, DNom string, Fecha string").json(f"{scratch}/in")
    timed = admissions.withColumn("Fecha_time", F.to_timestamp("Fecha")).where(F.col("Fecha_time").isNotNull())

    drain(P.total_count(spark, f"{scratch}/in", f"{scratch}/p1", f"{scratch}/c1", trigger=AVAILABLE_NOW))
    assert _final_batch(spark, f"{scratch}/p1").first()["count"] == admissions.count()

    drain(P.department_counts(spark, f"{scratch}/in", f"{scratch}/p2", f"{scratch}/c2", rows=1000, trigger=AVAILABLE_NOW))
    assert _same(_final_batch(spark, f"{scratch}/p2"), agg.count_by_keys(admissions, ["DID", "DNom"]))

    drain(P.tumbling_admissions(spark, f"{scratch}/in", f"{scratch}/p3", f"{scratch}/c3", rows=1000, trigger=AVAILABLE_NOW))
    assert _same(_final_batch(spark, f"{scratch}/p3"),
                 tumbling_counts(timed, "Fecha_time", "10 seconds", count_of="DNom", name="Suma_x_Dpt"))

    drain(P.sliding_admissions(spark, f"{scratch}/in", f"{scratch}/p4", f"{scratch}/c4", rows=1000, trigger=AVAILABLE_NOW))
    assert _same(_final_batch(spark, f"{scratch}/p4"),
                 sliding_counts(timed, "Fecha_time", "10 seconds", "5 seconds", count_of="DID", name="Suma_x_Dpt"))

    # Made-up socket lines: free text and admission JSON.
    os.makedirs(f"{scratch}/lines")
    text = ["a  b", " a", "", " ", "x\ty a", '{"NSS":"1","DID":7}', "junk"]
    with open(f"{scratch}/lines/l.txt", "w") as f:
        f.write("\n".join(text) + "\n")
    lines = spark.createDataFrame([(t,) for t in text], "value string")
    drain(P.word_counts(spark, f"{scratch}/lines", f"{scratch}/p5", f"{scratch}/c5", rows=1000, trigger=AVAILABLE_NOW))
    assert _same(_final_batch(spark, f"{scratch}/p5"), word_count(lines))
    drain(P.admission_lines(spark, f"{scratch}/lines", f"{scratch}/p6", f"{scratch}/c6", rows=1000, trigger=AVAILABLE_NOW))
    assert _same(_final_batch(spark, f"{scratch}/p6"), parse_admission_lines(lines))


def test_device_window_live(spark, scratch):
    from tidemark.operators.windows import tumbling_counts

    os.makedirs(f"{scratch}/dev")
    # Made-up device actions.
    acts = [("tab-1", "open", "2024-09-11T21:40:05"), ("tab-2", "open", "2024-09-11T21:49:59"),
            ("tab-2", "close", "2024-09-11T21:50:00"), ("tab-1", "close", "2024-09-11T21:58:12"),
            ("tab-3", "Open", "2024-09-11T21:58:40")]
    with open(f"{scratch}/dev/a.json", "w") as f:
        for i, a, t in acts:
            f.write(json.dumps({"id": i, "action": a, "ts": t}) + "\n")
    drain(P.action_windows(spark, f"{scratch}/dev", f"{scratch}/pv", f"{scratch}/cp", rows=1000, trigger=AVAILABLE_NOW))
    got = sorted((str(r.window_start), r.action, r["count"]) for r in _final_batch(spark, f"{scratch}/pv").collect())
    assert got == [("2024-09-11 21:40:00", "open", 2), ("2024-09-11 21:50:00", "Open", 1),
                   ("2024-09-11 21:50:00", "close", 2)]


def test_live_results_keep_every_row(spark, scratch):
    """Final sessions of one batch all stay, however many they are."""
    os.makedirs(f"{scratch}/many")
    start = dt.datetime(2024, 9, 11, 6, 0, tzinfo=dt.timezone.utc)
    # Made-up admissions: 60 departments with one admission each, then two late in the day.
    files = [[(d, d) for d in range(60)], [(900, 40_000)], [(901, 40_001)]]
    for i, rows in enumerate(files):
        with open(f"{scratch}/many/f{i}.json", "w") as f:
            for did, second in rows:
                at = (start + dt.timedelta(seconds=second)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
                f.write(json.dumps({"NSS": "4711", "Nom": "Ann Example", "DID": did, "DNom": "Ward", "Fecha": at}) + "\n")
        os.utime(f"{scratch}/many/f{i}.json", (1_700_000_000 + i, 1_700_000_000 + i))
    drain(P.watermarked_sessions(spark, f"{scratch}/many", f"{scratch}/final", f"{scratch}/cf", finalized=True, trigger=AVAILABLE_NOW))
    final = read_batches(spark, f"{scratch}/final")
    assert sorted(r.DID for r in final.collect()) == list(range(60))
    drain(P.department_counts(spark, f"{scratch}/many", f"{scratch}/all", f"{scratch}/ca", trigger=AVAILABLE_NOW))
    assert read_snapshot(spark, f"{scratch}/all").count() == 62


def _ticks_from_zero(values):
    """Whether a live rate source's ticks came without a gap or a repeat."""
    values = sorted(values)
    return len(values) > 20 and values == list(range(len(values)))


def test_live_rate_to_files_and_table_across_a_stop(spark, scratch):
    for _ in range(2):
        assert stop_after(P.rate_to_files(spark, f"{scratch}/files", f"{scratch}/files-progress", rows_per_second=20), 2)
        assert stop_after(P.rate_to_table(spark, "live_ticks", f"{scratch}/table", f"{scratch}/table-progress", rows_per_second=20), 2)
    assert _ticks_from_zero(r.value for r in read_json_output(spark, f"{scratch}/files", TICK).collect())
    assert _ticks_from_zero(r.value for r in spark.sql("SELECT value FROM live_ticks").collect())
    spark.sql("DROP TABLE live_ticks")


def test_live_rate_partitions(spark, scratch):
    assert stop_after(P.rate_partitions(spark, f"{scratch}/out", f"{scratch}/progress", rows_per_second=20), 3)
    rows = spark.read.parquet(*[f"{scratch}/out/{d}" for d in os.listdir(f"{scratch}/out") if os.path.exists(f"{scratch}/out/{d}/_SUCCESS")]).collect()
    assert _ticks_from_zero(r.value for r in rows) and {r.partition_id for r in rows} == {0, 1, 2, 3}


def test_live_rate_writer_and_preview(spark, scratch):
    assert stop_after(P.rate_to_writer(spark, JsonLinesRowWriter(f"{scratch}/rows"), f"{scratch}/rows-progress", rows_per_second=20), 3)
    assert _ticks_from_zero(r.value for r in spark.read.json(f"{scratch}/rows/*/part-*.jsonl").collect())
    assert stop_after(P.rate_preview(spark, f"{scratch}/some", f"{scratch}/some-progress", rows_per_second=50, rows=7), 2)
    sizes = {r.batch_id: r["count"] for r in read_batches(spark, f"{scratch}/some").groupBy("batch_id").count().collect()}
    assert sizes and set(sizes.values()) == {7}
