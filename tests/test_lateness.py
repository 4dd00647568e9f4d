"""Late data: a live stream that admits one file per micro-batch under a
30-second watermark, against the batch replay of the same files.

The rows are made up for the test; ``key@second`` names the key and time.
"""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.lateness import drop_late, file_cutoffs, final_watermark_us, mark_late, window_end_us
from tidemark.operators.sessions import sessions
from tidemark.operators.windows import tumbling_counts

EPOCH = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
SCHEMA = "k string, t timestamp, src_file string, received timestamp"

# One file per batch, as key@second.
BATCHES = [
    [("a", 0), ("a", 100)],
    [("l1", 1)],
    [("l2", 2), ("eq", 60), ("edge", 65)],
    [("a", 200)],
]


def _stage(folder, batches):
    """Write each batch as one JSON Lines file, with increasing file times
    so that the stream admits them in order; return the same rows as tuples."""
    os.makedirs(folder, exist_ok=True)
    rows = []
    for i, batch in enumerate(batches):
        name = f"batch-{i:04d}.json"
        received = EPOCH + dt.timedelta(hours=1, seconds=20 * i)
        with open(os.path.join(folder, name), "w") as f:
            for k, sec in batch:
                t = (EPOCH + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
                rec = {"k": k, "t": t, "src_file": name, "received": received.isoformat()}
                f.write(json.dumps(rec) + "\n")
                rows.append((k, EPOCH + dt.timedelta(seconds=sec), name, received))
        stamp = 1_700_000_000 + 10 * i
        os.utime(os.path.join(folder, name), (stamp, stamp))
    return rows


def _live(spark, folder, build, mode, name):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).json(folder)
    out = build(stream.withWatermark("t", "30 seconds"))
    q = (out.writeStream.outputMode(mode).format("memory").queryName(name)
         .trigger(availableNow=True).start())
    assert q.awaitTermination(300)
    return q, spark.table(name)


def _keys_and_counts(df, start):
    return sorted((r.k, int((r[start] - EPOCH.replace(tzinfo=None)).total_seconds()), r["count"])
                  for r in df.collect())


def _session_live(stream):
    return sessions(stream, "t", "10 seconds", ["k"])


def _window_live(stream):
    return tumbling_counts(stream, "t", "10 seconds", keys=["k"])


def _replay_sessions(table, final_only):
    kept = drop_late(table, "t", F.unix_micros("t") + F.lit(10_000_000))
    out = sessions(kept, "t", "10 seconds", ["k"])
    if final_only:
        out = out.where(F.unix_micros("session_end") <= final_watermark_us(table, "t").scalar())
    return out


def _replay_windows(table, final_only):
    kept = drop_late(table, "t", window_end_us("t", "10 seconds"))
    out = tumbling_counts(kept, "t", "10 seconds", keys=["k"])
    if final_only:
        out = out.where(F.unix_micros("window_end") <= final_watermark_us(table, "t").scalar())
    return out


def test_cutoffs_follow_two_batch_lag(spark, scratch):
    rows = _stage(f"{scratch}/in", BATCHES)
    table = spark.createDataFrame(rows, SCHEMA)
    cut = {r.src_file: (r.batch, r.cutoff_us) for r in file_cutoffs(table, "t").collect()}
    base = int(EPOCH.timestamp() * 1_000_000)
    assert cut["batch-0000.json"] == (1, None)
    assert cut["batch-0001.json"] == (2, None)
    assert cut["batch-0002.json"] == (3, base + 70_000_000)
    assert cut["batch-0003.json"] == (4, base + 70_000_000)
    late = {r.k: r.late for r in mark_late(table, "t", F.unix_micros("t") + F.lit(10_000_000)).collect()}
    assert {k for k, v in late.items() if v} == {"l2", "eq"}


@pytest.mark.parametrize(
    "kind, mode, want",
    [
        ("session", "complete", [("a", 0, 1), ("a", 100, 1), ("a", 200, 1), ("edge", 65, 1), ("l1", 1, 1)]),
        ("session", "append", [("a", 0, 1), ("a", 100, 1), ("edge", 65, 1), ("l1", 1, 1)]),
        ("window", "append", [("a", 0, 1), ("a", 100, 1), ("l1", 0, 1)]),
    ],
)
def test_live_stream_equals_replay(spark, scratch, kind, mode, want):
    rows = _stage(f"{scratch}/in", BATCHES)
    table = spark.createDataFrame(rows, SCHEMA)
    build = _session_live if kind == "session" else _window_live
    start = "session_start" if kind == "session" else "window_start"
    q, live = _live(spark, f"{scratch}/in", build, mode, f"late_{kind}_{mode}")
    replay = (_replay_sessions if kind == "session" else _replay_windows)(table, mode == "append")
    assert _keys_and_counts(live, start) == want
    assert _keys_and_counts(replay, start) == want
    dropped = sum(p["stateOperators"][0].get("numRowsDroppedByWatermark", 0) for p in q.recentProgress
                  if p["stateOperators"])
    if kind == "session":
        assert dropped == 2
    # Complete mode keeps every session in state; append mode evicts what it emitted.
    state_rows = q.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert state_rows == {("session", "complete"): 5, ("session", "append"): 1, ("window", "append"): 1}[(kind, mode)]


def test_random_files_live_equals_replay(spark, scratch):
    rnd = random.Random(11)
    batches, clock = [], 0
    for _ in range(12):
        clock += rnd.randint(5, 40)
        batch = [(rnd.choice("xyz"), max(0, clock - rnd.choice([0, 0, 0, 5, 45, 90]))) for _ in range(rnd.randint(1, 4))]
        batches.append(batch)
    rows = _stage(f"{scratch}/in", batches)
    table = spark.createDataFrame(rows, SCHEMA)
    _, live = _live(spark, f"{scratch}/in", _session_live, "complete", "late_random")
    assert _keys_and_counts(live, "session_start") == _keys_and_counts(
        _replay_sessions(table, False), "session_start"
    )


def test_newest_first_batches_equal_replay(spark, scratch):
    rnd = random.Random(5)
    batches, clock = [], 0
    for _ in range(14):
        clock += rnd.randint(5, 30)
        batches.append([(rnd.choice("xy"), clock - rnd.choice([0, 0, 3, 50])) for _ in range(rnd.randint(1, 3))])
    rows = _stage(f"{scratch}/in", batches)
    table = spark.createDataFrame(rows, SCHEMA)
    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 3).option("latestFirst", "true")
              .json(f"{scratch}/in"))
    live = sessions(stream.withWatermark("t", "30 seconds"), "t", "10 seconds", ["k"])
    q = (live.writeStream.outputMode("complete").format("memory").queryName("late_newest")
         .trigger(availableNow=True).start())
    assert q.awaitTermination(300)
    kept = drop_late(table, "t", F.unix_micros("t") + F.lit(10_000_000), files_per_batch=3, newest_first=True)
    replay = sessions(kept, "t", "10 seconds", ["k"])
    assert _keys_and_counts(spark.table("late_newest"), "session_start") == _keys_and_counts(replay, "session_start")


def _run_live(spark, folder, checkpoint, name):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).json(folder)
    out = sessions(stream.withWatermark("t", "30 seconds"), "t", "10 seconds", ["k"])
    q = (out.writeStream.outputMode("complete").format("memory").queryName(name)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    assert q.awaitTermination(300)
    return spark.table(name)


def test_stop_and_resume_equals_uninterrupted(spark, scratch):
    rnd = random.Random(3)
    batches, clock = [], 0
    for _ in range(10):
        clock += rnd.randint(5, 40)
        batches.append([(rnd.choice("pq"), max(0, clock - rnd.choice([0, 0, 4, 60]))) for _ in range(rnd.randint(1, 3))])
    rows = _stage(f"{scratch}/all", batches)
    whole = _keys_and_counts(_run_live(spark, f"{scratch}/all", f"{scratch}/cp-all", "resume_whole"), "session_start")
    _stage(f"{scratch}/part", batches[:4])
    _run_live(spark, f"{scratch}/part", f"{scratch}/cp-part", "resume_first")
    _stage(f"{scratch}/part", batches)
    resumed = _keys_and_counts(_run_live(spark, f"{scratch}/part", f"{scratch}/cp-part", "resume_second"),
                               "session_start")
    table = spark.createDataFrame(rows, SCHEMA)
    assert resumed == whole == _keys_and_counts(_replay_sessions(table, False), "session_start")


@pytest.mark.parametrize("per_batch, newest", [(1, False), (3, False), (2, True)])
def test_cutoffs_across_hour_buckets_equal_python(spark, per_batch, newest):
    rnd = random.Random(per_batch * 10 + newest)
    rows, files = [], []
    for i in range(60):
        received = EPOCH + dt.timedelta(minutes=rnd.randint(0, 600), seconds=i)
        name = f"f-{i:03d}.json"
        times = [None if rnd.random() < 0.1 else EPOCH + dt.timedelta(seconds=rnd.randint(0, 40000))
                 for _ in range(rnd.randint(1, 3))]
        files.append((received, name, times))
        rows += [("k", t, name, received) for t in times]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.src_file: (r.batch, r.cutoff_us) for r in
           file_cutoffs(table, "t", files_per_batch=per_batch, newest_first=newest).collect()}

    def micros(t):
        return round(t.timestamp() * 1_000_000)

    order = sorted(files, key=lambda f: (f[0], f[1]), reverse=newest)
    want, upto = {}, []
    running = None
    for k, (_, name, times) in enumerate(order, start=1):
        best = max((micros(t) for t in times if t is not None), default=None)
        running = best if running is None else (running if best is None else max(running, best))
        upto.append(running)
    for k, (_, name, _) in enumerate(order, start=1):
        batch = (k - 1) // per_batch + 1
        target = (batch - 2) * per_batch
        cut = upto[target - 1] - 30_000_000 if target >= 1 and upto[target - 1] is not None else None
        want[name] = (batch, cut)
    assert got == want
