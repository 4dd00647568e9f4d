"""Sinks, restarts and user writers on streams of small files made here."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import aggregates as agg
from tidemark.sources.files import source_json, source_lines
from tidemark.streaming.run import AVAILABLE_NOW, drain
from tidemark.streaming.sinks import (
    read_batches,
    read_json_output,
    read_upserted,
    sink_change_log,
    sink_foreach,
    sink_json,
    sink_preview,
    read_route,
    read_snapshot,
    sink_routes,
    sink_snapshot,
    sink_table,
    sink_upsert,
)
from tidemark.streaming.writers import JsonLinesRowWriter
from tidemark.operators.text import word_count

SCHEMA = "id bigint, name string, t timestamp"
T0 = dt.datetime(2025, 3, 3, 12, 0, 0, 123456)


def _land(folder, start, n, per_file=3):
    """Write made-up rows with ids start..start+n-1 as JSON Lines files of
    ``per_file`` rows."""
    os.makedirs(folder, exist_ok=True)
    for first in range(start, start + n, per_file):
        path = os.path.join(folder, f"part-{first:05d}.json")
        with open(path, "w", encoding="utf-8") as f:
            for i in range(first, min(first + per_file, start + n)):
                name = None if i % 5 == 0 else f"nom-{i}-é"
                t = (T0 + dt.timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
                f.write(json.dumps({"id": i, "name": name, "t": t}, ensure_ascii=False) + "\n")
        stamp = 1_700_000_000 + first
        os.utime(path, (stamp, stamp))


def test_json_files_survive_restart_exactly_once(spark, scratch):
    src, out, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    _land(src, 0, 10)
    stream = source_json(spark, src, SCHEMA, max_files=1)
    drain(sink_json(stream, out, cp, trigger=AVAILABLE_NOW))
    _land(src, 10, 8)
    drain(sink_json(source_json(spark, src, SCHEMA, max_files=1), out, cp, trigger=AVAILABLE_NOW))
    drain(sink_json(source_json(spark, src, SCHEMA, max_files=1), out, cp, trigger=AVAILABLE_NOW))
    back = read_json_output(spark, out, SCHEMA).collect()
    assert sorted(r.id for r in back) == list(range(18))
    by_id = {r.id: r for r in back}
    assert by_id[3].name == "nom-3-é" and by_id[5].name is None
    assert by_id[7].t == T0 + dt.timedelta(seconds=7)


def test_max_files_per_batch(spark, scratch):
    src = f"{scratch}/in"
    _land(src, 0, 30, per_file=2)
    q = sink_table(source_json(spark, src, SCHEMA, max_files=5), "ingest_cap", f"{scratch}/t",
                   f"{scratch}/cp", trigger=AVAILABLE_NOW)
    drain(q)
    sizes = [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]]
    assert len(sizes) == 3 and max(sizes) <= 10
    assert spark.table("ingest_cap").count() == 30


class SkipEven(JsonLinesRowWriter):
    def open(self, partition_id, epoch_id):
        if partition_id % 2 == 0:
            return False
        return super().open(partition_id, epoch_id)


class Failing(JsonLinesRowWriter):
    def process(self, row):
        if row.id == 4:
            raise ValueError("made-up failure for the test")
        super().process(row)


def test_row_writer_delivers_and_skips(spark, scratch):
    src = f"{scratch}/in"
    _land(src, 0, 12)
    stream = source_json(spark, src, SCHEMA).repartition(4)
    drain(sink_foreach(stream, JsonLinesRowWriter(f"{scratch}/all"), f"{scratch}/cp1", trigger=AVAILABLE_NOW))
    rows = spark.read.option("recursiveFileLookup", "true").json(f"{scratch}/all").collect()
    assert sorted(r.id for r in rows) == list(range(12))
    assert {r.epoch_id for r in rows} == {0}
    drain(sink_foreach(source_json(spark, src, SCHEMA).repartition(4), SkipEven(f"{scratch}/odd"),
                       f"{scratch}/cp2", trigger=AVAILABLE_NOW))
    kept = spark.read.option("recursiveFileLookup", "true").json(f"{scratch}/odd").collect()
    assert kept and all(r.partition_id % 2 == 1 for r in kept) and len(kept) < 12


def test_row_writer_close_sees_error(spark, scratch):
    src = f"{scratch}/in"
    _land(src, 0, 6)
    q = sink_foreach(source_json(spark, src, SCHEMA), Failing(f"{scratch}/rows"), f"{scratch}/cp",
                     trigger=AVAILABLE_NOW)
    with pytest.raises(Exception):
        drain(q)
    written = [os.path.join(d, f) for d, _, fs in os.walk(f"{scratch}/rows") for f in fs]
    assert not [p for p in written if os.path.basename(p).startswith("_tmp")]
    ids = set()
    for p in written:
        with open(p, encoding="utf-8") as f:
            ids |= {json.loads(line)["id"] for line in f}
    # The partition that failed left nothing behind; the other one committed.
    assert not ids & {3, 4, 5}


def test_preview_change_log_and_upsert(spark, scratch):
    src = f"{scratch}/in"
    _land(src, 0, 9, per_file=3)
    lines = source_json(spark, src, SCHEMA, max_files=1).withColumn("g", F.col("id") % 2)
    counts = agg.count_by_keys(lines, ["g"])
    drain(sink_preview(counts, f"{scratch}/pv", f"{scratch}/cp1", rows=1, mode="complete",
                       order=[F.col("count").desc()], trigger=AVAILABLE_NOW))
    pv = read_batches(spark, f"{scratch}/pv").collect()
    assert sorted(r.batch_id for r in pv) == [0, 1, 2]
    assert max(r["count"] for r in pv) == 5
    counts = agg.count_by_keys(source_json(spark, src, SCHEMA, max_files=1).withColumn("g", F.col("id") % 2), ["g"])
    drain(sink_change_log(counts, f"{scratch}/log", f"{scratch}/cp2", trigger=AVAILABLE_NOW))
    log = read_batches(spark, f"{scratch}/log")
    assert log.where("batch_id = 2").count() == 2
    counts = agg.count_by_keys(source_json(spark, src, SCHEMA, max_files=1).withColumn("g", F.col("id") % 2), ["g"])
    drain(sink_upsert(counts, f"{scratch}/up", f"{scratch}/cp3", trigger=AVAILABLE_NOW))
    current = {r.g: r["count"] for r in read_upserted(spark, f"{scratch}/up", ["g"]).collect()}
    assert current == {0: 5, 1: 4}
    counts = agg.count_by_keys(source_json(spark, src, SCHEMA).withColumn("g", F.col("id") % 2), ["g"])
    drain(sink_snapshot(counts, f"{scratch}/snap", f"{scratch}/cp4", trigger=AVAILABLE_NOW))
    assert {r.g: r["count"] for r in read_snapshot(spark, f"{scratch}/snap").collect()} == {0: 5, 1: 4}


def test_routes_split_rows(spark, scratch):
    src = f"{scratch}/in"
    _land(src, 0, 10)
    stream = source_json(spark, src, SCHEMA)
    routes = {"named": F.col("name").isNotNull(), "unnamed": F.col("name").isNull()}
    drain(sink_routes(stream, routes, f"{scratch}/r", f"{scratch}/cp", trigger=AVAILABLE_NOW))
    named = read_route(spark, f"{scratch}/r", "named", stream.schema).count()
    unnamed = read_route(spark, f"{scratch}/r", "unnamed", stream.schema).count()
    assert (named, unnamed) == (8, 2)


def test_live_table_answers_sql(spark, scratch):
    src = f"{scratch}/in"
    _land(src, 0, 7)
    drain(sink_table(source_json(spark, src, SCHEMA, max_files=1), "live_rows", f"{scratch}/t",
                     f"{scratch}/cp", trigger=AVAILABLE_NOW))
    assert spark.sql("SELECT count(*) AS n FROM live_rows").first().n == 7


def test_word_count_stream_equals_table(spark, scratch):
    src = f"{scratch}/lines"
    os.makedirs(src)
    text = ["a  b", " a", "a  ", "", " ", "a\tb", "Ba ba ba"]
    with open(f"{src}/l.txt", "w") as f:
        f.write("\n".join(text) + "\n")
    live = word_count(source_lines(spark, src))
    q = live.writeStream.outputMode("complete").format("memory").queryName("wc_live").trigger(availableNow=True).start()
    drain(q)
    got = {r.word: r["count"] for r in spark.table("wc_live").collect()}
    table = spark.createDataFrame([(t,) for t in text], "value string")
    assert got == {r.word: r["count"] for r in word_count(table).collect()}
    assert got == {"a": 3, "": 3, "b": 1, "a\tb": 1, "Ba": 1, "ba": 2}


def test_rocksdb_state_runs_a_stateful_stream(spark, scratch):
    from pyspark.sql import SparkSession

    from tidemark.settings import tune_for_scale, use_rocksdb_state

    other = spark.newSession()
    use_rocksdb_state(other)
    tune_for_scale(other, 8)
    src = f"{scratch}/in"
    _land(src, 0, 9)
    counts = agg.count_by_keys(source_json(other, src, SCHEMA, max_files=1).withColumn("g", F.col("id") % 3), ["g"])
    drain(sink_snapshot(counts, f"{scratch}/snap", f"{scratch}/cp", trigger=AVAILABLE_NOW))
    assert {r.g: r["count"] for r in read_snapshot(other, f"{scratch}/snap").collect()} == {0: 3, 1: 3, 2: 3}
    assert isinstance(other, SparkSession)


def test_repeatable_rate_batches_tagged(spark, scratch):
    from tidemark.operators.records import tag_partition
    from tidemark.sources.rate import source_rate_batches

    ticks = tag_partition(source_rate_batches(spark, rows_per_batch=10, partitions=2))
    drain(sink_preview(ticks, f"{scratch}/pv", f"{scratch}/cp", rows=100, mode="update", trigger=AVAILABLE_NOW))
    rows = read_batches(spark, f"{scratch}/pv").collect()
    assert sorted(r.value for r in rows) == list(range(10))
    assert {r.partition_id for r in rows} <= {0, 1}
