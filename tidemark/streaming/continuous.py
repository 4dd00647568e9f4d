"""Continuous queries: a source, operators and a sink wired together.

Each function starts one streaming query and returns it without blocking.
Results go below ``out`` in full, unless the query's purpose is a sink of its
own: complete-mode results as a snapshot (``sinks.read_snapshot``), others as
a table of all rows with their batch id (``sinks.read_batches``).  With
``rows`` only a preview is kept, the first rows of every batch's output.  Pass ``trigger=AVAILABLE_NOW`` and drain the query for a bounded
run over what has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions._cols import evaluate_once
from tidemark.functions.conditional import gap_for_patient
from tidemark.functions.times import parse_admission_time
from tidemark.operators import aggregates as agg
from tidemark.operators.records import conform_schema, decode_messages, encode_messages, project_all, tag_partition
from tidemark.operators.sessions import sessions
from tidemark.operators.text import word_count
from tidemark.operators.validation import check_records
from tidemark.operators.windows import sliding_counts, tumbling_counts
from tidemark.schemas import ADMISSION, DECODED_RECORD, DEVICE_ACTION
from tidemark.settings import use_utc
from tidemark.sources.files import source_json, source_lines
from tidemark.sources.kafka import source_kafka
from tidemark.sources.rate import source_rate
from tidemark.streaming.run import APPEND, COMPLETE, UPDATE
from tidemark.streaming.sinks import (
    sink_change_log,
    sink_foreach,
    sink_json,
    sink_kafka,
    sink_preview,
    sink_snapshot,
    sink_table,
)


def _deliver(df: DataFrame, out: str, checkpoint: str, mode: str, rows: int | None, trigger, order=()) -> StreamingQuery:
    if rows is not None:
        return sink_preview(df, out, checkpoint, rows=rows, mode=mode, order=order, trigger=trigger)
    if mode == COMPLETE:
        return sink_snapshot(df, out, checkpoint, trigger=trigger)
    return sink_change_log(df, out, checkpoint, trigger, mode)


def _admissions(spark: SparkSession, path: str, max_files=None, latest_first=False) -> DataFrame:
    stream = source_json(spark, path, ADMISSION, max_files=max_files, latest_first=latest_first)
    return conform_schema(stream, ADMISSION)


def _timed(stream: DataFrame) -> DataFrame:
    timed = evaluate_once(stream, "Fecha_time", parse_admission_time("Fecha"))
    return timed.where(F.col("Fecha_time").isNotNull())


# Sources ------------------------------------------------------------------

def word_counts(spark, lines_path, out, checkpoint, rows=None, trigger=None) -> StreamingQuery:
    """Running count of every word of a text stream, complete mode."""
    return _deliver(word_count(source_lines(spark, lines_path)), out, checkpoint, COMPLETE, rows, trigger,
                    order=[F.col("count").desc(), F.col("word")])


def rate_partitions(spark, out, checkpoint, rows_per_second=3, partitions=4, rows=None, trigger=None) -> StreamingQuery:
    """Rate ticks tagged with the partition carrying them, update mode."""
    ticks = tag_partition(source_rate(spark, rows_per_second, partitions))
    return _deliver(ticks, out, checkpoint, UPDATE, rows, trigger)


def action_windows(spark, path, out, checkpoint, max_files=None, latest_first=False, rows=None, trigger=None) -> StreamingQuery:
    """Device actions per action per 10-minute window, from JSON Lines files."""
    use_utc(spark)
    stream = source_json(spark, path, DEVICE_ACTION, max_files=max_files, latest_first=latest_first)
    counts = tumbling_counts(stream, "ts", "10 minutes", keys=["action"])
    return _deliver(counts, out, checkpoint, COMPLETE, rows, trigger)


def decoded_topic(spark, servers, out, checkpoint, rows=None, trigger=None, **subscription) -> StreamingQuery:
    """Kafka records with key and payload as text, checked against the
    declared record type, update mode."""
    decoded = conform_schema(decode_messages(source_kafka(spark, servers, **subscription)), DECODED_RECORD)
    return _deliver(decoded, out, checkpoint, UPDATE, rows, trigger)


# Sinks --------------------------------------------------------------------

def rate_to_files(spark, path, checkpoint, rows_per_second=10, partitions=2, trigger=None) -> StreamingQuery:
    """Rate ticks appended to JSON Lines files, resumable from the checkpoint."""
    return sink_json(source_rate(spark, rows_per_second, partitions), path, checkpoint, trigger=trigger)


def rate_to_writer(spark, writer, checkpoint, rows_per_second=10, partitions=2, trigger=None) -> StreamingQuery:
    """Rate ticks handed to a user row writer per partition and batch."""
    return sink_foreach(source_rate(spark, rows_per_second, partitions), writer, checkpoint, APPEND, trigger)


def rate_preview(spark, out, checkpoint, rows_per_second=10, partitions=2, rows=20, trigger=None) -> StreamingQuery:
    """A bounded sample of every batch of a rate stream."""
    return _deliver(source_rate(spark, rows_per_second, partitions), out, checkpoint, APPEND, rows, trigger)


def rate_to_table(spark, name, path, checkpoint, rows_per_second=10, partitions=2, trigger=None) -> StreamingQuery:
    """Rate ticks appended to the named table ``name``, queryable while it runs."""
    return sink_table(source_rate(spark, rows_per_second, partitions), name, path, checkpoint, trigger)


def rate_to_kafka(spark, servers, topic, checkpoint, rows_per_second=1, trigger=None) -> StreamingQuery:
    """Rate ticks published as key/JSON records, at least once."""
    ticks = source_rate(spark, rows_per_second, 1)
    records = encode_messages(ticks, "value", ["timestamp", "value"], "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return sink_kafka(records, servers, topic, checkpoint, trigger)


# Transformations ----------------------------------------------------------

def admission_lines(spark, lines_path, out, checkpoint, rows=None, trigger=None) -> StreamingQuery:
    """Admission JSON lines parsed into the record's fields, append mode."""
    from tidemark.plans.text_lines import parse_admission_lines

    return _deliver(project_all(parse_admission_lines(source_lines(spark, lines_path))), out, checkpoint,
                    APPEND, rows, trigger)


def ranked_department_counts(spark, path, out, checkpoint, rows=None, trigger=None, max_files=None) -> StreamingQuery:
    """Non-null department ids per department, re-ranked after each batch."""
    counts = agg.rank_by(agg.count_non_null(_admissions(spark, path, max_files), ["DID"], "DID", "Accumulated"),
                         "Accumulated")
    return _deliver(counts, out, checkpoint, COMPLETE, rows, trigger,
                    order=[F.col("Accumulated").desc(), F.col("DID")])


def total_count(spark, path, out, checkpoint, rows=None, trigger=None) -> StreamingQuery:
    """Running count of all admission rows."""
    return _deliver(agg.count_all(_admissions(spark, path)), out, checkpoint, COMPLETE, rows, trigger)


def department_counts(spark, path, out, checkpoint, rows=None, trigger=None) -> StreamingQuery:
    """Running rows per department id and name."""
    return _deliver(agg.count_by_keys(_admissions(spark, path), ["DID", "DNom"]), out, checkpoint,
                    COMPLETE, rows, trigger)


def department_stats(spark, path, out, checkpoint, rows=None, trigger=None) -> StreamingQuery:
    """Six running measures of the department id per department."""
    stats = agg.group_stats(_admissions(spark, path), ["DID", "DNom"], "DID")
    return _deliver(stats, out, checkpoint, COMPLETE, rows, trigger)


def tumbling_admissions(spark, path, out, checkpoint, rows=None, trigger=None) -> StreamingQuery:
    """Admissions with a department name per 10-second window."""
    counts = tumbling_counts(_timed(_admissions(spark, path)), "Fecha_time", "10 seconds", count_of="DNom",
                             name="Suma_x_Dpt")
    return _deliver(counts, out, checkpoint, COMPLETE, rows, trigger)


def sliding_admissions(spark, path, out, checkpoint, rows=None, trigger=None) -> StreamingQuery:
    """Admissions with a department id per 10-second window every 5 seconds."""
    counts = sliding_counts(_timed(_admissions(spark, path)), "Fecha_time", "10 seconds", "5 seconds",
                            count_of="DID", name="Suma_x_Dpt")
    return _deliver(counts, out, checkpoint, COMPLETE, rows, trigger)


def department_sessions(spark, path, out, checkpoint, rows=None, trigger=None, dynamic_gap=False) -> StreamingQuery:
    """Department sessions with a 10-second gap, or a per-patient gap."""
    timed = _timed(_admissions(spark, path))
    gap = "10 seconds"
    if dynamic_gap:
        timed = timed.withColumn("gap", gap_for_patient("NSS"))
        gap = F.col("gap")
    return _deliver(sessions(timed, "Fecha_time", gap, ["DID"]), out, checkpoint, COMPLETE, rows, trigger)


def watermarked_sessions(spark, path, out, checkpoint, rows=None, trigger=None, finalized=False,
                         max_files=1, latest_first=False, delay="30 seconds") -> StreamingQuery:
    """Department sessions under a watermark: complete mode keeps every
    session; ``finalized`` switches to append mode, which emits each session
    once when the watermark passes its end and then evicts it."""
    timed = _timed(_admissions(spark, path, max_files, latest_first)).withWatermark("Fecha_time", delay)
    mode = APPEND if finalized else COMPLETE
    return _deliver(sessions(timed, "Fecha_time", "10 seconds", ["DID"]), out, checkpoint, mode, rows, trigger)


def watermarked_window_counts(spark, path, out, checkpoint, rows=None, trigger=None, size="10 seconds",
                              delay="30 seconds", keys=("DID",), max_files=1) -> StreamingQuery:
    """Admission counts per tumbling window (and key) under a watermark in
    append mode: each window is emitted once, when the watermark closes it."""
    timed = _timed(_admissions(spark, path, max_files)).withWatermark("Fecha_time", delay)
    counts = tumbling_counts(timed, "Fecha_time", size, keys=list(keys))
    return _deliver(counts, out, checkpoint, APPEND, rows, trigger)


def window_counts_upsert(spark, path, table, checkpoint, trigger=None, size="10 seconds", delay="30 seconds",
                         keys=("DID",), max_files=1) -> StreamingQuery:
    """Keep the table at ``table`` of admission counts per tumbling window and
    key current: each batch merges the windows it changed (update mode), so
    open windows are visible and closed ones stop changing.  Read it with
    :func:`tidemark.streaming.sinks.read_upserted` on (window_start, keys)."""
    from tidemark.streaming.sinks import sink_upsert

    timed = _timed(_admissions(spark, path, max_files)).withWatermark("Fecha_time", delay)
    counts = tumbling_counts(timed, "Fecha_time", size, keys=list(keys))
    return sink_upsert(counts, table, checkpoint, trigger)


def relay_topics(spark, servers, pattern, clean_topic, dead_letter_topic, checkpoint, trigger=None) -> StreamingQuery:
    """Relay admissions from every topic that matches ``pattern``: sound ones
    in uniform shape to ``clean_topic``, other records unchanged to
    ``dead_letter_topic`` with a ``reason`` header.  Neither topic may match
    ``pattern``, or the relay would read its own records."""
    return sink_kafka(relayed(source_kafka(spark, servers, pattern=pattern), clean_topic, dead_letter_topic),
                      servers, None, checkpoint, trigger)


def relayed(records: DataFrame, clean_topic: str, dead_letter_topic: str) -> DataFrame:
    """Checked broker records with the topic and headers to publish them under."""
    reason = F.struct(F.lit("reason").alias("key"), F.col("reason").cast("binary").alias("value"))
    return check_records(records).select(
        F.when(F.col("reason").isNull(), clean_topic).otherwise(dead_letter_topic).alias("topic"), "key", "value",
        F.when(F.col("reason").isNotNull(), F.array(reason)).alias("headers"))
