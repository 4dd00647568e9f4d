"""Jobs over broker records (Kafka's columns: key, value, topic, partition,
offset, timestamp, timestampType).

Keys and payloads are decoded as UTF-8 with U+FFFD for invalid bytes; JSON
payloads are parsed against a declared record, so junk and tombstones give
null fields instead of failing.  Replays of a record under a new offset are
kept: delivery is at least once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions._cols import evaluate_once
from tidemark.functions.records import parse_json, to_text
from tidemark.functions.times import parse_admission_time, parse_device_time, parse_event_time
from tidemark.operators import aggregates as agg
from tidemark.operators import broker
from tidemark.operators.nearest import join_nearest
from tidemark.operators.records import conform_schema, decode_messages
from tidemark.operators.validation import check_records
from tidemark.operators.windows import tumbling_counts
from tidemark.schemas import ADMISSION, BROKER_RECORD, DECODED_RECORD, DEVICE_ACTION_TEXT, TICK_PAYLOAD
from tidemark.settings import fresh_folder, rocksdb_state, use_utc
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.run import AVAILABLE_NOW, drain
from tidemark.streaming.sinks import read_route, read_upserted, sink_routes, sink_upsert

ADMISSIONS_TOPIC = "ward-admissions"
TRANSFERS_TOPIC = "ward-transfers"
WARD_TOPICS = (ADMISSIONS_TOPIC, TRANSFERS_TOPIC)
WARD_PATTERN = "ward-.*"
DEVICE_TOPIC = "device-actions"
TICK_TOPIC = "rate-ticks"
DEFAULT_PATTERN = "(ward|device)-.*"

# Tick times on the rate topic: milliseconds and a Z, nothing else.
TICK_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded broker records, checked against the connector's schema."""
    use_utc(spark)
    return conform_schema(read_table(spark, folder, "messages"), BROKER_RECORD)


def decode_topic(spark: SparkSession, folder: str, topic: str = ADMISSIONS_TOPIC) -> DataFrame:
    """One topic from the earliest offset, key and payload as text."""
    out = decode_messages(broker.subscribe(records(spark, folder), topic))
    return conform_schema(out, DECODED_RECORD)


def subscribe_topics(spark: SparkSession, folder: str, topics: Sequence[str] = WARD_TOPICS) -> DataFrame:
    """Several named topics as one stream, decoded."""
    return decode_messages(broker.subscribe(records(spark, folder), list(topics)), keep_topic=True)


def subscribe_pattern(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Every topic whose whole name matches ``pattern``, decoded."""
    return decode_messages(broker.subscribe_pattern(records(spark, folder), pattern), keep_topic=True)


def start_offsets(
    spark: SparkSession,
    folder: str,
    topic: str = ADMISSIONS_TOPIC,
    offsets: Mapping[int, int] | None = None,
) -> DataFrame:
    """One topic from a starting offset per partition, decoded.

    Without ``offsets`` every partition starts at the earliest offset, which
    is the whole topic; with a map, a record from a partition the map omits
    fails the query.
    """
    recs = records(spark, folder)
    if offsets is None:
        return decode_messages(broker.subscribe(recs, topic))
    return decode_messages(broker.from_offsets(recs, topic, offsets))


def admission_records(spark: SparkSession, folder: str) -> DataFrame:
    """The admissions topic with each payload parsed into admission fields."""
    recs = broker.subscribe(records(spark, folder), ADMISSIONS_TOPIC)
    parsed = recs.select("partition", "offset", parse_json(to_text("value"), ADMISSION).alias("r"))
    declared = StructType(DECODED_RECORD.fields[:2] + ADMISSION.fields)
    return conform_schema(parsed.select("partition", "offset", "r.*"), declared)


def tick_records(spark: SparkSession, folder: str) -> DataFrame:
    """The rate-ticks topic read back: key text, tick time and tick number."""
    recs = broker.subscribe(records(spark, folder), TICK_TOPIC)
    parsed = recs.select(
        "partition", "offset", to_text("key").alias("key"),
        parse_json(to_text("value"), TICK_PAYLOAD).alias("p"),
    )
    return parsed.select(
        "partition", "offset", "key",
        parse_event_time("p.timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSX", TICK_TIME_SHAPE).alias("tick_time"),
        F.col("p.value").alias("value"),
    )


def topic_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: records, payload sizes, distinct keys, offsets."""
    return broker.topic_stats(records(spark, folder))


def _ward_admissions(spark: SparkSession, folder: str, select) -> DataFrame:
    recs = select(records(spark, folder))
    parsed = evaluate_once(recs.select("topic", "value"), "r", parse_json(to_text("value"), ADMISSION))
    return parsed.select("topic", "r.*")


def admission_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions from the admissions topic per department per 10-minute window."""
    rows = _ward_admissions(spark, folder, lambda r: broker.subscribe(r, ADMISSIONS_TOPIC))
    rows = evaluate_once(rows, "event_time", parse_admission_time("Fecha")).where(F.col("event_time").isNotNull())
    return tumbling_counts(rows, "event_time", "10 minutes", keys=["DID"])


def ward_department_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Admission records per ward topic and department id."""
    rows = _ward_admissions(spark, folder, lambda r: broker.subscribe_pattern(r, WARD_PATTERN))
    return agg.count_by_keys(rows, ["topic", "DID"])


def device_action_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Device actions from the device-actions topic per action per 10-minute window."""
    recs = broker.subscribe(records(spark, folder), DEVICE_TOPIC)
    rows = evaluate_once(recs.select("value"), "a", parse_json(to_text("value"), DEVICE_ACTION_TEXT)).select("a.*")
    rows = evaluate_once(rows, "event_time", parse_device_time("ts")).where(F.col("event_time").isNotNull())
    return tumbling_counts(rows, "event_time", "10 minutes", keys=["action"])


def patient_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Each transfer between wards with the patient's latest admission before
    it, and the time between the two."""
    recs = broker.subscribe(records(spark, folder), WARD_TOPICS)
    parsed = evaluate_once(recs.select("topic", "partition", "offset", "value"), "r", parse_json(to_text("value"), ADMISSION))
    rows = evaluate_once(parsed.select("topic", "partition", "offset", "r.NSS", "r.DID", "r.Fecha"), "t", parse_admission_time("Fecha"))
    rows = rows.where(F.col("NSS").isNotNull() & F.col("t").isNotNull())
    transfers = rows.where(F.col("topic") == TRANSFERS_TOPIC).select(
        "partition", "offset", "NSS", F.col("t").alias("transfer_time"), F.col("DID").alias("transfer_DID"))
    admitted = rows.where(F.col("topic") == ADMISSIONS_TOPIC).select(
        "partition", "offset", "NSS", F.col("t").alias("admission_time"), F.col("DID").alias("admission_DID"))
    out = join_nearest(transfers, admitted, "NSS", "transfer_time", "admission_time",
                       values=["admission_DID"], ties=["partition", "offset"])
    return out.withColumn("seconds", (F.unix_micros("transfer_time") - F.unix_micros("admission_time")) / 1_000_000)


def ward_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the ward topics relayed in uniform shape: sound ones to a
    clean table, the others to a dead-letter table, with progress kept in a
    checkpoint.  Returns both.  The live relay between topics is
    :func:`tidemark.streaming.continuous.relay_topics`."""
    use_utc(spark)
    out = fresh_folder(spark, "ward-relay")
    checked = check_records(broker.subscribe_pattern(stream_table(spark, folder, "messages", BROKER_RECORD), WARD_PATTERN))
    routes = {"clean": F.col("reason").isNull(), "dead_letter": F.col("reason").isNotNull()}
    drain(sink_routes(checked, routes, f"{out}/topics", f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    clean, dead = (read_route(spark, f"{out}/topics", name, checked.schema) for name in routes)
    return clean.unionByName(dead)


def topic_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The last record of every key of every topic and partition, without
    deleted keys: what a consumer needs instead of the whole topic.

    The stream runs twice on one checkpoint, as after a stop."""
    use_utc(spark)
    out = fresh_folder(spark, "topic-snapshot")
    keyed = stream_table(spark, folder, "messages", BROKER_RECORD).where(F.col("key").isNotNull())
    last = keyed.groupBy("topic", "partition", "key").agg(F.max(F.struct("offset", "timestamp", "value")).alias("last")).select(
        "topic", "partition", "key", "last.value", "last.offset", "last.timestamp")
    for _ in range(2):
        with rocksdb_state(spark):
            query = sink_upsert(last, f"{out}/table", f"{out}/checkpoint", trigger=AVAILABLE_NOW)
        drain(query)
    return read_upserted(spark, f"{out}/table", ["topic", "partition", "key"]).where(F.col("value").isNotNull())
