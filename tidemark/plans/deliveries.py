"""Delivery jobs: bounded streams into sinks, returning what the sink holds.

Each job replays a recorded table as a stream (see
:func:`tidemark.sources.tables.stream_table`), runs it to the end with an
``availableNow`` trigger, and reads the sink back.  Jobs that promise
exactly-once output run twice on the same checkpoint, as after a stop and a
restart: the second run finds nothing new to commit.  Output and progress go
to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
import uuid

from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.operators import aggregates as agg
from tidemark.operators.records import conform_schema, decode_messages, tag_partition
from tidemark.operators.validation import validate_admissions, validate_device_actions
from tidemark.plans._common import ADMISSION_ARRIVAL, DEVICE_ARRIVAL, departments
from tidemark.plans.text_lines import ADMISSION_PORT, TEXT_LINE_ARRIVAL, parse_admission_lines
from tidemark.schemas import ADMISSION, ADMISSION_FILE_ROW, BROKER_RECORD, TICK
from tidemark.settings import fresh_folder, small_state, use_utc
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.run import AVAILABLE_NOW, COMPLETE, drain
from tidemark.streaming.sinks import (
    read_batches,
    read_json_output,
    read_route,
    sink_change_log,
    sink_foreach,
    sink_json,
    sink_preview,
    sink_routes,
    sink_table,
)
from tidemark.streaming.writers import JsonLinesRowWriter

ARCHIVED_RECORD = StructType(
    [
        BROKER_RECORD["topic"],
        BROKER_RECORD["partition"],
        BROKER_RECORD["offset"],
        StructField("key", StringType()),
        StructField("value", StringType()),
        BROKER_RECORD["timestamp"],
    ]
)

WRITER_COLUMNS = [StructField("epoch_id", LongType()), StructField("partition_id", LongType())]


def _stream(spark: SparkSession, folder: str, name: str, schema: StructType, max_files=None) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, folder, name, schema, max_files=max_files)


def _admission_stream(spark: SparkSession, folder: str, max_files=None) -> DataFrame:
    return _stream(spark, folder, "admissions", ADMISSION_ARRIVAL, max_files)


def _run_twice(start) -> None:
    """Run a bounded query, then resume it on its checkpoint."""
    for _ in range(2):
        drain(start())


def _to_json_files(spark: SparkSession, name: str, stream: DataFrame, schema: StructType) -> DataFrame:
    out = fresh_folder(spark, name)
    _run_twice(lambda: sink_json(stream, f"{out}/data", f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    return read_json_output(spark, f"{out}/data", schema)


def admission_archive_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every admission row copied to an archive of JSON Lines files, exactly
    once across a stop and restart; read back through committed files."""
    stream = _admission_stream(spark, folder).select(*ADMISSION_FILE_ROW.fieldNames())
    return _to_json_files(spark, "admission-archive", stream, ADMISSION_FILE_ROW)


def socket_admissions_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed admission lines landed as JSON Lines files, exactly once; lines
    whose five fields are all null are not written."""
    lines = _stream(spark, folder, "text_lines", TEXT_LINE_ARRIVAL).where(F.col("port") == ADMISSION_PORT)
    parsed = parse_admission_lines(lines)
    some = F.lit(False)
    for name in ADMISSION.fieldNames():
        some = some | F.col(name).isNotNull()
    return _to_json_files(spark, "socket-admissions", parsed.where(some), ADMISSION)


def kafka_archive_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker record of every topic, decoded, archived as JSON Lines
    exactly once; read back through committed files."""
    recs = _stream(spark, folder, "messages", BROKER_RECORD)
    decoded = decode_messages(recs, keep_topic=True, keep=["timestamp"])
    return _to_json_files(spark, "broker-archive", decoded, ARCHIVED_RECORD)


def rate_to_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every rate tick appended to JSON Lines files, resumable without loss
    or repeats; read back through committed files."""
    ticks = _stream(spark, folder, "ticks", TICK)
    return _to_json_files(spark, "rate-files", ticks, TICK)


def _unique_table(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _to_table(spark: SparkSession, name: str, stream: DataFrame) -> str:
    out = fresh_folder(spark, name)
    table = _unique_table(name.replace("-", "_"))
    _run_twice(lambda: sink_table(stream, table, f"{out}/data", f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    return table


def admission_json_ingest(spark: SparkSession, folder: str, max_files: int = 5) -> DataFrame:
    """Admission files ingested into a table against the declared record,
    at most ``max_files`` files per micro-batch; the stored schema is checked before
    any row is written."""
    conform_schema(read_table(spark, folder, "admissions"), ADMISSION_FILE_ROW)
    stream = _admission_stream(spark, folder, max_files=max_files).select(*ADMISSION_FILE_ROW.fieldNames())
    return spark.table(_to_table(spark, "admission-ingest", stream))


def admission_live_table_sql(spark: SparkSession, folder: str) -> DataFrame:
    """SQL over the live admission table: rows per department, most first."""
    table = _to_table(spark, "admission-live", _admission_stream(spark, folder).select(*ADMISSION.fieldNames()))
    return spark.sql(
        f"SELECT DID, count(*) AS n FROM {table} GROUP BY DID ORDER BY n DESC, DID ASC NULLS LAST"
    )


def rate_live_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """SQL over the live rate table: every tick delivered so far."""
    table = _to_table(spark, "rate-live", _stream(spark, folder, "ticks", TICK))
    return spark.sql(f"SELECT * FROM {table}")


def _to_row_writer(spark: SparkSession, name: str, stream: DataFrame, schema: StructType) -> DataFrame:
    out = fresh_folder(spark, name)
    writer = JsonLinesRowWriter(f"{out}/rows")
    drain(sink_foreach(stream, writer, f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    full = StructType(WRITER_COLUMNS + schema.fields)
    return spark.read.schema(full).option("recursiveFileLookup", "true").json(f"{out}/rows")


def admission_row_writer(spark: SparkSession, folder: str) -> DataFrame:
    """Every admission handed to user writer code per partition and batch;
    returns the rows the writer recorded, with their batch and partition."""
    stream = _admission_stream(spark, folder).select(*ADMISSION.fieldNames())
    return _to_row_writer(spark, "admission-writer", stream, ADMISSION)


def rate_to_row_writer(spark: SparkSession, folder: str) -> DataFrame:
    """Every rate tick handed to user writer code per partition and batch."""
    return _to_row_writer(spark, "rate-writer", _stream(spark, folder, "ticks", TICK), TICK)


def admission_batch_preview(spark: SparkSession, folder: str, rows: int = 50) -> DataFrame:
    """The first ``rows`` rows of the ranked department counts after each
    micro-batch, untruncated, with the batch id."""
    out = fresh_folder(spark, "admission-preview")
    counts = agg.count_non_null(_admission_stream(spark, folder, max_files=1), ["DID"], "DID", "Accumulated")
    order = [F.col("Accumulated").desc(), F.col("DID").asc_nulls_last()]
    with small_state(spark):
        query = sink_preview(counts, f"{out}/preview", f"{out}/checkpoint", rows=rows, mode=COMPLETE, order=order, trigger=AVAILABLE_NOW)
    drain(query)
    return read_batches(spark, f"{out}/preview")


def rate_batch_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """A bounded sample, ``rows`` rows, of each micro-batch of the rate stream."""
    out = fresh_folder(spark, "rate-preview")
    ticks = _stream(spark, folder, "ticks", TICK)
    drain(sink_preview(ticks, f"{out}/preview", f"{out}/checkpoint", rows=rows, trigger=AVAILABLE_NOW))
    return read_batches(spark, f"{out}/preview")


def department_counts_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per micro-batch, the department counts that changed (update mode)."""
    out = fresh_folder(spark, "department-changes")
    counts = agg.count_by_keys(_admission_stream(spark, folder, max_files=1), ["DID"])
    with small_state(spark):
        query = sink_change_log(counts, f"{out}/changes", f"{out}/checkpoint", trigger=AVAILABLE_NOW)
    drain(query)
    return read_batches(spark, f"{out}/changes")


def rate_partition_tag(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Rate ticks passed through statelessly in update mode, each tagged with
    the stream partition (0 to ``partitions`` - 1) that carried it."""
    out = fresh_folder(spark, "rate-tags")
    tagged = tag_partition(_stream(spark, folder, "ticks", TICK), partitions=partitions)
    drain(sink_change_log(tagged, f"{out}/tags", f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    return read_batches(spark, f"{out}/tags").select("timestamp", "value", "partition_id")


def _route(spark: SparkSession, name: str, checked: DataFrame) -> DataFrame:
    out = fresh_folder(spark, name)
    routes = {"clean": F.col("reason").isNull(), "quarantine": F.col("reason").isNotNull()}
    _run_twice(lambda: sink_routes(checked, routes, f"{out}/tables", f"{out}/checkpoint", trigger=AVAILABLE_NOW))
    clean, quarantine = (read_route(spark, f"{out}/tables", name, checked.schema) for name in routes)
    return clean.unionByName(quarantine)


def admission_validate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions checked row by row: valid rows to a clean table, failing
    rows with their reason to a quarantine table; returns both together."""
    stream = _admission_stream(spark, folder).select(*ADMISSION_FILE_ROW.fieldNames())
    checked = validate_admissions(stream, departments(spark, folder))
    return _route(spark, "admission-checks", checked)


def device_action_validate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Device actions checked row by row into clean and quarantine tables."""
    stream = _stream(spark, folder, "device_actions", DEVICE_ARRIVAL).select("id", "action", "ts", "src_file")
    return _route(spark, "device-checks", validate_device_actions(stream))
