"""Recorded tables as streams, and strict JSON."""

import pytest
from conftest import data_dir

from tidemark.functions.records import parse_json
from tidemark.operators.records import SchemaMismatch
from tidemark.plans import deliveries


@pytest.mark.parametrize("job, table", [
    (deliveries.admission_archive_json, "admissions"), (deliveries.admission_live_table_sql, "admissions"),
    (deliveries.admission_json_ingest, "admissions"), (deliveries.admission_row_writer, "admissions"),
    (deliveries.admission_validate_quarantine, "admissions"), (deliveries.socket_admissions_to_files, "text_lines"),
    (deliveries.device_action_validate_quarantine, "device_actions"), (deliveries.kafka_archive_json, "messages"),
    (deliveries.rate_to_json_files, "ticks"), (deliveries.rate_partition_tag, "ticks"),
    (deliveries.rate_to_row_writer, "ticks"), (deliveries.rate_live_table_query, "ticks")])
def test_table_in_several_files(spark, scratch, job, table):
    """A table split over part files gives the rows of one in a single file."""
    whole = f"{data_dir()}/sf0.001"
    for name in {table, "departments"}:
        spark.read.parquet(f"{whole}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    own = ("epoch_id", "partition_id")
    rows = [sorted(map(repr, job(spark, folder).drop(*own).collect())) for folder in (whole, scratch)]
    assert rows[0] and rows[0] == rows[1]


@pytest.mark.parametrize("job", [deliveries.admission_batch_preview, deliveries.department_counts_change_log])
def test_last_batch_over_several_files(spark, scratch, job):
    whole = f"{data_dir()}/sf0.001"
    spark.read.parquet(f"{whole}/admissions.parquet").repartition(3).write.parquet(f"{scratch}/admissions.parquet")
    count = "Accumulated" if job is deliveries.admission_batch_preview else "count"
    latest = [{r.DID: r[count] for r in job(spark, folder).orderBy("batch_id").collect()} for folder in (whole, scratch)]
    assert latest[0] and latest[0] == latest[1]


def test_preview_keeps_the_rows_asked_for(spark):
    assert deliveries.rate_batch_preview(spark, f"{data_dir()}/sf0.001", rows=7).count() == 7


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        deliveries.rate_to_json_files(spark, scratch)


@pytest.mark.parametrize("change", [lambda d: d.withColumnRenamed("DID", "dept"), lambda d: d.withColumn("DID", d.DID.cast("string"))])
def test_ingest_stops_at_another_schema(spark, scratch, change):
    change(spark.read.parquet(f"{data_dir()}/sf0.001/admissions.parquet")).write.parquet(f"{scratch}/admissions.parquet")
    tables = len(spark.catalog.listTables())
    with pytest.raises(SchemaMismatch):
        deliveries.admission_json_ingest(spark, scratch)
    assert len(spark.catalog.listTables()) == tables


def test_json_must_be_one_object_with_typed_fields(spark):
    # Made-up payloads, most of them corrupted on purpose.
    cases = {
        '{"NSS":"7","DID":1}': ("7", 1), ' {"NSS":"7"} ': ("7", None), '{"NSS":"7","DID":1} junk }': (None, None),
        '{"NSS":"7"}{"NSS":"8"}': (None, None), '{"NSS":"7"},{"NSS":"8"}': (None, None), '{"NSS":7,"DID":1}': (None, 1),
        '{"NSS":true,"DID":1}': (None, 1), '{"NSS":{"a":1},"DID":1}': (None, 1), '{"NSS":"7","DID":"x"}': ("7", None),
        '{"NSS":"7"': (None, None), '[{"NSS":"7"}]': (None, None), "": (None, None)}
    rows = spark.createDataFrame([(c,) for c in cases], "text string")
    got = {r.text: (r.p.NSS, r.p.DID) if r.p else (None, None)
           for r in rows.select("text", parse_json("text", "NSS string, DID int").alias("p")).collect()}
    assert got == cases
