"""Record operators on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.records import (
    SchemaMismatch,
    conform_schema,
    flatten_struct,
    project_all,
    tag_partition,
    window_bounds,
)
from tidemark.schemas import ADMISSION


def test_conform_schema_checks_names_and_types(spark):
    good = spark.createDataFrame([("1", "A", 1, "D", "f", "extra")],
                                 "NSS string, Nom string, DID int, DNom string, Fecha string, x string")
    assert conform_schema(good, ADMISSION).columns == ["NSS", "Nom", "DID", "DNom", "Fecha"]
    wrong_type = spark.createDataFrame([("1", "A", "1", "D", "f")],
                                       "NSS string, Nom string, DID string, DNom string, Fecha string")
    with pytest.raises(SchemaMismatch, match="DID is string, expected int"):
        conform_schema(wrong_type, ADMISSION)
    renamed = spark.createDataFrame([("1", "A", 1, "D", "f")], "NSS string, Nom string, did int, DNom string, Fecha string")
    with pytest.raises(SchemaMismatch, match="missing column DID"):
        conform_schema(renamed, ADMISSION)


def test_flatten_and_project(spark):
    df = spark.createDataFrame([(1, ("a", 2))], "id int, r struct<x: string, y: int>")
    assert flatten_struct(df, "r", keep=["id"]).first().asDict() == {"id": 1, "x": "a", "y": 2}
    assert project_all(df).columns == ["id", "r"]


def test_window_bounds(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 3, 0, 0, 7),)], "t timestamp")
    out = window_bounds(df.groupBy(F.window("t", "10 seconds")).count())
    r = out.first()
    assert out.columns == ["window_start", "window_end", "count"]
    assert (r.window_start, r.window_end) == (dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 3, 0, 0, 10))


def test_tag_partition_range(spark):
    tagged = tag_partition(spark.range(100), partitions=4).collect()
    assert {r.partition_id for r in tagged} <= {0, 1, 2, 3}
    assert sorted(r.id for r in tagged) == list(range(100))
