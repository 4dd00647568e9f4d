from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tidemark.functions._cols import evaluate_once
from tidemark.functions.times import parse_admission_time, parse_device_time
from tidemark.operators.records import conform_schema
from tidemark.schemas import ADMISSION_FILE_ROW, DEVICE_ACTION_TEXT
from tidemark.settings import use_utc
from tidemark.sources.tables import read_table

RECEIVED = StructField("received", TimestampType())
ADMISSION_ARRIVAL = StructType(ADMISSION_FILE_ROW.fields + [RECEIVED])
DEVICE_ARRIVAL = StructType(
    DEVICE_ACTION_TEXT.fields
    + [StructField("src_file", StringType()), RECEIVED]
)


def admissions(spark: SparkSession, folder: str) -> DataFrame:
    """The admission table, checked against the declared record type."""
    use_utc(spark)
    return conform_schema(read_table(spark, folder, "admissions"), ADMISSION_ARRIVAL)


def timed_admissions(df: DataFrame, name: str = "event_time") -> DataFrame:
    """Admissions whose Fecha is a strict admission time, with it in ``name``."""
    return evaluate_once(df, name, parse_admission_time("Fecha")).where(F.col(name).isNotNull())


def device_actions(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return conform_schema(read_table(spark, folder, "device_actions"), DEVICE_ARRIVAL)


def timed_actions(df: DataFrame, name: str = "event_time") -> DataFrame:
    return evaluate_once(df, name, parse_device_time("ts")).where(F.col(name).isNotNull())


def departments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "departments")
