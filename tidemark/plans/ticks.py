"""Jobs over the recorded rate stream (evenly spaced, numbered ticks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.records import conform_schema, encode_messages
from tidemark.schemas import TICK
from tidemark.settings import use_utc
from tidemark.sources.tables import read_table

# Tick times in published records: UTC, milliseconds, a literal Z.
TICK_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return conform_schema(read_table(spark, folder, "ticks"), TICK)


def kafka_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick as the broker record published for it: the tick number as
    key, ``{"timestamp":"...Z","value":n}`` as value."""
    return encode_messages(ticks(spark, folder), "value", ["timestamp", "value"], TICK_TIME_FORMAT)
