"""Jobs over a generic event table (event_id, ts, user_id, event_type, value,
props): the same window operators as for admissions, on any event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sessions import sessions
from tidemark.operators.windows import tumbling_counts
from tidemark.settings import use_utc
from tidemark.sources.tables import read_table


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The event table with ``ts`` (stored without a zone) read as UTC.

    Watermarks need a zoned timestamp, so the column is cast under the UTC
    session zone.
    """
    use_utc(spark)
    return read_table(spark, folder, "events").withColumn("ts", F.col("ts").cast("timestamp"))


def type_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Events of each type in each 10-minute window, with the summed value."""
    return tumbling_counts(
        events(spark, folder), "ts", "10 minutes", keys=["event_type"],
        extra=[F.sum("value").alias("value_sum")],
    )


def type_sessions(spark: SparkSession, folder: str, gap: str = "15 minutes") -> DataFrame:
    """Bursts of activity per event type: sessions with a ``gap`` of
    inactivity, with their event count and summed value.  A handful of types
    carry every event, so each type is spread over one-minute chunks."""
    out = sessions(
        events(spark, folder), "ts", gap, ["event_type"],
        aggs=[F.count(F.lit(1)).alias("count"), F.sum("value").alias("value_sum")],
        chunk="1 minute",
    )
    return out.select("event_type", "session_start", "session_end", "count", "value_sum")
