"""Selecting and summarising broker records held in a table with the
connector's columns (key, value, topic, partition, offset, timestamp,
timestampType).  The same filters a live subscription applies are expressed
here as predicates, so a recorded topic can be replayed or audited."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.aggregates import APPROX_RSD

# Special starting offsets, as in Spark's Kafka source.
EARLIEST = -2
LATEST = -1


def subscribe(records: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    """Records of the named topic or topics."""
    if isinstance(topics, str):
        topics = [topics]
    return records.where(F.col("topic").isin(*topics))


def subscribe_pattern(records: DataFrame, pattern: str) -> DataFrame:
    """Records of every topic whose whole name matches ``pattern`` (case-sensitive)."""
    return records.where(F.col("topic").rlike(f"^(?:{pattern})$"))


def start_offsets_json(topic: str, offsets: Mapping[int, int]) -> str:
    """The ``startingOffsets`` option text for one topic."""
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def from_offsets(records: DataFrame, topic: str, offsets: Mapping[int, int]) -> DataFrame:
    """Records of ``topic`` at or after a starting offset per partition.

    ``-2`` means the earliest offset and ``-1`` the latest, so that partition
    yields no stored record.  A record from a partition missing in
    ``offsets`` fails the query: every partition must have a start.
    """
    if not offsets:
        raise ValueError(f"no starting offsets given for topic {topic}")
    pairs = []
    for p, o in offsets.items():
        pairs += [F.lit(int(p)), F.lit(int(o)).cast("long")]
    start = F.element_at(F.create_map(*pairs), F.col("partition"))
    checked = F.when(
        start.isNull(),
        F.raise_error(
            F.concat(F.lit(f"no starting offset for partition "), F.col("partition").cast("string"),
                     F.lit(f" of topic {topic}"))
        ),
    ).otherwise(start)
    rows = subscribe(records, topic).withColumn("_start", checked)
    keep = (F.col("_start") == F.lit(EARLIEST)) | (
        (F.col("_start") >= 0) & (F.col("offset") >= F.col("_start"))
    )
    return rows.where(keep).drop("_start")


def topic_stats(records: DataFrame) -> DataFrame:
    """Per topic and partition: record count, payload byte sum, mean and
    sample deviation (over non-null payloads), estimated distinct keys and the
    offset range."""
    size = F.octet_length(F.col("value"))
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(size).cast("long").alias("bytes_sum"),
        F.avg(size).alias("bytes_mean"),
        F.stddev_samp(size).alias("bytes_stddev"),
        F.approx_count_distinct(F.col("key"), APPROX_RSD).alias("distinct_keys"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
