"""Kafka subscriptions.

The options follow Spark's Kafka connector; the connector jar must be on the
classpath to start such a stream.  Recorded topics held in a table are read
with :mod:`tidemark.sources.tables` and filtered with
:mod:`tidemark.operators.broker`, which applies the same selection rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.broker import start_offsets_json


def kafka_options(
    servers: str,
    topic: str | None = None,
    topics: Sequence[str] | None = None,
    pattern: str | None = None,
    starting: str = "earliest",
    offsets: Mapping[int, int] | None = None,
) -> dict[str, str]:
    """Reader options for exactly one way of subscribing.

    ``topic`` or ``topics`` subscribe by name, ``pattern`` by regular
    expression.  ``offsets`` (partition -> offset, -2 earliest, -1 latest) sets
    a start per partition of the single ``topic``.
    """
    chosen = [x for x in (topic, topics, pattern) if x]
    if len(chosen) != 1:
        raise ValueError("give exactly one of topic, topics or pattern")
    opts = {"kafka.bootstrap.servers": servers}
    if pattern:
        opts["subscribePattern"] = pattern
    else:
        names = [topic] if topic else list(topics)
        opts["subscribe"] = ",".join(names)
    if offsets is not None:
        if not topic:
            raise ValueError("starting offsets per partition need a single topic")
        opts["startingOffsets"] = start_offsets_json(topic, offsets)
    else:
        opts["startingOffsets"] = starting
    return opts


def source_kafka(spark: SparkSession, servers: str, **subscription) -> DataFrame:
    """A stream of broker records; see :func:`kafka_options`."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, **subscription)).load()
