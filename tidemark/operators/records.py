"""Projections over records: pass-through, flattening, schema checks,
partition tags, and broker record encoding and decoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.records import format_json, make_struct, to_text


def project_all(df: DataFrame) -> DataFrame:
    """Every column, unchanged; a stateless step."""
    return df.select("*")


def flatten_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift the fields of struct ``column`` to top-level columns.

    ``keep`` names other columns to carry along, in front of the fields.
    """
    return df.select(*keep, f"{column}.*")


class SchemaMismatch(ValueError):
    """A frame's columns do not match the declared record type."""


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Check that ``df`` carries every field of ``schema`` with its type.

    The check runs when the plan is built, before any row is read or written,
    and fails with the list of missing or mistyped columns.  Rows are left
    alone; the result has exactly the declared fields, in declared order.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def tag_partition(df: DataFrame, name: str = "partition_id", partitions: int | None = None) -> DataFrame:
    """Add the index of the Spark partition that holds each row.

    With ``partitions`` the partitions are dealt out to that many numbers, as
    those of a source of that width; the rows stay where they are.
    """
    index = F.spark_partition_id()
    return df.withColumn(name, index if partitions is None else F.pmod(index, F.lit(partitions)).cast("int"))


def decode_messages(df: DataFrame, keep_topic: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Broker records as text: partition and offset as stored, key and value
    decoded as UTF-8 with U+FFFD for invalid bytes, null kept.

    The connector's timestamp and timestamp type are dropped, and so is the
    topic unless ``keep_topic``; ``keep`` names columns to carry at the end.
    """
    cols = [F.col("topic")] if keep_topic else []
    cols += [
        F.col("partition"),
        F.col("offset"),
        to_text("key").alias("key"),
        to_text("value").alias("value"),
    ]
    return df.select(*cols, *keep)


def encode_messages(
    df: DataFrame,
    key: str | Column,
    fields: Sequence[str],
    timestamp_format: str | None = None,
) -> DataFrame:
    """Broker records to publish: a text key from one column and a compact
    JSON value holding ``fields`` in order (null fields left out)."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(
        key_col.cast("string").alias("key"),
        format_json(make_struct(*fields), timestamp_format).alias("value"),
    )


def window_bounds(df: DataFrame, window: str = "window", prefix: str = "window_") -> DataFrame:
    """Replace a window struct by ``<prefix>start`` and ``<prefix>end`` columns."""
    rest = [c for c in df.columns if c != window]
    return df.select(
        F.col(f"{window}.start").alias(f"{prefix}start"),
        F.col(f"{window}.end").alias(f"{prefix}end"),
        *rest,
    )
