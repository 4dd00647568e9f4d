"""Columns computed in Python over bounded Arrow batches, and lineage cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.settings import shared_root

#: Bytes of text that one call of a batch function sees, unless one row holds more.
SLICE_BYTES = 2 << 20
#: Spark removes the shuffle files of a query once it has ended.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that ``column`` holds at most ``SLICE_BYTES`` per part."""
    sizes = batch.column(column).fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset + 1: sizes.offset + 1 + len(sizes)]
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else (ends[0] - len(sizes[0].as_py()))
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    df: DataFrame,
    text: str,
    added: T.StructType,
    compute: Callable[[pa.Array], list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """Append columns that ``compute`` derives from the ``text`` column.

    Rows stay where they are: nothing is shuffled.  ``keep`` names the input
    columns to return (all, if None); an input column that has the name of an
    added one is replaced.  Null texts reach ``compute`` as nulls.
    """
    new = set(added.names)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    # The text crosses to Python once, also where it is returned.
    given = text if text in kept and df.schema[text].dataType == T.StringType() else "__text"
    source = df.select(*[F.col(f"`{c}`") for c in kept])
    if given != text:
        source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias(given))
    schema = T.StructType([source.schema[c] for c in kept] + list(added.fields))
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, given) if batch.num_rows else ():
                columns = compute(part.column(given))
                columns = [c if c.type == f.type else c.cast(f.type) for c, f in zip(columns, arrow)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + columns, kept + added.names)

    return source.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the offset where each begins
    (one more at the end).  A null counts as an empty text."""
    data = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], dtype=np.int64)[data.offset: data.offset + len(data) + 1]
    body = data.buffers()[2]
    whole = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]: offsets[-1]], offsets - offsets[0]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and read it from there.

    The rows survive lost executors, and Spark removes the files once the
    frame is no longer used (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    The shuffle files behind them are no longer needed and go at once.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
