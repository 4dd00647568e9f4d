"""Recorded tables: one Parquet file, or one folder of them, per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.settings import open_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A recorded table as a batch frame."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """A recorded table replayed as a stream, against a declared schema.

    A table stored as a folder of part files is watched itself.  For one
    stored as a single file its parent is watched, and only files of its name
    are taken.  A table that is missing is an error.
    """
    path = table_path(folder, name)
    files, found = open_path(spark, path)
    if not files.exists(found):
        raise FileNotFoundError(f"no table at {path}")
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if files.getFileStatus(found).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
