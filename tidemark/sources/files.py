"""File streams read against a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def source_json(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    latest_first: bool = False,
    glob: str | None = None,
) -> DataFrame:
    """A stream of the JSON Lines files that appear in ``path``, each read once.

    The schema is declared, never inferred.  ``max_files`` caps the files one
    micro-batch admits (``maxFilesPerTrigger``); ``latest_first`` takes the
    newest files first; ``glob`` restricts file names.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if latest_first:
        reader = reader.option("latestFirst", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.json(path)


def source_lines(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream with one ``value`` row per line of the text files in ``path``.

    It has the schema of Spark's socket source, so the same downstream
    operators take either; files are durable and replayable, a socket is not.
    """
    reader = spark.readStream
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.text(path)
