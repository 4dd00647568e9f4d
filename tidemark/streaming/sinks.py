"""Sinks for streaming frames.  Each returns the running ``StreamingQuery``
and never blocks; pass ``trigger=AVAILABLE_NOW`` and :func:`drain` it for a
bounded run.

Every sink keeps its progress in ``checkpoint``: restarting a query on the
same checkpoint resumes after the last committed batch.  File sinks commit
files through a manifest, so readers of the output folder (read it as a
folder, never through a glob) see each row exactly once.  ``foreachBatch``
sinks here write each batch under its batch id with overwrite, so a replayed
batch replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.settings import open_path
from tidemark.streaming.run import APPEND, COMPLETE, UPDATE, with_trigger

# JSON files keep microseconds; Spark's default format keeps milliseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def sink_json(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    timestamp_format: str = JSON_TIMESTAMP_FORMAT,
) -> StreamingQuery:
    """Append rows to a folder of JSON Lines files (append mode only)."""
    writer = (
        df.writeStream.format("json")
        .outputMode(APPEND)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("timestampFormat", timestamp_format)
        .option("timeZone", "UTC")
    )
    return with_trigger(writer, trigger).start()


def read_json_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a JSON file sink's folder, through its committed files only."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("timeZone", "UTC")
        .json(path)
    )


def sink_foreach(
    df: DataFrame, writer, checkpoint: str, mode: str = APPEND, trigger: dict | None = None
) -> StreamingQuery:
    """Hand every row to user ``writer`` code on the executors (see
    :mod:`tidemark.streaming.writers`).  Delivery is at least once.

    The writer's classes are shipped with the task by value, so executors
    need neither this package nor the module that defines the writer.
    """
    import sys

    from pyspark import cloudpickle

    for cls in type(writer).__mro__:
        module = sys.modules.get(cls.__module__)
        if module is not None and cls.__module__ not in ("builtins", "__main__") and not cls.__module__.startswith("pyspark"):
            cloudpickle.register_pickle_by_value(module)
    w = df.writeStream.foreach(writer).outputMode(mode).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def _per_batch(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def sink_preview(
    df: DataFrame,
    path: str,
    checkpoint: str,
    rows: int = 20,
    mode: str = APPEND,
    order: Sequence[Column] = (),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the first ``rows`` rows of every batch's output, untruncated, in a
    table under ``path`` partitioned by ``batch_id``.

    The other rows are not stored.  They are read all the same, because a
    stateful batch must be consumed fully for its state to commit.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        # A top-n reads every partition to its end and keeps n rows of each.
        numbered = batch.withColumn("_row", F.monotonically_increasing_id())
        head = numbered.orderBy(*order, "_row").limit(rows).drop("_row")
        head.coalesce(1).write.mode("overwrite").parquet(_per_batch(path, batch_id))

    w = df.writeStream.foreachBatch(keep).outputMode(mode).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written per batch by the sinks here, with its ``batch_id``."""
    return spark.read.option("basePath", path).parquet(path)


def sink_table(
    df: DataFrame, name: str, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a running stream to the named table ``name`` stored at ``path``.

    The table is queryable with ``spark.sql`` while the stream runs; each
    query sees the batches committed so far.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode(APPEND)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).toTable(name)


def sink_snapshot(
    df: DataFrame, path: str, checkpoint: str, mode: str = COMPLETE, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the latest whole result of an aggregating stream below ``path``
    (complete mode); read it with :func:`read_snapshot`.

    Every batch writes a folder of its own, so that readers always find a
    complete result.  Once it is there, results that this run wrote before the
    previous one are removed.
    """
    written: list[int] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_per_batch(path, batch_id))
        written.append(batch_id)
        for old in written[:-2]:
            files, folder = open_path(batch.sparkSession, _per_batch(path, old))
            files.delete(folder, True)
            written.remove(old)

    w = df.writeStream.foreachBatch(replace).outputMode(mode).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result that :func:`sink_snapshot` has written."""
    done = _done_batches(spark, path)
    if not done:
        raise FileNotFoundError(f"no complete result below {path}")
    return spark.read.parquet(_per_batch(path, done[-1]))


def sink_change_log(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, mode: str = UPDATE,
    summary: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Record all rows that each batch gives, with the ``batch_id``, in a
    table under ``path``: the changed ones in update mode, the final ones in
    append mode.  With ``summary``, record what it makes of them instead."""

    def record(batch: DataFrame, batch_id: int) -> None:
        (summary(batch) if summary else batch).write.mode("overwrite").parquet(_per_batch(path, batch_id))

    w = df.writeStream.foreachBatch(record).outputMode(mode).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def sink_upsert(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
    keys: Sequence[str] | None = None, compact_every: int = 50,
) -> StreamingQuery:
    """Merge each batch's changed rows into the table at ``path`` by key.

    Changes are stored per batch; :func:`read_upserted` resolves the current
    table as the newest change of every key (merge on read), so no batch
    rewrites the whole table and a replayed batch cannot count twice.  With
    ``keys``, every ``compact_every`` batches the current table is stored too,
    and readers need only the changes since.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(_per_batch(path, batch_id))
        if keys and batch_id and batch_id % compact_every == 0:
            current = _current(spark, path, keys, before=batch_id)
            current.write.mode("overwrite").parquet(_per_batch(_compacted(path), batch_id))

    w = df.writeStream.foreachBatch(merge).outputMode(UPDATE).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def _compacted(path: str) -> str:
    return f"{path.rstrip('/')}-compacted"


def _done_batches(spark: SparkSession, path: str) -> list[int]:
    """Batches with a complete result below ``path``, ascending."""
    files, folder = open_path(spark, path)
    if not files.exists(folder):
        return []
    return sorted(
        int(status.getPath().getName().removeprefix("batch_id="))
        for status in files.listStatus(folder)
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    )


def _current(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest change of every key, from the last compacted table (older
    than batch ``before``, if given) and the changes since."""
    bases = [b for b in _done_batches(spark, _compacted(path)) if before is None or b < before]
    log = read_batches(spark, path)
    if bases:
        base = spark.read.parquet(_per_batch(_compacted(path), bases[-1])).withColumn("batch_id", F.lit(bases[-1]))
        log = log.where(F.col("batch_id") > bases[-1]).unionByName(base)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, "_row.*")


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a :func:`sink_upsert` folder: per key, the row of
    the latest batch that changed it."""
    return _current(spark, path, keys)


def sink_routes(
    df: DataFrame,
    routes: Mapping[str, Column],
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    mode: str = APPEND,
    by: str | None = None,
    summary: Callable[[DataFrame], DataFrame] | None = None,
    details: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write each batch's rows to several tables, one per route predicate, in
    one pass; a row goes to every route it satisfies.  Read a table with
    :func:`read_route`.

    With ``by`` the tables are partitioned by that column too; its rows are
    brought together first, in files of even size, however many rows one of
    its values has.  With ``summary``, what it makes of each batch is written
    instead.  ``details`` adds columns to the rows once they are together, such
    as those of a small table, which then needn't be shuffled."""

    def split(batch: DataFrame, batch_id: int) -> None:
        chosen = F.array_compact(F.array(*[F.when(predicate, F.lit(name)) for name, predicate in routes.items()]))
        routed = (summary(batch) if summary else batch).withColumn("route", F.explode(chosen))
        if by:
            routed = routed.hint("rebalance", "route", by)
        if details:
            routed = details(routed)
        columns = ["route", by] if by else ["route"]
        routed.write.mode("overwrite").partitionBy(*columns).parquet(_per_batch(path, batch_id))

    w = df.writeStream.foreachBatch(split).outputMode(mode).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def read_route(spark: SparkSession, path: str, name: str, schema: StructType, batch: bool = False) -> DataFrame:
    """Rows that :func:`sink_routes` sent to the table ``name``, with their
    ``batch_id`` if ``batch``."""
    full = StructType([*schema.fields, StructField("batch_id", LongType()), StructField("route", StringType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(path)
    return rows.where(F.col("route") == name).drop("route", *[] if batch else ["batch_id"])


def sink_kafka(
    df: DataFrame, servers: str, topic: str | None, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish ``key``/``value`` rows to a Kafka topic, at least once: a
    restart replays the last batch that was planned but not committed.
    Without ``topic`` each row goes to the one its ``topic`` column names, and
    a ``headers`` column goes with it."""
    writer = (
        df.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
    )
    if topic is None:
        writer = writer.option("includeHeaders", "true")
    else:
        writer = writer.option("topic", topic)
    return with_trigger(writer, trigger).start()
