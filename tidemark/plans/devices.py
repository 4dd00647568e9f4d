"""Jobs over mobile device actions (an app opened or closed on a device).

Event time is ``ts`` read as UTC when it has the shape
``yyyy-MM-ddTHH:mm[:ss[.fraction]][Z]``; other rows are left out of
time-based results.  ``action`` is grouped as stored: case and spaces matter
and null is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions._cols import evaluate_once
from tidemark.functions.times import parse_device_time
from tidemark.operators import aggregates as agg
from tidemark.operators.lateness import replay, window_end_us
from tidemark.operators.nearest import join_nearest
from tidemark.operators.sessions import sessions
from tidemark.operators.validation import DEVICE_ACTIONS, validate_device_actions
from tidemark.operators.windows import sliding_counts, tumbling_counts
from tidemark.plans._common import DEVICE_ARRIVAL, device_actions, timed_actions
from tidemark.settings import fresh_folder, rocksdb_state, use_utc
from tidemark.sources.tables import stream_table
from tidemark.streaming.run import APPEND, AVAILABLE_NOW, drain
from tidemark.streaming.sinks import read_batches, sink_change_log

USAGE_GAP = "5 minutes"
WATERMARK_DELAY = "30 seconds"


def action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per action value over all rows."""
    return agg.count_by_keys(device_actions(spark, folder), ["action"])


def action_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Actions per action value per 10-minute tumbling window."""
    rows = timed_actions(device_actions(spark, folder))
    return tumbling_counts(rows, "event_time", "10 minutes", keys=["action"])


def action_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Actions per action value per 10-minute window every 5 minutes."""
    rows = timed_actions(device_actions(spark, folder))
    return sliding_counts(rows, "event_time", "10 minutes", "5 minutes", keys=["action"])


def _kept(df: DataFrame, lateness_us):
    """Timed actions the 30-second watermark keeps, one file per batch, and
    the final watermark (a scalar)."""
    rows = evaluate_once(df, "event_time", parse_device_time("ts"))
    result = replay(rows, "event_time", lateness_us(), delay=WATERMARK_DELAY)
    return result.kept().where(F.col("event_time").isNotNull()), result.final_watermark_us


def _final_only(result: DataFrame, final_watermark_us, end: str) -> DataFrame:
    return result.where(F.unix_micros(F.col(end)) <= final_watermark_us)


def action_windows_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """10-minute action counts under a 30-second watermark in append mode:
    windows the final watermark has closed, each once, late rows dropped."""
    kept, final = _kept(device_actions(spark, folder), lambda: window_end_us("event_time", "10 minutes"))
    out = tumbling_counts(kept, "event_time", "10 minutes", keys=["action"])
    return _final_only(out, final, "window_end")


def approx_devices_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per 10-minute window, with exact timed rows."""
    rows = timed_actions(device_actions(spark, folder))
    out = rows.groupBy(F.window("event_time", "10 minutes")).agg(
        F.approx_count_distinct("id", agg.APPROX_RSD).alias("devices"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "devices", "rows",
    )


def _usage_sessions(rows: DataFrame, with_actions: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("count")]
    if with_actions:
        aggs += [
            F.count(F.when(F.col("action") == "open", 1)).alias("opens"),
            F.count(F.when(F.col("action") == "close", 1)).alias("closes"),
        ]
    out = sessions(rows.where(F.col("id").isNotNull()), "event_time", USAGE_GAP, ["id"], aggs=aggs, chunk="15 minutes")
    return out.select("id", "session_start", "session_end", *[a for a in ("count", "opens", "closes") if a in out.columns])


def device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Usage sessions per device with a 5-minute inactivity gap, with the
    opens and closes in each."""
    return _usage_sessions(timed_actions(device_actions(spark, folder)), True)


def device_sessions_finalized(spark: SparkSession, folder: str) -> DataFrame:
    """Usage sessions under a 30-second watermark in append mode: only
    sessions the final watermark has passed, each once."""
    kept, final = _kept(device_actions(spark, folder), lambda: F.unix_micros("event_time") + F.lit(300_000_000))
    return _final_only(_usage_sessions(kept, False), final, "session_end")


def validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every action with its parsed time and the reason it fails, if any."""
    df = device_actions(spark, folder).select("id", "action", "ts", "src_file")
    return validate_device_actions(df)


def open_close_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Time from each app opening to the device's next close, if there is one.

    The stream remembers every device's openings and closings, so a repeated
    or re-delivered action is stored once.  Pairs are read from the stored
    actions, whatever order they arrived in.
    """
    use_utc(spark)
    out = fresh_folder(spark, "device-moments")
    arriving = timed_actions(stream_table(spark, folder, "device_actions", DEVICE_ARRIVAL))
    moments = arriving.where(F.col("id").isNotNull() & F.col("action").isin(*DEVICE_ACTIONS)).select("id", "action", "event_time")
    with rocksdb_state(spark):
        query = sink_change_log(moments.dropDuplicates(), f"{out}/moments", f"{out}/checkpoint", trigger=AVAILABLE_NOW, mode=APPEND)
    drain(query)

    stored = read_batches(spark, f"{out}/moments")
    opens = stored.where("action = 'open'").select("id", F.col("event_time").alias("open_time"))
    closes = stored.where("action = 'close'").select("id", F.col("event_time").alias("close_time"))
    pairs = join_nearest(opens, closes, "id", "open_time", "close_time", later=True)
    return pairs.withColumn("seconds", (F.unix_micros("close_time") - F.unix_micros("open_time")) / 1_000_000)


def retention(spark: SparkSession, folder: str) -> DataFrame:
    """For each day of first use, how many devices began on it and how many of
    them were active on each later day."""
    days = timed_actions(device_actions(spark, folder)).where(F.col("id").isNotNull()).select("id", F.to_date("event_time").alias("active_date"))
    # One row per device and day, then one list of days per device.
    used = days.distinct().groupBy("id").agg(F.collect_list("active_date").alias("dates"))
    cells = used.select(F.array_min("dates").alias("first_date"), F.explode("dates").alias("active_date")).groupBy("first_date", "active_date").count()
    began = cells.where("active_date = first_date").select("first_date", F.col("count").alias("devices"))
    return cells.join(began, "first_date").select("first_date", "active_date", "devices", F.col("count").alias("active"))
