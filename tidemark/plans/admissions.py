"""Jobs over hospital admissions.

Admissions arrive as JSON Lines files; the recorded table holds every row
with the file that delivered it (``src_file``) and when that file landed
(``received``).  Event time is ``Fecha`` read strictly (see
:func:`tidemark.functions.times.parse_admission_time`); rows without one are
left out of time-based results.  Null is a key value of its own throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions._cols import evaluate_once
from tidemark.functions.conditional import gap_for_patient
from tidemark.functions.times import parse_admission_time
from tidemark.functions.durations import to_micros
from tidemark.operators import aggregates as agg
from tidemark.operators.lateness import mark_late, replay, window_end_us
from tidemark.operators.records import encode_messages
from tidemark.operators.sessions import sessionize, sessions
from tidemark.operators.validation import department_mismatches
from tidemark.operators.windows import sliding_counts, tumbling_counts
from tidemark.plans._common import admissions, departments, timed_admissions
from tidemark.settings import fresh_folder
from tidemark.sources.replay import record_arrivals, replay_arrivals
from tidemark.streaming.run import AVAILABLE_NOW, drain, stop_after
from tidemark.streaming.sinks import read_upserted, sink_upsert

SESSION_GAP = "10 seconds"
WATERMARK_DELAY = "30 seconds"
SESSION_COLUMNS = ["session_start", "session_end", "DID", "count"]

# Time span one task sessionizes for one department.  A few departments hold
# most admissions, so spans are short: a minute has few sessions to join, while a
# hot department spreads over many tasks.
DEPARTMENT_CHUNK = "1 minute"


def counts_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per department id and department name exactly as typed."""
    return agg.count_by_keys(admissions(spark, folder), ["DID", "DNom"])


def counts_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null department ids per department (``Accumulated``), highest first."""
    counts = agg.count_non_null(admissions(spark, folder), ["DID"], "DID", "Accumulated")
    return agg.rank_by(counts, "Accumulated")


def total_count(spark: SparkSession, folder: str) -> DataFrame:
    """One row: every admission row read."""
    return agg.count_all(admissions(spark, folder))


def department_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, mean, sample deviation, approximate distinct count and the
    sorted list of the department id, per department id and name."""
    out = agg.group_stats(admissions(spark, folder), ["DID", "DNom"], "DID")
    return out.select(
        "DID", "DNom", "countDID", F.col("sumDID").cast("long").alias("sumDID"),
        "meanDID", "stddevDID", "distinctDID", "collect_listDID",
    )


def tumbling_counts_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Timed admissions with a department name per 10-second window."""
    rows = timed_admissions(admissions(spark, folder))
    return tumbling_counts(rows, "event_time", "10 seconds", count_of="DNom", name="Suma_x_Dpt")


def sliding_counts_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Timed admissions with a department id per 10-second window every 5 seconds."""
    rows = timed_admissions(admissions(spark, folder))
    return sliding_counts(rows, "event_time", "10 seconds", "5 seconds", count_of="DID", name="Suma_x_Dpt")


def window_counts_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per department per 10-minute window."""
    rows = timed_admissions(admissions(spark, folder))
    return tumbling_counts(rows, "event_time", "10 minutes", keys=["DID"])


def sliding_counts_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per department per 10-second window every 5 seconds."""
    rows = timed_admissions(admissions(spark, folder))
    return sliding_counts(rows, "event_time", "10 seconds", "5 seconds", keys=["DID"])


def _department_sessions(rows: DataFrame, gap) -> DataFrame:
    return sessions(rows, "event_time", gap, ["DID"], chunk=DEPARTMENT_CHUNK).select(*SESSION_COLUMNS)


def department_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of activity per department: sessions with a 10-second gap."""
    rows = timed_admissions(admissions(spark, folder))
    return _department_sessions(rows, SESSION_GAP)


def department_sessions_dynamic_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Department sessions where each admission's gap follows its patient number."""
    rows = timed_admissions(admissions(spark, folder)).withColumn("gap", gap_for_patient("NSS"))
    return _department_sessions(rows, F.col("gap"))


def _watermarked(df: DataFrame, gap_us, files_per_batch: int = 1, newest_first: bool = False):
    """Timed admissions the 30-second watermark keeps when files arrive
    ``files_per_batch`` at a time, and the final watermark (a scalar)."""
    rows = evaluate_once(df, "event_time", parse_admission_time("Fecha"))
    lateness = F.unix_micros("event_time") + gap_us
    result = replay(
        rows, "event_time", lateness, delay=WATERMARK_DELAY,
        files_per_batch=files_per_batch, newest_first=newest_first,
    )
    return result.kept().where(F.col("event_time").isNotNull()), result.final_watermark_us


def sessions_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """10-second department sessions under a 30-second watermark, complete
    mode: late rows dropped, every session kept."""
    kept, _ = _watermarked(admissions(spark, folder), F.lit(to_micros(SESSION_GAP)))
    return _department_sessions(kept, SESSION_GAP)


def sessions_restart(spark: SparkSession, folder: str, stop_at: float = 0.5) -> DataFrame:
    """The watermarked sessions in two runs.

    The first takes the files that landed in the first ``stop_at`` of the
    recorded span, and saves its sessions below the shared folder.  The second
    goes on from these with the files that came later: a saved session counts
    as one long admission, which later rows may extend or join to others.  The
    result is that of an uninterrupted run.
    """
    kept, _ = _watermarked(admissions(spark, folder), F.lit(to_micros(SESSION_GAP)))
    first, last = admissions(spark, folder).agg(
        F.min(F.unix_micros("received")), F.max(F.unix_micros("received"))).first()
    stop = (first or 0) + int(((last or 0) - (first or 0)) * stop_at)
    before = F.unix_micros("received") <= stop
    saved_at = fresh_folder(spark, "saved-sessions")
    _department_sessions(kept.where(before), SESSION_GAP).write.parquet(saved_at)

    length = (F.unix_micros("session_end") - F.unix_micros("session_start")).cast("decimal(20,0)") / 1_000_000
    saved = spark.read.parquet(saved_at).select(
        "DID", F.col("session_start").alias("event_time"), length.cast("decimal(20,6)").alias("gap"), F.col("count").alias("rows"))
    later = kept.where(~before).select(
        "DID", "event_time", F.lit(to_micros(SESSION_GAP) / 1_000_000).cast("decimal(20,6)").alias("gap"),
        F.lit(1).cast("long").alias("rows"))
    joined = sessions(saved.union(later), "event_time", F.col("gap"), ["DID"],
                      aggs=[F.sum("rows").alias("count")], chunk=DEPARTMENT_CHUNK)
    return joined.select(*SESSION_COLUMNS)


def _final_only(result: DataFrame, final_watermark_us, end: str) -> DataFrame:
    return result.where(F.unix_micros(F.col(end)) <= final_watermark_us)


def sessions_finalized(spark: SparkSession, folder: str) -> DataFrame:
    """Watermarked department sessions in append mode: only sessions the final
    watermark has passed, each once."""
    kept, final = _watermarked(admissions(spark, folder), F.lit(to_micros(SESSION_GAP)))
    return _final_only(_department_sessions(kept, SESSION_GAP), final, "session_end")


def dynamic_sessions_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient-gap department sessions under a 30-second watermark,
    complete mode."""
    df = admissions(spark, folder).withColumn("gap", gap_for_patient("NSS"))
    kept, _ = _watermarked(df, F.col("gap").cast("long") * F.lit(1_000_000))
    return _department_sessions(kept, F.col("gap"))


def latest_first_sessions(spark: SparkSession, folder: str, files_per_batch: int = 5) -> DataFrame:
    """Watermarked 10-second department sessions when the newest files are
    admitted first, ``files_per_batch`` at a time: older files then arrive
    behind the watermark and most of their rows are dropped."""
    kept, _ = _watermarked(
        admissions(spark, folder), F.lit(to_micros(SESSION_GAP)),
        files_per_batch=files_per_batch, newest_first=True,
    )
    return _department_sessions(kept, SESSION_GAP)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per arriving file: rows the 30-second watermark drops for 10-second
    department sessions, next to its timed rows; files with a late row only."""
    rows = evaluate_once(admissions(spark, folder), "event_time", parse_admission_time("Fecha"))
    lateness = F.unix_micros("event_time") + F.lit(to_micros(SESSION_GAP))
    marked = mark_late(rows, "event_time", lateness, delay=WATERMARK_DELAY).where(
        F.col("event_time").isNotNull()
    )
    per_file = marked.groupBy("src_file").agg(
        F.min("received").alias("received"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_file.where(F.col("late") > 0)


def window_counts_append(spark: SparkSession, folder: str) -> DataFrame:
    """10-second admission counts under a 30-second watermark, append mode:
    each window once, when the final watermark has closed it."""
    df = admissions(spark, folder)
    kept, final = _watermarked(df, window_end_us("event_time", "10 seconds") - F.unix_micros("event_time"))
    return _final_only(tumbling_counts(kept, "event_time", "10 seconds"), final, "window_end")


def window_counts_upsert(spark: SparkSession, folder: str, stops: Sequence[int] = (2,)) -> DataFrame:
    """The table of 10-second counts per department, open windows included,
    kept current by merging the windows that each batch changes.

    Rows that the watermark of their file drops are left out first; the others
    are replayed in order of arrival.  The query is stopped after each number of
    batches in ``stops`` and goes on from its checkpoint."""
    kept, _ = _watermarked(
        admissions(spark, folder), window_end_us("event_time", "10 seconds") - F.unix_micros("event_time")
    )
    out = fresh_folder(spark, "window-counts")
    record_arrivals(kept.select("received", "src_file", "event_time", "DID"), f"{out}/arrivals", ["received", "src_file"])
    # A batch holds several files, so this watermark is never ahead of a file's
    # own: it only lets go of windows that no row can reach.
    rows = replay_arrivals(spark, f"{out}/arrivals").withWatermark("event_time", WATERMARK_DELAY)
    counts = tumbling_counts(rows, "event_time", "10 seconds", keys=["DID"])

    def merge():
        return sink_upsert(counts, f"{out}/table", f"{out}/checkpoint", trigger=AVAILABLE_NOW, keys=["window_start", "DID"])

    for batches in stops:
        stop_after(merge(), batches)
    drain(merge())
    return read_upserted(spark, f"{out}/table", ["window_start", "DID"]).select(counts.columns)


def approx_patients_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patient numbers per department, with exact rows."""
    return agg.approx_distinct(admissions(spark, folder), ["DID"], "NSS", "patients")


def approx_patients_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per 10-minute window, with exact timed rows."""
    rows = timed_admissions(admissions(spark, folder))
    out = rows.groupBy(F.window("event_time", "10 minutes")).agg(
        F.approx_count_distinct("NSS", agg.APPROX_RSD).alias("patients"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "patients", "rows",
    )


def department_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Per department, every patient number admitted, repeats kept, sorted."""
    return agg.collect_values(admissions(spark, folder), ["DID"], "NSS", "patients")


def top_patients(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` patient numbers with the most admission rows."""
    rows = admissions(spark, folder).where(F.col("NSS").isNotNull())
    counts = agg.count_by_keys(rows, ["NSS"])
    return agg.top_rows(counts, n, [F.col("count").desc(), F.col("NSS").asc()])


def patient_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits: each patient's admissions in sessions with a 30-minute gap,
    with the number of distinct departments seen."""
    rows = timed_admissions(admissions(spark, folder))
    out = sessionize(
        rows, "event_time", "30 minutes", ["NSS"],
        aggs=[F.count(F.lit(1)).alias("count"), F.collect_set("DID").alias("departments")],
        chunk="15 minutes",
        merge={"departments": lambda sets: F.size(F.array_distinct(F.flatten(F.collect_set(sets)))).cast("long")},
    )
    return out.select("NSS", "session_start", "session_end", "count", "departments")


def session_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: how many 10-second sessions, their rows, mean and
    largest size, mean length in seconds, and deviation of the size."""
    s = department_sessions(spark, folder)
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return s.groupBy("DID").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("count").cast("long").alias("rows"),
        F.avg("count").alias("mean_rows"),
        F.max("count").alias("max_rows"),
        F.avg(seconds).alias("mean_seconds"),
        F.stddev_samp("count").alias("stddev_rows"),
    )


def department_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Department id and name pairs that disagree with the department table."""
    return department_mismatches(admissions(spark, folder), departments(spark, folder))


# The whole admission record, in field order, as a broker record keyed by
# patient number.
ADMISSION_RECORD_FIELDS = ["NSS", "Nom", "DID", "DNom", "Fecha"]


def kafka_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each admission as the key/value record published for it."""
    return encode_messages(admissions(spark, folder), "NSS", ADMISSION_RECORD_FIELDS)
