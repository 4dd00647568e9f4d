"""Jobs that follow patients through the arriving admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions._cols import evaluate_once
from tidemark.functions.records import parse_json, to_text
from tidemark.functions.times import parse_admission_time
from tidemark.operators import broker
from tidemark.operators.lateness import file_cutoffs
from tidemark.operators.nearest import join_nearest
from tidemark.operators.silence import silence_alerts
from tidemark.operators.visits import final_visits, open_visits
from tidemark.plans._common import ADMISSION_ARRIVAL, admissions, timed_admissions
from tidemark.plans.messages import TRANSFERS_TOPIC
from tidemark.schemas import ADMISSION, BROKER_RECORD
from tidemark.settings import fresh_folder, rocksdb_state, use_utc
from tidemark.sources.replay import record_arrivals, replay_arrivals
from tidemark.sources.tables import stream_table
from tidemark.streaming.run import APPEND, AVAILABLE_NOW, drain
from tidemark.streaming.sinks import read_batches, read_upserted, sink_change_log, sink_upsert

#: Size of the distinct-patient sketches (2 to this power): estimates are off by about one percent.
SKETCH_SIZE = 14
SPAN_DAYS = 7
WATERMARK_DELAY = "30 seconds"


def silent_patients(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """An alert for each time an admitted patient was not seen for 24 hours:
    when last seen, when the alert was due, and when the patient returned.

    Admissions are replayed in order of arrival.  Alerts are raised while the
    stream runs; late admissions move, close or withdraw them."""
    out = fresh_folder(spark, "silent-patients")
    rows = timed_admissions(admissions(spark, folder)).select("received", "src_file", "NSS", "event_time")
    record_arrivals(rows, f"{out}/arrivals", ["received", "src_file"], batches)
    changes = silence_alerts(replay_arrivals(spark, f"{out}/arrivals"), "NSS", "event_time")
    with rocksdb_state(spark):
        query = sink_upsert(changes, f"{out}/alerts", f"{out}/progress", AVAILABLE_NOW, keys=["NSS", "last_seen"])
    drain(query)
    return read_upserted(spark, f"{out}/alerts", ["NSS", "last_seen"]).where("not withdrawn").drop("withdrawn")


def transfer_watch(spark: SparkSession, folder: str, within: str = "24 hours") -> DataFrame:
    """Each admission with the patient's first transfer after it, if there is
    one ``within`` that time.

    Admission files and the transfer topic stream in side by side, each into a
    table of its own that holds a moment once.  The two are matched when read, so
    an admission or a transfer that comes late finds its partner all the same."""
    use_utc(spark)
    out = fresh_folder(spark, "transfer-watch")
    admitted = timed_admissions(stream_table(spark, folder, "admissions", ADMISSION_ARRIVAL), "admission_time")
    admitted = admitted.where(F.col("NSS").isNotNull()).select("NSS", "DID", "admission_time").dropDuplicates()
    recs = broker.subscribe(stream_table(spark, folder, "messages", BROKER_RECORD), TRANSFERS_TOPIC)
    parsed = evaluate_once(recs.select("partition", "offset", "value"), "r", parse_json(to_text("value"), ADMISSION))
    moved = evaluate_once(parsed.select("partition", "offset", "r.NSS", F.col("r.DID").alias("transfer_DID"), "r.Fecha"), "transfer_time", parse_admission_time("Fecha"))
    moved = moved.where(F.col("NSS").isNotNull() & F.col("transfer_time").isNotNull()).drop("Fecha")
    with rocksdb_state(spark):
        queries = [sink_change_log(stream, f"{out}/{name}", f"{out}/{name}-progress", AVAILABLE_NOW, APPEND)
                   for name, stream in (("admissions", admitted), ("transfers", moved))]
    for query in queries:
        drain(query)

    # Of transfers at one time, the lowest partition and offset comes first.
    transfers = read_batches(spark, f"{out}/transfers").select("*", (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"))
    found = join_nearest(read_batches(spark, f"{out}/admissions").drop("batch_id"), transfers, "NSS", "admission_time", "transfer_time",
                         values=["transfer_DID"], ties=["p", "o"], later=True)
    soon = F.col("transfer_time") <= F.col("admission_time") + F.expr(f"INTERVAL {within}")
    return found.select("NSS", "DID", "admission_time", *[F.when(soon, F.col(c)).alias(c) for c in ("transfer_time", "transfer_DID")])


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per patient number: the name that most of its admissions give,
    how many agree on it, and how many names there are.

    Capitals and extra spaces in names, spaces around numbers and repeated rows
    make no difference."""
    name = F.regexp_replace(F.trim(F.upper("Nom")), " +", " ")
    rows = admissions(spark, folder).select(
        F.trim("NSS").alias("NSS"), F.when(name != "", name).alias("name"), "DID", "DNom", "Fecha").where("NSS <> ''").distinct()
    names = rows.groupBy("NSS", "name").agg(F.count(F.lit(1)).alias("n"))
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("less"), "name")))
    return names.groupBy("NSS").agg(usual.alias("usual"), F.sum("n").alias("admissions"), F.count("name").alias("names")).select(
        "NSS", "usual.name", "admissions", "names", F.coalesce(-F.col("usual.less"), F.lit(0)).alias("agreeing"))


def reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many different patients each department saw in every span of
    up to seven days that begins and ends on a day with admissions.

    Every batch of arriving files adds one summary per department and day to a
    table.  Summaries merge, so a span is answered from them alone and a patient
    seen on several days counts once."""
    use_utc(spark)
    out = fresh_folder(spark, "patient-reach")

    def by_day(batch: DataFrame) -> DataFrame:
        return batch.groupBy("DID", F.to_date("event_time").alias("date")).agg(
            F.hll_sketch_agg("NSS", SKETCH_SIZE).alias("patients"), F.count(F.lit(1)).alias("rows"))

    arriving = timed_admissions(stream_table(spark, folder, "admissions", ADMISSION_ARRIVAL)).select("DID", "NSS", "event_time")
    drain(sink_change_log(arriving, f"{out}/days", f"{out}/progress", AVAILABLE_NOW, APPEND, by_day))

    days = read_batches(spark, f"{out}/days").groupBy("DID", "date").agg(F.hll_union_agg("patients").alias("patients"), F.sum("rows").alias("rows"))
    # A day counts for every span that begins up to six days before it and reaches it.
    spans = days.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(SPAN_DAYS - 1)))).withColumn(
        "length", F.explode(F.sequence("back", F.lit(SPAN_DAYS - 1))))
    spans = spans.withColumn("first_date", F.date_sub("date", F.col("back"))).withColumn("last_date", F.date_add("first_date", F.col("length")))
    merged = spans.groupBy("DID", "first_date", "last_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"), F.sum("rows").alias("rows"),
        F.max(F.col("date") == F.col("first_date")).alias("begins"), F.max(F.col("date") == F.col("last_date")).alias("ends"))
    return merged.where("begins and ends").select("DID", "first_date", "last_date", "patients", "rows")


def visits_left_open(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Patients' visits that were still open when the visits job stopped.

    The job replays the admission files and gives every visit once, when a
    30-second watermark has passed its end.  A visit goes on while the patient is
    admitted again within 30 minutes.  What is open is read from the checkpoint
    that the job left behind."""
    out = fresh_folder(spark, "patient-visits")
    rows = evaluate_once(admissions(spark, folder), "event_time", parse_admission_time("Fecha"))
    files = file_cutoffs(rows, "event_time", delay=WATERMARK_DELAY).select(F.col("src_file").alias("file"), "seq", "cutoff_us")
    timed = rows.where(F.col("event_time").isNotNull()).groupBy("src_file", "NSS", "event_time").agg(F.count(F.lit(1)).alias("n"))
    placed = timed.join(files, F.col("src_file") == F.col("file")).select("seq", "cutoff_us", "NSS", "event_time", "n")
    record_arrivals(placed, f"{out}/arrivals", ["seq"], batches)
    final = final_visits(replay_arrivals(spark, f"{out}/arrivals"), "NSS", "event_time", "30 minutes", WATERMARK_DELAY)
    with rocksdb_state(spark):
        query = sink_change_log(final, f"{out}/visits", f"{out}/progress", AVAILABLE_NOW, APPEND)
    drain(query)
    return open_visits(spark, f"{out}/progress", "NSS")
