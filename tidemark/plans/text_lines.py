"""Jobs over lines received on the two text sockets.

Port 9999 carries free text; its word counts split lines exactly as a JVM
``split(" ")`` does (see :func:`tidemark.functions.tokens.split_words`).
Port 5555 carries one admission JSON object per line, parsed against the
declared admission record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from tidemark.functions._cols import evaluate_once
from tidemark.functions.records import parse_json
from tidemark.functions.times import parse_admission_time
from tidemark.operators import aggregates as agg
from tidemark.operators.records import conform_schema, flatten_struct
from tidemark.operators.sessions import sessions
from tidemark.operators.text import top_words, windowed_word_count, word_count, words
from tidemark.schemas import ADMISSION
from tidemark.settings import fresh_folder, use_utc
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.run import APPEND, AVAILABLE_NOW, drain
from tidemark.streaming.sinks import read_batches, read_snapshot, sink_change_log, sink_snapshot

FREE_TEXT_PORT = 9999
ADMISSION_PORT = 5555

TEXT_LINE_ARRIVAL = StructType(
    [
        StructField("value", StringType()),
        StructField("port", IntegerType()),
        StructField("received", TimestampType()),
    ]
)

#: A word is frequent if it is one in so many of its day.
FREQUENT = 1000
#: Words that a day's sketch keeps count of.  A count is too low by less than one
#: in SKETCH_WORDS / 2 of the day's words, so no frequent word is missed.
SKETCH_WORDS = 20 * FREQUENT


def lines(spark: SparkSession, folder: str, port: int) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "text_lines").where(F.col("port") == port)


def parse_admission_lines(df: DataFrame) -> DataFrame:
    """Each line as the five admission fields; junk lines give all nulls.
    Checked against the declared record type when the plan is built."""
    record = evaluate_once(df.select("value"), "record", parse_json("value", ADMISSION))
    parsed = flatten_struct(record, "record")
    return conform_schema(parsed, ADMISSION)


def socket_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over all free-text lines."""
    return word_count(lines(spark, folder, FREE_TEXT_PORT))


def word_count_top(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent tokens with their rank."""
    return top_words(lines(spark, folder, FREE_TEXT_PORT), n)


def word_count_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences per 1-minute window of arrival time."""
    return windowed_word_count(lines(spark, folder, FREE_TEXT_PORT), "received", "1 minute")


def socket_admission_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every admission line parsed into its fields, one row per line."""
    return parse_admission_lines(lines(spark, folder, ADMISSION_PORT))


def socket_admission_department_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per parsed department id; null gathers junk and bad ids."""
    return agg.count_by_keys(socket_admission_records(spark, folder), ["DID"])


def socket_admission_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """10-second department sessions over the parsed admission lines."""
    rows = evaluate_once(socket_admission_records(spark, folder), "event_time", parse_admission_time("Fecha"))
    rows = rows.where(F.col("event_time").isNotNull())
    out = sessions(rows, "event_time", "10 seconds", ["DID"], chunk="1 minute")
    return out.select("session_start", "session_end", "DID", "count")


def word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's frequent words with their share of all words, that day and the
    day before.

    The lines are streamed twice.  First every day gets a sketch of bounded size
    that names all words that may be frequent; then only these are counted, so
    no state grows with the vocabulary."""
    use_utc(spark)
    out = fresh_folder(spark, "word-trends")
    arriving = stream_table(spark, folder, "text_lines", TEXT_LINE_ARRIVAL).where(F.col("port") == FREE_TEXT_PORT)
    tokens = words(arriving, keep=["received"]).select(F.to_date("received").alias("date"), "word")

    def by_day(batch: DataFrame) -> DataFrame:
        return batch.groupBy("date").agg(F.expr(f"approx_top_k_accumulate(word, {SKETCH_WORDS})").alias("top"), F.count(F.lit(1)).alias("n"))

    drain(sink_change_log(tokens, f"{out}/days", f"{out}/days-progress", AVAILABLE_NOW, APPEND, by_day))
    days = read_batches(spark, f"{out}/days").groupBy("date").agg(F.expr(f"approx_top_k_combine(top, {SKETCH_WORDS})").alias("top"), F.sum("n").alias("total"))
    # At most 2 * FREQUENT words can seem frequent, as the sketch's error is far below their share.
    likely = days.select("date", F.inline(F.expr(f"approx_top_k_estimate(top, {2 * FREQUENT})"))).select("date", F.col("item").alias("word"))
    likely.unionByName(likely.withColumn("date", F.date_sub("date", 1))).distinct().write.parquet(f"{out}/likely")

    counted = tokens.join(spark.read.parquet(f"{out}/likely"), ["date", "word"], "left_semi").groupBy("date", "word").count()
    drain(sink_snapshot(counted, f"{out}/counts", f"{out}/counts-progress", trigger=AVAILABLE_NOW))
    counts, totals = read_snapshot(spark, f"{out}/counts"), days.select("date", "total")
    before = counts.select(F.date_add("date", 1).alias("date"), "word", F.col("count").alias("count_before"))
    totals_before = totals.select(F.date_add("date", 1).alias("date"), F.col("total").alias("total_before"))
    frequent = counts.join(totals, "date").where(F.col("count") * FREQUENT >= F.col("total"))
    return frequent.join(totals_before, "date", "left").join(before, ["date", "word"], "left").select(
        "date", "word", "count", (F.col("count") / F.col("total")).alias("share"),
        (F.when(F.col("total_before").isNotNull(), F.coalesce("count_before", F.lit(0))) / F.col("total_before")).alias("previous_share"))
