"""From raw documents to token ids: a pipeline of corpus operators.

Each stage takes the session, the documents kept so far and the folder of
tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jobs, language, personal_data, sentencepiece, simhash
from tidemark.settings import fresh_folder, open_path

#: Mean certainty about the language of its single words that a document must reach.
CLEAR_LANGUAGE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or in no recognised language.  Texts
    that mix known languages stay."""
    model = language.train(docs)
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = language.identify(docs.select("text", others.alias("__others")), model)
    clear = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("certainty") >= CLEAR_LANGUAGE))
    return clear.select("text", "__others.*").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id in each group of near duplicates.

    Ids are taken as unique: rows that share the smallest id all stay, and so do
    rows without an id, which belong to no group."""
    groups = simhash.near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.SHINGLE_BITS)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = decontaminate.with_leaks(docs.select("text", others.alias("__others")), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select("text", "__others.*").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    found = sentencepiece.encode(docs, keep=["doc_id", "lang", "source"])
    return found.select("doc_id", "lang", "source", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("token_ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet below the
    cluster's shared folder and read again by the next.  What a stage wrote is
    removed once the next has finished."""
    docs, last = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        if last:
            files, done = open_path(spark, last)
            files.delete(done, True)
        docs, last = spark.read.parquet(path), path
    return docs
