"""Ready jobs over a folder of corpus tables: ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``conversations``, each stored as Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    chat, credentials, decontaminate, html_text, language, manifest, personal_data, repeats, sentencepiece, simhash, token_alignment, url_filter, vector_search)

#: Documents whose id has this remainder (by CRC-32, modulo 5) never train the language model.
HELD_OUT = 0
URL_RULES = [
    url_filter.Rule("com", "", "allow"),
    url_filter.Rule("example.com", "en/", "block"),
    url_filter.Rule("www.example.com", "en/", "allow"),
    url_filter.Rule("net", "es/", "block"),
    url_filter.Rule("net", "fr/", "block"),
]
SHINGLE_WORDS, SHINGLE_BITS = 3, 3
REPEAT_BYTES = 200


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them:
    doc_id, n_pieces, piece_ids, decoded."""
    docs = sentencepiece.encode(_table(spark, folder, "documents"), keep=["doc_id"])
    return docs.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "decoded")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings of highest inner product with each whose id is
    divisible by 50: query_id, rank, vec_id, score."""
    vectors = vector_search.quantized(_table(spark, folder, "embeddings"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered text of every conversation that no longer one continues."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once strings of 200 bytes that occur twice
    are gone: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), REPEAT_BYTES).drop("kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = _table(spark, folder, "pages")
    return html_text.extract_text(pages, html_text.train(pages), keep=["page_id", "url"]).withColumn(
        "n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, a digest of
    their spans, and all spans as kind:start:end."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    counts = [F.size(f"pii_{k.name}").cast("long").alias(f"n_{k.name}") for k in personal_data.BASE]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.span_list(personal_data.BASE), 256).alias("base_sha256"),
        personal_data.span_list(personal_data.BASE + personal_data.FURTHER).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside documents: doc_id, item_id, edits, start, end."""
    docs = decontaminate.with_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return docs.select("doc_id", F.inline("leaks"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, SHINGLE_BITS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score.  The
    held-out fifth of the documents takes no part in training."""
    docs = _table(spark, folder, "documents")
    part = F.crc32(F.col("doc_id").cast("string")) % 5
    model = language.train(docs.where(part != HELD_OUT))
    return language.identify(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", (part == HELD_OUT).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str, labelled: DataFrame | None = None) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict.

    ``labelled`` has ``url`` and ``label`` (1: block) to learn from.  Without
    it, the pages' own URLs are labelled by a list of blocked words."""
    urls = _table(spark, folder, "pages").select("page_id", "url")
    known = url_filter.label_by_words(url_filter.with_parts(urls)) if labelled is None else url_filter.with_parts(labelled.select("url", "label"))
    return url_filter.filter_urls(urls, URL_RULES, url_filter.train(known)).select("page_id", "host", "path", "rule", "verdict")


def token_translations(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens in one vocabulary meet those in another:
    counts, links whose pair of ids is the most common, and a digest of the groups."""
    return token_alignment.align(_table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a hash tree over the corpus, and whether the
    document still has it after its line breaks were lost: of about half the
    documents, chosen by id, the check sees the text without line breaks."""
    docs = _table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    damaged = F.replace("text", F.lit("\n"), F.lit(""))
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = docs.select("doc_id", "source", manifest.leaf_hash(*fields, "text").alias("leaf"),
                         F.when(lost, manifest.leaf_hash(*fields, damaged)).alias("changed"))
    found = manifest.build_manifest(leaves.withColumn("changed", F.coalesce("changed", "leaf")), "source", "doc_id", "leaf", "changed")
    proof = F.array_join(F.transform("beside", lambda level: F.concat(level["left"], level["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), F.element_at("copied", -1).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the kinds with a fixed pattern, a
    digest of their spans, and all spans as kind:start:end."""
    found = credentials.find_secrets(_table(spark, folder, "documents"), keep=["doc_id"])

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.BASE]
    return found.select("doc_id", *counts, F.sha2(written(of(*credentials.BASE)), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
