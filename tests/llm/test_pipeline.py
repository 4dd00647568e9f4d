"""The corpus pipeline stage by stage, on made-up documents."""

import os
import random

import corpus_pipeline as pipeline
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm import personal_data

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone quiet morning window paper garden letter winter market bridge candle harbour".split()


def _prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) for _ in range(n))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts], COLUMNS)


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_one_of_near_duplicates_stays(spark, scratch):
    long = _prose(1, 400)
    docs = _docs(spark, [(5, long), (3, long), (9, long), (4, _prose(2, 400)), (None, _prose(3, 400)), (7, None), (8, "")])
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns and _ids(kept) == [3, 4, 7, None]


def test_documents_with_benchmark_items_go(spark, scratch):
    item = _prose(4, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _docs(spark, [(1, _prose(5, 50) + " " + item), (2, _prose(6, 90)), (3, None), (None, item.upper())])
    kept = pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert kept.columns == docs.columns and _ids(kept) == [2, 3]


def test_token_ids_are_those_of_the_library(spark, scratch):
    texts = {1: _prose(7, 30), 2: "", 3: "  two  spaces é 🙂"}
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_pieces, r.piece_ids) for r in pipeline.to_token_ids(spark, _docs(spark, texts.items()), scratch).collect()}
    assert got == {i: (len(model.encode(t)), model.encode(t)) for i, t in texts.items()}


def test_many_spans_are_masked(spark):
    docs = _docs(spark, [(1, " ".join(f"name{i}@mail.org 🙂" for i in range(50_000)))])
    assert personal_data.mask_personal_data(docs).first().text == " ".join(["[EMAIL] 🙂"] * 50_000)


def test_whole_run(spark, scratch):
    item, long = _prose(8, 40), _prose(9, 300)
    texts = [(i, _prose(100 + i, 120)) for i in range(40)] + [(50, long), (51, long), (52, f"{_prose(10, 60)} {item}"), (53, "1234 5678"), (54, f"{_prose(11, 80)} write to a.b@c.org")]
    _docs(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = pipeline.run(spark, scratch)
    assert _ids(out) == [*range(40), 50, 54]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert model.decode(out.where(F.col("doc_id") == 54).first().piece_ids).endswith("write to [EMAIL]")
