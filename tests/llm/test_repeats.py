"""Repeated strings where documents are hard to tell apart."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm import repeats

SIZE = 30
SHARED = "a passage that several of the documents have in common"
# Made up for the test: (id, text), with repeated and missing ids.
ROWS = [(1, f"one {SHARED} tail"), (2, f"a much longer opening before it: {SHARED}"), (3, "nothing in common with any of the others"),
        (3, f"{SHARED} under an id used twice"), (3, "short"), (None, f"no id: {SHARED}!"), (None, "no id and nothing that is repeated at all"), (4, None)]


def expected():
    seen = Counter(t[i: i + SIZE] for _, t in ROWS if t for i in range(len(t) - SIZE + 1))
    rows = []
    for key, text in ROWS:
        text = text or ""
        gone = {k for i in range(len(text) - SIZE + 1) if seen[text[i: i + SIZE]] > 1 for k in range(i, i + SIZE)}
        kept = "".join(c for i, c in enumerate(text) if i not in gone)
        rows.append((str(key), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_repeated_and_missing_ids(spark, id_type):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("doc_id", F.col("doc_id").cast(id_type))
    got = repeats.remove_repeats(docs, SIZE).collect()
    assert sorted((str(r.doc_id), r.n_removed, r.kept_sha256) for r in got) == expected()


def test_documents_whose_texts_share_a_hash(spark, monkeypatch):
    monkeypatch.setattr(repeats, "text_mark", lambda text: F.lit(7))
    rows = [(i, t) for i, (_, t) in enumerate(ROWS)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), SIZE).collect()
    assert sorted((str(ROWS[r.doc_id][0]), r.n_removed, r.kept_sha256) for r in got) == expected()
