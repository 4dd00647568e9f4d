"""Links between the tokens of two vocabularies, against a search by hand."""

import hashlib
import os
import random
from collections import Counter
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm.token_alignment import Aligner, align, byte_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Made-up texts with blanks of all kinds, several scripts, and special tokens as plain text.
ODD = ["", None, " ", "a", "  two  spaces ", "\n\n  x", "a\t b \t", "a　b", "<|endoftext|> <s> x </s>", "x\x1c y", "▁a b",
       "ñandú 中文 字 🙂 👩‍👧 x", "a" * 3000, "the same words", "the same words", "the same words again"]


@cache
def _vocabularies():
    a = Tokenizer.from_file(BYTES)
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=PIECES), byte_alphabet()


def _tokens(text):
    """Each token's id and bytes, by the libraries that own the vocabularies."""
    a, b, alphabet = _vocabularies()
    left = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    return left, right


def _groups(text):
    if not text:
        return []
    left, right = _tokens(text)
    if any(b"".join(t for _, t in side) != b" " + text.encode() for side in (left, right)):
        return []
    groups, a_ids, b_ids, a_end, b_end = [], [], [], 0, 0
    while left or right:
        side, ids = (left, a_ids) if a_end <= b_end and left else (right, b_ids)
        i, token = side.pop(0)
        ids.append(i)
        a_end, b_end = a_end + len(token) * (side is left), b_end + len(token) * (side is right)
        if a_end == b_end:
            groups.append((tuple(a_ids), tuple(b_ids)))
            a_ids.clear(), b_ids.clear()
    return groups


def _expected(texts):
    links = [Counter((a, b) for left, right in _groups(t) for a in left for b in right) for t in texts]
    docs = Counter(pair for each in links for pair in each)
    highest = {}
    for (a, _), n in docs.items():
        highest[a] = max(n, highest.get(a, 0))
    rows = []
    for i, (text, own) in enumerate(zip(texts, links)):
        groups = _groups(text)
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        rows.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
                     sum(n for p, n in own.items() if docs[p] == highest[p[0]]), sum(n * docs[p] for p, n in own.items()),
                     hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return rows


def test_links_equal_a_search_by_hand(spark):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choice("ab 'sé\n\t 1中!.") for _ in range(40)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    got = sorted(tuple(r) for r in align(docs.repartition(3), BYTES, PIECES).collect())
    assert got == _expected(texts)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align(docs, BYTES, PIECES).collect() == []


def test_words_are_forgotten_when_there_are_too_many(monkeypatch):
    monkeypatch.setattr("tidemark.llm.token_alignment.REMEMBERED", 3)
    with open(BYTES, encoding="utf-8") as a, open(PIECES, "rb") as b:
        aligner = Aligner(a.read(), b.read())
    first = aligner.block(["one two", "three"])["groups_sha256"]
    aligner.block(["four five six seven"])
    assert aligner.block(["one two", "three"])["groups_sha256"] == first
