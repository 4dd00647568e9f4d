"""Which tokens of one vocabulary stand for which of another, over a corpus.

Every text is encoded twice, by a byte-level BPE vocabulary (A) and a
SentencePiece model (B).  Both cover the same bytes, so the offsets where a
token of each ends cut a text into groups; all A tokens of a group are linked
to all its B tokens.  How many documents hold a pair of ids linked says how
well the two ids translate into each other.

Most groups hold one token of each, of the same bytes.  Their pairs are known
beforehand from a map of A ids to B ids, and are counted in vectors as long as
the vocabulary.  Only the other pairs are shuffled.  Documents travel in blocks
of about two megabytes, and a block asks once for each pair it holds, so a pair
that is in every document costs one row a block.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.batches import cut_lineage, slices

SPACE = "▁"
#: Words that a worker remembers at most, unless one block has more.
REMEMBERED = 400_000
#: Where a byte-level vocabulary splits text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Two numbers in one: the first in the upper half.  A pair of ids has its A id there.
SHIFT, LOWER = 32, (1 << 32) - 1

_INTS, _LONGS = T.ArrayType(T.IntegerType()), T.ArrayType(T.LongType())
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
_BLOCK = T.StructType(
    [T.StructField(c, _LONGS) for c in _MEASURES]
    + [T.StructField("groups_sha256", T.ArrayType(T.StringType())),
       # Each document's pairs, as places in same + pairs, and how often it links them.
       T.StructField("ends", _INTS), T.StructField("places", _INTS), T.StructField("times", _INTS),
       T.StructField("same", _INTS), T.StructField("same_docs", _INTS),
       T.StructField("pairs", _LONGS), T.StructField("pair_docs", _INTS)])


class Words(NamedTuple):
    """The groups of some words: written out, counted (A tokens, B tokens,
    groups, links), and as pairs of ids, those of word i from ``starts[i]`` on.
    ``good`` tells whether both vocabularies give a word's bytes back."""

    written: list[str]
    good: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself where it is visible, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Aligner:
    """Both vocabularies."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        alphabet, vocabulary = byte_alphabet(), json.loads(byte_vocabulary)
        special = {t["id"] for t in vocabulary.get("added_tokens", [])}
        # Ids follow the order of the merges, so they serve as ranks.
        ranks = {bytes(alphabet[c] for c in name): i for name, i in vocabulary["model"]["vocab"].items() if i not in special}
        self.a = Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(p) for p in self.b_bytes])
        self.same = np.full(len(self.a_sizes), -1)
        plain = {p: i for i, p in enumerate(self.b_bytes) if self.b.is_byte(i)}
        plain |= {p: i for i, p in enumerate(self.b_bytes) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        for token, i in ranks.items():
            self.a_sizes[i], self.same[i] = len(token), plain.get(token, -1)
        # Neither vocabulary joins text across one space between two words,
        # unless a piece of B has a space after another character.
        joined = any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.border = None if joined else re.compile(r"(?<=\S) (?=\S)")
        self.number: dict[str, int] = {}
        self.words = self.align([])

    def split(self, text: str) -> list[str]:
        """Stretches of a text that can be encoded by themselves, each with a space before it."""
        return self.border.split(text) if self.border else [text]

    def _ids(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Both encodings of each word, and whether B gives its bytes back (A
        always does).  Words that fail have no ids."""
        a_ids, b_ids = [self.a.encode_ordinary(" " + w) for w in words], self.b.encode(words, num_threads=1)
        good = np.ones(len(words), bool)
        for i, (word, ids) in enumerate(zip(words, b_ids)):
            if b"".join([self.b_bytes[j] for j in ids]) != b" " + word.encode():
                a_ids[i], b_ids[i], good[i] = [], [], False
        return a_ids, b_ids, good

    def align(self, words: list[str]) -> Words:
        """The groups of each word."""
        a_lists, b_lists, good = self._ids(words)
        n_a, n_b = (np.fromiter(map(len, lists), np.int64, len(words)) for lists in (a_lists, b_lists))
        a, b = (np.fromiter(chain.from_iterable(lists), np.int64, n.sum()) for lists, n in ((a_lists, n_a), (b_lists, n_b)))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        lefts, rights = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        word = np.zeros(len(cuts), np.int64)
        word[a_group] = np.repeat(np.arange(len(words)), n_a)
        n_groups = np.bincount(word, minlength=len(words))
        links = np.zeros(len(words), np.int64)
        np.add.at(links, word, lefts * rights)

        # Written groups: A ids, then B ids; the last of each ends with its own mark.
        a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        marks = [f"{i}{',|'[last]}" for i, last in zip(a.tolist(), a_last.tolist())], [f"{i}{',;'[last]}" for i, last in zip(b.tolist(), b_last.tolist())]
        order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
        parts = np.array(marks[0] + marks[1], object)[order].tolist()
        ends = np.cumsum(n_a + n_b).tolist()
        written = ["".join(parts[start:end]) for start, end in zip([0, *ends], ends)]

        # Each id of a group once, with how often it stands there: a long group has few different ids.
        (a_ids, a_times), (b_ids, b_times) = (np.unique(g << SHIFT | i, return_counts=True) for g, i in ((a_group, a), (b_group, b)))
        group, b_first = a_ids >> SHIFT, np.searchsorted(b_ids, np.arange(len(cuts) + 1) << SHIFT)
        partners = np.diff(b_first)[group]
        left, right = np.repeat(np.arange(len(a_ids)), partners), _ranges(b_first[group], partners)
        pairs = (a_ids[left] & LOWER) << SHIFT | b_ids[right] & LOWER
        starts = np.searchsorted(word[group][left], np.arange(len(words) + 1))
        return Words(written, good, np.stack([n_a, n_b, n_groups, links], 1), starts, pairs, a_times[left] * b_times[right])

    def _learn(self, split: list[list[str]]) -> None:
        """Align the words that aren't known yet; forget the others when there are too many."""
        distinct = dict.fromkeys(chain.from_iterable(split))
        new = [w for w in distinct if w not in self.number]
        if len(self.number) + len(new) > REMEMBERED:
            self.number, self.words, new = {}, self.align([]), list(distinct)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        old, more = self.words, self.align(new)
        self.words = Words(
            old.written + more.written, np.append(old.good, more.good), np.append(old.counts, more.counts, 0),
            np.append(old.starts[:-1], more.starts + len(old.pairs)), np.append(old.pairs, more.pairs), np.append(old.times, more.times))

    def block(self, texts: list[str | None]) -> dict[str, list]:
        """The row that describes these texts (see ``_BLOCK``)."""
        split = [self.split(t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        self._learn(split)
        words = self.words
        word = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        doc = np.repeat(np.arange(len(texts)), sizes)
        whole = np.bincount(doc[~words.good[word]], minlength=len(texts)) == 0
        word, doc = word[whole[doc]], doc[whole[doc]]
        ends = np.searchsorted(doc, np.arange(len(texts)), side="right").tolist()
        at = word.tolist()
        hashes = [hashlib.sha256("".join([words.written[i] for i in at[start:end]])[:-1].encode()).hexdigest() if end > start else ""
                  for start, end in zip([0, *ends], ends)]
        counts = np.zeros((len(texts), len(_MEASURES)), np.int64)
        np.add.at(counts, doc, words.counts[word])

        # One entry for each word of each document, then for each pair of ids in it.
        held, repeats = np.unique(doc << SHIFT | word, return_counts=True)
        n = np.diff(words.starts)[held & LOWER]
        inner = _ranges(words.starts[held & LOWER], n)
        pairs, place = np.unique(words.pairs[inner], return_inverse=True)
        usual = self.same[pairs >> SHIFT] == (pairs & LOWER)
        order = np.argsort(~usual, kind="stable")
        place = np.argsort(order)[place]
        entries, at = np.unique(np.repeat(held >> SHIFT << SHIFT, n) | place, return_inverse=True)
        times = np.zeros(len(entries), np.int64)
        np.add.at(times, at, words.times[inner] * np.repeat(repeats, n))
        holders, n_usual = np.bincount(entries & LOWER, minlength=len(pairs)), int(usual.sum())
        return dict(zip(_MEASURES, counts.T)) | {
            "groups_sha256": hashes, "ends": np.searchsorted(entries >> SHIFT, np.arange(len(texts)), side="right"),
            "places": entries & LOWER, "times": times,
            "same": pairs[order[:n_usual]] >> SHIFT, "same_docs": holders[:n_usual],
            "pairs": pairs[order[n_usual:]], "pair_docs": holders[n_usual:]}


_loaded: dict[int, Aligner] = {}


def _aligner(files: tuple[str, bytes]) -> Aligner:
    """The aligner of two vocabularies, kept while a worker lives."""
    key = hash(files)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Aligner(*files)
    return _loaded[key]


def _vector(counts: DataFrame, size: int) -> np.ndarray:
    """Counts by A id as a vector; there are at most as many rows as ids."""
    out = np.zeros(size, np.int64)
    for row in counts.collect():
        out[row[0]] = row[1]
    return out


def align(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``key``, the tokens of both vocabularies (``n_a``, ``n_b``),
    their groups and links, ``n_best`` links whose pair of ids is in as many
    documents as any pair of the same A id, ``count_sum``, the documents of each
    link's pair added up, and ``groups_sha256`` of the groups written as
    ``a1,a2|b1;a3|b2,b3``.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder named by TOKENIZER_DIR.  A text that is null or empty, or that a
    vocabulary doesn't give back byte by byte, has no tokens: its numbers are 0
    and its hash is ''.  Repeated rows count as documents of their own.
    """
    spark = docs.sparkSession
    with open(byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_vocabulary = file.read()
    with open(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        files = spark.sparkContext.broadcast((byte_vocabulary, file.read()))

    source = docs.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{text}`").cast("string").alias("__text"))
    keys = T.StructField("keys", T.ArrayType(source.schema["__key"].dataType))
    schema = T.StructType([keys, *_BLOCK.fields])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(files.value)
        for batch in batches:
            for part in slices(batch, "__text") if batch.num_rows else ():
                columns = {"keys": part.column("__key").to_pylist()} | aligner.block(part.column("__text").to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([columns[f.name]], f.type) for f in arrow], schema=arrow)

    blocks = cut_lineage(source.mapInArrow(encode, schema).withColumn("block", F.monotonically_increasing_id()))
    pairs = cut_lineage(blocks.select(F.inline(F.arrays_zip("pairs", "pair_docs"))).groupBy(F.col("pairs").alias("pair")).agg(
        F.sum("pair_docs").alias("docs")))
    size = max(t["id"] for t in json.loads(byte_vocabulary)["added_tokens"] + [{"id": -1}]) + 1
    size = max(size, max(json.loads(byte_vocabulary)["model"]["vocab"].values()) + 1)
    usual = _vector(blocks.select(F.inline(F.arrays_zip("same", "same_docs"))).groupBy("same").agg(F.sum("same_docs")), size)
    others = _vector(pairs.groupBy(F.shiftright("pair", SHIFT)).agg(F.max("docs")), size)
    vectors = spark.sparkContext.broadcast((usual, np.maximum(usual, others)))

    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(pairs, "pair")
    answers = asked.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "docs"))).alias("found"))
    answered = blocks.drop("same_docs", "pair_docs").join(answers.select("block", F.col("found.docs").alias("docs")), "block", "left")
    out = T.StructType([T.StructField(key, keys.dataType.elementType)] + [T.StructField(c, T.LongType()) for c in [*_MEASURES, "n_best", "count_sum"]]
                       + [T.StructField("groups_sha256", T.StringType())])
    out_arrow = to_arrow_schema(out)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual, highest = vectors.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].values for c in batch.schema.names if c != "block"}
                ids = {c: np.zeros(0, np.int64) if row[c] is None else row[c].to_numpy(zero_copy_only=False) for c in ("same", "pairs", "docs", "places", "times", "ends")}
                docs = np.concatenate([usual[ids["same"]], ids["docs"].astype(np.int64)])
                best = docs == highest[np.concatenate([ids["same"], ids["pairs"] >> SHIFT]).astype(np.int64)]
                ends = np.concatenate([[0], ids["ends"]]).astype(np.int64)
                place, times = ids["places"], ids["times"].astype(np.int64)
                sums = [np.diff(np.concatenate([[0], np.cumsum(values[place] * times)])[ends]) for values in (best, docs)]
                columns = [row["keys"], *[row[c] for c in _MEASURES], *map(pa.array, sums), row["groups_sha256"]]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out_arrow)], schema=out_arrow)

    return answered.mapInArrow(score, out)
