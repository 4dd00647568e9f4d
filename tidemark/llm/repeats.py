"""Removal of long strings that occur more than once, by sorted suffixes.

Sorting every suffix of a corpus would multiply it many times over.  Here each
suffix first stands for a run of neighbouring ones: all windows of the wanted
length that share their least-hashed inner string.  Equal windows always fall
into runs with the same such string, at the same distance from it.

Runs are written as two tokens, the shared string and the whole text that the
run spans, range-partitioned by leading token with sampled splitters, sorted
within each partition and compared with their neighbours.  A run that agrees
with a neighbour in both tokens is repeated as a whole.  One that agrees in
the first token only is opened up, and its single suffixes are sorted and
compared in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import cut_lineage, slices

#: Bytes of the inner string that names a run.
INNER = 96
#: Suffixes of a text that are hashed at a time.
SPAN = 1 << 20
_RANDOM = np.random.default_rng(5)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    size = max(1 << 12, 1 << (n - 1).bit_length())
    if size not in _powers:
        with np.errstate(over="ignore"):
            _powers[size] = tuple(
                np.cumprod(np.append(np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)), dtype=np.uint64)
                for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers[size]


class Hashes:
    """Hashes of any substrings of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * power[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[stop] - self.sums[start]) * self.inverse[: len(self.sums)][start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))

    def windows(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return self.of(slice(0, n), slice(size, size + n))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    full[: len(values)] = values
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1: width - 1 + n])


def runs(data: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows of ``size`` bytes that share their least inner string,
    as arrays (hash of that string, hash of the run's text, first window,
    number of windows)."""
    inner = min(INNER, size)
    for begin in range(0, len(data) - size + 1, SPAN):
        part = data[begin: begin + SPAN + size - 1]
        hashes = Hashes(part)
        strings = hashes.windows(inner)
        # The low bits give way to the position: of equal strings the first one counts.
        place = np.uint64((1 << 21) - 1)
        keyed = (strings & ~place) | np.arange(len(strings), dtype=np.uint64)
        least = (sliding_min(keyed, size - inner + 1) & place).astype(np.int64)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        count = np.diff(np.append(first, len(least)))
        yield strings[least[first]], hashes.of(first, first + count + size - 1), first + begin, count


#: Two tokens, the document's two keys, and the first window with the number of windows.
NAMES = ["one", "two", "doc", "mark", "span"]
TOKENS = "one long, two long, doc long, mark int, span long"


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row of a sorted partition with the ones before and after.

    ``repeated`` rows share both tokens with a neighbour.  ``opened`` ones
    have a neighbour that shares the first token only.  The first and the last
    row of a partition may have equals in the next one; they are opened too and
    carry their tokens in ``border``.  Rows that are none of these are dropped.
    """
    tokens = pa.struct([("one", pa.int64()), ("two", pa.int64())])

    def emit(rows, before, after, edges):
        repeated = np.maximum(before, after) == 2
        opened = (before == 1) | (after == 1) | edges
        kept = repeated | opened
        border = pa.StructArray.from_arrays([pa.array(r[kept]) for r in rows[:2]], fields=list(tokens), mask=pa.array(~edges[kept]))
        return pa.RecordBatch.from_arrays(
            [pa.array(r[kept]) for r in rows[2:]] + [pa.array(repeated[kept]), pa.array(opened[kept]), border],
            NAMES[2:] + ["repeated", "opened", "border"])

    held, held_before, begun = None, 0, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(c).to_numpy() for c in NAMES]
        if held is not None:
            rows = [np.concatenate([h, r]) for h, r in zip(held, rows)]
        first = rows[0][1:] == rows[0][:-1]
        between = first.astype(np.int32) + (first & (rows[1][1:] == rows[1][:-1]))
        before = np.append(np.int32(held_before), between)
        edges = np.zeros(len(between), bool)
        if len(edges) and not begun:
            edges[0], begun = True, True
        if len(edges):
            yield emit([r[:-1] for r in rows], before[:-1], between, edges)
        held, held_before = [r[-1:] for r in rows], before[-1]
    if held is not None:
        yield emit(held, np.array([held_before], np.int32), np.zeros(1, np.int32), np.ones(1, bool))


def _neighbours(rows: DataFrame) -> DataFrame:
    """Sort token rows over the cluster and compare neighbours.

    The document and position take part in the order, so that equal tokens
    may spread over many partitions."""
    found = rows.repartitionByRange(*NAMES).sortWithinPartitions(*NAMES).mapInArrow(
        compare_neighbours, "doc long, mark int, span long, repeated boolean, opened boolean, border struct<one: bigint, two: bigint>")
    return cut_lineage(found)


def _bytes(value: str | None) -> np.ndarray:
    return np.frombuffer((value or "").encode(), np.uint8)


def _tokens(doc: int, mark: int, one: np.ndarray, two: np.ndarray, first: np.ndarray, count: np.ndarray | int) -> list[np.ndarray]:
    n = len(first)
    return [one.view(np.int64), two.view(np.int64), np.full(n, doc), np.full(n, mark, np.int32), (first << 32) | count]


def _frame(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    none = [np.zeros(0, np.int32 if name == "mark" else np.int64) for name in NAMES]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(none, *parts)], NAMES)


def repeated_spans(texts: DataFrame, size: int) -> DataFrame:
    """(doc, mark, span): windows of ``size`` bytes that occur elsewhere too.

    ``texts`` has ``text`` and two keys that tell documents apart, ``doc``
    (long) and ``mark`` (int).  The upper half of ``span`` is the first
    window's start, the lower half the number of windows in a row.
    """
    keys = ["doc", "mark"]

    def as_runs(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield _frame([_tokens(doc, mark, *found) for doc, mark, text in zip(*(part[c].to_pylist() for c in [*keys, "text"]))
                              for found in runs(_bytes(text), size)])

    marked = _neighbours(texts.mapInArrow(as_runs, TOKENS))
    opened = marked.where("opened").groupBy(*keys).agg(F.collect_set("span").alias("spans"))

    def as_suffixes(batches):
        half = size // 2
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for doc, mark, text, spans in zip(*(part[c].to_pylist() for c in [*keys, "text", "spans"])):
                    data = _bytes(text)
                    for span in spans:
                        start, n = span >> 32, span & 0xFFFFFFFF
                        hashes = Hashes(data[start: start + n + size - 1])
                        at = np.arange(n)
                        rows.append(_tokens(doc, mark, hashes.of(at, at + half), hashes.of(at + half, at + size), at + start, 1))
                yield _frame(rows)

    single = _neighbours(texts.join(opened, keys).select(*keys, "text", "spans").mapInArrow(as_suffixes, TOKENS))
    border = single.where("border is not null")
    twice = border.groupBy("border").count().where("count > 1").select("border")
    columns = [*keys, "span"]
    return (marked.where("repeated").select(*columns)
            .union(single.where("repeated").select(*columns))
            .union(border.join(twice, "border").select(*columns)))


def text_mark(text: Column) -> Column:
    """Tells texts under one id apart."""
    return F.hash(text)


def remove_repeats(docs: DataFrame, size: int = 200, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte of a text that lies in a string of ``size`` bytes
    which also starts anywhere else, in this text or another.

    Texts are UTF-8 bytes; a null text is empty.  All copies go, the first one
    included, and overlapping strings are removed together.  Repeated rows are
    copies of each other.  Whole-number ids tell documents apart as they are, any
    others and null by a hash; rows that share an id differ by their texts' hashes.  Returns one row for each input row: the id,
    n_bytes, n_removed, n_spans (stretches removed), kept_sha256 and the bytes
    ``kept``, laid end to end.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    key = F.col(f"`{id_col}`")
    hashed = F.xxhash64(key, value)
    doc = F.coalesce(key.cast("long"), hashed) if isinstance(docs.schema[id_col].dataType, T.IntegralType) else hashed
    texts = docs.select(key.alias("id"), value.alias("text"), doc.alias("doc"), text_mark(value).alias("mark"))
    spans = repeated_spans(texts.select("doc", "mark", "text"), size).groupBy("doc", "mark").agg(F.collect_list("span").alias("spans"))
    joined = texts.join(spans, ["doc", "mark"], "left").select("id", "text", "spans")
    result = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    id_type = joined.schema["id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for value, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                    data = _bytes(value)
                    edges = np.zeros(len(data) + 1, np.int64)
                    if spans:
                        found = np.array(spans)
                        start = found >> 32
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + (found & 0xFFFFFFFF) + size - 1, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    kept = data[~gone].tobytes()
                    begins = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                    rows.append((len(data), int(gone.sum()), begins, hashlib.sha256(kept).hexdigest(), kept))
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([part["id"]] + [pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return joined.mapInArrow(cut, f"id {id_type}, {result}").withColumnRenamed("id", id_col)
