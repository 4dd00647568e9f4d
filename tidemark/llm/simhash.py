"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints collapse first.  The distinct ones are compared exactly,
tile against tile, with exclusive-or and bit counts; a pair of tiles whose
population counts, half by half, differ by more than the radius cannot hold a
link and is skipped.  Linked fingerprints are then joined into components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import add_columns, cut_lineage
from tidemark.llm.components import components

#: Fingerprints in a tile, about: 128 KB of them.
TILE = 1 << 14
FINGERPRINT = T.StructType([T.StructField("fingerprint", T.LongType())])
_SEED = 42


def fingerprint(text: str | None, size: int) -> int:
    """64-bit SimHash of a text's shingles of ``size`` words, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer words is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = [0, *ends[:-1].tolist()]
    stops = (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], _SEED) for a, b in zip(begins, stops[min(size, len(words)) - 1:])]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at: at + 65536], dtype=">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add each document's ``fingerprint`` as a signed 64-bit integer."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(t, size) for t in texts.to_pylist()], dtype=np.uint64)
        return [pa.array(found.view(np.int64))]

    return add_columns(docs, text, FINGERPRINT, compute, keep)


def _halves(prints: np.ndarray) -> np.ndarray:
    """Population counts of the upper and lower 32 bits."""
    return np.stack([np.bitwise_count(prints >> np.uint64(32)), np.bitwise_count(prints & np.uint64(0xFFFFFFFF))], 1).astype(np.int16)


def linked(left: np.ndarray, right: np.ndarray, radius: int, block: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Links between two tiles of fingerprints, as positions in both laid end
    to end.  They connect all pairs that differ in 1 to ``radius`` bits.

    Both sides are sorted by population counts and compared in blocks; blocks
    whose counts differ beyond the radius are skipped.  The pairs of a block
    are reduced to one link for each fingerprint before the next is compared.
    """
    orders, boxes = [], []
    for side in (left, right):
        halves = _halves(side)
        order = np.lexsort((halves[:, 1], halves[:, 0]))
        halves = halves[order]
        orders.append(order)
        boxes.append([(halves[i: i + block].min(0), halves[i: i + block].max(0)) for i in range(0, len(order), block)])
    found = [(np.zeros(0, np.int64),) * 2]
    for i, (low, high) in enumerate(boxes[0]):
        a = orders[0][i * block: (i + 1) * block]
        for j, (low2, high2) in enumerate(boxes[1]):
            if np.maximum(0, np.maximum(low - high2, low2 - high)).sum() > radius:
                continue
            b = orders[1][j * block: (j + 1) * block]
            apart = np.bitwise_count(left[a][:, None] ^ right[b][None, :])
            rows, columns = np.nonzero((apart <= radius) & (apart > 0))
            if len(rows):
                found.append(spanning_links(a[rows], b[columns] + len(left)))
    return tuple(np.concatenate(side) for side in zip(*found))


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one from each node to the smallest node it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while True:
            jumped = new[new]
            if (jumped == new).all():
                break
            new = jumped
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _tile_pairs(spark: SparkSession, cells: list[Row], radius: int) -> DataFrame:
    """Numbers (tile, tile2) of the tiles that can hold a link, each pair once."""
    near = [(a.first, a.first + a.parts - 1, b.first, b.first + b.parts - 1) for a in cells for b in cells
            if a.first <= b.first and abs(a.upper - b.upper) + abs(a.lower - b.lower) <= radius]
    ranges = spark.createDataFrame(near, "first long, last long, first2 long, last2 long")
    tiles = ranges.select(F.explode(F.sequence("first", "last")).alias("tile"), "first2", "last2")
    spread = tiles.repartition(spark.sparkContext.defaultParallelism, "tile", "first2")
    return spread.select("tile", F.explode(F.sequence("first2", "last2")).alias("tile2")).where("tile2 >= tile")


def fingerprint_links(prints: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits.

    ``prints`` has distinct ``fingerprint`` and ``node`` values.  Tiles hold
    fingerprints whose upper halves have one population count and whose lower
    halves have one too: 1,089 kinds at most, cut into tiles of about ``tile``
    rows.  Pairs are chosen from the tiles' numbers alone; only those whose
    counts differ by no more than the radius fetch the two packed tiles.  Each
    returns at most one link for each fingerprint in it.
    """
    spark = prints.sparkSession
    upper = F.bit_count(F.shiftrightunsigned("fingerprint", 32)).cast("int")
    lower = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).cast("int")
    counted = prints.select("fingerprint", "node", upper.alias("upper"), lower.alias("lower"))
    parts = F.ceil(F.col("n") / tile).cast("long")
    cells = counted.groupBy("upper", "lower").agg(F.count("*").alias("n")).select(
        "upper", "lower", "n", parts.alias("parts"),
        (F.sum(parts).over(Window.orderBy("upper", "lower")) - parts).alias("first")).collect()
    if not cells:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b"))
    kinds = spark.createDataFrame(cells, "upper int, lower int, n long, parts long, first long").drop("n")
    dealt = counted.join(F.broadcast(kinds), ["upper", "lower"]).select(
        "fingerprint", "node", (F.col("first") + F.pmod(F.xxhash64("fingerprint"), "parts")).alias("tile"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tile": rows["tile"].iloc[:1],
                             "prints": [rows["fingerprint"].to_numpy(np.int64).tobytes()],
                             "nodes": [rows["node"].to_numpy(np.int64).tobytes()]})

    packed = cut_lineage(dealt.groupBy("tile").applyInPandas(pack, "tile long, prints binary, nodes binary"))
    other = packed.select(*[F.col(c).alias(f"{c}2") for c in packed.columns])
    compared = sum(a.n * b.n for a in cells for b in cells if abs(a.upper - b.upper) + abs(a.lower - b.lower) <= radius)
    tasks = max(2 * spark.sparkContext.defaultParallelism, min(compared // (8 * tile * tile), 100_000))
    near = _tile_pairs(spark, cells, radius).join(packed, "tile").join(other, "tile2").repartition(tasks, "tile", "tile2")

    def compare(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                one, two = (np.frombuffer(row[k], np.int64).view(np.uint64) for k in ("prints", "prints2"))
                i, j = linked(one, two, radius)
                if len(i):
                    nodes = np.frombuffer(row["nodes"] + row["nodes2"], np.int64)
                    a, b = spanning_links(nodes[i], nodes[j])
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return near.select("prints", "nodes", "prints2", "nodes2").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 3, radius: int = 3, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and component of every document.

    Two documents are linked if their fingerprints differ in at most
    ``radius`` bits; ``component_id`` is the smallest id reachable over links,
    the document's own included.  Null and blank texts have fingerprint zero
    and link like any other.  A row with a null id keeps a null component
    unless it has linked documents with ids.  One row for each input row.
    """
    rows = cut_lineage(fingerprints(docs.withColumn(id_col, F.col(f"`{id_col}`").cast("long")), size, text, keep=[id_col]))
    classes = cut_lineage(rows.groupBy("fingerprint").agg(F.min(id_col).alias("node")).where(F.col("node").isNotNull()))
    joined = components(fingerprint_links(classes, radius))
    found = classes.join(joined, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(found, "fingerprint", "left").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
