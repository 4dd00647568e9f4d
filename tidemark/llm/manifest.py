"""A hash tree over a dataset, with a version of it for every changed row.

Each row is a leaf.  Per group (a source of documents), every three neighbouring
nodes hash to the node above them until one is left; the groups' roots are then
joined in the same way into the root of the dataset.

Trees are stored in aligned blocks of 3**7 leaves or fewer, each built in one place.  The
blocks' roots are the leaves of the next storey of blocks, so a group of any size
is built in parallel and takes a few storeys.  A row that has changed since makes
a version of the tree: a new leaf and new copies of the nodes above it.  All
other nodes are those of the first tree.  A version begins in the block of its
leaf and goes on through the storeys above, whose nodes beside its path were
handed down to the block beforehand.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tidemark.llm.batches import cut_lineage

FANOUT = 3
#: Levels of a block, so that it has at most FANOUT ** LEVELS leaves.
LEVELS = 7

#: Nodes beside a path: those left and right of it, level by level upwards.
_BESIDE = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def node_hash(*digests: str) -> str:
    """The node above these: SHA-256 of their hexadecimal text, end to end."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def leaf_hash(*values: str | Column) -> Column:
    """A row's leaf: SHA-256 of its values, each as its length in UTF-8 bytes, a
    colon and its text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Block:
    """The tree over the neighbouring nodes of a block of so many ``levels``.

    ``size`` is the number of nodes in the whole storey of the group; the last
    storey ends as soon as one node is left, the others have all levels.
    """

    def __init__(self, nodes: list[str], size: int, levels: int = LEVELS):
        self.levels = [nodes]
        while len(self.levels[-1]) > 1 or (size > FANOUT ** levels and len(self.levels) <= levels):
            below = self.levels[-1]
            self.levels.append([node_hash(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def beside(self, at: int) -> list[tuple[str, str]]:
        """What stands left and right of the path from leaf ``at`` up to the root."""
        out = []
        for level in self.levels[:-1]:
            first = at - at % FANOUT
            out.append(("".join(level[first:at]), "".join(level[at + 1:first + FANOUT])))
            at //= FANOUT
        return out


def copy_path(leaf: str, beside: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version has of its own: the leaf and a new copy of each
    node above it.  The nodes beside the path are shared."""
    copied = [leaf]
    for left, right in beside:
        copied.append(node_hash(left, copied[-1], right))
    return copied


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree``, a number for each group in the groups' order, ``at``, each
    row's place within its group from 0 on, and ``size``, the group's rows.

    Rows are range-partitioned by group and order, so a group of any size is
    spread out.  Only the number of rows that each group has in each partition
    is brought together.
    """
    keys = [F.col(c).asc_nulls_first() for c in [group, *order]]
    lines = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("line", F.monotonically_increasing_id())
    lines = cut_lineage(lines.withColumn("part", F.shiftright("line", 33)))
    whole = Window.partitionBy("__group")
    parts = lines.groupBy(F.col(group).alias("__group"), F.col("part").alias("__part")).agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("first"))
    parts = parts.select(
        "__group", "__part", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
        (F.sum("n").over(whole.orderBy("__part")) - F.col("n") - F.col("first")).alias("shift"))
    here = (F.col("part") == F.col("__part")) & F.col(group).eqNullSafe(F.col("__group"))
    return lines.join(parts, here).withColumn("at", F.col("line") + F.col("shift")).drop("line", "part", "__part", "__group", "shift")


def _blocks(nodes: DataFrame, levels: int):
    return nodes.groupBy("tree", F.expr(f"at div {FANOUT ** levels}").alias("block"))


def _storey_above(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of the blocks of ``nodes`` (tree, at, size, node), as nodes of the next storey."""

    def build(key: tuple, block: pa.Table) -> pa.Table:
        size = block["size"][0].as_py()
        root = Block(block.sort_by("at")["node"].to_pylist(), size, levels).root
        return pa.table({"tree": [key[0].as_py()], "at": [key[1].as_py()], "size": [-(-size // FANOUT ** levels)], "node": [root]})

    return _blocks(nodes, levels).applyInArrow(build, "tree long, at long, size long, node string")


def _storeys(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the storeys above them, at least one, up to one node a tree."""
    storeys = [nodes.select("tree", "at", "size", "node")]
    while len(storeys) == 1 or (storeys[-1].agg(F.max("size")).first()[0] or 0) > 1:
        storeys.append(cut_lineage(_storey_above(storeys[-1], levels)))
    return storeys


def _hand_down(nodes: DataFrame, above: DataFrame, levels: int, finish, schema: T.StructType) -> DataFrame:
    """Give each block of ``nodes`` what ``above`` says of its root: ``finish``
    takes the block's rows, its tree, and the row (tree, at, subroot, beside)."""

    def place(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        return finish(block, Block(block["node"].to_pylist(), block["size"][0].as_py(), levels), root.to_pylist()[0])

    return _blocks(nodes, levels).cogroup(above.groupBy("tree", "at")).applyInArrow(place, schema)


def _beside(block: pa.Table, tree: Block, root: dict) -> pa.Table:
    paths = [[{"left": a, "right": b} for a, b in tree.beside(i)] + root["beside"] for i in range(block.num_rows)]
    subroots = [root["subroot"] or node for node in block["node"].to_pylist()]
    return pa.table({"tree": block["tree"], "at": block["at"], "subroot": subroots, "beside": pa.array(paths, to_arrow_type(_BESIDE))})


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str, changed: str, levels: int = LEVELS) -> DataFrame:
    """Every row with its place in the hash tree and its version of the tree.

    ``leaf`` holds each row's hash and ``changed`` what it is now (the same, if
    the row hasn't changed).  Rows stand in ``order`` within their ``group``,
    groups in ascending order, null first; rows equal in both stand by leaf.
    Added are the ``subroot`` of the group, the ``root`` of the dataset,
    ``beside``, the nodes left and right of the leaf's path on each level, and
    ``copied``, the nodes of the row's own version from the changed leaf up to
    its root.  Columns that have these names are replaced.
    """
    # Sorting reads its input twice, and the hashes come from whole rows.
    hashed = cut_lineage(rows.drop("tree", "at", "size", "subroot", "root", "beside", "copied"))
    leaves = _numbered(hashed, group, [order, leaf])
    storeys = _storeys(leaves.withColumn("node", F.col(leaf)), levels)
    groups = _numbered(storeys[-1].select("node", F.col("tree").alias("of"), F.lit(0).alias("all")), "all", ["of"])
    upper = _storeys(groups, levels)
    top = upper[-1].first()
    root = top["node"] if top else None

    known = T.StructType([T.StructField("tree", T.LongType()), T.StructField("at", T.LongType()), T.StructField("subroot", T.StringType()),
                          T.StructField("beside", _BESIDE)])
    above = upper[-1].select("tree", "at", F.lit(None).cast("string").alias("subroot"), F.array().cast(_BESIDE).alias("beside"))
    for nodes in upper[-2::-1]:
        above = _hand_down(nodes, above.withColumn("subroot", F.lit(None).cast("string")), levels, _beside, known)
    # The leaves of the upper tree are the roots of the groups' trees.
    above = groups.select("at", "of").join(above, "at").select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("at"), "subroot", "beside")
    for nodes in storeys[-2:0:-1]:
        above = _hand_down(nodes, above, levels, _beside, known)

    kept = [c for c in leaves.columns if c not in ("tree", "at", "size")]
    out = T.StructType([leaves.schema[c] for c in kept] + [
        known["subroot"], T.StructField("root", T.StringType()), known["beside"], T.StructField("copied", T.ArrayType(T.StringType()))])
    types = to_arrow_schema(out)

    def versions(block: pa.Table, tree: Block, above: dict) -> pa.Table:
        over = [(level["left"], level["right"]) for level in above["beside"]]
        paths = [tree.beside(i) + over for i in range(block.num_rows)]
        copied = [copy_path(leaf, path) for leaf, path in zip(block[changed].to_pylist(), paths)]
        columns = [block[c] for c in kept] + [
            pa.array([value] * block.num_rows, pa.string()) for value in (above["subroot"], root)] + [
            pa.array([[{"left": a, "right": b} for a, b in path] for path in paths], types.field("beside").type), pa.array(copied)]
        return pa.table(columns, schema=types)

    return _hand_down(leaves.withColumn("node", F.col(leaf)), above, levels, versions, out)
