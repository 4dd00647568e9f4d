"""Hash trees built in blocks, against a tree built level by level in one place."""

import hashlib
import zlib

import pytest

from tidemark.llm import jobs, manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes):
    """The root, and for each node the digests beside its path."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % 3
            beside[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
            place[i] = at // 3
        nodes = [_h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([_leaf(r) for r in groups[s]]) for s in order]
    root, above = _tree([t[0] for t in trees])
    out = []
    for source, (subroot, beside), over in zip(order, trees, above):
        for row, path in zip(groups[source], beside):
            node = _leaf(row)
            if zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None:
                node = _leaf((*row[:4], row[4].replace("\n", "")))
            for left, right in path + over:
                node = _h(left, node, right)
            out.append((row[0], _leaf(row), subroot, root, _h(*[a + b for a, b in path + over]), node, node == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 2, 7])
@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 31, "é": 4, "": 1, None: 3, "b": 9, "c": 10}])
def test_manifest_equals_a_tree_in_one_place(spark, scratch, monkeypatch, levels, sizes):
    monkeypatch.setattr(manifest.build_manifest, "__defaults__", (levels,))
    # Made-up texts, some without a line break, some null or empty.
    texts = ["one\ntwo", "one", None, "", "é\n\n"]
    rows = [(7 * i + j, source, None if i % 5 == 0 else "en", i, texts[i % 5]) for j, (source, n) in enumerate(sizes.items()) for i in range(n)]
    spark.createDataFrame(rows, COLUMNS).withColumn("ids", manifest.F.lit(1)).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    got = sorted(tuple(r) for r in jobs.dataset_manifest(spark, scratch).collect())
    assert got == _expected(rows)


def test_no_rows(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    assert jobs.dataset_manifest(spark, scratch).collect() == []


def test_version_shares_all_nodes_beside_its_path():
    nodes = [_h(str(i)) for i in range(9)]
    tree = manifest.Block(nodes, 9)
    changed = nodes[:4] + [_h("new")] + nodes[5:]
    assert manifest.copy_path(changed[4], tree.beside(4)) == [changed[4], _h(*changed[3:6]), manifest.Block(changed, 9).root]
