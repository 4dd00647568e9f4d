"""Links between fingerprints that are spread over many small tiles."""

import numpy as np

from tidemark.llm import simhash
from tidemark.llm.components import components


def test_links_over_many_tiles_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    start = rng.integers(0, 1 << 64, 60, dtype=np.uint64)
    bits = [np.uint64(1) << b for b in rng.integers(0, 64, (6, 60)).astype(np.uint64)]
    prints = np.unique(np.concatenate([
        start, start ^ bits[0], start ^ bits[0] ^ bits[1] ^ bits[2], start ^ bits[0] ^ bits[1] ^ bits[2] ^ bits[3] ^ bits[4] ^ bits[5],
        np.array([0, 1, (1 << 64) - 1, (1 << 64) - 8, 1 << 63], np.uint64)]))
    rows = [(int(p), i) for i, p in enumerate(prints.view(np.int64))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, node long"), 3, tile=4)
    found = {r.node: r.component for r in components(links).collect()}
    group = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    for _ in prints:
        group = np.array([group[row].min() for row in near])
    assert [found.get(i, i) for i in range(len(prints))] == group.tolist()
    assert len(set(group.tolist())) < len(prints)
