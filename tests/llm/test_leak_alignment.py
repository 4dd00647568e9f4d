"""Aligning benchmark items, against the whole table of edit distances.  Texts are made up."""

import random
import time

from tidemark.llm import decontaminate

WORDS = "river stone quiet morning window paper garden letter winter market".split()


def _best(item, region):
    """(edits, end) by filling the whole table; the item may start and end anywhere."""
    costs = [0] * (len(region) + 1)
    for i, letter in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(region, 1):
            new.append(min(costs[j - 1] + (letter != other), costs[j] + 1, new[j - 1] + 1))
        costs = new
    return min(costs), costs.index(min(costs))


def test_alignment_equals_the_whole_table():
    draw = random.Random(6)
    text = lambda n: bytes(draw.choice(b"abcd") for _ in range(n))
    items, regions, limits = [], [], []
    for _ in range(400):
        item = text(draw.randrange(1, 60))
        copy = bytearray(item)
        for _ in range(draw.randrange(6)):
            at = draw.randrange(len(copy) + 1)
            copy[at: at + draw.randrange(2)] = text(draw.randrange(2))
        items.append(item)
        regions.append(text(draw.randrange(8)) + bytes(copy) + text(draw.randrange(8)))
        limits.append(draw.randrange(6))
    for item, region, limit, got in zip(items, regions, limits, decontaminate.align(items, regions, limits)):
        best = _best(item, region)
        assert got == (best if best[0] <= limit else None)


def test_regions_at_the_border_of_a_text():
    wanted = [(b"abcdef", b"", 2), (b"abcdef", b"ab", 2), (b"abcdef", b"abcd", 2), (b"abcdef", b"xabcdefx", 0), (b"abcdef", b"xabxdefx", 1), (b"abcdef", b"zzzzzz", 5)]
    assert decontaminate.place(wanted) == [None, None, (2, 0, 4), (0, 1, 7), (1, 1, 7), None]


def test_many_items_with_one_opening():
    draw = random.Random(1)
    prose = lambda n: " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed"]) for _ in range(n))
    opening = prose(15)
    texts = [f"{opening} {prose(30)}" for _ in range(500)]
    items = decontaminate.Items(list(range(500)), [decontaminate.letters(t) for t in texts], [False] * 500)
    edited = texts[3].replace("a", "e", 2)
    start = time.process_time()
    found = decontaminate.find_leaks(items, [f"{opening} {prose(60)}" for _ in range(10)] + [edited])
    assert [[f["item_id"] for f in each] for each in found] == [[]] * 10 + [[3]] and found[-1][0]["edits"] == 2
    assert time.process_time() - start < 30
