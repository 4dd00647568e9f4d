"""Benchmark passages in a corpus, found by the q-gram lemma.

A passage with at most k edits still shares a known number of character
q-grams with the original, all on neighbouring diagonals (position in the text
less position in the item).  Shared q-grams are counted in overlapping bands
of diagonals; bands that reach the number are verified by banded alignment.
Long items are looked for as a whole and in overlapping passages, so that a
part of one is found as well.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import add_columns

Q = 10
#: One edit is allowed for so many letters of an item.
LETTERS_PER_EDIT = 12
#: Items of more words or letters (bytes) than these are also looked for in parts.
LONG_WORDS, LONG_LETTERS = 50, 400
#: Letters of such a part, and from the start of one to that of the next.  Any
#: copy of ``PASSAGE + STEP`` letters of an item holds a whole part.
PASSAGE, STEP = 100, 25
#: Memory for the items that are aligned at once.
ALIGNED_BYTES = 4 << 20
#: Characters of benchmark items that one pass over the corpus looks for, which bounds what is broadcast.
ITEM_CHARS = 8 << 20
LEAKS = T.StructType([T.StructField("leaks", T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType()),
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))])
_BYTE = np.random.default_rng(3).integers(1, 1 << 32, 256, dtype=np.uint32)
#: ASCII characters that are neither letters nor digits do not count.
_DROPPED = bytes(b for b in range(128) if not chr(b).isalnum())
#: Letters of scripts that are written without spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def letters(text: str | None) -> bytes:
    """A text reduced to lower-case letters and digits, as UTF-8."""
    return (text or "").lower().encode().translate(None, _DROPPED)


def grams(data: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` bytes from each position on."""
    base = np.uint32(0x01000193)
    one = _BYTE[data]
    two = one[:-1] * base + one[1:]
    four = two[:-2] * (base ** np.uint32(2)) + two[2:]
    eight = four[:-4] * (base ** np.uint32(4)) + four[4:]
    ten = eight[:-2] * (base ** np.uint32(2)) + two[8:]
    return ten ^ (ten >> np.uint32(15))


@dataclass
class Items:
    """Benchmark items with an index of their q-grams.

    What is looked for are the whole items, numbered as in ``texts``, and
    after them the passages of those that are ``long``."""

    ids: list[int]
    texts: list[bytes]
    long: list[bool]

    def __post_init__(self):
        whole = np.array([len(t) for t in self.texts], int)
        # The last passage goes on to the item's end.
        self.passages = np.where(np.array(self.long, bool) & (whole >= PASSAGE + STEP), (whole - PASSAGE) // STEP + 1, 0)
        self.first = len(whole) + np.cumsum(self.passages) - self.passages
        part = np.arange(self.passages.sum()) + len(whole) - np.repeat(self.first, self.passages)
        owner = np.repeat(np.arange(len(whole)), self.passages)
        self.owner = np.append(np.arange(len(whole)), owner)
        self.begins = np.append(np.zeros(len(whole), int), part * STEP)
        self.sizes = np.append(whole, np.where(part == self.passages[owner] - 1, whole[owner] - part * STEP, PASSAGE))
        self.edits = np.maximum(0, np.minimum(self.sizes // LETTERS_PER_EDIT, (self.sizes - Q) // Q))
        self.least = self.sizes - Q + 1 - Q * self.edits
        found = [grams(np.frombuffer(t, np.uint8)) if len(t) >= Q else np.zeros(0, np.uint32) for t in self.texts]
        keys = np.concatenate([np.zeros(0, np.uint32), *found])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(found)), [len(f) for f in found])[order]
        self.place = np.concatenate([np.zeros(0, int), *[np.arange(len(f)) for f in found]])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint32(12)] = True
        self.short = [i for i, t in enumerate(self.texts) if 0 < len(t) < Q]

    def sought(self, i: int) -> bytes:
        """Letters of an item or passage."""
        return self.texts[self.owner[i]][self.begins[i]: self.begins[i] + self.sizes[i]]

    def _with_passages(self, item: np.ndarray, place: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """The hits in whole items, and again for each passage that holds them."""
        found = [(item, place, at)]
        inside = self.passages[item] > 0
        item, place, at = item[inside], place[inside], at[inside]
        latest = np.minimum(place // STEP, self.passages[item] - 1)
        for back in range(PASSAGE // STEP + 1):
            part = latest - back
            i = self.first[item] + np.maximum(part, 0)
            good = (part >= 0) & (place + Q <= self.begins[i] + self.sizes[i])
            found.append((i[good], place[good], at[good]))
        return tuple(np.concatenate(c) for c in zip(*found))

    def candidates(self, data: np.ndarray) -> list[tuple[int, int]]:
        """(item or passage, diagonal of its item) of bands that share enough q-grams with it."""
        if len(data) < Q or not len(self.keys):
            return []
        found = grams(data)
        at = np.flatnonzero(self.maybe[found >> np.uint32(12)])
        low = np.searchsorted(self.keys, found[at], "left")
        n = np.searchsorted(self.keys, found[at], "right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        hit = np.repeat(low - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        item, place, at = self._with_passages(self.item[hit], self.place[hit], np.repeat(at, n))
        diagonal = at - place + int(self.sizes.max())
        width = self.edits[item] + 1
        out = []
        for shift in (0, 1):  # bands two widths wide, each half over the next
            band = (diagonal // width + shift) // 2
            most, letters_most = (int(c.max(initial=0)) + 1 for c in (band, place))
            bands, which = np.unique(item * most + band, return_inverse=True)
            # An item's q-gram counts once in a band.
            counts = np.bincount(np.unique(which * letters_most + place) // letters_most, minlength=len(bands))
            for i, b in zip(*divmod(bands[counts >= self.least[bands // most]], most)):
                w = int(self.edits[i]) + 1
                out.append((int(i), int((2 * b - shift) * w - self.sizes.max())))
        return sorted(set(out))


def align(items: list[bytes], regions: list[bytes], limits: list[int]) -> list[tuple[int, int] | None]:
    """(edits, end) of the best place for each item in its region within its
    limit of edits, or None.  The item may start and end anywhere.

    All items are aligned at once, letter by letter, each in the band of
    diagonals that so few edits can reach.  One that has more edits is given up.
    """
    slack = max(limits)
    sizes = np.array([len(t) for t in items])
    width = max(0, max(len(r) - len(t) for t, r in zip(items, regions))) + 2 * slack + 1
    letter, text = np.zeros((len(items), sizes.max()), np.uint8), np.zeros((len(items), sizes.max() + width), np.uint8)
    for row, (item, region) in enumerate(zip(items, regions)):
        letter[row, : len(item)] = np.frombuffer(item, np.uint8)
        # What is left free beside the region matches no letter, as if the item's were left out.
        text[row, slack: slack + len(region)] = np.frombuffer(region, np.uint8)
    out: list[tuple[int, int] | None] = [None] * len(items)
    number = np.int16 if width + sizes.max() < 1 << 15 else np.int32
    rows, most, steps = np.arange(len(items)), np.array(limits), np.arange(width, dtype=number)
    cost = np.zeros((len(items), width), number)
    for at in range(sizes.max()):
        new = cost + (text[:, at: at + width] != letter[:, at, None])
        cost += 1
        np.minimum(new[:, :-1], cost[:, 1:], out=new[:, :-1])
        new -= steps
        cost = np.minimum.accumulate(new, axis=1, out=new)
        cost += steps
        done = sizes == at + 1
        if done.any() or at % 8 == 7:
            least = cost.min(axis=1)
            for i in np.flatnonzero(done & (least <= most)):
                out[rows[i]] = int(least[i]), at + 1 + int(cost[i].argmin()) - slack
            going = ~done & (least <= most)
            if not going.any():
                break
            if not going.all():
                rows, sizes, most, cost, letter, text = (a[going] for a in (rows, sizes, most, cost, letter, text))
    return out


def place(wanted: list[tuple[bytes, bytes, int]]) -> list[tuple[int, int, int] | None]:
    """(edits, start, end) of the best place for each (item, region, limit)."""
    out: list[tuple[int, int, int] | None] = []
    for item, region, _ in wanted:
        at = region.find(item)
        out.append((0, at, at + len(item)) if at >= 0 else None)
    # Items of like length together, the longest first, as many as fit into bounded
    # memory.  A region at a text's border can be too short for its item.
    open_ones = [i for i, (item, region, limit) in enumerate(wanted) if not out[i] and limit and len(region) >= max(1, len(item) - limit)]
    open_ones.sort(key=lambda i: -len(wanted[i][0]))
    while open_ones:
        rows = max(1, ALIGNED_BYTES // (16 * (len(wanted[open_ones[0]][0]) + 1)))
        some, open_ones = open_ones[:rows], open_ones[rows:]
        ends = align(*map(list, zip(*[wanted[i] for i in some])))
        found = [(i, *end) for i, end in zip(some, ends) if end]
        if found:
            # Aligned backwards from its end, the item shows where it starts.
            back = align([wanted[i][0][::-1] for i, *_ in found], [wanted[i][1][:end][::-1] for i, _, end in found], [wanted[i][2] for i, *_ in found])
            for (i, edits, end), start in zip(found, back):
                out[i] = edits, max(0, end - (start[1] if start else len(wanted[i][0]))), end
    return out


def distance(a: bytes, b: bytes) -> int:
    """Edits between two short strings."""
    if a == b:
        return 0
    region, steps = np.frombuffer(b, np.uint8), np.arange(len(b) + 1)
    cost = steps
    for letter in a:
        new = cost + 1
        new[1:] = np.minimum(new[1:], cost[:-1] + (region != letter))
        cost = np.minimum.accumulate(new - steps) + steps
    return int(cost[-1])


def longest_part(item: bytes, text: bytes, parts: list[tuple[int, int, int, int, int]]) -> tuple[int, int, int]:
    """(edits, start, end) of the longest piece of ``text`` that passages of
    ``item`` cover without a gap.  A part is (start and end in the item, start
    and end in the text, edits)."""
    runs: list[list[int]] = []
    for a, b, start, end, edits in sorted(parts):
        for run in runs:
            # The same piece goes on: the passage begins inside it, at about the same place in both.
            if a <= run[1] < b and run[3] <= end and abs((end - run[3]) - (b - run[1])) <= PASSAGE // LETTERS_PER_EDIT:
                run[4] += distance(item[run[1]: b], text[run[3]: end])
                run[1], run[3] = b, end
                break
        else:
            runs.append([a, b, start, end, edits])
    a, b, start, end, edits = max(runs, key=lambda r: (r[3] - r[2], -r[4], -r[2]))
    while a and start and item[a - 1] == text[start - 1]:
        a, start = a - 1, start - 1
    while b < len(item) and end < len(text) and item[b] == text[end]:
        b, end = b + 1, end + 1
    return edits, start, end


def _original_places(text: str) -> list[int]:
    """Character of the original text behind each byte of ``letters(text)``."""
    return [i for i, c in enumerate(text) for _ in letters(c)]


def _inside_word(text: str, at: int) -> bool:
    """Whether the characters before and at ``at`` belong to one word."""
    around = text[max(0, at - 1): at + 1]
    return len(around) == 2 and around.isalnum() and not _UNSPACED.search(around)


def _find_words(item: bytes, reduced: bytes, text: str) -> tuple[int, int] | None:
    """First place of ``item`` in the reduced text where whole words of ``text`` stand."""
    at, places = reduced.find(item), None
    while at >= 0:
        places = places or _original_places(text)
        if not _inside_word(text, places[at]) and not _inside_word(text, places[at + len(item) - 1] + 1):
            return at, at + len(item)
        at = reduced.find(item, at + 1)
    return None


def find_leaks(items: Items, texts: list[str | None]) -> list[list[dict]]:
    """Items found in each text, with edits and the characters they span."""
    reduced = [letters(t) for t in texts]
    starts = np.cumsum([0] + [len(r) + 1 for r in reduced])
    data = np.frombuffer(b"\0".join(reduced) + b"\0", np.uint8)
    best: list[dict[int, tuple[int, int, int]]] = [{} for _ in texts]
    parts: dict[tuple[int, int], dict[int, tuple[int, int, int]]] = {}
    candidates = items.candidates(data)
    for whole in (True, False):  # parts are looked for where the whole item is not
        wanted: dict[tuple[int, int, int, bytes], None] = {}
        for i, diagonal in candidates:
            owner = int(items.owner[i])
            if (i == owner) != whole:
                continue
            limit, size = int(items.edits[i]), int(items.sizes[i])
            diagonal += int(items.begins[i])
            # The band of diagonals and, on both sides, as many letters as there can be edits.
            begin, stop = diagonal - limit, diagonal + 2 * (limit + 1) + size + limit
            first, last = (int(np.searchsorted(starts, max(0, p), "right")) - 1 for p in (begin, stop))
            for d in range(first, min(last, len(texts) - 1) + 1):
                if whole or owner not in best[d]:
                    low = max(0, begin - int(starts[d]))
                    wanted[i, d, low, reduced[d][low: max(0, stop - int(starts[d]))]] = None
        for (i, d, low, _), found in zip(wanted, place([(items.sought(i), region, int(items.edits[i])) for i, _, _, region in wanted])):
            if found:
                edits, start, end = found
                places = best[d] if whole else parts.setdefault((d, int(items.owner[i])), {})
                places[i] = min(places.get(i, (edits + 1, 0, 0)), (edits, low + start, low + end))
    for (d, owner), found in parts.items():
        best[d][owner] = longest_part(items.texts[owner], reduced[d], [
            (int(items.begins[i]), int(items.begins[i] + items.sizes[i]), a, b, e) for i, (e, a, b) in found.items()])
    for i in items.short:
        for d, r in enumerate(reduced):
            if found := _find_words(items.texts[i], r, texts[d] or ""):
                best[d][i] = (0, *found)
    out = []
    for text, found in zip(texts, best):
        places = _original_places(text) if found else []
        out.append([{"item_id": items.ids[i], "edits": e, "start": places[a], "end": places[b - 1] + 1}
                    for i, (e, a, b) in sorted(found.items()) if b > a])
    return out


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``leaks``: the benchmark items that each document holds.

    An item is found if one passage differs from it in at most one edit per
    12 letters, case, white space and ASCII punctuation aside.  Of an item of
    more than 50 words, a part of about 25 words is enough; the longest such
    part is given where the whole item is not there.  ``start`` and ``end``
    are characters of the text, the end exclusive.  Items of
    under 10 letters are found as whole words only.  Items without
    letters, or with a null id, are never found; of items with the same id
    each counts.  A null or empty text has no leaks.

    The items go to the tasks in blocks of bounded size, and each block is one
    more column computed in the same scan, without a shuffle.
    """
    spark = docs.sparkSession
    usable = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = max(1, -(-(usable.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS))
    out, names = docs, []
    for b in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        found = sorted((r[0], reduced, len(r[1].split()) > LONG_WORDS or len(reduced) > LONG_LETTERS) for r in rows if (reduced := letters(r[1])))
        items = spark.sparkContext.broadcast(Items(*([f[i] for f in found] for i in range(3))))

        def compute(texts: pa.Array, items=items) -> list[pa.Array]:
            return [pa.array(find_leaks(items.value, texts.to_pylist()) if len(items.value.ids) else [[]] * len(texts),
                             pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])))]

        field = T.StructField("leaks" if blocks == 1 else f"__leaks{b}", LEAKS["leaks"].dataType)
        wanted = None if keep is None else [*keep, *names, *([text] if b < blocks - 1 and text not in keep else [])]
        out = add_columns(out, text, T.StructType([field]), compute, wanted)
        names.append(field.name)
    if blocks > 1:
        out = out.withColumn("leaks", F.concat(*names)).drop(*names)
    return out
