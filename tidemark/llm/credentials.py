"""Secrets in texts: assigned values, access keys, long hexadecimal strings,
and further values near a word for a credential that are hard to guess.

How hard a value is to guess is the cost of its cheapest reading: it is cut into
words, dates, repeated characters, walks over the keyboard or the alphabet, and
stretches that can only be tried out, so that the guesses needed for all parts
are as few as possible.
"""

from __future__ import annotations

import base64
import math
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.llm.batches import add_columns

#: Kinds that a fixed pattern describes, in the order in which equal starts are listed.
BASE = ("assign", "access", "hex")
#: The kind of values that only their guess cost gives away.
GUESSED = "guessed"

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED_CHARS = 6

# A word for a credential, a sign or verb that gives it a value, and the value.
_CONTEXT = re.compile(
    r"""(?i)(?:pass(?:word|wd|phrase|code|wort)|pwd|secret|token|credentials?|api[ _-]?key|access[ _-]?key|private[ _-]?key|"""
    r"""contraseña|clave|mot de passe|bearer|authorization)s?["'`]?\x20{0,3}(?:[:=]{1,2}>?|\bis\b|\bist\b|\bes\b|\best\b|\bbearer\b)[ "'`]{0,4}([^\s"'`<>]{6,})""")
_TRAILING = ".,;:!?)]}"
#: Guesses, as a power of ten, from which a value in such a place counts as a secret.
HARD = 8.0

# Years, and whole dates with or without separators.
_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
_YEAR = re.compile(r"(?:19|20)\d\d")
YEAR_COST, DATE_COST = math.log10(200), math.log10(200 * 365)
# Digits and signs that often stand for a letter.
_LOOKALIKES = str.maketrans("4@310!5$7", "aaeioisst")
# Lines of keys that lie side by side or below one another, and the alphabet.
_LINES = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz",
          "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm")
_STEPS = {pair for line in _LINES for a, b in zip(line, line[1:]) for pair in (a + b, b + a)}
#: A part's own price: where it begins, and in which case a word is written.
PART_COST, CASE_COST = math.log10(2), math.log10(2)
SHORTEST = 3

FOUND = T.StructType([T.StructField("secrets", T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("guesses", T.DoubleType())])))])


def word_costs(file: str) -> dict[str, float]:
    """Guesses for each word, as a power of ten, by how common it is.

    ``file`` lists tokens, the most common first, each in Base64 before its
    rank, as byte-level vocabularies are published.  Its tokens of three letters
    or more are the words.
    """
    out: dict[str, float] = {}
    with open(file, "rb") as lines:
        for line in lines:
            word = base64.b64decode(line.split()[0]).decode("utf-8", "replace").strip().lower()
            if len(word) >= SHORTEST and word.isalpha() and word not in out:
                out[word] = math.log10(len(out) + 1)
    return out


def _sign_cost(sign: str) -> float:
    """Guesses for one character, as a power of ten, knowing only its class."""
    return math.log10(10 if sign.isdigit() else 26 if sign.isalpha() else 33)


def _run_ends(text: str, goes_on) -> list[int]:
    """For each place, where the run that holds it ends."""
    ends = [len(text)] * len(text)
    for i in range(len(text) - 2, -1, -1):
        ends[i] = ends[i + 1] if goes_on(text[i], text[i + 1]) else i + 1
    return ends


def parts_from(value: str, words: dict[str, float], longest: int):
    """All (start, end, cost) of words, dates, repeats and walks in a value.
    Repeats and walks go on to where they end."""
    lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in value)
    letters = lower.translate(_LOOKALIKES)
    same, walks = _run_ends(lower, lambda a, b: a == b), _run_ends(lower, lambda a, b: a + b in _STEPS)
    for start in range(len(value)):
        for end in range(start + SHORTEST, min(start + longest, len(value)) + 1):
            cost = words.get(lower[start:end])
            if cost is None:
                cost = words.get(letters[start:end])
                if cost is None:
                    continue
                cost += CASE_COST
            yield start, end, cost + (CASE_COST if value[start:end] != lower[start:end] else 0)
        for end in {same[start], walks[start]}:
            if end - start >= SHORTEST:
                yield start, end, _sign_cost(value[start]) + math.log10(end - start)
        for pattern, cost in ((_YEAR, YEAR_COST), (_DATE, DATE_COST)):
            if found := pattern.match(value, start):
                yield start, found.end(), cost


def guess_cost(value: str, words: dict[str, float], longest: int) -> float:
    """Guesses for a value, as a power of ten, in its cheapest reading."""
    # The cheapest reading of what comes before each place, and of those that end in a tried-out stretch.
    best, tried = [0.0] + [math.inf] * len(value), [math.inf] * (len(value) + 1)
    at = 0

    def go_on(until: int) -> None:
        nonlocal at
        while at < until:
            tried[at + 1] = min(best[at] + PART_COST, tried[at]) + _sign_cost(value[at])
            best[at + 1] = min(best[at + 1], tried[at + 1])
            at += 1

    for start, end, cost in parts_from(value, words, longest):
        go_on(start)
        best[end] = min(best[end], best[start] + PART_COST + cost)
    go_on(len(value))
    return best[-1]


def _is_prose(value: str) -> bool:
    """Letters alone, without a capital after the first: a word, whatever the language."""
    return value.isalpha() and value[1:] == value[1:].lower()


def secrets(text: str, words: dict[str, float], longest: int) -> list[tuple[str, int, int, float]]:
    """All secrets of a text as (kind, start, end, guesses), by start."""
    found = []
    for match in _ASSIGN.finditer(text):
        if len(match[1]) >= ASSIGNED_CHARS:
            found.append(("assign", match.start(), match.end(), match[1]))
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        found += [(kind, m.start(), m.end(), m[0]) for m in pattern.finditer(text)]
    covered = sorted((start, end) for _, start, end, _ in found)
    out = [(kind, start, end, guess_cost(value, words, longest)) for kind, start, end, value in found]
    place = 0
    for match in _CONTEXT.finditer(text):
        value = match[1].rstrip(_TRAILING)
        start, end = match.start(1), match.start(1) + len(value)
        while place < len(covered) and covered[place][1] <= start:
            place += 1
        if len(value) < ASSIGNED_CHARS or _is_prose(value) or (place < len(covered) and covered[place][0] < end):
            continue
        cost = guess_cost(value, words, longest)
        if cost >= HARD:
            out.append((GUESSED, start, end, cost))
    order = {kind: i for i, kind in enumerate((*BASE, GUESSED))}
    return sorted(out, key=lambda s: (s[1], order[s[0]]))


def find_secrets(docs: DataFrame, word_file: str | None = None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) and the
    guesses for the value as a power of ten, by start.

    ``assign`` is a credential's name with the value it is given, ``access`` an
    access key, ``hex`` a hexadecimal string of 24 characters or more, and
    ``guessed`` another value in a credential's place that takes ``10 ** HARD``
    guesses.  A null or empty text has none.  ``word_file`` lists common words
    (see :func:`word_costs`; default: ``byte_bpe_multi_50k.tiktoken`` in the
    folder named by TOKENIZER_DIR).
    """
    costs = word_costs(word_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    words = docs.sparkSession.sparkContext.broadcast((costs, max(map(len, costs))))

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = [[dict(zip(("kind", "start", "end", "guesses"), s)) for s in secrets(t, *words.value)] if t else [] for t in texts.to_pylist()]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guesses", pa.float64())])
        return [pa.array(rows, pa.list_(kind))]

    return add_columns(docs, text, FOUND, compute, keep)
