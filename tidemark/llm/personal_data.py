"""Personal data in text, found with Spark's own functions only.

Regular expressions propose spans, validators confirm them (number ranges,
digit counts, the Luhn sum of cards, the mod-97 sum of bank accounts), and
context words near a weaker proposal decide whether it counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which context words are looked for.
NEARBY = 40
#: Matches of the kinds with context words that can begin in these characters, at most.
MATCHES_NEARBY = 5
#: Score that a span must reach.
ENOUGH = 0.5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a digit string has a valid Luhn check digit."""
    def weighed(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    reverse = F.split(F.reverse(digits), "")
    return F.aggregate(F.transform(F.filter(reverse, lambda d: d != ""), weighed), F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number (letters and digits) has valid IBAN check digits."""
    moved = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans; no part of it can backtrack over a long run.
    ``score`` rates a proposal from 0 to 1, and ``context`` words shortly
    before it add a half.
    """

    name: str
    pattern: str
    score: Callable[[Column], Column]
    context: str | None = None


def _sure(valid: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda match: F.when(valid(match), 1.0).otherwise(0.0)


_IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
BASE = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _sure(lambda m: F.lit(True))),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _sure(lambda m: m.rlike(_IP_PARTS))),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _sure(lambda m: F.length(_digits(m)).between(16, 19) & luhn(_digits(m)))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _sure(lambda m: F.length(_digits(m)).between(8, 15))),
)
#: Countries by the length of their account numbers (IBAN).
_ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}


def _account(countries: str, length: int) -> str:
    """Pattern of account numbers of one length, in groups of four."""
    groups, rest = divmod(length - 4, 4)
    return rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")


#: At its country's length an account ends, whatever follows; numbers of other countries are taken as far as they go.
_IBAN = "|".join(_account(c, n) for n, c in _ACCOUNTS.items())
#: Bank accounts need no context.  Older, shorter cards and phone numbers
#: without a country code are too common as plain numbers to count without it.
FURTHER = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:(?:{_IBAN})(?![A-Za-z0-9])"
         r"|[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9]))",
         _sure(lambda m: mod97(F.replace(m, F.lit(" "), F.lit(""))))),
    Kind("short_card", r"(?<![0-9+-])[0-9](?:[\x20-]?[0-9]){12,14}(?![\x20-]?[0-9])",
         lambda m: F.when(luhn(_digits(m)), 0.25).otherwise(-1.0), r"(?i)\b(card|visa|amex|credit|debit|karte|carte|tarjeta)\b"),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9-]|\.[0-9])",
         lambda m: F.when(F.length(_digits(m)).between(8, 12), 0.25).otherwise(-1.0), r"(?i)\b(phone|tel|mobile|call|fax|telefon|téléphone|teléfono)\b"),
)


def _running_total(sizes: Column) -> Column:
    """Sum of the elements before each one.

    Totals of blocks of 256 come first, so that long lists do not cost the
    square of their length."""
    block = 256
    add = lambda a, x: a + x
    zero = F.lit(0).cast("long")
    n = F.size(sizes)

    def inside(totals: Column) -> Column:
        return F.transform(sizes, lambda _, i: totals[F.floor(i / block).cast("int")] + F.aggregate(
            F.slice(sizes, (F.floor(i / block) * block + 1).cast("int"), i % block), zero, add))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(n / block).cast("int")), lambda b: F.aggregate(
        F.slice(sizes, b * block + 1, F.lit(block)), zero, add))
    before = let(blocks, lambda t: F.transform(t, lambda _, b: F.aggregate(F.slice(t, F.lit(1), b), zero, add)))
    return let(before, inside)


def _proposals(text: Column, kind: Kind) -> Column:
    """Spans (start, end, match, before) of a kind, confirmed by its score."""
    pattern = F.lit(kind.pattern)

    def spans(parts: Column) -> Column:
        gaps, matches = parts["gaps"], parts["matches"]

        def before_match(i: Column) -> Column:
            # The end of the text before a match, earlier matches included.
            earlier = [F.coalesce(F.concat(F.right(F.get(gaps, i - back), F.lit(NEARBY)), F.get(matches, i - back)), F.lit(""))
                       for back in range(MATCHES_NEARBY, 0, -1)]
            return F.right(F.concat(*earlier, F.right(gaps[i], F.lit(NEARBY))), F.lit(NEARBY))

        sizes = F.transform(matches, lambda m, i: (F.length(gaps[i]) + F.length(m)).cast("long"))

        def placed(before: Column) -> Column:
            return F.transform(matches, lambda m, i: F.struct(
                (before[i] + F.length(gaps[i])).alias("start"),
                (before[i] + F.length(gaps[i]) + F.length(m)).alias("end"),
                (kind.score(m) + (F.when(before_match(i).rlike(kind.context), 0.5).otherwise(0.0)
                                  if kind.context else 0.0)).alias("score")))

        return F.filter(let(let(sizes, _running_total), placed), lambda s: s["score"] >= ENOUGH)

    # What lies between the matches gives their places.
    parts = F.struct(F.split(text, kind.pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,score:double>>")
    return F.when(text.rlike(kind.pattern), let(parts, spans)).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = BASE + FURTHER, text: str = "text") -> DataFrame:
    """Add one column ``pii_<kind>`` with the (start, end, score) of each span.

    Places are code points, the end exclusive.  Spans of one kind do not
    overlap; proposals that fail are dropped and not tried again in part.  A
    null or empty text has no spans.  Of the further kinds, those that
    overlap a base span are dropped.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({f"pii_{k.name}": _proposals(value, k) for k in kinds if k in BASE})
    taken = F.concat(*[f"pii_{k.name}" for k in kinds if k in BASE]) if any(k in BASE for k in kinds) else None
    for k in kinds:
        if k not in BASE:
            spans = _proposals(value, k)
            if taken is not None:
                spans = F.when(F.size(spans) > 0, F.filter(spans, lambda s: ~F.exists(
                    taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))).otherwise(spans)
            found = found.withColumn(f"pii_{k.name}", spans)
    return found


def span_list(kinds: tuple[Kind, ...]) -> Column:
    """All spans as kind:start:end, by kind and start, joined by commas."""
    def written(kind: Kind) -> Column:
        return F.transform(f"pii_{kind.name}", lambda s: F.concat_ws(
            ":", F.lit(kind.name), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*map(written, kinds)), ",")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span with the name of its kind in brackets.

    Overlapping spans are masked as one, under the name of the first.  All
    columns stay; a null text stays null.
    """
    kinds = BASE + FURTHER
    found = find_personal_data(docs, kinds, text)

    def named(kind: Kind) -> Column:
        return F.transform(f"pii_{kind.name}", lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(kind.name).alias("kind")))

    spans = F.array_sort(F.concat(*map(named, kinds)))

    # Pieces are joined in blocks, and cut from a list of characters, so that the
    # work grows with the text and its spans, not with their square.
    block = 256

    def fill(characters: Column) -> Column:
        def cut(start: Column, length: Column) -> Column:
            return F.array_join(F.slice(characters, (start + 1).cast("int"), length.cast("int")), "")

        def cover(done: Column, s: Column) -> Column:
            piece = F.array(F.concat(cut(done["end"], F.greatest(s["start"] - done["end"], F.lit(0))), F.lit("["), F.upper(s["kind"]), F.lit("]")))
            inside, full = s["start"] < done["end"], F.size(done["pieces"]) >= block
            return F.struct(
                F.greatest(done["end"], s["end"]).alias("end"),
                F.when(inside, done["pieces"]).when(full, piece).otherwise(F.concat(done["pieces"], piece)).alias("pieces"),
                F.when(inside | ~full, done["joined"]).otherwise(
                    F.concat(done["joined"], F.array(F.array_join(done["pieces"], "")))).alias("joined"))

        none = F.array().cast("array<string>")
        start = F.struct(F.lit(0).cast("long").alias("end"), none.alias("pieces"), none.alias("joined"))
        return F.aggregate(spans, start, cover, lambda done: F.concat(
            F.array_join(done["joined"], ""), F.array_join(done["pieces"], ""), cut(done["end"], F.size(characters))))

    masked = let(F.split(F.col(text), ""), fill)
    changed = F.when(F.size(spans) > 0, masked).otherwise(F.col(text))
    return found.withColumn(text, changed).select(*docs.columns)
