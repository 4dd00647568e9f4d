"""Scalar functions on small rows built here, odd rows included."""

import datetime as dt

import pytest

from tidemark.functions import case_when, gap_for_patient, parse_admission_time, parse_device_time
from tidemark.functions import parse_json, split_words, to_micros, to_text
from tidemark.schemas import ADMISSION


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        (" ", []),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("a \r", ["a", "\r"]),
        ("Ba ba", ["Ba", "ba"]),
        ("x y z", ["x y", "z"]),
    ],
)
def test_split_words_matches_jvm_split(spark, line, tokens):
    got = _one_col(spark, [line]).select(split_words("v").alias("t")).first().t
    assert got == tokens


def test_split_words_null_line(spark):
    assert _one_col(spark, [None]).select(split_words("v").alias("t")).first().t is None


def test_parse_json_against_declared_schema(spark):
    schema = "a string, b int"
    lines = ['{"a":"x"}', '{"a":"x","b":"7"}', '{"a":"x","b":1,"c":2}', '{"A":"x","b":1}', "junk", "",
             ' {"a":"x","b":2} ', '{"a":"x","b":1} tail', '[{"a":"x"}]', '{"a":"x",']
    rows = _one_col(spark, lines).select(parse_json("v", schema).alias("r")).select("r.*").collect()
    assert [tuple(r) for r in rows] == [
        ("x", None), ("x", None), ("x", 1), (None, 1), (None, None), (None, None),
        ("x", 2), (None, None), (None, None), (None, None),
    ]


def test_parse_json_admission_keeps_other_fields(spark):
    # A made-up admission whose department id is mistyped as text.
    line = '{"NSS":"1009","Nom":"Ana","DID":"101","DNom":"Urgencias","Fecha":"2025-03-03T00:00:00.000Z"}'
    r = _one_col(spark, [line]).select(parse_json("v", ADMISSION).alias("r")).select("r.*").first()
    assert (r.NSS, r.DID, r.DNom) == ("1009", None, "Urgencias")


def test_admission_time_is_strict(spark):
    values = {
        "2025-03-03T00:01:21.712Z": dt.datetime(2025, 3, 3, 0, 1, 21, 712000),
        "2025-03-03T00:01:21.712+01": dt.datetime(2025, 3, 2, 23, 1, 21, 712000),
        "2025-03-03T00:01:21.712+0130": dt.datetime(2025, 3, 2, 22, 31, 21, 712000),
        "2025-03-03T00:01:21.712+01:00": None,
        "2025-03-03T00:01:21Z": None,
        "2025-03-03T00:01:21.712345Z": None,
        "2025-02-30T00:01:21.712Z": None,
        "2025-03-03T25:01:21.712Z": None,
        " 2025-03-03T00:01:21.712Z": None,
        "N/A": None,
        "": None,
        None: None,
    }
    df = _one_col(spark, list(values)).select("v", parse_admission_time("v").alias("t"))
    got = {r.v: r.t for r in df.collect()}
    assert got == values


def test_device_time_shapes(spark):
    values = {
        "2025-03-03T00:01": dt.datetime(2025, 3, 3, 0, 1),
        "2025-03-03T00:01:57": dt.datetime(2025, 3, 3, 0, 1, 57),
        "2025-03-03T00:01:57.123": dt.datetime(2025, 3, 3, 0, 1, 57, 123000),
        "2025-03-03T00:01:57Z": dt.datetime(2025, 3, 3, 0, 1, 57),
        "2025-03-03T00:01Z": dt.datetime(2025, 3, 3, 0, 1),
        "2025-03-03 00:01:57": None,
        "2025/03/04 10:00:00": None,
        "1741082400": None,
        "yesterday": None,
        "2025-02-30T00:01:57": None,
        None: None,
    }
    df = _one_col(spark, list(values)).select("v", parse_device_time("v").alias("t"))
    assert {r.v: r.t for r in df.collect()} == values


def test_patient_gap_and_case_when(spark):
    df = _one_col(spark, ["1009", "2001", "5000", " 1009", "1234", None])
    got = [r.g for r in df.select(gap_for_patient("v").alias("g")).collect()]
    assert got == [10, 30, 50, 60, 60, 60]
    got = [r.g for r in df.select(case_when("v", {}, 7).alias("g")).collect()]
    assert got == [7] * 6


def test_to_text_replaces_invalid_utf8(spark):
    raw = [b"ab\xffc", "é".encode(), b"\xe2\x82", None, b""]
    df = spark.createDataFrame([(bytearray(b) if b is not None else None,) for b in raw], "b binary")
    got = [r.s for r in df.select(to_text("b").alias("s")).collect()]
    want = [None if b is None else b.decode("utf-8", errors="replace") for b in raw]
    assert got == want


def test_durations():
    assert to_micros("10 seconds") == 10_000_000
    assert to_micros("1 hour 30 minutes") == 5_400_000_000
    assert to_micros("5 minutes") == 300_000_000
    assert to_micros(2.5) == 2_500_000
    with pytest.raises(ValueError):
        to_micros("ten seconds please")


def _jvm_split(line):
    """String.split(" ") on the JVM: split at every space, then drop
    trailing empty tokens; an empty line stays one empty token."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_words_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    lines = []

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=["a", "B", " ", "\t", "\r", "é", "语"], max_size=12))
    def collect(line):
        lines.append(line)

    collect()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", split_words("v").alias("t")).collect()}
    assert all(got[i] == _jvm_split(v) for i, v in enumerate(lines))
