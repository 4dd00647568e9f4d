"""Word counts over lines of text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.tokens import split_words
from tidemark.operators.aggregates import top_rows
from tidemark.operators.records import window_bounds


def explode_tokens(df: DataFrame, tokens: str = "tokens", name: str = "word", keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the array column ``tokens``; an empty array
    gives no row."""
    return df.select(*keep, F.explode(F.col(tokens)).alias(name))


def words(df: DataFrame, text: str = "value", name: str = "word", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of every line (see :func:`split_words`)."""
    return df.select(*keep, F.explode(split_words(text)).alias(name))


def word_count(df: DataFrame, text: str = "value", name: str = "word") -> DataFrame:
    """Occurrences of every distinct token over all lines, in ``count``.

    Frequent words are combined map-side before the shuffle, so heavy skew in
    word frequencies does not overload one task.
    """
    return words(df, text, name).groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def top_words(df: DataFrame, n: int = 50, text: str = "value") -> DataFrame:
    """The ``n`` most frequent tokens, ties by word in code point order, with
    their ``rank``."""
    counts = word_count(df, text)
    return top_rows(counts, n, [F.col("count").desc(), F.col("word").asc()])


def windowed_word_count(df: DataFrame, time: str, size: str = "1 minute", text: str = "value") -> DataFrame:
    """Token occurrences per tumbling window of ``time``."""
    w = words(df, text, keep=[time])
    out = w.groupBy(F.window(F.col(time), size), "word").agg(F.count(F.lit(1)).alias("count"))
    return window_bounds(out)
