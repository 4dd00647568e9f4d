"""Splitting lines into words the way a JVM ``String.split(" ")`` does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._cols import as_col


def split_words(line: str | Column) -> Column:
    """Cut a line into tokens at every single space (U+0020).

    Trailing spaces are removed first, so trailing empty tokens vanish, while
    leading and inner empty tokens stay (two spaces give an empty token).  A
    non-empty line of only spaces has no tokens; an empty line has one empty
    token.  Tabs, carriage returns and other blanks stay inside tokens.
    ``\\z`` anchors at the very end, so a final carriage return is kept.
    """
    c = as_col(line)
    trimmed = F.regexp_replace(c, " +\\z", "")
    return F.when((c != "") & (trimmed == ""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )
