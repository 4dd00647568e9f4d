"""Value lookups written as CASE WHEN chains."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._cols import as_col

# Session gaps in seconds for three patient numbers; every other admission,
# null included, gets the default of 60 seconds.
PATIENT_GAP_SECONDS = {"1009": 10, "2001": 30, "5000": 50}
DEFAULT_GAP_SECONDS = 60


def case_when(column: str | Column, cases: Mapping, default) -> Column:
    """The value of the first equality test that matches, else ``default``.

    A null input matches nothing and takes the default.
    """
    c = as_col(column)
    items = list(cases.items())
    if not items:
        return F.lit(default)
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for match, value in items[1:]:
        expr = expr.when(c == F.lit(match), F.lit(value))
    return expr.otherwise(F.lit(default))


def gap_for_patient(nss: str | Column = "NSS") -> Column:
    """Per-admission session gap in seconds, chosen by exact patient number."""
    return case_when(nss, PATIENT_GAP_SECONDS, DEFAULT_GAP_SECONDS)
