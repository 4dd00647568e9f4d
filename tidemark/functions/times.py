"""Strict event-time parsing.

Text that does not have exactly the expected shape, or names an impossible
date or hour, gives null instead of failing the query (Spark's ANSI mode makes
``to_timestamp`` fail on junk, hence ``try_to_timestamp``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions._cols import as_col

# Admission times: milliseconds and an offset of Z, +HH or +HHmm.
ADMISSION_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
ADMISSION_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}(\d{2})?)$"

# The same with blanks around it, any fraction up to microseconds or none, and a colon in the offset.
LOOSE_TIME_SHAPE = r"^ *\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?) *$"

# Device times: minutes, optional seconds and fraction, optional Z; always UTC.
DEVICE_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?Z?$"


def parse_event_time(text: str | Column, pattern: str, shape: str | None = None) -> Column:
    """Read text as a timestamp with a datetime pattern; null when it does not fit.

    ``shape`` is an optional regular expression the whole text must match
    first, for patterns that Spark's parser applies leniently.
    """
    c = as_col(text)
    parsed = F.try_to_timestamp(c, F.lit(pattern))
    if shape is None:
        return parsed
    return F.when(c.rlike(shape), parsed)


def parse_admission_time(text: str | Column) -> Column:
    """An admission's ``Fecha`` as UTC: ``yyyy-MM-ddTHH:mm:ss.SSS`` plus Z, +HH or +HHmm."""
    return parse_event_time(text, ADMISSION_TIME_PATTERN, ADMISSION_TIME_SHAPE)


def parse_device_time(text: str | Column) -> Column:
    """A device action's ``ts`` as UTC: ``yyyy-MM-ddTHH:mm[:ss[.fraction]][Z]``."""
    c = as_col(text)
    bare = F.regexp_replace(c, "Z$", "")
    with_seconds = F.when(F.length(bare) == 16, F.concat(bare, F.lit(":00"))).otherwise(bare)
    parsed = F.try_to_timestamp(F.concat(with_seconds, F.lit("Z")))
    return F.when(c.rlike(DEVICE_TIME_SHAPE), parsed)


def parse_loose_time(text: str | Column) -> Column:
    """An admission's ``Fecha`` as UTC, also where its fraction, offset or blanks
    differ from what :func:`parse_admission_time` takes."""
    c = as_col(text)
    offset = F.regexp_replace(F.trim(c), r"([+-]\d{2}):?(\d{2})$", "$1:$2")
    return F.when(c.rlike(LOOSE_TIME_SHAPE), F.try_to_timestamp(F.regexp_replace(offset, r"([+-]\d{2})$", "$1:00")))
