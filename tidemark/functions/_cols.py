from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def evaluate_once(df, name: str, expr: Column):
    """``df`` with column ``name`` set to ``expr``, computed once per row.

    Catalyst substitutes a column's expression into every filter it pushes
    below the projection that defines it, so a costly parse (a timestamp
    pattern, a JSON document) would run once per predicate.  A filter is never
    pushed below a generator over its own output, so the value is produced
    through a one-element ``explode``, which stays in generated code.
    """
    keep = [c for c in df.columns if c != name]
    return df.select(*keep, F.explode(F.array(expr)).alias(name))
