"""Running aggregates: counts, statistics, approximate distinct counts,
value lists, ranking and top-n.

All of them are plain ``groupBy``/``agg`` plans, so Spark combines partial
aggregates on the map side before it shuffles; a hot key costs one partial
row per task, not its full row count.  On a stream they need complete or
update output mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

# Relative standard deviation of Spark's HyperLogLog++ estimator used for
# approximate distinct counts.  At 5% a small group (a dozen values) can land
# more than 15% off through register collisions; 1% keeps every group well
# inside that bound for about 12 KB of state per group.
APPROX_RSD = 0.01


def count_all(df: DataFrame, name: str = "count") -> DataFrame:
    """One row: the number of rows seen."""
    return df.groupBy().agg(F.count(F.lit(1)).alias(name))


def count_by_keys(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per composite key; null is a key value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_non_null(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Non-null values of ``column`` per key (when the column is the key, the
    null group reports 0)."""
    return df.groupBy(*keys).agg(F.count(F.col(column)).alias(name))


def _value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Per key, ``_vc``: every non-null value of ``column`` with its number of
    rows, sorted; and ``_rows``, all rows of the key.

    Rows are first counted per (key, value), so the shuffle carries one
    partial row per distinct value and task, not one per input row.
    """
    pairs = df.groupBy(*keys, F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    entry = F.when(F.col("_v").isNotNull(), F.struct(F.col("_v").alias("v"), F.col("_n").alias("n")))
    return pairs.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_vc"), F.sum("_n").alias("_rows"))


def _expanded() -> Column:
    """The values of ``_vc`` with their repeats."""
    return F.flatten(F.transform("_vc", lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    with_list: bool = True,
) -> DataFrame:
    """Six measures of ``measure`` per key.

    ``count<m>`` counts all rows; over the non-null values: ``sum<m>``,
    ``mean<m>``, ``stddev<m>`` (sample deviation, null for fewer than two),
    ``distinct<m>`` (HyperLogLog++ estimate; exact where there is a list) and
    ``collect_list<m>`` (every value with repeats, sorted).  On a table all
    six follow from the number of rows of each value, in one scan.  Leave the
    list out with ``with_list=False``: it grows with the group.
    """
    m = F.col(measure)
    if df.isStreaming or not with_list:
        measures = [
            F.count(F.lit(1)).alias(f"count{measure}"),
            F.sum(m).alias(f"sum{measure}"),
            F.avg(m).alias(f"mean{measure}"),
            F.stddev_samp(m).alias(f"stddev{measure}"),
            F.approx_count_distinct(m, APPROX_RSD).alias(f"distinct{measure}"),
        ]
        if with_list:
            # A stream allows one aggregation: keep the list in the same state.
            measures.append(F.sort_array(F.collect_list(m)).alias(f"collect_list{measure}"))
        return df.groupBy(*keys).agg(*measures)

    def total(value) -> Column:
        """Sum over the values, each as often as it occurs."""
        return F.aggregate("_vc", F.lit(0.0), lambda a, x: a + value(x["v"].cast("double")) * x["n"])

    whole = isinstance(df.schema[measure].dataType, (ByteType, ShortType, IntegerType, LongType))
    zero = F.lit(0).cast("long") if whole else F.lit(0.0)
    n = F.aggregate("_vc", F.lit(0).cast("long"), lambda a, x: a + x["n"])
    exact = F.aggregate("_vc", zero, lambda a, x: a + x["v"] * x["n"])
    counts = _value_counts(df, keys, measure).withColumns({"_n": n, "_sum": F.when(F.size("_vc") > 0, exact)})
    counts = counts.withColumn("_mean", F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n")))
    spread = total(lambda v: (v - F.col("_mean")) * (v - F.col("_mean")))
    return counts.select(
        *keys,
        F.col("_rows").alias(f"count{measure}"),
        F.col("_sum").alias(f"sum{measure}"),
        F.col("_mean").alias(f"mean{measure}"),
        F.when(F.col("_n") > 1, F.sqrt(spread / (F.col("_n") - 1))).alias(f"stddev{measure}"),
        F.size("_vc").cast("long").alias(f"distinct{measure}"),
        _expanded().alias(f"collect_list{measure}"),
    )


def approx_distinct(
    df: DataFrame,
    keys: Sequence[str | Column],
    column: str,
    name: str,
    rows: str | None = "rows",
) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per key, with the
    exact row count next to it when ``rows`` names a column."""
    aggs = [F.approx_count_distinct(F.col(column), APPROX_RSD).alias(name)]
    if rows:
        aggs.append(F.count(F.lit(1)).alias(rows))
    return df.groupBy(*keys).agg(*aggs)


def collect_values(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Every non-null value of ``column`` per key, repeats kept, sorted
    ascending, plus the row count ``count``."""
    if df.isStreaming:
        return df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.col(column))).alias(name), F.count(F.lit(1)).alias("count")
        )
    return _value_counts(df, keys, column).select(*keys, _expanded().alias(name), F.col("_rows").alias("count"))


def rank_by(df: DataFrame, by: str, descending: bool = True) -> DataFrame:
    """The whole result sorted by ``by`` (highest first by default)."""
    return df.orderBy(F.col(by).desc() if descending else F.col(by).asc())


def top_rows(
    df: DataFrame,
    n: int,
    order: Sequence[Column],
    rank: str | None = "rank",
) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n in ``rank``.

    Spark keeps a top-n per task and merges only those, so no task sees more
    than ``n`` rows per input partition.  Put a unique tie-breaker last in
    ``order`` for a stable answer.
    """
    top = df.orderBy(*order).limit(n)
    if rank is None:
        return top
    # The window runs over at most n rows.
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        rank, *df.columns
    )
