"""Joining each row with the nearest row in time of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.durations import to_micros


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    right_time: str,
    values: Sequence[str] = (),
    ties: Sequence[str] = (),
    later: bool = False,
    chunk: str = "1 hour",
) -> DataFrame:
    """``left`` with ``right_time`` and ``values`` of the nearest ``right`` row
    of equal ``key``: the latest at or before ``time``, or with ``later`` the
    earliest after it.

    Rows of equal time are decided by the greatest ``ties``.  Left rows without
    a partner, or without a key or time, get nulls.

    Both tables are cut into (key, ``chunk`` of time) groups, and a small table
    of each group's last row carries partners from one group to the next.  So
    a key that holds much of the data spreads over many tasks.
    """
    # Positions grow towards the row whose partner is sought; a left row looks
    # back at all positions up to its own, or with ``later`` below its own.
    sign = -1 if later else 1
    own = F.unix_micros(time) * sign - (1 if later else 0)
    there = F.unix_micros(right_time) * sign
    size = F.lit(to_micros(chunk))

    found = F.struct(there.alias("at"), *ties, F.struct(right_time, *values).alias("values"))
    rows = left.select(F.col(key).alias("_key"), own.alias("_at"), F.struct(*left.columns).alias("_left"))
    partners = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), there.alias("_at"), found.alias("_found"))
    timed = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    both = rows.where(timed).unionByName(partners, allowMissingColumns=True).withColumn("_chunk", F.floor(F.col("_at") / size))

    # The frame ends with the rows of equal position, partners among them.
    in_chunk = Window.partitionBy("_key", "_chunk").orderBy("_at")
    near = both.withColumn("_found", F.max("_found").over(in_chunk)).where(F.col("_left").isNotNull())
    earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_key", "_chunk").agg(F.max("_found").alias("_last")).select(
        "_key", "_chunk", F.max("_last").over(earlier).alias("_carried"))
    joined = near.join(carried, ["_key", "_chunk"]).select("_left", F.coalesce("_found", "_carried").alias("_found"))
    alone = rows.where(~timed).select("_left")
    return joined.unionByName(alone, allowMissingColumns=True).select("_left.*", "_found.values.*")
