"""Chat logs rendered as training text, one text for each whole conversation.

Chat services often log a conversation anew after every turn, so that the log
holds many snapshots of it.  Hashes of the growing list of turns tell which
logged conversations begin a longer one; only the longest are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turn_hash(salt: int) -> Column:
    """Hash of a turn and its place; the hashes of the first n turns combine
    by exclusive-or into a hash of that prefix."""
    return F.xxhash64(F.lit(salt), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def turns(rows: DataFrame) -> DataFrame:
    """Turns of each conversation, numbered from 1 in ``place``.

    The order is that of ``turn`` (nulls last), then role and text.  A row
    that repeats another of the same conversation entirely is one turn.
    """
    clean = rows.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    return clean.withColumn("place", F.row_number().over(order))


def whole_conversations(numbered: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that no longer one
    continues.  Of equal conversations the smallest id stays; ``n_copies``
    counts them."""
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy("conv_id")
    prefixes = numbered.select(
        "conv_id", "place", F.count("*").over(everything).alias("n_turns"),
        *[F.bit_xor(_turn_hash(salt)).over(so_far).alias(name)
          for name, salt in (("hash", 1), ("check", 2))])
    key = ["place", "hash", "check"]
    logged = prefixes.where("place = n_turns").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    continued = prefixes.where("place < n_turns").select(*key).distinct()
    return logged.join(continued, key, "left_anti").select("conv_id", F.col("place").cast("long").alias("n_turns"), "n_copies")


def format_chats(rows: DataFrame) -> DataFrame:
    """One rendered text for each whole conversation.

    Every turn becomes ``<|im_start|>role``, a line break, its text and
    ``<|im_end|>``.  A null role is ``unknown`` and a null text is empty.
    Markers that occur inside a role or text are broken up by a space, so that
    a message cannot forge a turn.  Rows with a null ``conv_id`` belong to no
    conversation and are left out.  Returns conv_id, n_turns, n_copies, text.
    """
    numbered = turns(rows.where(F.col("conv_id").isNotNull()))
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit(OPEN), safe(F.coalesce("role", F.lit("unknown"))), F.lit("\n"),
                    safe(F.coalesce("text", F.lit(""))), F.lit(CLOSE))
    rendered = numbered.join(whole_conversations(numbered), "conv_id").groupBy("conv_id", "n_turns", "n_copies").agg(
        F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
    return rendered.select("conv_id", "n_turns", "n_copies", F.array_join("lines.line", "\n").alias("text"))
