"""Keep each logged conversation once, at its longest, and render it as chat text.

Chat logs often hold a snapshot of the conversation after every turn, so most
snapshots are the beginning of a longer one.  Every turn gets a rolling hash of
the conversation up to it.  A conversation whose last hash is another one's
earlier hash is a prefix of it, and an anti-join removes it.  Only hashes are
compared; texts move once, for the conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"


def _salted(salt: int, *columns: str) -> Column:
    # NULL and the empty string differ, and so do values that move to the next column.
    return F.xxhash64(F.lit(salt), *[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: its place, and two 64-bit hashes of the conversation up to it."""
    order = Window.partitionBy("conv").orderBy("turn", "role", "digest")
    placed = turns.select("conv", "turn", "role", _salted(0, "text").alias("digest")).distinct().withColumn(
        "place", F.row_number().over(order))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)

    def rolling(salt: int) -> Column:
        # Sums of 32-bit halves stay exact for two billion turns, and every place has hashes of its own.
        part = _salted(salt, "place", "role", "digest")
        halves = F.shiftrightunsigned(part, 32), part.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.xxhash64(*[F.sum(half).over(upto) for half in halves])

    return placed.select("conv", "place", rolling(1).alias("h1"), rolling(2).alias("h2"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(``conv``, ``turns``, ``copies``) of the conversations that begin no longer one.

    Of equal conversations the smallest id stays, and ``copies`` counts them.
    """
    prefixes = _prefixes(turns)
    last = prefixes.groupBy("conv").agg(F.max(F.struct("place", "h1", "h2")).alias("last")).select("conv", "last.*")
    distinct = last.groupBy("place", "h1", "h2").agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("copies"))
    longer = prefixes.join(last.select("conv", F.col("place").alias("length")), "conv").where("place < length").select(
        "place", "h1", "h2").distinct()
    return distinct.join(longer, ["place", "h1", "h2"], "left_anti").select(
        "conv", F.col("place").alias("turns"), "copies")


def render(role: Column, text: Column) -> Column:
    """One turn between start and end marks; marks inside the text lose their bar."""
    safe = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    return F.concat(F.lit(START), F.coalesce(role, F.lit("unknown")), F.lit("\n"), safe, F.lit(END + "\n"))


def format_conversations(logs: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per maximal conversation: its id, ``turns``, ``copies`` and rendered ``text``.

    Turns go by number (NULL first), then role, and those that share both by a
    hash of their text.  Repeated rows count once.  A NULL role is rendered as ``unknown`` and a NULL text as an empty
    turn.  Rows without a conversation id belong to no conversation and are
    left out.
    """
    turns = logs.select(F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text")).where("conv is not null")
    kept = maximal_conversations(turns)
    rendered = turns.join(kept.select("conv"), "conv", "left_semi").groupBy("conv").agg(
        F.array_join(F.transform(F.array_sort(F.collect_set(F.struct("turn", "role", _salted(0, "text"), "text"))),
                                 lambda t: render(t["role"], t["text"])), "").alias("text"))
    return kept.join(rendered, "conv").select(F.col("conv").alias(id_col), "turns", "copies", "text")
