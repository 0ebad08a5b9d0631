"""Per-player identifier lists (devices, IPs) and list operations on them.

Lists are built from ``(user_id, date, value, n)`` counts rather than by
collecting raw login rows: a player with millions of logins on one device
contributes one count row per month to every shuffle, and the list is
expanded only at the end, already sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.functions.periods import MonthWindow
from chanscope.operators.risk import windowed_logins


def identifier_counts(logins: DataFrame, players: DataFrame, col: str,
                      windows: list[MonthWindow]) -> DataFrame:
    """Window logins per (user_id, date, value) of players; repeated login ids count once."""
    lg = (windowed_logins(logins, windows).filter(F.col(col).isNotNull())
          .select("login_id", "user_id", "date", col).distinct())
    counts = lg.groupBy("user_id", "date", F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.join(players.select("user_id"), "user_id", "left_semi")


def expand_counts(value: str = "value", n: str = "n", where: Column | None = None) -> Column:
    """Aggregate (value, n) rows into one ascending list holding each value n times.

    ``where`` keeps only some rows of the group (others are skipped).
    """
    pair = F.struct(F.col(value).alias("v"), F.col(n).alias("n"))
    if where is not None:
        pair = F.when(where, pair)
    pairs = F.array_sort(F.collect_list(pair))
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))


def identifier_overlap(a: Column, b: Column) -> Column:
    """Elements of the longer list (``b`` on a tie) that occur in the other.

    Keeps the longer list's order and repeats; NULL lists count as empty.
    """
    a = F.coalesce(a, F.array().cast("array<string>"))
    b = F.coalesce(b, F.array().cast("array<string>"))
    return F.when(F.size(a) > F.size(b), F.filter(a, lambda x: F.array_contains(b, x))) \
        .otherwise(F.filter(b, lambda x: F.array_contains(a, x)))


def having_identifier(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose list contains ``value`` (exact comparison)."""
    return df.filter(F.array_contains(F.col(col), F.lit(value)))


def next_month(date: Column) -> Column:
    """The ``yyyy-MM`` label after ``date``."""
    return F.date_format(F.add_months(F.to_date(F.concat(date, F.lit("-01"))), 1), "yyyy-MM")


def overlap_with_previous(counts: DataFrame) -> DataFrame:
    """Per (user_id, date): values of the longer of this and last month's lists
    that occur in the other, with the longer list's repeats, ascending.

    Only player-months where both lists are non-empty appear.  This month's
    and last month's counts meet in one aggregation keyed by (user, month,
    value); a second, per player-month, picks the longer side.  No list is
    scanned once per element of the other.
    """
    zero = F.lit(0).cast("bigint")
    cur = counts.select("user_id", "date", "value", F.col("n").alias("nb"), zero.alias("na"))
    prev = counts.select("user_id", next_month(F.col("date")).alias("date"), "value",
                         zero.alias("nb"), F.col("n").alias("na"))
    both = cur.unionByName(prev).groupBy("user_id", "date", "value").agg(
        F.sum("nb").alias("nb"), F.sum("na").alias("na"))
    shared = F.when((F.col("nb") > 0) & (F.col("na") > 0),
                    F.struct("value", "nb", "na"))
    per = both.groupBy("user_id", "date").agg(
        F.sum("nb").alias("len_b"), F.sum("na").alias("len_a"),
        F.array_sort(F.collect_list(shared)).alias("entries"))
    per = per.filter((F.col("len_a") > 0) & (F.col("len_b") > 0))
    longer_a = F.col("len_a") > F.col("len_b")
    overlap = F.flatten(F.transform("entries", lambda e: F.array_repeat(
        e["value"], F.when(longer_a, e["na"]).otherwise(e["nb"]).cast("int"))))
    return per.select("user_id", "date", overlap.alias("overlap"))
