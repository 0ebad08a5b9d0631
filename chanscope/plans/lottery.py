"""A lottery that runs on: entrants join each month, some win and leave, the rest stay.

Every entry gets a new seeded key each month, and the smallest keys of the pool
win.  Keys kept for good would favour newcomers, since old entries that lost
once hold large ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanscope.functions.periods import epoch_seconds, month_of
from chanscope.operators.sampling import draw, seeded_unit
from chanscope.plans.common import REPORT_MONTHS
from chanscope.sources import sinks
from chanscope.sources.entrants import import_entrants
from chanscope.sources.tables import read_table

WINNERS = 10
SEED = 42
ENTRY = ["list_id", "pos"]
_RESULT = "date string, draw int, list_id bigint, pos int, name string, remaining bigint"


def dated_entries(lists: DataFrame) -> DataFrame:
    """Entries of submitted lists with the month they join, ``joined``."""
    month = month_of(epoch_seconds(F.col("submitted_at")))
    return import_entrants(lists).join(lists.select("list_id", month.alias("joined")), "list_id")


def monthly_draws(entries: DataFrame, months: Sequence[str], k: int = WINNERS, seed: int = SEED) -> DataFrame:
    """All draws of successive months: ``k`` entries each, or the whole pool if it is smaller.

    At most ``k`` entries leave per month, so the winners of the n-th month are
    among the ``n * k`` smallest keys of all entries so far.  Only these come to
    the driver, where the months are drawn one after another.
    """
    months = sorted(set(months))
    joined = entries.where(F.col("joined").isin(months))
    sizes = {r["joined"]: r["n"] for r in joined.groupBy("joined").agg(F.count(F.lit(1)).alias("n")).collect()}
    later = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: m >= F.col("joined"))
    keyed = joined.withColumn("date", F.explode(later)).withColumn("key", seeded_unit(seed, "date", *ENTRY))
    place = F.row_number().over(Window.partitionBy("date").orderBy("key", *ENTRY))
    # The first filter has one bound for all months, which lets every task drop most rows before they move.
    near = keyed.withColumn("place", place).where(F.col("place") <= k * len(months)).where(
        F.col("place") <= k * (F.array_position(F.array(*[F.lit(m) for m in months]), F.col("date"))))
    by_month: dict[str, list] = {m: [] for m in months}
    for row in near.orderBy("date", "place").collect():
        by_month[row["date"]].append(row)
    won, pool, drawn = set(), 0, []
    for month in months:
        pool += sizes.get(month, 0)
        left = [r for r in by_month[month] if (r["list_id"], r["pos"]) not in won][:k]
        for n, r in enumerate(left, 1):
            pool -= 1
            won.add((r["list_id"], r["pos"]))
            drawn.append((month, n, r["list_id"], r["pos"], r["name"], pool))
    return entries.sparkSession.createDataFrame(drawn, _RESULT)


def monthly_lottery(spark: SparkSession, root: str) -> DataFrame:
    """Ten winners of every month, each drawn from all entries that have not won before."""
    return monthly_draws(dated_entries(read_table(spark, root, "entrant_lists")), REPORT_MONTHS)


def run_lottery_month(lists: DataFrame, root: str, month: str, k: int = WINNERS, seed: int = SEED) -> DataFrame:
    """One month of the lottery on stored tables below ``root``; returns its winners.

    ``entries`` gets the month's entries, ``winners`` its winners, and ``pool``
    the entries that remain after it.  Months go in order; running the last one
    again changes nothing.
    """
    spark = lists.sparkSession
    fresh = dated_entries(lists).where(F.col("joined") == month)
    sinks.overwrite_partitions(fresh, f"{root}/entries", "joined")
    pool = sinks.read_or_empty(spark, f"{root}/entries", "list_id bigint, pos int, name string, joined string").where(
        F.col("joined") <= month)
    past = sinks.read_or_empty(spark, f"{root}/winners", "draw int, list_id bigint, pos int, name string, date string")
    pool = pool.join(past.where(F.col("date") < month), ENTRY, "left_anti").withColumn("date", F.lit(month))
    winners, rest = draw(pool, k, ["date", *ENTRY], seed)
    winners = winners.select("draw", *ENTRY, "name", "date")
    rows = winners.collect()  # k rows
    sinks.overwrite_partitions(rest.drop("joined"), f"{root}/pool")
    sinks.overwrite_partitions(spark.createDataFrame(rows, winners.schema), f"{root}/winners")
    return spark.createDataFrame(rows, winners.schema)
