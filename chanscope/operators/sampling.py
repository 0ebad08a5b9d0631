"""Ordered row numbers, assignment of rows to targets, and seeded draws.

Global order is computed without funnelling rows into one task: rows are
range-partitioned on the order keys and sorted inside each partition, each
partition's row count gives it an offset (one small row per partition), and
a row's index is its offset plus its position.  Random choices come from a
seeded 64-bit hash of the row id, so they do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanscope.staging import stage

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def ordered_index(df: DataFrame, order: Sequence[str], name: str = "idx",
                  partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based index following ``order`` (ties must not occur).

    The ordered partitions are written once: range boundaries come from a
    sample, and a second computation could cut the rows elsewhere.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(n), *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged, _ = stage(tagged.withColumn("_part", F.shiftright("_mid", _PART_SHIFT)), "ordered")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first"))
    offsets = sizes.select("_part", "_first", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    # One row per partition: small by construction, so a broadcast is safe.
    out = tagged.join(F.broadcast(offsets), "_part")
    idx = F.coalesce(F.col("_off"), F.lit(0)) + (F.col("_mid") - F.col("_first"))
    return out.withColumn(name, idx.cast("bigint")).drop("_mid", "_part", "_first", "_off")


def _target(targets: Sequence[str], i: Column) -> Column:
    if not targets:
        raise ValueError("no targets to assign to")
    return F.element_at(F.array(*[F.lit(t) for t in targets]), (i + 1).cast("int"))


def assign_round_robin(df: DataFrame, targets: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Row i in ``order`` (from 0) gets target i mod n; loads differ by at most one."""
    if not targets:
        raise ValueError("no targets to assign to")
    ix = ordered_index(df, order, "_i")
    return ix.withColumn("target", _target(targets, F.col("_i") % len(targets))).drop("_i")


def seeded_unit(seed: int, *cols: str) -> Column:
    """A reproducible hash of the columns and the seed, as a non-negative long."""
    return F.abs(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]) % F.lit(1 << 62))


def assign_random(df: DataFrame, targets: Sequence[str], id_col: str, seed: int) -> DataFrame:
    """Each row gets a uniformly chosen target, fixed by the seed and its id."""
    if not targets:
        raise ValueError("no targets to assign to")
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(len(targets)))
    return df.withColumn("target", _target(targets, pick))


def assign_rendezvous(df: DataFrame, targets: Sequence[str], id_col: str, seed: int, name: str = "target") -> DataFrame:
    """Each row goes to the target whose seeded hash with the row's id is greatest.

    A row's target depends on its id and the set of targets only.  An added
    target takes an even share from all others, and a removed one's rows alone
    move.
    """
    if not targets:
        raise ValueError("no targets to assign to")
    bids = [F.struct(F.xxhash64(F.lit(seed), F.lit(t), F.col(id_col)), F.lit(t).alias("target")) for t in targets]
    return df.withColumn(name, F.array_max(F.array(*bids))["target"])


Strategy = Callable[[DataFrame, Sequence[str]], DataFrame]


class Assigner:
    """Named assignment strategies; callers may register their own."""

    def __init__(self, id_col: str, seed: int = 42) -> None:
        self._strategies: dict[str, Strategy] = {
            "round_robin": lambda df, t: assign_round_robin(df, t, [id_col]),
            "random": lambda df, t: assign_random(df, t, id_col, seed),
            "rendezvous": lambda df, t: assign_rendezvous(df, t, id_col, seed),
        }

    def register(self, name: str, strategy: Strategy) -> "Assigner":
        if not name:
            raise ValueError("strategy name must not be empty")
        self._strategies[name] = strategy
        return self

    def assign(self, df: DataFrame, targets: Sequence[str], strategy: str) -> DataFrame:
        if not targets:
            raise ValueError("no targets to assign to")
        if strategy not in self._strategies:
            raise ValueError(f"unknown strategy {strategy!r}")
        return self._strategies[strategy](df, targets)


def draw(pool: DataFrame, k: int, id_cols: Sequence[str], seed: int) -> tuple[DataFrame, DataFrame]:
    """Draw ``k`` entries uniformly without replacement, and the remaining pool.

    Each entry gets a seeded hash key and the ``k`` smallest keys win (a
    top-k, so only k rows per task reach the final merge); ``draw`` is the
    1-based order of the keys.
    """
    keyed = pool.withColumn("_key", seeded_unit(seed, *id_cols))
    winners = keyed.orderBy("_key", *id_cols).limit(k)
    winners = winners.select(F.row_number().over(Window.orderBy("_key", *id_cols))
                             .cast("int").alias("draw"), *pool.columns)
    rest = pool.join(winners.select(*id_cols), list(id_cols), "left_anti")
    return winners, rest
