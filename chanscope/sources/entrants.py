"""Lottery entrant lists: comma-separated submissions into a pool of entries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.scalars import unicode_trim
from chanscope.operators.sampling import draw


def import_entrants(lists: DataFrame, col: str = "names", id_col: str = "list_id") -> DataFrame:
    """One entry per comma-separated piece, trimmed of Unicode white space.

    Empty pieces, pieces between adjacent commas and the piece after a
    trailing comma are all kept, as are repeated names.  NULL lists give no rows.
    """
    pieces = lists.filter(F.col(col).isNotNull()).select(
        id_col, F.posexplode(F.split(F.col(col), ",", -1)).alias("pos", "raw"))
    return pieces.select(id_col, F.col("pos").cast("int").alias("pos"),
                         unicode_trim(F.col("raw")).alias("name"))


def append_entrants(lists: DataFrame, pool: str, col: str = "names", id_col: str = "list_id") -> DataFrame:
    """Add the entries of submitted lists to the pool at ``pool``; returns the pool's :func:`entry_counts`."""
    import_entrants(lists, col, id_col).write.mode("append").parquet(pool)
    return entry_counts(lists.sparkSession.read.parquet(pool), id_col)


def draw_from_pool(spark: SparkSession, pool: str, remaining: str, k: int, seed: int,
                   id_cols: Sequence[str] = ("list_id", "pos")) -> DataFrame:
    """Draw ``k`` entries from the pool at ``pool`` and write all others to ``remaining``, the next draw's pool.

    ``remaining`` must be a new folder.  Returns the winners in drawing order.
    """
    winners, rest = draw(spark.read.parquet(pool), k, list(id_cols), seed)
    rest.write.parquet(remaining)
    return winners


def entry_counts(pool: DataFrame, id_col: str = "list_id") -> DataFrame:
    """Entries per list, plus the pool total on a row whose list id is NULL."""
    return pool.rollup(id_col).agg(F.count(F.lit(1)).alias("entries"))
