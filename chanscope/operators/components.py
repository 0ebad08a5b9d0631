"""Connected components of a link table that is too large for one machine.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014).  Each step is an aggregation and
an equi-join, so a node with very many links is pre-aggregated and its join
can be split by adaptive execution; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.staging import discard, stage


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("hi").agg(F.min("lo").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = _smallest(both).withColumn("least", F.least("hi", "least"))
    return (both.where("lo > hi").join(least, "hi")
            .select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    moved = (links.join(_smallest(links), "hi").where("lo <> least")
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return _smallest(links).withColumnRenamed("least", "lo").union(moved).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``component``) per linked node.

    ``component`` is the smallest node reachable.  Links count in both
    directions; repeated links, links from a node to itself and links with a
    NULL end change nothing, and nodes without any other link get no row.
    """
    spark = links.sparkSession
    current, path = stage(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    before = None
    while True:
        # A star forest is a fixed point of both steps.
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        following, next_path = stage(_small_star(_large_star(current)), "links")
        discard(spark, path)
        current, path = following, next_path
    stars = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.union(current.select(F.col("lo"), F.col("lo")).distinct())
