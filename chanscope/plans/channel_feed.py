"""The channel list, kept up to date from stored API bodies.

What is known of a channel is the latest change applied to it, the latest name
given, and the times of its first and last change.  All four are maxima or
minima, so changes can arrive in any order and repeatedly: merging the same
bodies again alters nothing, and a late body never undoes a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.periods import epoch_seconds, month_of
from chanscope.session import scratch_path
from chanscope.sources import api_bodies, sinks
from chanscope.sources.tables import read_table

# The stored list is cut into this many parts by channel id; an update rewrites those it touches.
PARTS = 16
_PLACE = ("received_at", "payload_id", "pos")


def _known(changes: DataFrame) -> DataFrame:
    """One row per changed channel: its latest change, latest name, and first and last time."""
    return changes.select(
        "channel_id", F.struct(*_PLACE, "status", "channel_is_delete").alias("latest"),
        F.when(F.col("channel_name").isNotNull(), F.struct(*_PLACE, "channel_name")).alias("named"),
        F.col("received_at").alias("first"))


def _merged(known: DataFrame) -> DataFrame:
    return known.groupBy("channel_id").agg(F.max("latest").alias("latest"), F.max("named").alias("named"),
                                           F.min("first").alias("first"))


def channel_list(known: DataFrame) -> DataFrame:
    """The readable channel list of stored knowledge."""
    return known.select("channel_id", "latest.status", "latest.channel_is_delete", "named.channel_name",
                        epoch_seconds(F.col("first")).alias("first_seen"),
                        epoch_seconds(F.col("latest.received_at")).alias("last_seen"))


def channel_list_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """The current channel list from all stored bodies, applied to an empty list."""
    changes, _ = api_bodies.channel_changes(read_table(spark, root, "api_payloads"))
    return channel_list(_merged(_known(changes)))


def run_channel_feed_job(payloads: DataFrame, target: str, refused: str) -> dict[str, int]:
    """Merge bodies into the stored list at ``target``; returns ``written``, ``refused`` and ``total`` entries.

    Refused entries are added to ``refused`` with their payload, position and
    error, once each.  Read the list with :func:`stored_channel_list`.
    """
    spark = payloads.sparkSession
    changes, bad = api_bodies.channel_changes(payloads)
    # Entries are counted while they are written, without another pass.
    good_count, bad_count = Observation(), Observation()
    fresh = _merged(_known(changes.observe(good_count, F.count(F.lit(1)).alias("n"))))
    part = F.pmod("channel_id", F.lit(PARTS)).alias("part")
    new_path, bad_path = scratch_path(spark, "feed"), scratch_path(spark, "refused")
    fresh.select("*", part).write.parquet(new_path)
    bad.observe(bad_count, F.count(F.lit(1)).alias("n")).withColumn(
        "date", month_of(epoch_seconds(F.col("received_at")))).write.parquet(bad_path)
    fresh = spark.read.parquet(new_path)
    stored = sinks.read_existing(spark, target)
    if stored is not None:
        touched = stored.join(fresh.select("part", "channel_id"), ["part", "channel_id"], "left_semi")
        fresh = _merged(fresh.drop("part").unionByName(touched.drop("part"))).select("*", part)
    sinks.upsert(fresh, target, ["part", "channel_id"], partition_col="part")
    sinks.insert_missing(spark.read.parquet(bad_path), refused, ["payload_id", "pos"])
    written, failed = good_count.get["n"], bad_count.get["n"]
    return {"written": written, "refused": failed, "total": written + failed}


def stored_channel_list(spark: SparkSession, target: str) -> DataFrame:
    """The channel list at ``target``."""
    return channel_list(spark.read.parquet(target))
