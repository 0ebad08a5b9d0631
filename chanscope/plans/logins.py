"""Login landing table jobs: typed month-partitioned ingest and monthly activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.periods import month_of, month_start_of
from chanscope.operators.filters import attributed_users
from chanscope.sources import sinks
from chanscope.sources.tables import read_table

REQUIRED = ("login_id", "user_id", "login_time")


def _reason():
    reason = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"{c} is NULL")) if reason is None else \
            reason.when(cond, F.lit(f"{c} is NULL"))
    return reason


def split_logins(raw: DataFrame, tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """Accepted logins (once per login id, with month columns) and quarantined rows."""
    tagged = raw.withColumn("reason", _reason())
    bad = tagged.filter(F.col("reason").isNotNull())
    # Re-delivered rows are exact copies of one login: distinct keeps one.
    good = tagged.filter(F.col("reason").isNull()).drop("reason").distinct()
    good = good.withColumn("date", month_of(F.col("login_time"), tz)) \
        .withColumn("date_time", month_start_of(F.col("login_time"), tz).cast("bigint"))
    return good, bad


def month_partitioned_logins(spark: SparkSession, root: str) -> DataFrame:
    """The login landing table, typed, once per login id, with its UTC month."""
    good, _ = split_logins(read_table(spark, root, "play_logins"))
    return good.select("login_id", "user_id", "username", "unique_flag", "ip", "login_time",
                       "ingest_time", "date", "date_time")


def login_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landing rows the typed ingest refuses, with the reason."""
    _, bad = split_logins(read_table(spark, root, "play_logins"))
    return bad.select("login_id", "user_id", "login_time", "ingest_time", "reason")


def ingest_logins(spark: SparkSession, root: str, target: str, quarantine: str) -> None:
    """Write accepted logins partitioned by month (rewriting only those months)
    and the bad rows with their reason."""
    good, bad = split_logins(read_table(spark, root, "play_logins"))
    sinks.overwrite_partitions(good, target)
    bad.write.mode("overwrite").parquet(quarantine)


def channel_active_users_approx(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Approximate monthly active players per channel from HyperLogLog sketches.

    Logins are first reduced map-side to distinct (player, month), so a
    player with millions of logins costs one row per month; the join then
    feeds one mergeable sketch per channel and month (``lg_k = 14`` gives a
    relative standard error near 0.8%).
    """
    logins = read_table(spark, root, "play_logins").filter(
        F.col("user_id").isNotNull() & F.col("login_time").isNotNull())
    players = attributed_users(read_table(spark, root, "game_users")).select(
        "user_id", "channel_id")
    lm = logins.select("user_id", month_of(F.col("login_time")).alias("date")).distinct()
    sketches = lm.join(players, "user_id").groupBy("channel_id", "date").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    return sketches.select("channel_id", "date", F.hll_sketch_estimate("sketch").cast("double")
                           .alias("active_users_estimate"))


MONTH_PARTITIONED_LOGINS_SQL = """
SELECT DISTINCT login_id, user_id, username, unique_flag, ip, login_time, ingest_time,
       strftime(to_timestamp(login_time) AT TIME ZONE 'UTC', '%Y-%m') AS date,
       CAST(epoch(date_trunc('month', to_timestamp(login_time) AT TIME ZONE 'UTC'))
            AS BIGINT) AS date_time
FROM play_logins
WHERE login_id IS NOT NULL AND user_id IS NOT NULL AND login_time IS NOT NULL
"""
