"""Joins of the report jobs.

All joins are equi-joins on keys; the optimizer picks broadcast or
sort-merge from sizes it measures (adaptive execution re-plans at run time),
so nothing here forces a broadcast of a side whose size grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attribute_to_channel(facts: DataFrame, players: DataFrame,
                         extra: tuple[str, ...] = ("reg_time",)) -> DataFrame:
    """Add each fact row's player channel; facts of unknown players drop (inner join)."""
    return facts.join(players.select("user_id", "channel_id", *extra), "user_id", "inner")


def fill_metrics(spine: DataFrame, metrics: list[DataFrame], keys: list[str],
                 zeros: dict[str, str]) -> DataFrame:
    """Attach metric tables to every spine row; a missing metric becomes 0.

    ``zeros`` maps each metric column to its output type.
    """
    out = spine
    for m in metrics:
        out = out.join(m, keys, "left")
    kept = [c for c in spine.columns]
    return out.select(*kept, *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
                               for c, t in zeros.items()])


def channels_without_users(channels: DataFrame, users: DataFrame) -> DataFrame:
    """Selected channels that no player row points at."""
    return channels.select("channel_id").distinct().join(
        users.select("channel_id").where(F.col("channel_id").isNotNull()),
        "channel_id", "left_anti")


def account_addresses(accounts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each account with each of its addresses, or one NULL address when it has none."""
    a = addresses.select(F.col("user_id").alias("id"), F.col("id").alias("address_id"),
                         "address")
    return accounts.select("id", "username").join(a, "id", "left").select(
        "id", "username", "address_id", "address")


def restrict_to(df: DataFrame, members: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose keys appear in ``members`` (a semi-join, never a list in SQL)."""
    return df.join(members.select(*keys).distinct(), keys, "left_semi")
