"""Row filters and projections over the operator tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def active_channels(channels: DataFrame, channel_id: int | None = None) -> DataFrame:
    """Channels the reports cover.

    Live (``status > 0``), not deleted and with a real id.  A NULL status or
    delete flag is not active.  An explicit ``channel_id`` replaces the whole
    filter and selects that channel whatever its status.
    """
    if channel_id is not None:
        return channels.filter(F.col("channel_id") == F.lit(channel_id))
    return channels.filter((F.col("status") > 0) & (F.col("channel_is_delete") == 0)
                           & (F.col("channel_id") > 0))


def first_channels(channels: DataFrame, n: int) -> DataFrame:
    """The first ``n`` channels by id with their 1-based rank (top-k, no full sort)."""
    top = channels.select("channel_id").orderBy("channel_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("channel_id")).cast("bigint")
                      .alias("rank"), "channel_id")


def report_channels(channels: DataFrame, channel_id: int | None = None,
                    limit: int | None = None) -> DataFrame:
    """Active channels (or the explicit one), optionally only the first ``limit`` by id."""
    chosen = active_channels(channels, channel_id).select("channel_id").distinct()
    if limit is not None:
        chosen = chosen.orderBy("channel_id").limit(limit)
    return chosen


def settled_payments(payments: DataFrame) -> DataFrame:
    """Paid orders (``status = 1``) on payment route 1 (``channel = 1``)."""
    return payments.filter((F.col("status") == 1) & (F.col("channel") == 1))


def attributed_users(users: DataFrame) -> DataFrame:
    """Players: user rows whose id and acquisition channel are both known."""
    return users.filter(F.col("user_id").isNotNull() & F.col("channel_id").isNotNull())


def drop_all_zero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows whose listed metrics are all 0."""
    keep: Column = F.lit(False)
    for c in cols:
        keep = keep | (F.coalesce(F.col(c), F.lit(0)) != 0)
    return df.filter(keep)


def list_accounts(accounts: DataFrame) -> DataFrame:
    """Service accounts without the password column."""
    return accounts.select("id", "username", "status", "create_time")
