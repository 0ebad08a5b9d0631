"""Monthly KPIs per acquisition channel (revenue, payers, registrations,
qualified characters, active players).

Every metric is keyed by ``(channel_id, date)``.  Facts are reduced to one
row per ``(user_id, date)`` before they meet the player table, so a single
hot player (a load-test account, a whale) costs one row per month in the
join and the final aggregate, and the map-side partial aggregation absorbs
the skew.  Exact row repeats are removed by id with a shuffle on that id,
which spreads evenly whatever the skew of the other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanscope.functions.periods import MonthWindow, span_filter, window_label
from chanscope.functions.scalars import cents_to_amount
from chanscope.operators.filters import settled_payments
from chanscope.operators.joins import attribute_to_channel


WindowSets = dict[int, list[MonthWindow]]


def in_months(df: DataFrame, time_col: str, windows: list[MonthWindow]) -> DataFrame:
    """Keep rows whose ``time_col`` falls in a window and label them with ``date``.

    The overall span is a literal range on the raw column, so it reaches the
    Parquet scan as a pushed filter; the per-month label is one CASE chain.
    """
    t = F.col(time_col)
    return (df.filter(span_filter(t, windows))
              .withColumn("date", window_label(t, windows))
              .filter(F.col("date").isNotNull()))


def in_window_sets(df: DataFrame, time_col: str, sets: WindowSets) -> DataFrame:
    """Like :func:`in_months` for several start days at once, adding ``start_day``.

    A row is repeated once per start day whose window holds it, so one scan
    feeds the reports of every start day.
    """
    if len(sets) == 1:
        (day, windows), = sets.items()
        return in_months(df, time_col, windows).withColumn("start_day", F.lit(day))
    t = F.col(time_col)
    every = [w for ws in sets.values() for w in ws]
    tags = F.filter(F.array(*[F.struct(F.lit(d).alias("start_day"),
                                       window_label(t, ws).alias("date"))
                              for d, ws in sets.items()]),
                    lambda x: x["date"].isNotNull())
    return df.filter(span_filter(t, every)).select("*", F.inline(tags))


def is_new(sets: WindowSets):
    """True when the player registered inside the window of the row's start day and month."""
    if not isinstance(sets, dict):
        sets = {1: sets}
    label = None
    for d, ws in sets.items():
        lab = window_label(F.col("reg_time"), ws)
        label = F.when(F.col("start_day") == d, lab) if label is None else label.when(
            F.col("start_day") == d, lab)
    return F.coalesce(label == F.col("date"), F.lit(False))


def payer_months(payments: DataFrame, sets: WindowSets) -> DataFrame:
    """Settled cents per paying user, start day and month; repeated orders count once.

    A payer whose settled money is all NULL keeps a row with NULL cents.
    """
    p = settled_payments(payments).filter(F.col("user_id").isNotNull())
    p = in_window_sets(p.select("order_id", "user_id", "money", "create_time"), "create_time",
                       sets)
    # Repeated orders are exact copies, so a distinct over the projected
    # columns removes them with a hash aggregate keyed by order_id.
    p = p.select("order_id", "user_id", "money", "start_day", "date").distinct()
    return p.groupBy("user_id", "start_day", "date").agg(F.sum("money").alias("cents"))


def channel_revenue(payments: DataFrame, players: DataFrame, sets: WindowSets) -> DataFrame:
    """charge_sum / charge_num and their new-player versions per channel and month."""
    pm = attribute_to_channel(payer_months(payments, sets), players)
    new = is_new(sets)
    return pm.groupBy("start_day", "channel_id", "date").agg(
        cents_to_amount(F.coalesce(F.sum("cents"), F.lit(0))).alias("charge_sum"),
        F.count(F.lit(1)).alias("charge_num"),
        cents_to_amount(F.coalesce(F.sum(F.when(new, F.col("cents"))), F.lit(0)))
        .alias("new_charge_sum"),
        F.count_if(new).alias("new_charge_num"))


def registrations(players: DataFrame, sets: WindowSets) -> DataFrame:
    """reg_num: players registered in each window, by channel."""
    return (in_window_sets(players, "reg_time", sets)
            .groupBy("start_day", "channel_id", "date")
            .agg(F.count("user_id").alias("reg_num")))


def effective_users(roles: DataFrame, sets: WindowSets, lo: int = 130,
                    hi: int = 149) -> DataFrame:
    """effective_num and effective_num130_149 by the character's own channel.

    Distinct non-NULL usernames with a qualifying character
    (``is_effective = 1``, qualified inside the window); the band count
    keeps those with a character whose level lies in ``[lo, hi]``.
    """
    r = roles.filter((F.col("is_effective") == 1) & F.col("username").isNotNull()
                     & F.col("user_channel_id").isNotNull())
    r = in_window_sets(r.select("username", "user_channel_id", "dabiao_time", "level"),
                       "dabiao_time", sets)
    band = F.coalesce(F.col("level").between(lo, hi), F.lit(False)).cast("int")
    per_name = (r.groupBy("start_day", F.col("user_channel_id").alias("channel_id"), "date",
                          "username")
                 .agg(F.max(band).alias("in_band")))
    return per_name.groupBy("start_day", "channel_id", "date").agg(
        F.count(F.lit(1)).alias("effective_num"),
        F.sum("in_band").cast("bigint").alias(f"effective_num{lo}_{hi}"))


def active_user_months(logins: DataFrame, sets: WindowSets) -> DataFrame:
    """Distinct (user_id, start_day, date) with at least one login in the window."""
    lg = logins.filter(F.col("user_id").isNotNull()).select("user_id", "login_time")
    return in_window_sets(lg, "login_time", sets).select("user_id", "start_day",
                                                         "date").distinct()


def active_users(logins: DataFrame, players: DataFrame, sets: WindowSets) -> DataFrame:
    """login_count and new_login_count: distinct players logging in, per channel."""
    am = attribute_to_channel(active_user_months(logins, sets), players)
    return am.groupBy("start_day", "channel_id", "date").agg(
        F.count(F.lit(1)).alias("login_count"),
        F.count_if(is_new(sets)).alias("new_login_count"))
