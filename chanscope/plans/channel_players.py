"""What a channel's players do over time: cohorts, retention, pace, late counts and credited characters.

All reports share the players, months and active channels of the channel KPI
report, so their figures can be compared with it.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanscope.functions.periods import MonthWindow, current_month, month_before, month_windows, with_months
from chanscope.functions.scalars import cents_to_amount
from chanscope.operators import kpis
from chanscope.operators.filters import attributed_users, report_channels
from chanscope.operators.joins import attribute_to_channel, fill_metrics
from chanscope.plans.common import REPORT_MONTHS, load
from chanscope.session import scratch_path
from chanscope.sources import sinks

KEY = ["channel_id", "date"]
# 2020-03-31 12:00 in Asia/Shanghai, the clock of the standard pace report.
PACE_AS_OF = 1585627200
# A sketch keeps 2**14 hashed players; beyond that, counts are estimates with an error of about 1 %.
SKETCH_SIZE = 14
ACTIVITY = "channel_id bigint, players bigint, sketch binary, date string"


def _covered_players(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    channels = report_channels(tables["channels"])
    return channels, attributed_users(tables["game_users"]).join(channels, "channel_id", "left_semi")


def build_channel_cohorts(tables: dict[str, DataFrame], months: Sequence[str], tz: str = "UTC") -> DataFrame:
    """Per channel, month of registration and later month: players still active, and payers and revenue so far."""
    windows = month_windows(list(months), 1, tz)
    _, players = _covered_players(tables)
    members = kpis.in_months(players.select("user_id", "channel_id", "reg_time"), "reg_time", windows).select(
        "user_id", "channel_id", F.col("date").alias("cohort"))
    keys = ["channel_id", "cohort", "date"]
    active = kpis.active_user_months(tables["play_logins"], {1: windows}).join(members, "user_id").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active"))
    paid = kpis.payer_months(tables["game_payments"], {1: windows}).join(members, "user_id").where("date >= cohort")
    # A player's payments are one row per month here, so the window is never longer than the report.
    first = F.min("date").over(Window.partitionBy("user_id")) == F.col("date")
    paid = paid.withColumn("first", first).groupBy(*keys).agg(
        F.count_if("first").alias("payers"), F.sum("cents").alias("cents"))
    sizes = members.groupBy("channel_id", "cohort").agg(F.count(F.lit(1)).alias("players"))
    grid = with_months(sizes, windows).where("date >= cohort").drop("date_time")
    facts = fill_metrics(grid, [active, paid], keys, {"active": "bigint", "payers": "bigint", "cents": "bigint"})
    so_far = Window.partitionBy("channel_id", "cohort").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return facts.select(*keys, "players", "active", F.sum("payers").over(so_far).alias("payers"),
                        cents_to_amount(F.sum("cents").over(so_far)).alias("revenue"))


def channel_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """What the players whom each channel brought in a month are worth in that month and later ones."""
    return build_channel_cohorts(load(spark, root, "channels", "game_users", "game_payments", "play_logins"),
                                 REPORT_MONTHS)


def refresh_activity(tables: dict[str, DataFrame], target: str, months: Sequence[str], tz: str = "UTC") -> None:
    """Rewrite the player counts and sketches of some months in the table at ``target``.

    Only the logins of these months are read.  Run it for the months that new
    logins belong to.  A month without any login keeps what it had.
    """
    players = attributed_users(tables["game_users"])
    active = attribute_to_channel(kpis.active_user_months(
        tables["play_logins"], {1: month_windows(list(months), 1, tz)}), players)
    sinks.overwrite_partitions(active.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("players"), F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("sketch")), target)


def retention(activity: DataFrame, channels: DataFrame, months: Sequence[str]) -> DataFrame:
    """How many of a month's players are active again in each later month, from stored sketches alone."""
    earlier = activity.join(channels, "channel_id", "left_semi")
    later = activity.select("channel_id", F.col("date").alias("later"), F.col("sketch").alias("_sketch"),
                            F.col("players").alias("_players"))
    pairs = earlier.withColumn("later", F.explode(F.array(*[F.lit(m) for m in months]))).where("date < later").join(
        later, ["channel_id", "later"], "left")
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "_sketch"))
    return pairs.select("channel_id", "date", "later", "players", F.when(
        F.col("_sketch").isNull(), 0).otherwise(F.least(both, "players", "_players")).cast("bigint").alias("retained"))


def channel_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the players active on a channel in one month are active again in each later month."""
    t = load(spark, root, "channels", "game_users", "play_logins")
    target = scratch_path(spark, "activity")
    refresh_activity(t, target, REPORT_MONTHS)
    return retention(sinks.read_or_empty(spark, target, ACTIVITY), report_channels(t["channels"]), REPORT_MONTHS)


def pace_windows(as_of: int, tz: str) -> tuple[MonthWindow, MonthWindow]:
    """The current month up to ``as_of``, and the same stretch of the month before."""
    month = current_month(tz, as_of)
    before, now = month_windows([month_before(month), month], 1, tz)
    return (MonthWindow(before.date, before.start, before.start, min(before.start + as_of - now.start, before.end)),
            MonthWindow(now.date, now.start, now.start, as_of))


def build_channel_pace(tables: dict[str, DataFrame], as_of: int | None = None, tz: str = "Asia/Shanghai") -> DataFrame:
    """KPIs of the current month so far against the same stretch of the month before; by default, as of now."""
    before, now = pace_windows(int(time.time()) if as_of is None else as_of, tz)
    channels, players = _covered_players(tables)
    sets = {1: [before, now]}
    metrics = {"charge_sum": "decimal(18,2)", "charge_num": "bigint", "reg_num": "bigint", "login_count": "bigint"}
    parts = [kpis.channel_revenue(tables["game_payments"], players, sets), kpis.registrations(players, sets),
             kpis.active_users(tables["play_logins"], players, sets)]
    parts = [p.select(*KEY, *[c for c in p.columns if c in metrics]) for p in parts]
    filled = fill_metrics(with_months(channels, [before, now]), parts, KEY, metrics)

    def of(window: MonthWindow, prefix: str) -> list[Column]:
        return [F.max(F.when(F.col("date") == window.date, F.col(m))).alias(prefix + m) for m in metrics]

    return filled.groupBy("channel_id").agg(F.lit(now.date).alias("date"), *of(now, ""), *of(before, "last_"))


def channel_pace(spark: SparkSession, root: str) -> DataFrame:
    """How each channel does in the month so far, at the clock of the standard pace report."""
    return build_channel_pace(load(spark, root, "channels", "game_users", "game_payments", "play_logins"), PACE_AS_OF)


def run_channel_pace_job(tables: dict[str, DataFrame], target: str, rejects: str, as_of: int | None = None,
                         tz: str = "Asia/Shanghai") -> DataFrame:
    """Upsert the pace report into ``target``; rows that can't be written go to ``rejects`` with their error."""
    return sinks.upsert(build_channel_pace(tables, as_of, tz), target, KEY, rejects=rejects)


def build_month_settling(tables: dict[str, DataFrame], months: Sequence[str], tz: str = "UTC") -> DataFrame:
    """A month's players known at its end, all of them, and when the last one became known."""
    windows = month_windows(list(months), 1, tz)
    channels, players = _covered_players(tables)
    known = kpis.in_months(tables["play_logins"].select("user_id", "login_time", "ingest_time"), "login_time", windows
                           ).groupBy("user_id", "date").agg(F.min("ingest_time").alias("known_at"))
    closes = F.create_map(*[x for w in windows for x in (F.lit(w.date), F.timestamp_seconds(F.lit(w.end + 1)))])
    counts = attribute_to_channel(known, players, ()).groupBy(*KEY).agg(
        F.count_if(F.col("known_at") < closes[F.col("date")]).alias("at_close"),
        F.count(F.lit(1)).alias("login_count"), F.max("known_at").alias("final_at"))
    grid = with_months(channels, windows).drop("date_time").join(counts, KEY, "left")
    return grid.select(*KEY, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("at_close", "login_count")], "final_at")


def channel_month_settling(spark: SparkSession, root: str) -> DataFrame:
    """When late logins stopped changing each channel's monthly player count."""
    return build_month_settling(load(spark, root, "channels", "game_users", "play_logins"), REPORT_MONTHS)


def build_credit_audit(tables: dict[str, DataFrame], months: Sequence[str], tz: str = "UTC") -> DataFrame:
    """Split each channel's qualified characters by whether it brought the player of that name.

    A name meets its channels once per month, as sets that hold no more than
    all channels, so common names cost no more than others.
    """
    windows = month_windows(list(months), 1, tz)
    roles = tables["game_roles"].where("is_effective = 1 and username is not null")
    credited = kpis.in_months(roles.select("username", "user_channel_id", "dabiao_time"), "dabiao_time", windows
                              ).groupBy("username", "date").agg(F.collect_set("user_channel_id").alias("credited"))
    owners = tables["game_users"].where("username is not null").groupBy("username").agg(
        F.collect_set("channel_id").alias("owners"))
    each = credited.join(owners, "username", "left").withColumn(
        "owners", F.coalesce("owners", F.array().cast("array<bigint>"))).select(
        "date", "credited", "owners", F.explode(F.array_union("credited", "owners")).alias("channel_id"))
    counted = F.array_contains("credited", F.col("channel_id"))
    own, known = F.array_contains("owners", F.col("channel_id")), F.size("owners") > 0
    counts = each.groupBy(*KEY).agg(
        F.count_if(counted).alias("effective_num"), F.count_if(counted & own).alias("own_num"),
        F.count_if(counted & ~own & known).alias("other_num"), F.count_if(counted & ~known).alias("unknown_num"),
        F.count_if(~counted).alias("missed_num"))
    grid = with_months(report_channels(tables["channels"]), windows).drop("date_time")
    return fill_metrics(grid, [counts], KEY, {c: "bigint" for c in counts.columns[2:]})


def channel_credit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which channels are credited with characters of players that another channel brought."""
    return build_credit_audit(load(spark, root, "channels", "game_users", "game_roles"), REPORT_MONTHS)


# Reference SQL (DuckDB dialect) over the same tables, for the standard months in UTC.
_BASE = """months AS (
  SELECT strftime(m, '%Y-%m') AS date, epoch(m) AS win_start, epoch(m + INTERVAL 1 MONTH) - 1 AS win_end
  FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 MONTH) AS t(m)),
chans AS (SELECT channel_id FROM channels WHERE status > 0 AND channel_is_delete = 0 AND channel_id > 0),
players AS (SELECT user_id, channel_id, reg_time FROM game_users WHERE channel_id IN (FROM chans)),
seen AS (SELECT user_id, channel_id, date, min(ingest_time) AS known_at
         FROM play_logins JOIN players USING (user_id) JOIN months ON login_time BETWEEN win_start AND win_end
         GROUP BY ALL)"""

CHANNEL_COHORTS_SQL = f"""
WITH {_BASE},
members AS (SELECT user_id, channel_id, date AS cohort FROM players JOIN months ON reg_time BETWEEN win_start AND win_end),
cells AS (SELECT channel_id, cohort, m.date, m.win_end, count(*) AS players
          FROM members JOIN months m ON m.date >= cohort GROUP BY ALL),
pay AS (SELECT DISTINCT order_id, user_id, money, create_time, date FROM game_payments
        JOIN months ON create_time BETWEEN win_start AND win_end WHERE status = 1 AND channel = 1),
spent AS (SELECT c.channel_id, c.cohort, c.date, count(DISTINCT user_id) AS payers, sum(money) AS cents
          FROM cells c JOIN members USING (channel_id, cohort) JOIN pay p USING (user_id)
          WHERE p.date BETWEEN c.cohort AND c.date GROUP BY ALL),
active AS (SELECT m.channel_id, cohort, date, count(*) AS active FROM members m JOIN seen USING (user_id) GROUP BY ALL)
SELECT channel_id, cohort, date, players, coalesce(active, 0) AS active, coalesce(payers, 0) AS payers,
       CAST(coalesce(cents, 0) * 0.01 AS DECIMAL(18,2)) AS revenue
FROM cells LEFT JOIN spent USING (channel_id, cohort, date) LEFT JOIN active USING (channel_id, cohort, date)
"""

#: Exact, as the sketches are up to 16,384 players.
CHANNEL_RETENTION_SQL = f"""
WITH {_BASE}
SELECT a.channel_id, a.date, m.date AS later, count(DISTINCT a.user_id) AS players, count(b.user_id) AS retained
FROM seen a JOIN months m ON m.date > a.date LEFT JOIN seen b ON b.user_id = a.user_id AND b.date = m.date
GROUP BY ALL
"""

CHANNEL_MONTH_SETTLING_SQL = f"""
WITH {_BASE}
SELECT c.channel_id, m.date, count(*) FILTER (epoch_us(known_at) < (win_end + 1) * 1000000) AS at_close,
       count(user_id) AS login_count, max(known_at) AS final_at
FROM chans c CROSS JOIN months m LEFT JOIN seen s ON s.channel_id = c.channel_id AND s.date = m.date GROUP BY ALL
"""

CHANNEL_CREDIT_AUDIT_SQL = f"""
WITH {_BASE},
owners AS (SELECT DISTINCT username, channel_id FROM game_users WHERE username IS NOT NULL AND channel_id IS NOT NULL),
named AS (SELECT DISTINCT user_channel_id AS channel_id, date, username FROM game_roles
          JOIN months ON dabiao_time BETWEEN win_start AND win_end WHERE is_effective = 1 AND username IS NOT NULL),
split AS (SELECT channel_id, date, username, (channel_id, username) IN (SELECT (channel_id, username) FROM owners) AS own,
                 username IN (SELECT username FROM owners) AS known FROM named WHERE channel_id IS NOT NULL),
missed AS (SELECT o.channel_id, date, count(DISTINCT username) AS missed_num FROM owners o JOIN named n USING (username)
           WHERE (o.channel_id, date, username) NOT IN (SELECT (channel_id, date, username) FROM split) GROUP BY ALL)
SELECT c.channel_id, m.date, count(username) AS effective_num, count(*) FILTER (own) AS own_num,
       count(*) FILTER (known AND NOT own) AS other_num, count(*) FILTER (NOT known) AS unknown_num,
       coalesce(any_value(missed_num), 0) AS missed_num
FROM chans c CROSS JOIN months m LEFT JOIN split s ON s.channel_id = c.channel_id AND s.date = m.date
LEFT JOIN missed x ON x.channel_id = c.channel_id AND x.date = m.date GROUP BY ALL
"""

CHANNEL_PACE_SQL = """
WITH spans(prefix, win_start, win_end) AS (VALUES
  ('', epoch(TIMESTAMP '2020-02-29 16:00:00'), 1585627200),
  ('last_', epoch(TIMESTAMP '2020-01-31 16:00:00'), epoch(TIMESTAMP '2020-02-29 15:59:59'))),
players AS (SELECT user_id, channel_id, reg_time FROM game_users WHERE user_id IS NOT NULL),
pay AS (SELECT channel_id, prefix, sum(money) AS cents, count(DISTINCT user_id) AS payers FROM (
          SELECT DISTINCT order_id, user_id, money, prefix FROM game_payments
          JOIN spans ON create_time BETWEEN win_start AND win_end WHERE status = 1 AND channel = 1)
        JOIN players USING (user_id) GROUP BY ALL),
reg AS (SELECT channel_id, prefix, count(*) AS n FROM players JOIN spans ON reg_time BETWEEN win_start AND win_end GROUP BY ALL),
act AS (SELECT channel_id, prefix, count(DISTINCT user_id) AS n FROM play_logins
        JOIN spans ON login_time BETWEEN win_start AND win_end JOIN players USING (user_id) GROUP BY ALL),
whole AS (SELECT c.channel_id, s.prefix, CAST(coalesce(cents, 0) * 0.01 AS DECIMAL(18,2)) AS charge_sum,
                 coalesce(payers, 0) AS charge_num, coalesce(reg.n, 0) AS reg_num, coalesce(act.n, 0) AS login_count
          FROM channels c CROSS JOIN spans s
          LEFT JOIN pay ON pay.channel_id = c.channel_id AND pay.prefix = s.prefix
          LEFT JOIN reg ON reg.channel_id = c.channel_id AND reg.prefix = s.prefix
          LEFT JOIN act ON act.channel_id = c.channel_id AND act.prefix = s.prefix
          WHERE c.status > 0 AND c.channel_is_delete = 0 AND c.channel_id > 0)
SELECT a.channel_id, '2020-03' AS date, a.charge_sum, a.charge_num, a.reg_num, a.login_count,
       b.charge_sum, b.charge_num, b.reg_num, b.login_count
FROM whole a JOIN whole b ON a.channel_id = b.channel_id AND a.prefix = '' AND b.prefix = 'last_'
"""
