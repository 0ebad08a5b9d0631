"""Channel KPI report: nine monthly metrics for every covered channel.

One plan for all months: three fact aggregates and one player aggregate,
each reduced to ``(channel_id, date)`` grain, left-joined to the grid of
covered channels and requested months, so all-zero rows are written too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.periods import month_windows, months_or_current, with_months
from chanscope.operators import kpis
from chanscope.operators.filters import attributed_users, report_channels
from chanscope.operators.joins import fill_metrics
from chanscope.plans.common import REPORT_MONTHS, load

KEY = ["channel_id", "date"]
METRICS: dict[str, str] = {
    "charge_sum": "decimal(18,2)", "charge_num": "bigint",
    "new_charge_sum": "decimal(18,2)", "new_charge_num": "bigint",
    "reg_num": "bigint", "effective_num": "bigint", "effective_num130_149": "bigint",
    "login_count": "bigint", "new_login_count": "bigint",
}
REVENUE_METRICS = ["charge_sum", "charge_num"]


def build_channel_month(tables: dict[str, DataFrame], months: Sequence[str],
                        start_day: int | Sequence[int] = 1, tz: str = "UTC",
                        channel_id: int | None = None, limit: int | None = None,
                        metrics: Sequence[str] = tuple(METRICS)) -> DataFrame:
    """The KPI report over already-loaded tables.

    ``channel_id`` replaces the active-channel filter; ``limit`` keeps the
    first n covered channels by id.  ``metrics`` may restrict the columns
    (the revenue slice needs only payments and players).  Several start days
    are computed in one pass over the facts and add a ``start_day`` column.
    """
    days = [start_day] if isinstance(start_day, int) else list(start_day)
    sets = {d: month_windows(list(months), d, tz) for d in days}
    chans = report_channels(tables["channels"], channel_id, limit)
    spine = with_months(chans, sets[days[0]], days)
    # Only players of covered channels matter; the channel list is a small
    # dimension, so this semi-join prunes the player side before the fact joins.
    players = attributed_users(tables["game_users"]).join(chans, "channel_id", "left_semi")
    wanted = set(metrics)
    parts = []
    if wanted & {"charge_sum", "charge_num", "new_charge_sum", "new_charge_num"}:
        parts.append(kpis.channel_revenue(tables["game_payments"], players, sets))
    if "reg_num" in wanted:
        parts.append(kpis.registrations(players, sets))
    if wanted & {"effective_num", "effective_num130_149"}:
        roles = tables["game_roles"].join(
            chans.withColumnRenamed("channel_id", "user_channel_id"), "user_channel_id",
            "left_semi")
        parts.append(kpis.effective_users(roles, sets))
    if wanted & {"login_count", "new_login_count"}:
        parts.append(kpis.active_users(tables["play_logins"], players, sets))
    zeros = {m: t for m, t in METRICS.items() if m in wanted}
    keys = ["start_day", *KEY]
    parts = [p.select(F.col("start_day").cast("int").alias("start_day"), *KEY,
                      *[c for c in p.columns if c in zeros]) for p in parts]
    out = fill_metrics(spine, parts, keys, zeros)
    cols = ["channel_id", "date", "date_time", *zeros]
    if isinstance(start_day, int):
        return out.select(*cols)
    return out.select("start_day", *cols)


def channel_month_report(spark: SparkSession, root: str,
                         months: Sequence[str] = REPORT_MONTHS, start_day: int = 1,
                         tz: str = "UTC", channel_id: int | None = None,
                         limit: int | None = None) -> DataFrame:
    """Monthly KPIs per active channel (all-zero rows included)."""
    t = load(spark, root, "channels", "game_users", "game_payments", "game_roles",
             "play_logins")
    return build_channel_month(t, months, start_day, tz, channel_id, limit)


def channel_revenue(spark: SparkSession, root: str,
                    months: Sequence[str] = REPORT_MONTHS, tz: str = "UTC") -> DataFrame:
    """What each active channel earned each month and from how many payers."""
    t = load(spark, root, "channels", "game_users", "game_payments")
    return build_channel_month(t, months, 1, tz, metrics=REVENUE_METRICS)


def channel_month_offset_reports(spark: SparkSession, root: str,
                                 months: Sequence[str] = REPORT_MONTHS,
                                 start_days: Sequence[int] = (7, 10),
                                 tz: str = "UTC") -> DataFrame:
    """The KPI report for windows starting on later days, one block per start day.

    All start days share one scan of each fact table.
    """
    t = load(spark, root, "channels", "game_users", "game_payments", "game_roles",
             "play_logins")
    return build_channel_month(t, months, list(start_days), tz)


# Reference SQL (DuckDB dialect) over the operator tables registered as views:
# the standard months 2019-01 to 2020-12 in UTC.  Used to test the Spark plan.
_MONTHS_CTE = """months AS (
  SELECT strftime(m, '%Y-%m') AS date, CAST(epoch(m) AS BIGINT) AS date_time,
         CAST(epoch(m + INTERVAL (START_DAY - 1) DAY) AS BIGINT) AS win_start,
         CAST(epoch(m + INTERVAL 1 MONTH) AS BIGINT) - 1 AS win_end
  FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 MONTH) AS t(m))"""

CHANNEL_REVENUE_SQL = f"""
WITH {_MONTHS_CTE.replace("START_DAY", "1")},
chans AS (SELECT DISTINCT channel_id FROM channels
          WHERE status > 0 AND channel_is_delete = 0 AND channel_id > 0),
players AS (SELECT user_id, channel_id FROM game_users
            WHERE user_id IS NOT NULL AND channel_id IS NOT NULL),
pay AS (SELECT DISTINCT g.order_id, g.user_id, g.money, m.date, p.channel_id
        FROM game_payments g JOIN players p USING (user_id)
        JOIN months m ON g.create_time BETWEEN m.win_start AND m.win_end
        WHERE g.status = 1 AND g.channel = 1),
rev AS (SELECT channel_id, date, SUM(money) AS cents, COUNT(DISTINCT user_id) AS payers
        FROM pay GROUP BY 1, 2)
SELECT c.channel_id, m.date, m.date_time,
       CAST(CAST(COALESCE(rev.cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS charge_sum,
       CAST(COALESCE(rev.payers, 0) AS BIGINT) AS charge_num
FROM chans c CROSS JOIN months m
LEFT JOIN rev ON rev.channel_id = c.channel_id AND rev.date = m.date
"""

_REPORT_TEMPLATE = f"""
WITH {_MONTHS_CTE},
chans AS (SELECT DISTINCT channel_id FROM channels
          WHERE status > 0 AND channel_is_delete = 0 AND channel_id > 0),
players AS (SELECT user_id, channel_id, reg_time FROM game_users
            WHERE user_id IS NOT NULL AND channel_id IS NOT NULL),
pay AS (SELECT DISTINCT g.order_id, g.user_id, g.money, m.date, p.channel_id,
               p.reg_time BETWEEN m.win_start AND m.win_end AS is_new
        FROM game_payments g JOIN players p USING (user_id)
        JOIN months m ON g.create_time BETWEEN m.win_start AND m.win_end
        WHERE g.status = 1 AND g.channel = 1),
rev AS (SELECT channel_id, date, SUM(money) AS cents, COUNT(DISTINCT user_id) AS payers,
               SUM(CASE WHEN is_new THEN money END) AS new_cents,
               COUNT(DISTINCT CASE WHEN is_new THEN user_id END) AS new_payers
        FROM pay GROUP BY 1, 2),
reg AS (SELECT p.channel_id, m.date, COUNT(*) AS reg_num
        FROM players p JOIN months m ON p.reg_time BETWEEN m.win_start AND m.win_end
        GROUP BY 1, 2),
eff AS (SELECT r.user_channel_id AS channel_id, m.date,
               COUNT(DISTINCT r.username) AS effective_num,
               COUNT(DISTINCT CASE WHEN r.level BETWEEN 130 AND 149 THEN r.username END)
                 AS effective_band
        FROM game_roles r JOIN months m ON r.dabiao_time BETWEEN m.win_start AND m.win_end
        WHERE r.is_effective = 1 AND r.username IS NOT NULL
        GROUP BY 1, 2),
act AS (SELECT p.channel_id, m.date, COUNT(DISTINCT l.user_id) AS login_count,
               COUNT(DISTINCT CASE WHEN p.reg_time BETWEEN m.win_start AND m.win_end
                                   THEN l.user_id END) AS new_login_count
        FROM play_logins l JOIN players p USING (user_id)
        JOIN months m ON l.login_time BETWEEN m.win_start AND m.win_end
        GROUP BY 1, 2)
SELECT c.channel_id, m.date, m.date_time,
       CAST(CAST(COALESCE(rev.cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS charge_sum,
       CAST(COALESCE(rev.payers, 0) AS BIGINT) AS charge_num,
       CAST(CAST(COALESCE(rev.new_cents, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
         AS new_charge_sum,
       CAST(COALESCE(rev.new_payers, 0) AS BIGINT) AS new_charge_num,
       CAST(COALESCE(reg.reg_num, 0) AS BIGINT) AS reg_num,
       CAST(COALESCE(eff.effective_num, 0) AS BIGINT) AS effective_num,
       CAST(COALESCE(eff.effective_band, 0) AS BIGINT) AS effective_num130_149,
       CAST(COALESCE(act.login_count, 0) AS BIGINT) AS login_count,
       CAST(COALESCE(act.new_login_count, 0) AS BIGINT) AS new_login_count
FROM chans c CROSS JOIN months m
LEFT JOIN rev ON rev.channel_id = c.channel_id AND rev.date = m.date
LEFT JOIN reg ON reg.channel_id = c.channel_id AND reg.date = m.date
LEFT JOIN eff ON eff.channel_id = c.channel_id AND eff.date = m.date
LEFT JOIN act ON act.channel_id = c.channel_id AND act.date = m.date
"""


def run_channel_month_job(tables: dict[str, DataFrame], target: str, months: Sequence[str] | None = None,
                          start_day: int = 1, tz: str = "UTC", channel_id: int | None = None,
                          limit: int | None = None, rejects: str | None = None) -> DataFrame:
    """Compute the KPI report and upsert it into ``target``; returns the run summary.

    Without ``months``, the current month of ``tz`` is reported.  Rows that
    can't be written go to ``rejects``, if given, with their error.
    """
    from chanscope.sources import sinks

    report = build_channel_month(tables, months_or_current(months, tz), start_day, tz, channel_id, limit)
    return sinks.upsert(report, target, KEY, update_cols=list(METRICS), rejects=rejects)


def channel_month_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Written, failed and total report rows per month of one KPI job run.

    The run upserts the standard report into a fresh table; the overall
    totals are on the row whose date is NULL.
    """
    from chanscope.session import scratch_path

    t = load(spark, root, "channels", "game_users", "game_payments", "game_roles",
             "play_logins")
    return run_channel_month_job(t, scratch_path(spark, "channel-month-run"), REPORT_MONTHS)


def report_table(root: str, start_day: int) -> str:
    """Each start day has its own report table: full months, from day 7, from day 10."""
    return f"{root}/channel_month" if start_day == 1 else f"{root}/channel_month_day{start_day}"


def run_offset_reports(tables: dict[str, DataFrame], out_root: str, months: Sequence[str] | None = None,
                       start_days: Sequence[int] = (1, 7, 10), tz: str = "UTC",
                       channel_id: int | None = None,
                       limit: int | None = None) -> dict[int, DataFrame]:
    """Upsert the KPI report of every start day into its own table; returns the summaries."""
    return {d: run_channel_month_job(tables, report_table(out_root, d), months, d, tz,
                                     channel_id, limit) for d in start_days}


def busiest_channel(users: DataFrame) -> int | None:
    """The channel id held by the most player rows (ties: smallest id)."""
    top = (users.filter(F.col("channel_id").isNotNull()).groupBy("channel_id").count()
           .orderBy(F.desc("count"), F.asc("channel_id")).limit(1).collect())
    return top[0]["channel_id"] if top else None


def channel_month_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Report table after two overlapping runs, the second for one channel only.

    Run 1: 2019-01 to 2020-06, all active channels.  Run 2: 2020-01 to
    2020-12 for the busiest channel.  Both upsert into one fresh table.
    """
    from chanscope.functions.periods import month_range
    from chanscope.session import scratch_path
    from chanscope.sources import sinks

    t = load(spark, root, "channels", "game_users", "game_payments", "game_roles",
             "play_logins")
    target = scratch_path(spark, "channel-month-rerun")
    run_channel_month_job(t, target, month_range("2019-01", "2020-06"))
    run_channel_month_job(t, target, month_range("2020-01", "2020-12"),
                          channel_id=busiest_channel(t["game_users"]))
    schema = "channel_id bigint, date string, date_time bigint, " + ", ".join(
        f"{m} {t}" for m, t in METRICS.items())
    return sinks.read_or_empty(spark, target, schema).select(
        "channel_id", "date", "date_time", *METRICS)
CHANNEL_MONTH_REPORT_SQL = _REPORT_TEMPLATE.replace("START_DAY", "1")

CHANNEL_MONTH_OFFSET_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({d} AS INTEGER) AS start_day, * FROM ({_REPORT_TEMPLATE.replace('START_DAY', str(d))})"
    for d in (7, 10))


def channel_month_report_utc8(spark: SparkSession, root: str) -> DataFrame:
    """The monthly KPI report with months as the operator counts them, in China's time zone."""
    return channel_month_report(spark, root, tz="Asia/Shanghai")
