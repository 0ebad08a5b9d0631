"""Channel risk job: shared devices and IPs, one-login players and their characters.

One attributed login table feeds every output.  Counts per channel and
month go to the ``channel_risk`` table by upsert, never writing all-zero
rows; member rows of flagged devices and IPs are insert-only; covered
channels without players are reported as rejects and skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.functions.periods import date_time_of, month_windows, months_or_current, with_months
from chanscope.functions.scalars import cents_to_amount
from chanscope.operators import risk
from chanscope.operators.filters import attributed_users, drop_all_zero, report_channels
from chanscope.operators.joins import channels_without_users as _without_users
from chanscope.operators.joins import fill_metrics
from chanscope.operators.kpis import payer_months
from chanscope.plans.channel_month import build_channel_month
from chanscope.plans.common import REPORT_MONTHS, load
from chanscope.sources import sinks
from chanscope.staging import discard, stage

KEY = ["channel_id", "date"]
COUNTS = ["same_unique_flag_user_count", "same_ip_user_count", "one_login_user_count",
          "one_login_effective_user_count"]
DEVICE_MIN_USERS = 5
IP_MIN_USERS = 10
MIN_USERS = {"unique_flag": DEVICE_MIN_USERS, "ip": IP_MIN_USERS}
# The emulator build's device id and a carrier gateway's address, which unrelated players share.
COMMON_IDENTIFIERS = {"unique_flag": ["00000000-0000-0000-0000-000000000000"], "ip": ["203.0.113.45"]}


def _covered(tables, channel_id=None, limit=None):
    """Covered channels that have players, and the players of those channels."""
    chans = report_channels(tables["channels"], channel_id, limit)
    players = attributed_users(tables["game_users"]).join(chans, "channel_id", "left_semi")
    with_players = chans.join(players.select("channel_id"), "channel_id", "left_semi")
    return with_players, players


def build_channel_risk(tables: dict[str, DataFrame], months: Sequence[str], tz: str = "UTC",
                       channel_id: int | None = None, limit: int | None = None,
                       pairs: DataFrame | None = None) -> DataFrame:
    """The four risk counts per covered channel and month, all-zero rows omitted.

    ``pairs`` may hold the rows of :func:`risk.identifier_users`, or only those
    of flagged identifiers, shared with the member tables of a run.
    """
    windows = month_windows(list(months), 1, tz)
    chans, players = _covered(tables, channel_id, limit)
    logins = tables["play_logins"]
    if pairs is None:
        pairs = risk.identifier_users(logins, players, windows)
    shared = risk.flagged_from(pairs, MIN_USERS).groupBy(*KEY).agg(
        F.count_if(F.col("kind") == "unique_flag").alias("same_unique_flag_user_count"),
        F.count_if(F.col("kind") == "ip").alias("same_ip_user_count"))
    ones = risk.one_login_counts(risk.one_login_users(logins, players, windows), tables["game_roles"], windows)
    spine = with_months(chans, windows)
    out = fill_metrics(spine, [shared, ones], KEY,
                       {c: "bigint" for c in COUNTS})
    return drop_all_zero(out, COUNTS).select("channel_id", "date", "date_time", *COUNTS)


def channel_risk_report(spark: SparkSession, root: str,
                        months: Sequence[str] = REPORT_MONTHS, tz: str = "UTC",
                        channel_id: int | None = None, limit: int | None = None) -> DataFrame:
    """Monthly risk counts per active channel with players; all-zero rows omitted."""
    t = load(spark, root, "channels", "game_users", "play_logins", "game_roles")
    return build_channel_risk(t, months, tz, channel_id, limit)


def _members(spark, root, col, min_users, months=REPORT_MONTHS, tz="UTC"):
    t = load(spark, root, "channels", "game_users", "play_logins")
    windows = month_windows(list(months), 1, tz)
    _, players = _covered(t, None, None)
    m = risk.shared_members(t["play_logins"], players, col, windows, min_users)
    return m.select("channel_id", "date",
                    date_time_of(F.col("date"), windows).alias("date_time"),
                    "user_id", "username", col)


def shared_device_users(spark: SparkSession, root: str) -> DataFrame:
    """Every player of a device shared by at least five players of one channel."""
    return _members(spark, root, "unique_flag", DEVICE_MIN_USERS)


def shared_ip_users(spark: SparkSession, root: str) -> DataFrame:
    """Every player of an IP shared by at least ten players of one channel."""
    return _members(spark, root, "ip", IP_MIN_USERS)


def channels_without_users(spark: SparkSession, root: str) -> DataFrame:
    """Active channels that no player points at; the risk job skips them."""
    t = load(spark, root, "channels", "game_users")
    return _without_users(report_channels(t["channels"]), t["game_users"])


def _standalone_shared(spark, root, col, min_users):
    t = load(spark, root, "game_users", "play_logins")
    windows = month_windows(list(REPORT_MONTHS), 1, "UTC")
    return risk.shared_identifiers(t["play_logins"], attributed_users(t["game_users"]), col,
                                   windows, min_users).select("channel_id", "date", col,
                                                              "user_count")


def shared_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices used by at least five distinct players of one channel in a month."""
    return _standalone_shared(spark, root, "unique_flag", DEVICE_MIN_USERS)


def shared_ips(spark: SparkSession, root: str) -> DataFrame:
    """IPs used by at least ten distinct players of one channel in a month."""
    return _standalone_shared(spark, root, "ip", IP_MIN_USERS)


def one_login_users(spark: SparkSession, root: str) -> DataFrame:
    """Players with exactly one device-tagged login in a month, per channel."""
    t = load(spark, root, "game_users", "play_logins")
    windows = month_windows(list(REPORT_MONTHS), 1, "UTC")
    return risk.one_login_users(t["play_logins"], attributed_users(t["game_users"]), windows)


def player_rings(spark: SparkSession, root: str) -> DataFrame:
    """Players tied together by shared devices or IPs, across channels and months."""
    t = load(spark, root, "game_users", "play_logins")
    return risk.player_rings(t["play_logins"], attributed_users(t["game_users"]).select("user_id", "channel_id"),
                             COMMON_IDENTIFIERS)


def channel_shared_revenue(spark: SparkSession, root: str, months: Sequence[str] = REPORT_MONTHS,
                           tz: str = "UTC") -> DataFrame:
    """How much of each channel's monthly players and revenue comes from players on shared devices or IPs."""
    t = load(spark, root, "channels", "game_users", "game_payments", "play_logins")
    windows = month_windows(list(months), 1, tz)
    _, players = _covered(t)
    pairs = risk.identifier_users(t["play_logins"], players, windows)
    flagged = pairs.join(risk.flagged_from(pairs, MIN_USERS), ["channel_id", "date", "kind", "identifier"],
                         "left_semi").select("channel_id", "date", "kind", "user_id").distinct()
    spent = payer_months(t["game_payments"], {1: windows}).select("user_id", "date", "cents")
    by_kind = flagged.join(spent, ["user_id", "date"], "left").groupBy(*KEY).agg(*[
        column for kind, name in (("unique_flag", "device"), ("ip", "ip")) for column in (
            F.count_if(F.col("kind") == kind).alias(f"{name}_players"),
            cents_to_amount(F.sum(F.when(F.col("kind") == kind, F.col("cents")))).alias(f"{name}_charge_sum"))])
    whole = build_channel_month(t, months, 1, tz, metrics=["charge_sum", "login_count"])
    amount = "decimal(18,2)"
    return fill_metrics(whole.select(*KEY, "login_count", "charge_sum"), [by_kind], KEY, {
        "device_players": "bigint", "device_charge_sum": amount, "ip_players": "bigint", "ip_charge_sum": amount})


def run_channel_risk_job(tables: dict[str, DataFrame], out_root: str,
                         months: Sequence[str] | None = None, tz: str = "UTC",
                         channel_id: int | None = None, limit: int | None = None,
                         failed: str | None = None) -> dict[str, DataFrame]:
    """Write one run of the risk job under ``out_root``, by default for the current month of ``tz``.

    ``channel_risk`` is upserted (all-zero rows are never written, so an
    older non-zero row survives); member tables are insert-only.  Returns
    the run summary and the rejected channels.  Report rows that can't be
    written go to ``failed``, if given, with their error.
    """
    months = months_or_current(months, tz)
    windows = month_windows(list(months), 1, tz)
    _, players = _covered(tables, channel_id, limit)
    spark = tables["play_logins"].sparkSession
    every, staged = stage(risk.identifier_users(tables["play_logins"], players, windows), "risk-identifiers")
    # Few identifiers are flagged; the report and both member tables need the players of no others.
    flagged, listed = stage(risk.flagged_from(every, MIN_USERS), "risk-flagged")
    pairs, kept = stage(risk.users_of(every, flagged), "risk-flagged-users")
    discard(spark, staged)
    discard(spark, listed)
    report = build_channel_risk(tables, months, tz, channel_id, limit, pairs)
    summary = sinks.upsert(report, f"{out_root}/channel_risk", KEY, update_cols=COUNTS, rejects=failed)
    for col, name in (("unique_flag", "shared_device_users"), ("ip", "shared_ip_users")):
        members = risk.members_from(pairs, col, MIN_USERS[col])
        members = members.select("channel_id", "date",
                                 date_time_of(F.col("date"), windows).alias("date_time"),
                                 "user_id", "username", col)
        sinks.insert_missing(members, f"{out_root}/{name}", ["channel_id", "user_id", col, "date"],
                             partitions=months)
    discard(spark, kept)
    rejects = _without_users(report_channels(tables["channels"], channel_id, limit),
                             tables["game_users"])
    return {"summary": summary, "rejects": rejects}


def channel_risk_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Written, failed and total risk rows per month of one risk job run.

    The run writes fresh tables; all-zero rows are not written, so they do
    not appear in the totals.  The overall totals are on the row whose date
    is NULL.
    """
    from chanscope.session import scratch_path

    t = load(spark, root, "channels", "game_users", "play_logins", "game_roles")
    return run_channel_risk_job(t, scratch_path(spark, "risk-run"), REPORT_MONTHS)["summary"]


def risk_members_after_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Member tables after the run before late logins landed and the run after.

    Both runs insert only unseen keys, so the tables hold the union of both
    runs' members; ``identifier`` is the device or IP and ``kind`` says which.
    """
    from chanscope.session import scratch_path
    from chanscope.sources import sinks

    t = load(spark, root, "channels", "game_users", "play_logins", "game_roles")
    out_root = scratch_path(spark, "risk-members-rerun")
    early = dict(t)
    # 1593561600 is 2020-07-01 00:00:00 UTC.
    early["play_logins"] = t["play_logins"].filter(
        F.col("ingest_time") < F.timestamp_seconds(F.lit(1593561600)))
    run_channel_risk_job(early, out_root, REPORT_MONTHS)
    run_channel_risk_job(t, out_root, REPORT_MONTHS)
    base = "channel_id bigint, date string, date_time bigint, user_id bigint, username string"
    parts = [sinks.read_or_empty(spark, f"{out_root}/{name}", f"{base}, {col} string")
             .select("channel_id", "date", "date_time", "user_id", "username",
                     F.col(col).alias("identifier"), F.lit(kind).alias("kind"))
             for name, col, kind in (("shared_device_users", "unique_flag", "device"),
                                     ("shared_ip_users", "ip", "ip"))]
    return parts[0].unionByName(parts[1])


def channel_risk_rerun_late_logins(spark: SparkSession, root: str) -> DataFrame:
    """Risk table after a run before late logins landed and a run after them.

    Run 1 sees only logins ingested before 2020-07-01 UTC; run 2 sees all.
    Both write one fresh table, so keys that turned all-zero keep run 1's row.
    """
    from chanscope.session import scratch_path

    t = load(spark, root, "channels", "game_users", "play_logins", "game_roles")
    out_root = scratch_path(spark, "risk-rerun")
    early = dict(t)
    # 1593561600 is 2020-07-01 00:00:00 UTC.
    early["play_logins"] = t["play_logins"].filter(
        F.col("ingest_time") < F.timestamp_seconds(F.lit(1593561600)))
    run_channel_risk_job(early, out_root, REPORT_MONTHS)
    run_channel_risk_job(t, out_root, REPORT_MONTHS)
    schema = "channel_id bigint, date string, date_time bigint, " + ", ".join(
        f"{c} bigint" for c in COUNTS)
    return sinks.read_or_empty(spark, f"{out_root}/channel_risk", schema).select(
        "channel_id", "date", "date_time", *COUNTS)


# Reference SQL (DuckDB dialect) over the operator tables registered as views,
# for months 2019-01 to 2020-12 in UTC.  Used to test the Spark plans.
_BASE_CTE = """months AS (
  SELECT strftime(m, '%Y-%m') AS date, CAST(epoch(m) AS BIGINT) AS date_time,
         CAST(epoch(m) AS BIGINT) AS win_start,
         CAST(epoch(m + INTERVAL 1 MONTH) AS BIGINT) - 1 AS win_end
  FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 MONTH) AS t(m)),
players AS (SELECT user_id, channel_id, username FROM game_users
            WHERE user_id IS NOT NULL AND channel_id IS NOT NULL),
wl AS (SELECT DISTINCT l.login_id, l.user_id, l.username, l.unique_flag, l.ip, m.date
       FROM play_logins l JOIN months m ON l.login_time BETWEEN m.win_start AND m.win_end
       WHERE l.user_id IS NOT NULL)"""

SHARED_DEVICES_SQL = f"""
WITH {_BASE_CTE}
SELECT p.channel_id, wl.date, wl.unique_flag, COUNT(DISTINCT wl.user_id) AS user_count
FROM wl JOIN players p USING (user_id) WHERE wl.unique_flag IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT wl.user_id) >= 5
"""

SHARED_IPS_SQL = f"""
WITH {_BASE_CTE}
SELECT p.channel_id, wl.date, wl.ip, COUNT(DISTINCT wl.user_id) AS user_count
FROM wl JOIN players p USING (user_id) WHERE wl.ip IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT wl.user_id) >= 10
"""

ONE_LOGIN_USERS_SQL = f"""
WITH {_BASE_CTE}
SELECT p.channel_id, wl.date, wl.user_id, MAX(wl.username) AS username
FROM wl JOIN players p USING (user_id)
GROUP BY 1, 2, 3
HAVING COUNT(wl.unique_flag) = 1 AND MAX(wl.username) IS NOT NULL
"""

CHANNELS_WITHOUT_USERS_SQL = """
SELECT DISTINCT c.channel_id FROM channels c
WHERE c.status > 0 AND c.channel_is_delete = 0 AND c.channel_id > 0
  AND NOT EXISTS (SELECT 1 FROM game_users u WHERE u.channel_id = c.channel_id)
"""

_COVERED_CTE = f"""{_BASE_CTE},
chans AS (SELECT DISTINCT c.channel_id FROM channels c
          WHERE c.status > 0 AND c.channel_is_delete = 0 AND c.channel_id > 0
            AND EXISTS (SELECT 1 FROM players p WHERE p.channel_id = c.channel_id)),
cl AS (SELECT wl.*, p.channel_id, p.username AS player_name
       FROM wl JOIN players p USING (user_id) JOIN chans USING (channel_id))"""

SHARED_DEVICE_USERS_SQL = f"""
WITH {_COVERED_CTE},
flagged AS (SELECT channel_id, date, unique_flag FROM cl WHERE unique_flag IS NOT NULL
            GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT user_id) >= 5)
SELECT DISTINCT cl.channel_id, cl.date, m.date_time, cl.user_id, cl.player_name AS username,
       cl.unique_flag
FROM cl JOIN flagged USING (channel_id, date, unique_flag) JOIN months m USING (date)
"""

SHARED_IP_USERS_SQL = f"""
WITH {_COVERED_CTE},
flagged AS (SELECT channel_id, date, ip FROM cl WHERE ip IS NOT NULL
            GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT user_id) >= 10)
SELECT DISTINCT cl.channel_id, cl.date, m.date_time, cl.user_id, cl.player_name AS username,
       cl.ip
FROM cl JOIN flagged USING (channel_id, date, ip) JOIN months m USING (date)
"""

CHANNEL_RISK_REPORT_SQL = f"""
WITH {_COVERED_CTE},
dev AS (SELECT channel_id, date, COUNT(*) AS n FROM (
          SELECT channel_id, date, unique_flag FROM cl WHERE unique_flag IS NOT NULL
          GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT user_id) >= 5) GROUP BY 1, 2),
ipc AS (SELECT channel_id, date, COUNT(*) AS n FROM (
          SELECT channel_id, date, ip FROM cl WHERE ip IS NOT NULL
          GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT user_id) >= 10) GROUP BY 1, 2),
ones AS (SELECT channel_id, date, user_id, MAX(username) AS username FROM cl
         GROUP BY 1, 2, 3 HAVING COUNT(unique_flag) = 1 AND MAX(username) IS NOT NULL),
onec AS (SELECT channel_id, date, COUNT(*) AS n FROM ones GROUP BY 1, 2),
eff AS (SELECT o.channel_id, o.date, COUNT(DISTINCT r.role_id) AS n
        FROM ones o JOIN game_roles r ON r.username = o.username
        JOIN months m ON m.date = o.date AND r.dabiao_time BETWEEN m.win_start AND m.win_end
        WHERE r.is_effective = 1 GROUP BY 1, 2),
grid AS (SELECT c.channel_id, m.date, m.date_time,
                CAST(COALESCE(dev.n, 0) AS BIGINT) AS same_unique_flag_user_count,
                CAST(COALESCE(ipc.n, 0) AS BIGINT) AS same_ip_user_count,
                CAST(COALESCE(onec.n, 0) AS BIGINT) AS one_login_user_count,
                CAST(COALESCE(eff.n, 0) AS BIGINT) AS one_login_effective_user_count
         FROM chans c CROSS JOIN months m
         LEFT JOIN dev ON dev.channel_id = c.channel_id AND dev.date = m.date
         LEFT JOIN ipc ON ipc.channel_id = c.channel_id AND ipc.date = m.date
         LEFT JOIN onec ON onec.channel_id = c.channel_id AND onec.date = m.date
         LEFT JOIN eff ON eff.channel_id = c.channel_id AND eff.date = m.date)
SELECT * FROM grid
WHERE same_unique_flag_user_count + same_ip_user_count + one_login_user_count
      + one_login_effective_user_count > 0
"""

CHANNEL_SHARED_REVENUE_SQL = f"""
WITH {_BASE_CTE},
chans AS (SELECT channel_id FROM channels WHERE status > 0 AND channel_is_delete = 0 AND channel_id > 0),
used AS (SELECT DISTINCT p.channel_id, wl.date, wl.user_id, k.kind, k.value FROM wl JOIN players p USING (user_id),
         LATERAL (VALUES ('device', wl.unique_flag), ('ip', wl.ip)) k(kind, value) WHERE k.value IS NOT NULL),
flagged AS (SELECT channel_id, date, kind, value FROM used GROUP BY ALL
            HAVING count(*) >= CASE kind WHEN 'device' THEN 5 ELSE 10 END),
members AS (SELECT DISTINCT channel_id, date, kind, user_id FROM used SEMI JOIN flagged USING (channel_id, date, kind, value)),
spent AS (SELECT user_id, date, sum(money) AS cents FROM (
            SELECT DISTINCT order_id, user_id, money, date FROM game_payments
            JOIN months ON create_time BETWEEN win_start AND win_end WHERE status = 1 AND channel = 1) GROUP BY ALL),
shared AS (SELECT channel_id, date, count(*) FILTER (kind = 'device') AS dp, sum(cents) FILTER (kind = 'device') AS dc,
                  count(*) FILTER (kind = 'ip') AS ip, sum(cents) FILTER (kind = 'ip') AS ic
           FROM members LEFT JOIN spent USING (user_id, date) GROUP BY ALL),
act AS (SELECT channel_id, date, count(DISTINCT user_id) AS n FROM wl JOIN players USING (user_id) GROUP BY ALL),
rev AS (SELECT channel_id, date, sum(cents) AS cents FROM spent JOIN players USING (user_id) GROUP BY ALL)
SELECT c.channel_id, m.date, coalesce(act.n, 0) AS login_count,
       CAST(coalesce(rev.cents, 0) * 0.01 AS DECIMAL(18,2)) AS charge_sum, coalesce(dp, 0) AS device_players,
       CAST(coalesce(dc, 0) * 0.01 AS DECIMAL(18,2)) AS device_charge_sum, coalesce(ip, 0) AS ip_players,
       CAST(coalesce(ic, 0) * 0.01 AS DECIMAL(18,2)) AS ip_charge_sum
FROM chans c CROSS JOIN months m
LEFT JOIN act ON act.channel_id = c.channel_id AND act.date = m.date
LEFT JOIN rev ON rev.channel_id = c.channel_id AND rev.date = m.date
LEFT JOIN shared s ON s.channel_id = c.channel_id AND s.date = m.date
"""
