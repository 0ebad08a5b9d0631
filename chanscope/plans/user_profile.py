"""Per-player jobs: device profile, identifier lists, slices and first-login delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanscope.functions.periods import date_time_of, month_windows, months_or_current, with_months
from chanscope.functions.scalars import format_duration
from chanscope.operators import identifiers as ident
from chanscope.operators import risk
from chanscope.operators.filters import active_channels as _active
from chanscope.operators.filters import attributed_users
from chanscope.operators.filters import first_channels as _first
from chanscope.operators.sampling import ordered_index
from chanscope.plans.common import REPORT_AS_OF, REPORT_MONTHS, load, players
from chanscope.sources import sinks

# The device id of the emulator build that many players share.
EMULATOR_DEVICE = "00000000-0000-0000-0000-000000000000"
PAGE_SIZE = 1000
DAY = 86400


def build_user_device(tables: dict[str, DataFrame], months: Sequence[str], tz: str = "UTC",
                      as_of: int = REPORT_AS_OF) -> DataFrame:
    """Device-tagged and top-device login counts per player and month."""
    windows = month_windows(list(months), 1, tz)
    counts = risk.device_login_counts(tables["play_logins"], windows)
    p = attributed_users(tables["game_users"]).select("user_id", "channel_id")
    return counts.join(p, "user_id").select(
        "channel_id", "date", date_time_of(F.col("date"), windows).alias("date_time"),
        "user_id", "same_unique_flag_count",
        "unique_flag_count", F.lit(as_of).cast("bigint").alias("update_time"))


def user_device_report(spark: SparkSession, root: str, months: Sequence[str] = REPORT_MONTHS,
                       tz: str = "UTC", as_of: int = REPORT_AS_OF) -> DataFrame:
    """Per player and month: device-tagged logins and logins on the top device."""
    return build_user_device(load(spark, root, "game_users", "play_logins"), months, tz, as_of)


def run_user_device_job(tables: dict[str, DataFrame], target: str,
                        months: Sequence[str] | None = None, tz: str = "UTC",
                        as_of: int = REPORT_AS_OF, after_user_id: int | None = None,
                        rejects: str | None = None) -> DataFrame:
    """Upsert the per-user profile into ``target``; resume after a player id if given.

    Without ``months``, the current month of ``tz`` is reported.  Rows that
    can't be written go to ``rejects``, if given, with their error.

    Resuming only narrows the players processed, so a run split at any
    player id leaves the same final table as one full run.
    """
    t = dict(tables)
    if after_user_id is not None:
        t["game_users"] = t["game_users"].filter(F.col("user_id") > F.lit(after_user_id))
    return sinks.upsert(build_user_device(t, months_or_current(months, tz), tz, as_of), target,
                        ["channel_id", "user_id", "date"],
                        update_cols=["same_unique_flag_count", "unique_flag_count",
                                     "update_time"], rejects=rejects)


def user_device_resumed(spark: SparkSession, root: str) -> DataFrame:
    """The per-user profile table after a run stopped at the middle player id and resumed.

    The first run covers players up to the median id, the second resumes
    after it; the final table equals one full run.
    """
    from chanscope.session import scratch_path
    from chanscope.sources import sinks

    t = load(spark, root, "game_users", "play_logins")
    cut = (attributed_users(t["game_users"]).agg(
        F.percentile_approx("user_id", 0.5).alias("m")).collect()[0]["m"])
    target = scratch_path(spark, "user-device-resume")
    if cut is not None:
        first = dict(t)
        first["game_users"] = t["game_users"].filter(F.col("user_id") <= F.lit(cut))
        run_user_device_job(first, target, REPORT_MONTHS)
    run_user_device_job(t, target, REPORT_MONTHS, after_user_id=cut)
    cols = ["channel_id", "date", "date_time", "user_id", "same_unique_flag_count",
            "unique_flag_count", "update_time"]
    schema = ("channel_id bigint, date string, date_time bigint, user_id bigint, "
              "same_unique_flag_count bigint, unique_flag_count bigint, update_time bigint")
    return sinks.read_or_empty(spark, target, schema).select(*cols)


def player_pages(users: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Every player with a ``page`` of ``size`` players in id order, from 1, and the page's ids ``first_id`` and ``last_id``.

    Ids have gaps, so pages are cut by place and not by id.
    """
    placed = ordered_index(attributed_users(users).select("user_id").distinct(), ["user_id"]).select(
        "user_id", (F.floor(F.col("idx") / size) + 1).alias("page"))
    bounds = placed.groupBy("page").agg(F.min("user_id").alias("first_id"), F.max("user_id").alias("last_id"))
    return placed.join(bounds, "page")


def user_device_pages(spark: SparkSession, root: str) -> DataFrame:
    """What each page of a thousand players adds to the per-player device report."""
    t = load(spark, root, "game_users", "play_logins")
    rows = build_user_device(t, REPORT_MONTHS).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("unique_flag_count").alias("flags"))
    return player_pages(t["game_users"]).join(rows, "user_id", "left").groupBy("page", "first_id", "last_id").agg(
        F.count(F.lit(1)).alias("players"), F.coalesce(F.sum("rows"), F.lit(0)).alias("report_rows"),
        F.coalesce(F.sum("flags"), F.lit(0)).alias("unique_flag_count"))


def run_user_device_page(tables: dict[str, DataFrame], target: str, first_id: int, last_id: int, **options) -> DataFrame:
    """Run the per-player job for one page; only players and logins in its id range are read.

    ``options`` are those of :func:`run_user_device_job`.  A page can run again
    alone, and all pages together leave what one full run leaves.
    """
    inside = F.col("user_id").between(first_id, last_id)
    return run_user_device_job(tables | {n: tables[n].where(inside) for n in ("game_users", "play_logins")}, target,
                               **options)


def user_device_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Written, failed and total rows per month of one per-user profile run."""
    from chanscope.session import scratch_path

    t = load(spark, root, "game_users", "play_logins")
    return run_user_device_job(t, scratch_path(spark, "user-device-run"), REPORT_MONTHS)


def user_identifiers(spark: SparkSession, root: str, months: Sequence[str] = REPORT_MONTHS,
                     tz: str = "UTC") -> DataFrame:
    """Every player and month with the sorted device and IP lists (repeats kept).

    Device and IP counts meet in one aggregation per player and month, so
    the player-by-month grid needs a single join.
    """
    t = load(spark, root, "game_users", "play_logins")
    windows = month_windows(list(months), 1, tz)
    p = attributed_users(t["game_users"]).select("user_id")
    kinds = [ident.identifier_counts(t["play_logins"], p, col, windows)
             .withColumn("kind", F.lit(col)) for col in ("unique_flag", "ip")]
    counts = kinds[0].unionByName(kinds[1])
    lists = counts.groupBy("user_id", "date").agg(
        ident.expand_counts(where=F.col("kind") == "unique_flag").alias("devices"),
        ident.expand_counts(where=F.col("kind") == "ip").alias("ips"))
    grid = with_months(p, windows).drop("date_time")
    empty = F.array().cast("array<string>")
    return (grid.join(lists, ["user_id", "date"], "left")
                .select("user_id", "date", F.coalesce("devices", empty).alias("devices"),
                        F.coalesce("ips", empty).alias("ips")))


def identifier_overlap_months(spark: SparkSession, root: str,
                              months: Sequence[str] = REPORT_MONTHS) -> DataFrame:
    """Per player and month, the IPs also used in the previous month."""
    t = load(spark, root, "game_users", "play_logins")
    windows = month_windows(list(months), 1, "UTC")
    counts = ident.identifier_counts(t["play_logins"], attributed_users(t["game_users"]), "ip",
                                     windows)
    return ident.overlap_with_previous(counts)


def users_with_identifier(spark: SparkSession, root: str,
                          value: str = EMULATOR_DEVICE) -> DataFrame:
    """Player-months that logged in with one given device id, and how often."""
    t = load(spark, root, "game_users", "play_logins")
    windows = month_windows(list(REPORT_MONTHS), 1, "UTC")
    counts = ident.identifier_counts(t["play_logins"], attributed_users(t["game_users"]),
                                     "unique_flag", windows)
    return counts.filter(F.col("value") == F.lit(value)).select(
        "user_id", "date", F.col("n").alias("n_logins"))


def user_slice(users: DataFrame, offset: int = 0, n: int = PAGE_SIZE,
               descending: bool = True) -> DataFrame:
    """A range of players ordered by id, with their 1-based rank (top-k, no full sort)."""
    order = F.col("user_id").desc() if descending else F.col("user_id").asc()
    top = attributed_users(users).orderBy(order).offset(offset).limit(n) if offset else \
        attributed_users(users).orderBy(order).limit(n)
    return top.select((F.row_number().over(Window.orderBy(order)) + F.lit(offset))
                      .cast("bigint").alias("rank"), "user_id", "username", "channel_id",
                      "reg_time")


def user_slice_top(spark: SparkSession, root: str) -> DataFrame:
    """The thousand players with the highest ids."""
    return user_slice(load(spark, root, "game_users")["game_users"], 0, PAGE_SIZE, True)


def user_total_pages(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Number of players and of pages of ``page_size`` players, rounded up."""
    total = players(spark, root).agg(F.count_distinct("user_id").alias("user_total"))
    return total.select("user_total",
                        F.ceil(F.col("user_total") / F.lit(page_size)).cast("bigint")
                        .alias("pages"))


def first_channels(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n active channels by id."""
    return _first(_active(load(spark, root, "channels")["channels"]), n)


def active_channels(spark: SparkSession, root: str, channel_id: int | None = None) -> DataFrame:
    """Channels the reports cover, or one explicitly named channel."""
    ch = _active(load(spark, root, "channels")["channels"], channel_id)
    return ch.select("channel_id", "status", "channel_is_delete", "channel_name")


def first_login_delay(spark: SparkSession, root: str) -> DataFrame:
    """Seconds (and H:M:S) from registration to the first login at or after it.

    Logins are first reduced to the earliest login per player and day, so a
    player with millions of logins brings at most one row per day to the
    join.  Only the registration day needs raw login times: logins earlier
    that day do not count, so that one day is resolved exactly from the
    player's logins of that day alone.
    """
    t = load(spark, root, "game_users", "play_logins")
    users = t["game_users"].filter(F.col("reg_time").isNotNull()).select(
        "user_id", "reg_time", F.floor(F.col("reg_time") / DAY).alias("reg_day"))
    lg = (t["play_logins"].filter(F.col("user_id").isNotNull() & F.col("login_time").isNotNull())
          .select("user_id", "login_time", F.floor(F.col("login_time") / DAY).alias("day")))
    daily = lg.groupBy("user_id", "day").agg(F.min("login_time").alias("first_t"))
    later = (users.join(daily, "user_id").filter(F.col("day") > F.col("reg_day"))
             .groupBy("user_id").agg(F.min("first_t").alias("t_later")))
    same_day = (users.join(lg.withColumnRenamed("day", "reg_day"), ["user_id", "reg_day"])
                .filter(F.col("login_time") >= F.col("reg_time"))
                .groupBy("user_id").agg(F.min("login_time").alias("t_same")))
    first = (users.join(same_day, "user_id", "left").join(later, "user_id", "left")
             .select("user_id", "reg_time", F.coalesce("t_same", "t_later").alias("first_login"))
             .filter(F.col("first_login").isNotNull()))
    delay = (F.col("first_login") - F.col("reg_time")).cast("bigint")
    return first.select("user_id", delay.alias("delay_seconds"),
                        format_duration(delay).alias("delay_text"))


# Reference SQL (DuckDB dialect) over the operator tables registered as views,
# for months 2019-01 to 2020-12 in UTC.  Used to test the Spark plans.
_BASE_CTE = """months AS (
  SELECT strftime(m, '%Y-%m') AS date, CAST(epoch(m) AS BIGINT) AS date_time,
         CAST(epoch(m) AS BIGINT) AS win_start,
         CAST(epoch(m + INTERVAL 1 MONTH) AS BIGINT) - 1 AS win_end
  FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 MONTH) AS t(m)),
players AS (SELECT user_id, channel_id, username FROM game_users
            WHERE user_id IS NOT NULL AND channel_id IS NOT NULL),
wl AS (SELECT DISTINCT l.login_id, l.user_id, l.unique_flag, l.ip, m.date
       FROM play_logins l JOIN months m ON l.login_time BETWEEN m.win_start AND m.win_end
       WHERE l.user_id IS NOT NULL)"""

USER_DEVICE_REPORT_SQL = f"""
WITH {_BASE_CTE},
per_dev AS (SELECT user_id, date, unique_flag, COUNT(*) AS n FROM wl GROUP BY 1, 2, 3)
SELECT p.channel_id, d.date, m.date_time, d.user_id,
       CAST(COALESCE(MAX(CASE WHEN d.unique_flag IS NOT NULL THEN d.n END), 0) AS BIGINT)
         AS same_unique_flag_count,
       CAST(COALESCE(SUM(CASE WHEN d.unique_flag IS NOT NULL THEN d.n END), 0) AS BIGINT)
         AS unique_flag_count,
       CAST(1609459200 AS BIGINT) AS update_time
FROM per_dev d JOIN players p USING (user_id) JOIN months m USING (date)
GROUP BY p.channel_id, d.date, m.date_time, d.user_id
"""

USER_IDENTIFIERS_SQL = f"""
WITH {_BASE_CTE},
dev AS (SELECT user_id, date, list_sort(list(unique_flag)) AS devices FROM wl
        WHERE unique_flag IS NOT NULL GROUP BY 1, 2),
ipl AS (SELECT user_id, date, list_sort(list(ip)) AS ips FROM wl
        WHERE ip IS NOT NULL GROUP BY 1, 2)
SELECT p.user_id, m.date, COALESCE(dev.devices, []) AS devices, COALESCE(ipl.ips, []) AS ips
FROM players p CROSS JOIN months m
LEFT JOIN dev ON dev.user_id = p.user_id AND dev.date = m.date
LEFT JOIN ipl ON ipl.user_id = p.user_id AND ipl.date = m.date
"""

IDENTIFIER_OVERLAP_MONTHS_SQL = f"""
WITH {_BASE_CTE},
ipl AS (SELECT user_id, date, list_sort(list(ip)) AS ips FROM wl
        WHERE ip IS NOT NULL AND user_id IN (SELECT user_id FROM players) GROUP BY 1, 2),
pairs AS (SELECT b.user_id, b.date, a.ips AS a, b.ips AS b FROM ipl b JOIN ipl a
          ON a.user_id = b.user_id
         AND a.date = strftime(CAST(b.date || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'))
SELECT user_id, date,
       CASE WHEN len(a) > len(b) THEN list_filter(a, lambda x: list_contains(b, x))
            ELSE list_filter(b, lambda x: list_contains(a, x)) END AS overlap
FROM pairs
"""

USERS_WITH_IDENTIFIER_SQL = f"""
WITH {_BASE_CTE}
SELECT wl.user_id, wl.date, COUNT(*) AS n_logins FROM wl
WHERE wl.unique_flag = '00000000-0000-0000-0000-000000000000'
  AND wl.user_id IN (SELECT user_id FROM players)
GROUP BY 1, 2
"""

USER_SLICE_TOP_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY user_id DESC) AS BIGINT) AS rank,
       user_id, username, channel_id, reg_time
FROM game_users WHERE user_id IS NOT NULL AND channel_id IS NOT NULL
ORDER BY user_id DESC LIMIT 1000
"""

USER_TOTAL_PAGES_SQL = """
SELECT CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_total,
       CAST(CEIL(COUNT(DISTINCT user_id) / 1000.0) AS BIGINT) AS pages
FROM game_users WHERE user_id IS NOT NULL AND channel_id IS NOT NULL
"""

FIRST_CHANNELS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY channel_id) AS BIGINT) AS rank, channel_id
FROM channels WHERE status > 0 AND channel_is_delete = 0 AND channel_id > 0
ORDER BY channel_id LIMIT 10
"""

ACTIVE_CHANNELS_SQL = """
SELECT channel_id, status, channel_is_delete, channel_name FROM channels
WHERE status > 0 AND channel_is_delete = 0 AND channel_id > 0
"""

FIRST_LOGIN_DELAY_SQL = """
SELECT u.user_id, CAST(MIN(l.login_time) - u.reg_time AS BIGINT) AS delay_seconds,
       CAST((MIN(l.login_time) - u.reg_time) // 3600 AS VARCHAR) || ':' ||
       CAST(((MIN(l.login_time) - u.reg_time) % 3600) // 60 AS VARCHAR) || ':' ||
       CAST((MIN(l.login_time) - u.reg_time) % 60 AS VARCHAR) AS delay_text
FROM game_users u JOIN play_logins l ON l.user_id = u.user_id AND l.login_time >= u.reg_time
WHERE u.reg_time IS NOT NULL
GROUP BY u.user_id, u.reg_time
"""

USER_DEVICE_PAGES_SQL = f"""
WITH placed AS (SELECT user_id, (ROW_NUMBER() OVER (ORDER BY user_id) - 1) // 1000 + 1 AS page FROM game_users
                WHERE user_id IS NOT NULL AND channel_id IS NOT NULL),
report AS ({USER_DEVICE_REPORT_SQL})
SELECT page, min(p.user_id), max(p.user_id), count(DISTINCT p.user_id), count(r.user_id),
       CAST(coalesce(sum(unique_flag_count), 0) AS BIGINT)
FROM placed p LEFT JOIN report r ON r.user_id = p.user_id GROUP BY page
"""
