"""Cohorts, retention, pace, late counts, credited characters, shared revenue and player rings."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chanscope.functions.periods import current_month
from chanscope.operators import risk
from chanscope.operators.components import connected_components
from chanscope.plans import channel_players as cp
from chanscope.plans import channel_risk as cr
from chanscope.plans.channel_month import channel_month_report
from chanscope.plans.common import load
from tests.oracle import assert_same

CASES = [
    (cp.channel_cohorts, cp.CHANNEL_COHORTS_SQL),
    (cp.channel_retention, cp.CHANNEL_RETENTION_SQL),
    (cp.channel_pace, cp.CHANNEL_PACE_SQL),
    (cp.channel_month_settling, cp.CHANNEL_MONTH_SETTLING_SQL),
    (cp.channel_credit_audit, cp.CHANNEL_CREDIT_AUDIT_SQL),
    (cr.channel_shared_revenue, cr.CHANNEL_SHARED_REVENUE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, odd_root, fn, sql):
    assert assert_same(fn(spark, root), sql, root)
    assert assert_same(fn(spark, odd_root), sql, odd_root)


def test_first_month_of_a_cohort_equals_the_kpi_report(spark, root):
    cohorts = cp.channel_cohorts(spark, root).where("date = cohort")
    report = channel_month_report(spark, root)
    both = cohorts.join(report, ["channel_id", "date"])
    assert both.count() == cohorts.count() == report.where("reg_num > 0").count()
    assert both.where("players <> reg_num or active <> new_login_count or payers <> new_charge_num "
                      "or revenue <> new_charge_sum").count() == 0


def test_activity_refresh_reads_and_writes_given_months_only(spark, small_root, tmp_path):
    t = load(spark, small_root, "channels", "game_users", "play_logins")
    target, months = str(tmp_path / "activity"), ["2020-01", "2020-02", "2020-03"]
    cp.refresh_activity(t, target, months)
    before = {r["date"]: r["n"] for r in spark.read.parquet(target).groupBy("date").agg(F.sum("players").alias("n")).collect()}
    # Keep one player's logins: a refresh of March then changes March alone.
    one = t["play_logins"].join(t["game_users"].where("channel_id is not null"), "user_id").where(
        "login_time between 1583020800 and 1585699199").select("user_id").limit(1)
    cp.refresh_activity(t | {"play_logins": t["play_logins"].join(one, "user_id", "left_semi")}, target, ["2020-03"])
    after = {r["date"]: r["n"] for r in spark.read.parquet(target).groupBy("date").agg(F.sum("players").alias("n")).collect()}
    assert {m: after[m] for m in months[:2]} == {m: before[m] for m in months[:2]}
    assert after["2020-03"] == 1 < before["2020-03"]


def test_large_sketches_stay_within_their_error(spark):
    ids = spark.range(120_000).select(F.lit(1).alias("channel_id"), F.col("id").alias("user_id"))
    months = ids.where("id < 80000").withColumn("date", F.lit("2020-01")).union(
        ids.where("id >= 50000").withColumn("date", F.lit("2020-02")))
    activity = months.groupBy("channel_id", "date").agg(
        F.count(F.lit(1)).alias("players"), F.theta_sketch_agg("user_id", cp.SKETCH_SIZE).alias("sketch"))
    row = cp.retention(activity, ids.select("channel_id").distinct(), ["2020-01", "2020-02"]).collect()
    assert len(row) == 1 and abs(row[0]["retained"] - 30_000) < 0.05 * 80_000


def test_pace_windows_end_with_the_month():
    before, now = cp.pace_windows(cp.PACE_AS_OF, "Asia/Shanghai")
    assert (before.date, now.date, now.end) == ("2020-02", "2020-03", cp.PACE_AS_OF)
    assert before.end == now.start - 1  # February is shorter than the stretch of March
    early, start = cp.pace_windows(now.start + 59, "Asia/Shanghai")
    assert early.end - early.start == start.end - start.start == 59
    assert current_month("Asia/Shanghai", 1577808000) == "2020-01" and current_month("UTC", 1577808000) == "2019-12"


def smallest_reachable(links) -> dict:
    """Smallest node reachable from each linked node, by plain union-find."""
    parent: dict = {}

    def find(n):
        while parent.setdefault(n, n) != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in list(parent)}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (200, 201)]
    rng.shuffle(links)
    df = spark.createDataFrame([*links, (7, 7), (None, 3)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == smallest_reachable(links)
    assert connected_components(df.limit(0), "a", "b").count() == 0


def test_rings_equal_union_find(spark):
    rng = random.Random(9)
    players = [(i, i % 5) for i in range(1, 150)]
    # Devices and IPs invented for the test; 'common' ones tie nobody.
    logins = [(rng.randrange(1, 170), rng.choice([None, "", "common", f" D{rng.randrange(90)}　"]),
               rng.choice([None, "common", f"10.0.0.{rng.randrange(60)}\t", f"d{rng.randrange(90)}"])) for _ in range(260)]
    on = defaultdict(set)
    for user, device, ip in [*logins, (None, "D1", "10.0.0.1")]:
        for kind, value in (("device", device), ("ip", ip)):
            if user and user < 150 and value and value.strip() and value != "common":
                on[kind, value.strip()].add(user)
    root = smallest_reachable([(a, min(users)) for users in on.values() for a in users if a != min(users)])
    got = risk.player_rings(
        spark.createDataFrame([*logins, *logins[:9], (None, "D1", "10.0.0.1")], "user_id bigint, unique_flag string, ip string"),
        spark.createDataFrame(players, "user_id bigint, channel_id bigint"),
        {"unique_flag": ["common"], "ip": ["common"]}).collect()
    sizes = defaultdict(int)
    for ring in root.values():
        sizes[ring] += 1
    assert sorted(map(tuple, got)) == sorted((ring, user, user % 5, sizes[ring]) for user, ring in root.items())
