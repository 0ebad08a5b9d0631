"""Report tables: upserts, insert-only members, reruns and resumed runs."""

import os

import pytest
from pyspark.sql import functions as F

from chanscope.functions.periods import current_month, month_range
from chanscope.plans import channel_month as cm
from chanscope.plans import channel_risk as cr
from chanscope.plans import user_profile as up
from chanscope.plans.common import REPORT_MONTHS, load
from chanscope.session import scratch_path
from chanscope.sources import entrants
from chanscope.sources.tables import SCHEMAS


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_channel_month_rerun_matches_report(spark, small_root):
    final = cm.channel_month_rerun(spark, small_root)
    cols = final.columns
    full = cm.channel_month_report(spark, small_root)
    busiest = cm.busiest_channel(load(spark, small_root, "game_users")["game_users"])
    run2 = cm.channel_month_report(spark, small_root, months=month_range("2020-01", "2020-12"),
                                   channel_id=busiest)
    run1 = full.filter(F.col("date") <= "2020-06")
    want = run1.join(run2.select("channel_id", "date"), ["channel_id", "date"], "left_anti") \
        .unionByName(run2)
    assert _rows(final, cols) == _rows(want, cols)


def test_upsert_is_idempotent_and_keeps_other_rows(spark, small_root):
    t = load(spark, small_root, "channels", "game_users", "game_payments", "game_roles",
             "play_logins")
    target = scratch_path(spark, "upsert-test")
    cm.run_channel_month_job(t, target, month_range("2019-01", "2019-03"))
    first = _rows(spark.read.parquet(target))
    cm.run_channel_month_job(t, target, month_range("2019-01", "2019-03"))
    assert _rows(spark.read.parquet(target)) == first
    cm.run_channel_month_job(t, target, month_range("2019-03", "2019-04"), limit=2)
    after = spark.read.parquet(target)
    assert after.filter(F.col("date") < "2019-03").count() == sum(
        1 for r in first if r[-1] < "2019-03")
    assert after.filter(F.col("date") == "2019-03").count() == sum(
        1 for r in first if r[-1] == "2019-03")
    assert after.filter(F.col("date") == "2019-04").count() == 2


def test_risk_rerun_is_run_two_over_run_one(spark, root):
    final = cr.channel_risk_rerun_late_logins(spark, root)
    t = load(spark, root, "channels", "game_users", "play_logins", "game_roles")
    early = dict(t)
    early["play_logins"] = t["play_logins"].filter(
        F.col("ingest_time") < F.timestamp_seconds(F.lit(1593561600)))
    run1 = cr.build_channel_risk(early, cr.REPORT_MONTHS)
    run2 = cr.build_channel_risk(t, cr.REPORT_MONTHS)
    want = run1.join(run2.select("channel_id", "date"), ["channel_id", "date"], "left_anti") \
        .unionByName(run2)
    assert _rows(final) == _rows(want.select(*final.columns))
    assert run1.exceptAll(run2).count() > 0  # the late logins change some keys


def test_risk_rerun_laws(spark, small_root):
    final = cr.channel_risk_rerun_late_logins(spark, small_root)
    run2 = cr.channel_risk_report(spark, small_root)
    got = {(r["channel_id"], r["date"]): tuple(r)[3:] for r in final.collect()}
    for r in run2.collect():
        assert got[(r["channel_id"], r["date"])] == tuple(r)[3:]
    assert all(any(v != 0 for v in vals) for vals in got.values())


def test_risk_job_keeps_only_flagged_identifiers(spark, monkeypatch):
    # Made-up players: 1 to 6 share the device "d", 1 and 2 the address "i"; some rows lack values or come twice.
    day = 1577836800  # 2020-01-01 00:00:00 UTC
    rows = {
        "channels": [(1, 1, 0, None, None), (2, 1, 0, "b", day), (None, 1, 0, "c", day)],
        "game_users": [*[(i, None if i == 4 else f"u{i}", 1, day) for i in range(1, 8)], (8, "u8", None, day)],
        "play_logins": [*[(i, i, f"u{i}", "d", "i" if i < 3 else None, day + i, None) for i in range(1, 7)] * 2,
                        (7, 7, None, "", "", day, None), (8, 8, "u8", "d", "i", day, None),
                        (9, None, "u9", "d", "i", day, None), (10, 1, "u1", None, "i", None, None)],
        "game_roles": [(1, "u2", 1, 1, 1, day, 5), (2, None, 1, 1, 1, day, 5)],
    }
    t = {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}
    unshared, made = [], cr.risk.members_from

    def members(pairs, kind, least):
        flagged = cr.risk.flagged_from(pairs, cr.MIN_USERS)
        unshared.append(pairs.join(flagged, ["channel_id", "date", "kind", "identifier"], "left_anti").count())
        return made(pairs, kind, least)

    monkeypatch.setattr(cr.risk, "members_from", members)
    out = scratch_path(spark, "flagged-test")
    cr.run_channel_risk_job(t, out, ["2020-01"])
    assert unshared == [0, 0]
    counts = spark.read.parquet(f"{out}/channel_risk").select("channel_id", "date", *cr.COUNTS)
    assert _rows(counts) == [(1, "2020-01", 1, 0, 6, 1)]
    devices = spark.read.parquet(f"{out}/shared_device_users").orderBy("user_id").collect()
    assert [(r["user_id"], r["username"], r["unique_flag"]) for r in devices] == [
        (i, None if i == 4 else f"u{i}", "d") for i in range(1, 7)]


def test_member_tables_are_insert_only(spark, root):
    t = load(spark, root, "channels", "game_users", "play_logins", "game_roles")
    out = scratch_path(spark, "members-test")
    cr.run_channel_risk_job(t, out, REPORT_MONTHS)
    first = _rows(spark.read.parquet(f"{out}/shared_ip_users"))
    cr.run_channel_risk_job(t, out, REPORT_MONTHS)
    assert _rows(spark.read.parquet(f"{out}/shared_ip_users")) == first
    assert len(first) == cr.shared_ip_users(spark, root).count() > 0


def test_user_device_resume(spark, small_root):
    t = load(spark, small_root, "game_users", "play_logins")
    ids = sorted(r[0] for r in t["game_users"].select("user_id").collect())
    cut = ids[len(ids) // 2]
    target = scratch_path(spark, "resume-test")
    first = dict(t)
    first["game_users"] = t["game_users"].filter(F.col("user_id") <= cut)
    up.run_user_device_job(first, target, REPORT_MONTHS)
    up.run_user_device_job(t, target, REPORT_MONTHS, after_user_id=cut)
    full = up.build_user_device(t, up.REPORT_MONTHS)
    cols = full.columns
    assert _rows(spark.read.parquet(target), cols) == _rows(full, cols)


def test_resumed_registered_run_equals_full_report(spark, root):
    got = up.user_device_resumed(spark, root)
    assert _rows(got) == _rows(up.user_device_report(spark, root).select(*got.columns))


def test_member_tables_after_rerun_hold_both_runs(spark, root):
    got = cr.risk_members_after_rerun(spark, root)
    ips = _rows(got.filter("kind = 'ip'").drop("kind"))
    now = _rows(cr.shared_ip_users(spark, root))
    assert set(now) <= set(ips)
    assert len(ips) == len(set(ips))


def test_entrant_pool_grows_by_lists_and_shrinks_by_draws(spark):
    base = scratch_path(spark, "entrants")
    # Made-up entrants.
    for i, names in enumerate(["ann, bo,", "cy,ann"]):
        counts = entrants.append_entrants(spark.createDataFrame([(i, names)], "list_id int, names string"), f"{base}/pool")
    assert {r["list_id"]: r["entries"] for r in counts.collect()} == {0: 3, 1: 2, None: 5}
    won = entrants.draw_from_pool(spark, f"{base}/pool", f"{base}/left", 2, seed=7)
    keys = ["list_id", "pos", "name"]
    assert won.count() == 2
    assert sorted(_rows(won, keys) + _rows(spark.read.parquet(f"{base}/left"), keys)) == _rows(
        spark.read.parquet(f"{base}/pool"), keys)


def test_jobs_without_months_report_the_current_one(spark, small_root, tmp_path):
    t = load(spark, small_root, "channels", "game_users", "game_payments", "game_roles", "play_logins")
    before = current_month("Asia/Shanghai")
    summary = cm.run_channel_month_job(t, str(tmp_path / "kpi"), tz="Asia/Shanghai").collect()
    assert {r["date"] for r in summary} - {None} <= {before, current_month("Asia/Shanghai")}
    assert spark.read.parquet(str(tmp_path / "kpi")).count() == summary[-1]["written"] > 0
