from chanscope.plans import channel_month as cm
from tests.oracle import assert_same


def test_channel_revenue_matches_sql(spark, root):
    assert assert_same(cm.channel_revenue(spark, root), cm.CHANNEL_REVENUE_SQL, root) > 0


def test_reports_match_sql_on_odd_rows(spark, odd_root):
    assert_same(cm.channel_revenue(spark, odd_root), cm.CHANNEL_REVENUE_SQL, odd_root)
    assert_same(cm.channel_month_report(spark, odd_root), cm.CHANNEL_MONTH_REPORT_SQL, odd_root)
    assert_same(cm.channel_month_offset_reports(spark, odd_root),
                cm.CHANNEL_MONTH_OFFSET_REPORTS_SQL, odd_root)


def test_channel_month_report_matches_sql(spark, root):
    assert assert_same(cm.channel_month_report(spark, root), cm.CHANNEL_MONTH_REPORT_SQL,
                       root) > 0


def test_offset_reports_match_sql(spark, root):
    assert assert_same(cm.channel_month_offset_reports(spark, root),
                       cm.CHANNEL_MONTH_OFFSET_REPORTS_SQL, root) > 0


def test_offset_report_laws(spark, root):
    full = {(r["channel_id"], r["date"]): r for r in cm.channel_month_report(spark, root).collect()}
    metrics = list(cm.METRICS)
    for r in cm.channel_month_offset_reports(spark, root).collect():
        base = full[(r["channel_id"], r["date"])]
        for m in metrics:
            assert r[m] <= base[m]
        assert r["new_charge_sum"] <= r["charge_sum"] and r["new_login_count"] <= r["login_count"]


def test_limit_and_explicit_channel(spark, root):
    from chanscope.plans.user_profile import first_channels
    first3 = [r["channel_id"] for r in first_channels(spark, root, 3).collect()]
    limited = cm.channel_month_report(spark, root, months=["2020-05", "2020-06"], limit=3)
    assert sorted({r["channel_id"] for r in limited.collect()}) == sorted(first3)
    assert limited.count() == 6
    # An explicit id replaces the whole active-channel filter (channel 0 is never active).
    one = cm.channel_month_report(spark, root, months=["2020-05"], channel_id=0).collect()
    assert [r["channel_id"] for r in one] == [0]


def test_plus_eight_time_zone_matches_shifted_sql(spark, root):
    shift = 8 * 3600
    sql = (cm.CHANNEL_MONTH_REPORT_SQL
           .replace("CAST(epoch(m) AS BIGINT) AS date_time",
                    f"CAST(epoch(m) AS BIGINT) - {shift} AS date_time")
           .replace("CAST(epoch(m + INTERVAL (1 - 1) DAY) AS BIGINT) AS win_start",
                    f"CAST(epoch(m) AS BIGINT) - {shift} AS win_start")
           .replace("CAST(epoch(m + INTERVAL 1 MONTH) AS BIGINT) - 1 AS win_end",
                    f"CAST(epoch(m + INTERVAL 1 MONTH) AS BIGINT) - {shift} - 1 AS win_end"))
    assert sql.count(f"- {shift}") == 3
    assert assert_same(cm.channel_month_report(spark, root, tz="Asia/Shanghai"), sql, root) > 0
