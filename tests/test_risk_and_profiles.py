import pytest

from chanscope.functions.periods import month_windows
from chanscope.operators import risk
from chanscope.plans import channel_risk as cr
from chanscope.plans import user_profile as up
from chanscope.sources.tables import SCHEMAS
from tests.oracle import assert_same

CASES = [
    (cr.shared_devices, cr.SHARED_DEVICES_SQL),
    (cr.shared_ips, cr.SHARED_IPS_SQL),
    (cr.one_login_users, cr.ONE_LOGIN_USERS_SQL),
    (cr.channels_without_users, cr.CHANNELS_WITHOUT_USERS_SQL),
    (cr.shared_device_users, cr.SHARED_DEVICE_USERS_SQL),
    (cr.shared_ip_users, cr.SHARED_IP_USERS_SQL),
    (cr.channel_risk_report, cr.CHANNEL_RISK_REPORT_SQL),
    (up.user_device_report, up.USER_DEVICE_REPORT_SQL),
    (up.user_identifiers, up.USER_IDENTIFIERS_SQL),
    (up.identifier_overlap_months, up.IDENTIFIER_OVERLAP_MONTHS_SQL),
    (up.users_with_identifier, up.USERS_WITH_IDENTIFIER_SQL),
    (up.user_slice_top, up.USER_SLICE_TOP_SQL),
    (up.user_total_pages, up.USER_TOTAL_PAGES_SQL),
    (up.first_channels, up.FIRST_CHANNELS_SQL),
    (up.active_channels, up.ACTIVE_CHANNELS_SQL),
    (up.first_login_delay, up.FIRST_LOGIN_DELAY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), sql, root)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_root, fn, sql):
    assert_same(fn(spark, odd_root), sql, odd_root)


def test_one_login_users_count_distinct_logins_without_moving_each(spark):
    # Made-up logins: (login_id, user_id, username, unique_flag), each player with another kind of odd rows.
    rows = [(1, 1, "a", "d"), (1, 1, "a", "d"), (2, 1, "b", None),  # a repeated login, and one without a device
            (3, 2, "a", "d"), (3, 2, "a", "e"), (4, 3, "a", "d"), (4, 3, None, "d"),  # an id with different values
            (None, 4, "a", "d"), (None, 4, "a", "d"), (5, 5, None, "d"), (6, 5, "c", None),  # no id; no name
            (7, 6, None, "d"), (8, 7, "a", None), (9, 8, "a", ""), (10, None, "a", "d"), (11, 9, "a", "d"), (12, 9, "a", "d")]
    logins = spark.createDataFrame([(*r, None, 1577836800, None) for r in rows], SCHEMAS["play_logins"])
    players = spark.createDataFrame([(i, 1) for i in range(1, 10)], "user_id long, channel_id long")
    found = risk.one_login_users(logins, players, month_windows(["2020-01"], 1, "UTC"))
    assert sorted((r["user_id"], r["username"]) for r in found.collect()) == [(1, "b"), (4, "a"), (5, "c"), (8, "a")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
