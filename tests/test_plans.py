"""Physical plans: no Python in report and validation plans; filters reach the scans."""

import contextlib
import io

import pytest

from chanscope.plans import channel_month, channel_risk, profile_checks, side_jobs, user_profile

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("fn", [
    channel_month.channel_month_report, channel_month.channel_month_offset_reports,
    channel_risk.channel_risk_report, channel_risk.shared_ip_users,
    user_profile.user_device_report, user_profile.user_identifiers,
    profile_checks.validate_profiles, profile_checks.profile_violations,
    profile_checks.ip_cidr_rules, side_jobs.rate_limit_logins, side_jobs.channel_feed_records,
], ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, root, fn):
    text = plan_text(fn(spark, root))
    assert not any(node in text for node in PYTHON_NODES)


def test_month_filters_and_columns_reach_the_login_scan(spark, root):
    text = plan_text(channel_month.channel_month_report(spark, root))
    scans = [block for block in text.split("Scan parquet") if "play_logins" in block[:2000]]
    assert scans
    block = scans[0][:3000]
    assert "GreaterThanOrEqual(login_time,1546300800)" in block
    assert "LessThanOrEqual(login_time,1609459199)" in block
    schema = block[block.index("ReadSchema"):].splitlines()[0]
    assert "ip" not in schema and "unique_flag" not in schema and "username" not in schema


def test_risk_report_reads_the_logins_twice(spark, root):
    # Once for devices and IPs together, once for players with a single login.
    text = plan_text(channel_risk.channel_risk_report(spark, root)).split("\n\n")
    assert sum("Scan parquet" in block and "play_logins" in block for block in text) == 2
