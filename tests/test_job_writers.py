"""Jobs that write tables, and the list operators on identifier columns."""

from pyspark.sql import functions as F

from chanscope.functions.periods import month_range
from chanscope.operators.identifiers import having_identifier, identifier_overlap
from chanscope.plans import channel_month as cm
from chanscope.plans import logins, profile_checks, side_jobs, user_profile
from chanscope.plans.common import load
from chanscope.session import scratch_path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_offset_reports_go_to_separate_tables(spark, small_root):
    t = load(spark, small_root, "channels", "game_users", "game_payments", "game_roles",
             "play_logins")
    out = scratch_path(spark, "offset-tables")
    months = month_range("2019-06", "2019-08")
    cm.run_offset_reports(t, out, months)
    for day in (1, 7, 10):
        got = spark.read.parquet(cm.report_table(out, day))
        want = cm.build_channel_month(t, months, day)
        assert _rows(got.select(*want.columns)) == _rows(want)


def test_registered_accounts_are_appended(spark, root):
    out = scratch_path(spark, "accounts")
    side_jobs.append_registered_accounts(spark, root, f"{out}/accounts", f"{out}/rejects")
    added = spark.read.parquet(f"{out}/accounts")
    assert "password" not in added.columns
    assert added.count() == side_jobs.register_accounts(spark, root).count()
    assert spark.read.parquet(f"{out}/rejects").count() == \
        side_jobs.register_rejects(spark, root).count()


def test_login_ingest_partitions_by_month_and_reruns_cleanly(spark, root):
    out = scratch_path(spark, "logins")
    for _ in range(2):
        logins.ingest_logins(spark, root, f"{out}/logins", f"{out}/bad")
    table = spark.read.parquet(f"{out}/logins")
    want = logins.month_partitioned_logins(spark, root)
    assert _rows(table.select(*want.columns)) == _rows(want)
    assert spark.read.parquet(f"{out}/bad").count() == logins.login_quarantine(spark, root).count()


def test_profile_split_is_complete(spark, root):
    out = scratch_path(spark, "profiles")
    profile_checks.write_profile_split(spark, root, f"{out}/ok", f"{out}/bad")
    n_ok = spark.read.parquet(f"{out}/ok").count()
    bad = spark.read.parquet(f"{out}/bad")
    total = spark.read.parquet(f"{root}/player_profiles.parquet").count()
    assert n_ok + bad.count() == total
    assert bad.filter(F.size("violations") == 0).count() == 0


def test_list_operators_agree_with_the_count_based_jobs(spark, root):
    ids = user_profile.user_identifiers(spark, root)
    prev = ids.select("user_id", F.date_format(F.add_months(F.to_date(F.concat(
        "date", F.lit("-01"))), 1), "yyyy-MM").alias("date"), F.col("ips").alias("prev_ips"))
    pairs = ids.join(prev, ["user_id", "date"]).filter(
        (F.size("ips") > 0) & (F.size("prev_ips") > 0))
    by_lists = pairs.select("user_id", "date",
                            identifier_overlap(F.col("prev_ips"), F.col("ips")).alias("overlap"))
    assert _rows(by_lists) == _rows(user_profile.identifier_overlap_months(spark, root))
    with_zero = having_identifier(ids, "devices", user_profile.EMULATOR_DEVICE)
    assert {(r[0], r[1]) for r in with_zero.select("user_id", "date").collect()} == \
        {(r[0], r[1]) for r in user_profile.users_with_identifier(spark, root).collect()}
