"""Jobs that keep a state between runs: the channel list, the lottery, paged runs; and pages read offline."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chanscope.operators.assets import extract_image_links, offline_pages, stored_names
from chanscope.operators.sampling import assign_rendezvous
from chanscope.plans import channel_feed, lottery, side_jobs
from chanscope.plans import user_profile as up
from chanscope.plans.common import REPORT_MONTHS, load
from chanscope.sources.api_bodies import json_records
from chanscope.sources.tables import read_table
from tests.oracle import assert_same


def plain_channel_list(payloads) -> tuple[dict, int]:
    """The folded channel list in plain Python, and how many entries were refused."""
    known, refused = {}, 0
    for row in sorted(payloads, key=lambda r: (r["received_at"], r["payload_id"])):
        try:
            body = json.loads(row["body"]) if row["endpoint"] == "channel_list" else None
        except ValueError:
            continue
        for entry in body if isinstance(body, list) else []:
            if not isinstance(entry, dict):
                continue
            values = [entry.get(k) for k in ("channel_id", "status", "channel_is_delete")]
            if not all(isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v) for v in values) or any(
                    not -2**b <= int(v) < 2**b for v, b in zip(values, (63, 31, 31))):
                refused += 1
                continue
            at = int(row["received_at"].timestamp() // 1)
            old = known.get(int(values[0]), [None, None, None, at, at])
            name = entry.get("channel_name")
            known[int(values[0])] = [int(values[1]), int(values[2]), name if isinstance(name, str) else old[2], old[3], at]
    return known, refused


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_channel_list_equals_applying_changes_in_turn(spark, request, which):
    folder = request.getfixturevalue(which)
    want, _ = plain_channel_list(read_table(spark, folder, "api_payloads").collect())
    got = {r[0]: list(r)[1:] for r in channel_feed.channel_list_from_feed(spark, folder).collect()}
    assert want and got == want


def test_channel_list_job_takes_bodies_in_any_order_and_again(spark, root, tmp_path):
    payloads = read_table(spark, root, "api_payloads")
    want, refused = plain_channel_list(payloads.collect())
    target, bad = str(tmp_path / "channels"), str(tmp_path / "refused")
    middle = payloads.agg(F.percentile_approx("payload_id", 0.5)).first()[0]
    late, early = payloads.where(F.col("payload_id") > middle), payloads.where(F.col("payload_id") <= middle)
    for part in (late, early, late):
        counts = channel_feed.run_channel_feed_job(part, target, bad)
        assert counts["written"] + counts["refused"] == counts["total"]
    got = {r[0]: list(r)[1:] for r in channel_feed.stored_channel_list(spark, target).collect()}
    assert got == want
    errors = spark.read.parquet(bad)
    assert errors.count() == refused > 0 and errors.where("error is null").count() == 0


def test_last_value_of_a_repeated_json_key_counts(spark):
    df = spark.createDataFrame([(1, '[{"a":"1","a":"2"}]')], "id int, body string")
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys", None)
    rows, rejects = json_records(df, "body", ["a"], keep=("id",))
    assert [r.a for r in rows.collect()] == ["2"] and rejects.count() == 0
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) == before


def test_lottery_keeps_its_laws(spark, root):
    entries = lottery.dated_entries(read_table(spark, root, "entrant_lists"))
    joined = {(r["list_id"], r["pos"]): r["joined"] for r in entries.collect()}
    rows = lottery.monthly_lottery(spark, root).orderBy("date", "draw").collect()
    assert len({(r["list_id"], r["pos"]) for r in rows}) == len(rows)
    won = Counter()
    for r in rows:
        assert joined[r["list_id"], r["pos"]] <= r["date"]
        won[r["date"]] += 1
        assert r["draw"] == won[r["date"]]
        there = sum("2019-01" <= m <= r["date"] for m in joined.values())
        assert r["remaining"] == there - won.total()
    again = lottery.monthly_draws(entries.repartition(5), lottery.REPORT_MONTHS).orderBy("date", "draw").collect()
    assert again == rows


def test_stored_lottery_draws_the_same_winners(spark, root, tmp_path):
    lists, months = read_table(spark, root, "entrant_lists"), lottery.REPORT_MONTHS[:3]
    want = lottery.monthly_draws(lottery.dated_entries(lists), months).collect()
    got = []
    for month in (*months, months[-1]):  # the last month runs twice
        winners = lottery.run_lottery_month(lists, str(tmp_path), month).collect()
        got += [(month, r["draw"], r["list_id"], r["pos"]) for r in winners] if month != months[-1] or len(got) == 20 else []
    assert sorted(got) == sorted(tuple(r)[:4] for r in want)
    pool = spark.read.parquet(f"{tmp_path}/pool").groupBy("date").count().collect()
    left = defaultdict(int, {r["date"]: r["remaining"] for r in want if r["draw"] == 10})
    assert {r["date"]: r["count"] for r in pool} == left


def test_old_and_new_entries_win_equally_often(spark):
    # Names invented for the test: 30 entries join in January and 30 in February.
    entries = spark.createDataFrame([(i, 0, "x", "2020-01" if i < 30 else "2020-02") for i in range(60)],
                                    "list_id bigint, pos int, name string, joined string")
    old = total = 0
    for seed in range(40):
        rows = lottery.monthly_draws(entries, ["2020-01", "2020-02"], 10, seed).where("date = '2020-02'").collect()
        old, total = old + sum(r["list_id"] < 30 for r in rows), total + len(rows)
    # 20 of the 50 entries in February's pool are old: 160 of 400 winners, with a deviation of about 9.
    assert total == 400 and abs(old - 160) < 40


def test_pages_match_sql(spark, root, odd_root):
    for folder in (root, odd_root):
        assert assert_same(up.user_device_pages(spark, folder), up.USER_DEVICE_PAGES_SQL, folder)


def test_paged_run_equals_one_run(spark, small_root, tmp_path):
    t, target = load(spark, small_root, "game_users", "play_logins"), str(tmp_path / "t")
    pages = up.player_pages(t["game_users"], 40).select("page", "first_id", "last_id").distinct().orderBy("page").collect()
    assert len(pages) > 1
    for page in [*pages, pages[0]]:
        up.run_user_device_page(t, target, page["first_id"], page["last_id"], months=REPORT_MONTHS)
    want = up.user_device_report(spark, small_root)
    got = spark.read.parquet(target).select(want.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_an_added_server_takes_its_share_only(spark, root):
    plan = side_jobs.server_expansion_plan(spark, root)
    assert plan.where("after <> before and after <> 'srv-5'").count() == 0
    n = plan.count()
    for column, servers, spread in (("before", 5, 0.16), ("after", 6, 0.139)):
        loads = [r["count"] for r in plan.groupBy(column).count().collect()]
        assert len(loads) == servers and all(abs(x - n / servers) <= 4 * (spread * n) ** 0.5 for x in loads)
    users = plan.select("user_id", "before")
    fewer = assign_rendezvous(users, ["srv-4", "srv-2", "srv-0", "srv-1"], "user_id", 42, "now")
    assert fewer.where("now <> before and before <> 'srv-3'").count() == 0
    with pytest.raises(ValueError):
        assign_rendezvous(users, [], "user_id", 42)


def test_offline_pages_change_links_in_exact_tags_only(spark, root):
    pages = read_table(spark, root, "scraped_pages").select("page_id", "url", "html")
    # Pages invented for the test: one file name on three hosts, and no address to complete a link with.
    made = spark.createDataFrame([
        (1, "http://a.test/x", 'A<img src="/i/p.png"/>/i/p.png<img src="http://b.test/p.png"/><IMG src="/i/p.png"/>'),
        (2, "http://c.test/", '<img\n src="/p.png"/><img src="/p.png"/><img src="/p.png" />'),
        (3, None, '<img src="/p.png"/>'), (4, "http://a.test/", ""), (5, "http://a.test/", None)],
        "page_id bigint, url string, html string")
    pages = made.unionByName(pages)
    links = extract_image_links(pages, 7)
    names = {r["url"]: r["stored"] for r in stored_names(links).collect()}
    assert len(set(names.values())) == len(names)
    assert [names[u] for u in ("http://a.test/i/p.png", "http://b.test/p.png", "http://c.test/p.png")] == [
        "7_p.png", "2_7_p.png", "3_7_p.png"]
    got = {r["page_id"]: (r["html"], r["images"]) for r in offline_pages(pages, links, stored_names(links)).collect()}
    for page in pages.collect():
        count = 0

        def stored(tag):
            nonlocal count
            link = tag[2] if "http" in tag[2] else page["url"] and re.match(r"(.*?://[^/]*)?", page["url"])[0] + tag[2]
            count += link is not None
            return tag[1] + names.get(link, tag[2]) + '"/>'

        html = page["html"] and re.sub(r'(<img[ \t\r\n\f]+src=")([^"]*)"/>', stored, page["html"])
        assert got[page["page_id"]] == (html, count)
