import json
import math
import re
from collections import Counter

import pytest

from chanscope.plans import logins as lg
from chanscope.plans import side_jobs as sj
from tests.oracle import assert_same

SQL_CASES = [
    (sj.list_accounts, sj.LIST_ACCOUNTS_SQL),
    (sj.account_addresses, sj.ACCOUNT_ADDRESSES_SQL),
    (sj.rate_limit_logins, sj.RATE_LIMIT_LOGINS_SQL),
    (sj.suppress_repeat_logins, sj.SUPPRESS_REPEAT_LOGINS_SQL),
    (sj.extract_image_links, sj.EXTRACT_IMAGE_LINKS_SQL),
    (lg.month_partitioned_logins, lg.MONTH_PARTITIONED_LOGINS_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), sql, root)


def _white_trim(s):
    return re.sub(r"^[\s\u0085   -     　]+|"
                  r"[\s\u0085   -     　]+$", "", s)


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_import_entrants_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    want = []
    for r in spark.read.parquet(f"{root}/entrant_lists.parquet").collect():
        if r["names"] is not None:
            want += [(r["list_id"], i, _white_trim(p)) for i, p in enumerate(r["names"].split(","))]
    got = [tuple(r) for r in sj.import_entrants(spark, root).collect()]
    assert sorted(got) == sorted(want)


def _lenient(v):
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -(1 << 63) <= n < (1 << 63) else 0
    return 0


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_channel_feed_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    want = []
    for r in spark.read.parquet(f"{root}/api_payloads.parquet").collect():
        if r["endpoint"] != "channel_list":
            continue
        try:
            doc = json.loads(r["body"], parse_constant=lambda c: (_ for _ in ()).throw(ValueError()))
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        for i, e in enumerate(doc):
            if isinstance(e, dict):
                name = e.get("channel_name")
                want.append((r["payload_id"], i, _lenient(e.get("channel_id")),
                             _lenient(e.get("status")), _lenient(e.get("channel_is_delete")),
                             name if isinstance(name, str) else None))
    got = [tuple(r) for r in sj.channel_feed_records(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_register_accounts_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    base = max(r["id"] for r in spark.read.parquet(f"{root}/accounts.parquet").collect())
    bodies = sorted((r["received_at"], r["payload_id"], r["body"]) for r in
                    spark.read.parquet(f"{root}/api_payloads.parquet").collect()
                    if r["endpoint"] == "register")
    want, rank = [], 0
    for received, pid, body in bodies:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or any(
                doc.get(k) is not None and not isinstance(doc.get(k), str)
                for k in ("username", "password")):
            continue
        want.append((base + 1 + rank, pid, doc.get("username") or "", 1,
                     math.floor(received.timestamp())))
        rank += 1
    got = [tuple(r) for r in sj.register_accounts(spark, root).collect()]
    assert sorted(got) == sorted(want)


def test_profile_settings_json(spark, root):
    got = {r["profile_id"]: (r["settings_json"], r["roundtrip_ok"])
           for r in sj.profile_settings_json(spark, root).collect()}
    for r in spark.read.parquet(f"{root}/player_profiles.parquet").collect():
        m = {}
        for e in r["settings"] or []:
            if e is not None and e["key"] is not None:
                m[e["key"]] = e["value"]
        want = json.dumps(dict(sorted(m.items())), separators=(",", ":"), ensure_ascii=False)
        assert got[r["profile_id"]] == (want, True)


def test_draw_is_reproducible_and_complete(spark, root):
    a = [tuple(r) for r in sj.draw_winners(spark, root).collect()]
    b = [tuple(r) for r in sj.draw_winners(spark, root).collect()]
    assert a == b and len(a) == 10 and sorted(x[0] for x in a) == list(range(1, 11))
    rest = sj.remaining_pool(spark, root).count()
    assert rest + 10 == sj.import_entrants(spark, root).count()


def test_round_robin_loads(spark, root):
    rows = sj.assign_round_robin_users(spark, root).collect()
    ids = sorted(r["user_id"] for r in rows)
    by_id = {r["user_id"]: r["target"] for r in rows}
    assert all(by_id[u] == f"srv-{i % 5}" for i, u in enumerate(ids))
    loads = Counter(by_id.values()).values()
    assert max(loads) - min(loads) <= 1


def test_random_assignment_tolerance(spark, root):
    a = {r["user_id"]: r["target"] for r in sj.assign_random_users(spark, root).collect()}
    b = {r["user_id"]: r["target"] for r in
         sj.assign_random_users(spark, root).repartition(3).collect()}
    assert a == b
    n = len(a)
    for c in Counter(a.values()).values():
        assert abs(c - n / 5) <= 4 * math.sqrt(0.16 * n)


def test_empty_targets_refused(spark, root):
    from chanscope.operators.sampling import assign_random, assign_round_robin
    df = spark.range(3).withColumnRenamed("id", "user_id")
    with pytest.raises(ValueError):
        assign_round_robin(df, [], ["user_id"])
    with pytest.raises(ValueError):
        assign_random(df, [], "user_id", 1)


def test_approx_active_users_within_bound(spark, root):
    from tests.oracle import duck
    exact = dict(((c, d), n) for c, d, n in duck(root).execute("""
        SELECT u.channel_id, strftime(to_timestamp(l.login_time) AT TIME ZONE 'UTC', '%Y-%m'),
               COUNT(DISTINCT l.user_id)
        FROM play_logins l JOIN game_users u USING (user_id)
        WHERE u.channel_id IS NOT NULL AND l.login_time IS NOT NULL GROUP BY 1, 2""").fetchall())
    got = {(r[0], r[1]): r[2] for r in lg.channel_active_users_approx(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 5 if n < 100 else 0)


def test_fetch_assets_with_injected_fetcher(spark, root):
    def fake(url):  # made up for the test: no network is used
        if url.endswith(".gif"):
            raise OSError("unreachable")
        return url.encode()
    rows = sj.fetch_image_assets(spark, root, fetcher=fake).collect()
    assert len(rows) == sj.extract_image_links(spark, root).count()
    for r in rows:
        assert r["success"] == (not r["url"].endswith(".gif"))
        assert (r["content"] == r["url"].encode()) if r["success"] else r["content"] is None
