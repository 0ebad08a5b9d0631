"""Results do not depend on how the inputs are partitioned, and per-row laws hold."""

from pyspark.sql import functions as F

from chanscope.operators.sampling import assign_round_robin, draw
from chanscope.plans import channel_month as cm
from chanscope.plans import user_profile as up
from chanscope.plans.common import REPORT_MONTHS, load
from chanscope.sources.entrants import import_entrants


def _shuffled(tables, n):
    return {k: v.repartition(n, F.rand(seed=n)) for k, v in tables.items()}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reports_ignore_partitioning(spark, root):
    names = ("channels", "game_users", "game_payments", "game_roles", "play_logins")
    t = load(spark, root, *names)
    months = REPORT_MONTHS[:6]
    base = _rows(cm.build_channel_month(t, months))
    assert base == _rows(cm.build_channel_month(_shuffled(t, 3), months))
    assert base == _rows(cm.build_channel_month(_shuffled(t, 17), months))
    dev = _rows(up.build_user_device(t, months))
    assert dev == _rows(up.build_user_device(_shuffled(t, 5), months))
    assert all(r[4] <= r[5] for r in dev)  # top-device logins never exceed tagged logins


def test_assignment_and_draw_ignore_partitioning(spark, root):
    users = load(spark, root, "game_users")["game_users"].select("user_id")
    a = _rows(assign_round_robin(users, ["a", "b", "c"], ["user_id"]))
    b = _rows(assign_round_robin(users.repartition(7, F.rand(seed=1)), ["a", "b", "c"],
                                 ["user_id"]))
    assert a == b
    pool = import_entrants(load(spark, root, "entrant_lists")["entrant_lists"])
    w1, _ = draw(pool, 10, ["list_id", "pos"], 42)
    w2, _ = draw(pool.repartition(5, F.rand(seed=2)), 10, ["list_id", "pos"], 42)
    assert _rows(w1) == _rows(w2)
    w3, _ = draw(pool, 10, ["list_id", "pos"], 43)
    assert _rows(w1) != _rows(w3)
