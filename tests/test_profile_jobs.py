"""Profile checks, run summaries and reject tables against plain-Python models of their rules."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chanscope.functions.maps import json_map_roundtrip
from chanscope.plans import channel_month, channel_risk, side_jobs, user_profile
from chanscope.plans import profile_checks as pc
from chanscope.quality.rules import datauri
from chanscope.quality.validator import Field, RuleError, Validator, violation_rows
from chanscope.sources.tables import read_table

WHITE = re.compile(r"\A\s+|\s+\Z")


def trimmed(value):
    return None if value is None else WHITE.sub("", value)


def first(value, *rules):
    """Name of the first rule that a value fails; NULL fails every rule."""
    return next((name for name, good in rules if value is None or not good(value)), None)


def matches(pattern):
    return lambda v: re.fullmatch(pattern, v) is not None


FILLED = ("required", bool)
PLAIN = ("plain", lambda v: not set(v) & set(",|"))


def level(p):
    top = p["max_level"]
    return [(first(p["level"], FILLED, ("gte", lambda v: v >= 1), ("ltefield", lambda v: top is not None and v <= top)),)]


def contact_paths(p):
    found = []
    for name, rules in (("contacts", {"street": [FILLED], "city": [FILLED, ("min", lambda v: len(v) >= 2)], "phone": [FILLED]}),
                        ("settings", {"key": [FILLED], "value": [FILLED]})):
        for i, element in enumerate(p[name] or []):
            if element is None:
                found.append((f"{name}[{i}]", "required"))
                continue
            found += [(f"{name}[{i}].{field}", first(element[field], *checks)) for field, checks in rules.items()]
    return [x for x in found if x[1]]


def guild_tag(p):
    return [] if p["guild"] is None else [(first(p["guild"]["tag"], FILLED, ("game_tag", matches("[A-Z]{2,4}"))),)]


def names(p):
    if not p["first_name"] and not p["last_name"]:
        return [("first_name", "fnameorlname"), ("last_name", "fnameorlname")]
    return [(f, "max") for f in ("first_name", "last_name") if p[f] is None or len(p[f]) > 12]


def nickname_alias(p):
    tag = first(p["nickname"], FILLED, ("min", lambda v: len(v) >= 3), ("max", lambda v: len(v) <= 20),
                ("alphanum", matches("[A-Za-z0-9]+")))
    return [("nick", tag)] if tag else []


def adapted_nickname(p):
    value = trimmed(p["nickname"])
    value = value and re.sub("[A-Z]+", lambda m: m[0].lower(), value)
    return [(value, first(value, ("alpha", matches("[A-Za-z]+")), ("max", lambda v: len(v) <= 20)))]


def errors(p):
    found = []

    def add(path, kind, value, tag):
        if tag:
            actual, param = {"plain": ("excludesall", ",|"), "gte": ("gte", "0"), "lte": ("lte", "130")}.get(tag, (tag, ""))
            field = path.split(".")[-1]
            found.append((path, field, tag, actual, param, kind, value,
                          f"Key: '{path}' Error:Field validation for '{field}' failed on the '{tag}' tag"))

    name, age, colour, nick = trimmed(p["first_name"]), p["age"], trimmed(p["colour"]), trimmed(p["nickname"])
    add("first_name", "string", name, first(name, FILLED, PLAIN))
    add("age", "int", None if age is None else str(age), first(age, ("gte", lambda v: v >= 0), ("lte", lambda v: v <= 130)))
    add("colour", "string", colour, colour and first(colour, PLAIN))
    add("nickname", "string", nick, nick and first(nick, PLAIN, ("alphanum|multibyte", lambda v: matches(
        "[A-Za-z0-9]+")(v) or not v.isascii())))
    for i, c in enumerate(p["contacts"] or []):
        if c is not None:
            street, phone = trimmed(c["street"]), trimmed(c["phone"])
            add(f"contacts[{i}].street", "string", street, first(street, FILLED, PLAIN))
            add(f"contacts[{i}].phone", "string", phone, trimmed(c["planet"]) == "Earth" and not phone and "earthphone")
    return found


@pytest.mark.parametrize("job,model", [
    (pc.validate_level_column, level), (pc.contact_dive_rules, contact_paths), (pc.custom_rule_guild_tag, guild_tag),
    (pc.row_rule_names, names), (pc.rule_alias_nickname, nickname_alias), (pc.value_adapter_nickname, adapted_nickname),
    (pc.profile_error_report, errors)], ids=lambda f: f.__name__)
def test_job_equals_its_model(spark, root, odd_root, job, model):
    for folder in (root, odd_root):
        profiles = read_table(spark, folder, "player_profiles").collect()
        want = Counter((p["profile_id"], *row) for p in profiles for row in model(p))
        assert want and Counter(map(tuple, job(spark, folder).collect())) == want


def test_colour_group_is_final(spark, root):
    passing = {r["profile_id"] for r in pc.colour_format_rules(spark, root).where(
        "passed and rule in ('hexcolor', 'rgb', 'rgba', 'hsl', 'hsla')").collect()}
    for r in pc.colour_any_of(spark, root).join(read_table(spark, root, "player_profiles"), "profile_id").collect():
        late = "max" if len(r["colour"] or "") > 24 else None
        assert r["tag"] == (late if r["profile_id"] in passing else "hexcolor|rgb|rgba|hsl|hsla")


def test_nostructlevel_skips_the_row_rules_of_a_nested_record(spark):
    df = spark.createDataFrame([((1, 2),)], "box struct<low: int, high: int>")
    v = Validator().row_rule(["low"], "order", lambda get: get("low") < get("high"), within="box")
    for rules, n in (("", 1), ("structonly", 1), ("nostructlevel", 0)):
        found = violation_rows(v.validate(df, {"box": Field(rules, fields={"high": "lte=9"})}), []).collect()
        assert [(r["path"], r["value"], r["type"]) for r in found] == [("box.low", "1", "int")] * n
    with pytest.raises(RuleError):
        v.validate(df, {"box": Field(fields={"high": "no_such_rule"})})


def test_assignment_by_named_strategy(spark, root):
    rows = side_jobs.assign_by_strategy(spark, root)
    n = read_table(spark, root, "game_users").count()
    loads = {(r["strategy"], r["target"]): r["count"] for r in rows.groupBy("strategy", "target").count().collect()}
    turns = [c for (s, _), c in loads.items() if s == "round_robin"]
    assert sum(turns) == n and max(turns) - min(turns) <= 1
    together = rows.where("strategy = 'by_channel'").join(read_table(spark, root, "game_users"), "user_id")
    assert together.groupBy("channel_id").agg(F.countDistinct("target").alias("n")).where("n > 1").count() == 0
    again = side_jobs.assign_by_strategy(spark, root).where("strategy = 'random'")
    assert again.exceptAll(rows.where("strategy = 'random'")).count() == 0


def test_rejects_and_entry_counts(spark, root):
    def is_list(body):
        try:
            return isinstance(json.loads(body), list)
        except ValueError:
            return False

    bodies = read_table(spark, root, "api_payloads").where("endpoint = 'channel_list'").collect()
    want = {r["payload_id"] for r in bodies if not is_list(r["body"])}
    rejects = side_jobs.channel_feed_rejects(spark, root).collect()
    assert want and {r["payload_id"] for r in rejects} == want and all(r["reason"] for r in rejects)
    lists = {r["list_id"]: len(r["names"].split(",")) for r in read_table(spark, root, "entrant_lists").collect()
             if r["names"] is not None}
    counts = {r["list_id"]: r["entries"] for r in side_jobs.entrant_counts(spark, root).collect()}
    assert counts == lists | {None: sum(lists.values())}


@pytest.mark.parametrize("summary,report", [
    (channel_month.channel_month_run_summary, channel_month.channel_month_report),
    (channel_risk.channel_risk_run_summary, channel_risk.channel_risk_report),
    (user_profile.user_device_run_summary, user_profile.user_device_report)], ids=lambda f: f.__name__)
def test_run_summaries_count_the_reports_rows(spark, small_root, summary, report):
    want = {r["date"]: r["count"] for r in report(spark, small_root).groupBy("date").count().collect()}
    got = {r["date"]: (r["written"], r["failed"], r["total"]) for r in summary(spark, small_root).collect()}
    assert got == {d: (n, 0, n) for d, n in (want | {None: sum(want.values())}).items()}


def test_time_grows_with_the_length_of_lists_and_addresses(spark):
    # Made up for the test: 20,000 settings of 5,000 keys, and a media type with very many slashes.
    settings = [(f"k{i % 5000}", str(i)) for i in range(20_000)]
    row = json_map_roundtrip(spark.createDataFrame([(settings,)], "s array<struct<key: string, value: string>>"), "s").first()
    assert row["roundtrip_ok"] and json.loads(row["settings_json"]) == dict(settings)
    heads = [("data:a" + "/" * 300_000 + ";base64,AAAA", True), ("data:" + "/" * 300_000 + "\n;base63,AAAA", False)]
    got = spark.createDataFrame(heads, "c string, good boolean").select(datauri()(F.col("c"), None, None).alias("ok"), "good")
    assert all(r["ok"] == r["good"] for r in got.collect())
