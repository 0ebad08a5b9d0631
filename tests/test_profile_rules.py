"""The standard profile rule set against a plain-Python model of its definition."""

import re

import pytest

from chanscope.plans import profile_checks as pc


def required(v):
    return v is not None and v != "" and v != 0


def model(p, iscolor):
    out = []
    for f in ("first_name", "last_name"):
        if not required(p[f]):
            out.append((f, "required"))
    age = p["age"]
    if age is None or age < 0:
        out.append(("age", "gte"))
    elif age > 130:
        out.append(("age", "lte"))
    if not iscolor:
        out.append(("colour", "iscolor"))
    if not required(p["level"]):
        out.append(("level", "required"))
    elif p["max_level"] is None or p["level"] > p["max_level"]:
        out.append(("level", "ltefield"))
    for i, c in enumerate(p["contacts"] or []):
        if c is None:
            out.append((f"contacts[{i}]", "required"))
            continue
        for f in ("street", "city", "planet", "phone"):
            if not required(c[f]):
                out.append((f"contacts[{i}].{f}", "required"))
    return out


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_validate_profiles_matches_model(spark, request, which):
    root = request.getfixturevalue(which)
    colour_ok = {r["profile_id"]: r["passed"] for r in pc.colour_format_rules(spark, root)
                 .collect() if r["rule"] == "iscolor"}
    profiles = spark.read.parquet(f"{root}/player_profiles.parquet").collect()
    got = {r["profile_id"]: [(v["path"], v["tag"]) for v in r["violations"]]
           for r in pc.validate_profiles(spark, root).collect()}
    for p in profiles:
        assert got[p["profile_id"]] == model(p, colour_ok[p["profile_id"]]), p["profile_id"]


def test_violation_rows_and_summary(spark, root):
    rows = pc.profile_violations(spark, root).collect()
    nested = sum(len(r["violations"]) for r in pc.validate_profiles(spark, root).collect())
    assert len(rows) == nested
    for r in rows:
        assert r["field"] == re.sub(r"\[\d+\]", "", r["path"]).split(".")[-1]
        if r["tag"] == "lte":
            assert r["param"] == "130"
        if r["tag"] == "ltefield":
            assert r["param"] == "max_level"
        if r["tag"] == "required":
            assert r["param"] == ""
    summary = pc.violation_summary(spark, root).collect()
    assert sum(r["violations"] for r in summary) == len(rows)
    valid = {r["profile_id"]: r["valid"] for r in pc.split_valid_profiles(spark, root).collect()}
    assert sum(not v for v in valid.values()) == len({r["profile_id"] for r in rows})


def test_partial_validation(spark, root):
    only = pc.validate_only_paths(spark, root).collect()
    assert all(re.fullmatch(r"age|contacts\[\d+\]\.city", v["path"])
               for r in only for v in r["violations"])
    full = {r["profile_id"]: r["violations"] for r in pc.validate_profiles(spark, root).collect()}
    for r in only:
        want = [v for v in full[r["profile_id"]]
                if re.fullmatch(r"age|contacts\[\d+\]\.city", v["path"])]
        assert list(r["violations"]) == want
    for r in pc.validate_except_paths(spark, root).collect():
        want = [v for v in full[r["profile_id"]]
                if v["path"] in ("first_name", "last_name", "age", "level")]
        assert list(r["violations"]) == want


def test_rule_registration_refusals():
    from chanscope.quality.validator import RuleError, Validator
    for bad in ("", "omitempty", "required", "dive", "exists", "structonly", "nostructlevel",
                "a,b", "a|b", "a=b"):
        with pytest.raises(RuleError):
            Validator().custom_rule(bad, lambda c: c.isNotNull())
    v = Validator().custom_rule("x", lambda c: c.isNull()).custom_rule("x", lambda c: c.isNotNull())
    assert v is not None


def test_feature_queries(spark, root):
    prof = {r["profile_id"]: r for r in
            spark.read.parquet(f"{root}/player_profiles.parquet").collect()}
    for r in pc.optional_and_presence_rules(spark, root).collect():
        p = prof[r["profile_id"]]
        if r["field"] == "last_name":
            want = "exists" if p["last_name"] is None else (
                "required" if p["last_name"] == "" else None)
            assert r["tag"] == want
        if r["field"] == "age":
            a = p["age"]
            assert r["tag"] == (None if a is None or 0 <= a <= 130 else ("min" if a < 0 else "max"))
        if r["field"] == "level":
            lv = p["level"]
            assert r["tag"] == (None if not lv else ("gte" if lv < 10 else (
                "lte" if lv > 150 else None)))
        if r["field"] == "guild_tag":
            assert r["tag"] is None
    for r in pc.guild_struct_only(spark, root).collect():
        g = prof[r["profile_id"]]["guild"]
        assert r["struct_only_tag"] == (None if g is not None else "required")
        want = ["guild"] if g is None else [f"guild.{f}" for f in ("name", "tag")
                                            if not required(g[f])]
        assert list(r["full_paths"]) == want
    for r in pc.rule_alias_nickname(spark, root).collect():
        assert r["tag"] == "nick" and r["actual_tag"] in ("required", "min", "max", "alphanum")
    for r in pc.colour_any_of(spark, root).collect():
        assert r["tag"] in (None, "hexcolor|rgb|rgba|hsl|hsla", "max")


def test_display_names(spark, root):
    from chanscope.quality.validator import violation_rows
    v = pc.profile_violations_frame(spark.read.parquet(f"{root}/player_profiles.parquet"))
    rows = violation_rows(v, ["profile_id"], names={"contacts": "Contacts", "city": "City"}) \
        .filter("path like 'contacts%city'").collect()
    assert rows and all(r["display_path"].startswith("Contacts[") and
                        r["display_path"].endswith("].City") and r["display_field"] == "City"
                        for r in rows)
