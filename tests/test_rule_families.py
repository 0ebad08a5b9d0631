"""Rule families with one verdict per profile, field and rule, against plain Python."""

import re
from datetime import datetime, timezone

import pytest

from chanscope.plans import profile_checks as pc

AS_OF = datetime(2021, 1, 1)


def _measure(v):
    return len(v) if isinstance(v, (str, list)) else v


def bound(v, rule):
    if v is None:
        return False
    name, _, p = rule.partition("=")
    if isinstance(v, datetime):
        other = AS_OF
        v = v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(timezone.utc).replace(
            tzinfo=None)
        return {"lt": v < other, "lte": v <= other, "gt": v > other, "gte": v >= other}[name]
    if name in ("eq", "ne") and isinstance(v, str):
        return (v == p) if name == "eq" else (v != p)
    m, n = _measure(v), int(p)
    return {"len": m == n, "min": m >= n, "max": m <= n, "eq": m == n, "ne": m != n,
            "lt": m < n, "lte": m <= n, "gt": m > n, "gte": m >= n}[name]


def compare(a, b, op, by_bytes):
    if a is None or b is None:
        return op == "ne"
    if by_bytes and isinstance(a, str) and op not in ("eq", "ne"):
        a, b = len(a.encode()), len(b.encode())
    elif isinstance(a, str):
        a, b = a.encode(), b.encode()
    return {"eq": a == b, "ne": a != b, "gt": a > b, "gte": a >= b, "lt": a < b,
            "lte": a <= b}[op]


def root_value(p, path):
    if path == "guild.name":
        return None if p["guild"] is None else p["guild"]["name"]
    contacts = p["contacts"]
    if not contacts or contacts[0] is None:
        return None
    return contacts[0]["city"]


def substring(v, rule):
    if v is None:
        return False
    name, _, p = rule.partition("=")
    res = {"contains": p in v, "containsany": any(ch in v for ch in p),
           "containsrune": p[:1] in v if p else False}[name.replace("excludes", "contains")
                                                       .replace("containsall", "containsany")]
    return not res if name.startswith("excludes") else res


CLASSES = {
    "alpha": r"[a-zA-Z]+", "alphanum": r"[a-zA-Z0-9]+", "numeric": r"[-+]?[0-9]+(\.[0-9]+)?",
    "number": r"[0-9]+", "hexadecimal": r"[0-9a-fA-F]+", "ascii": r"[\x00-\x7f]*",
    "printascii": r"[\x20-\x7e]*",
}


def char_class(v, rule):
    if v is None:
        return False
    if rule == "multibyte":
        return v == "" or any(ord(ch) > 127 for ch in v)
    return re.fullmatch(CLASSES[rule], v) is not None


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_rule_families_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    prof = {r["profile_id"]: r for r in
            spark.read.parquet(f"{root}/player_profiles.parquet").collect()}
    checked = 0
    for r in pc.length_and_bound_rules(spark, root).collect():
        assert r["passed"] == bound(prof[r["profile_id"]][r["field"]], r["rule"]), tuple(r)
        checked += 1
    for r in pc.cross_field_rules(spark, root).collect():
        name, _, other = r["rule"].partition("=")
        p = prof[r["profile_id"]]
        want = compare(p[r["field"]], p[other], name[:-5], by_bytes=True)
        assert r["passed"] == want, tuple(r)
        checked += 1
    for r in pc.root_path_field_rules(spark, root).collect():
        name, _, path = r["rule"].partition("=")
        p = prof[r["profile_id"]]
        want = compare(p[r["field"]], root_value(p, path), name[:-7], by_bytes=False)
        assert r["passed"] == want, tuple(r)
        checked += 1
    for r in pc.substring_rules(spark, root).collect():
        assert r["passed"] == substring(prof[r["profile_id"]][r["field"]], r["rule"]), tuple(r)
        checked += 1
    for r in pc.character_class_rules(spark, root).collect():
        assert r["passed"] == char_class(prof[r["profile_id"]][r["field"]], r["rule"]), tuple(r)
        checked += 1
    assert checked > 0
