"""Format rules against plain-Python implementations of their descriptions."""

import ipaddress
import re

import pytest

from chanscope.plans import profile_checks as pc


def _byte(s):
    return s.isascii() and s.isdigit() and (s == "0" or not s.startswith("0")) and int(s) <= 255


def quad(s):
    parts = s.split(".")
    return len(parts) == 4 and all(_byte(p) for p in parts)


def v6(s):
    if "%" in s or "/" in s or not s or not s.isascii():
        return None
    if not re.fullmatch(r"[0-9a-fA-F:.]+", s):
        return None
    try:
        return ipaddress.IPv6Address(s)
    except ValueError:
        return None


def ipv4(s):
    a = v6(s)
    return quad(s) or (a is not None and a.ipv4_mapped is not None)


def ipv6(s):
    a = v6(s)
    return a is not None and a.ipv4_mapped is None


def cidr(s, kind):
    if "/" not in s:
        return False
    addr, bits = s.split("/", 1)
    if not (bits.isascii() and bits.isdigit()):
        return False
    if quad(addr):
        ok = int(bits) <= 32
    elif v6(addr) is not None:
        ok = int(bits) <= 128
    else:
        return False
    if kind == "4":
        return ok and ipv4(addr)
    if kind == "6":
        return ok and not ipv4(addr)
    return ok


def strip_first(s, ch, n):
    for _ in range(n):
        s = s.replace(ch, "", 1)
    return s


def isbn10(s):
    s = strip_first(strip_first(s, "-", 3), " ", 3)
    if not re.fullmatch(r"[0-9]{9}[0-9X]", s):
        return False
    return sum(i * (10 if c == "X" else int(c)) for i, c in enumerate(s, 1)) % 11 == 0


def isbn13(s):
    s = strip_first(strip_first(s, "-", 4), " ", 4)
    if not re.fullmatch(r"97[89][0-9]{10}", s):
        return False
    t = sum(int(c) * (1 if i % 2 == 0 else 3) for i, c in enumerate(s[:12]))
    return int(s[12]) == (10 - t % 10) % 10


def mac(s):
    for sep in ":-":
        parts = s.split(sep)
        if len(parts) in (6, 8, 20) and all(re.fullmatch(r"[0-9a-fA-F]{2}", p) for p in parts):
            return True
    parts = s.split(".")
    return len(parts) in (3, 4, 10) and all(re.fullmatch(r"[0-9a-fA-F]{4}", p) for p in parts)


def port(p):
    return p.isascii() and p.isdigit() and 1 <= len(p) <= 5 and int(p) <= 65535


def tcp4(s):
    host, sep, p = s.rpartition(":")
    return bool(sep) and quad(host) and port(p)


def tcp6(s):
    m = re.fullmatch(r"\[([^\[\]]*)\]:(.*)", s, re.S)
    return bool(m) and ipv6(m.group(1)) and port(m.group(2))


B64 = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")


def base64_ok(s):
    if not s or len(s) % 4:
        return False
    body, tail = s[:-4], s[-4:]
    if any(ch not in B64 for ch in body):
        return False
    pad = len(tail) - len(tail.rstrip("="))
    return pad <= 2 and all(ch in B64 for ch in tail[:4 - pad])


def datauri_ok(s):
    if "," not in s:
        return False
    head, tail = s.split(",", 1)
    m = re.fullmatch(r"data:(.+)/(.+);base64", head, re.S)
    return bool(m) and "\n" not in head[5:head.index("/", 5)] and base64_ok(tail)


def coordinate(s, top):
    m = re.fullmatch(r"[-+]?(\d+)(?:\.(\d+))?", s)
    if not m:
        return False
    whole, frac = m.group(1), m.group(2)
    if whole == str(top):
        return frac is None or set(frac) == {"0"}
    return (whole == "0" or not whole.startswith("0")) and int(whole) < top


EXPECT = {
    ("avatar", "base64"): base64_ok, ("avatar", "datauri"): datauri_ok,
    ("latitude", "latitude"): lambda s: coordinate(s, 90),
    ("longitude", "longitude"): lambda s: coordinate(s, 180),
    ("device_uuid", "uuid3"): lambda s: bool(re.fullmatch(
        r"[0-9a-f]{8}-[0-9a-f]{4}-3[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}", s)),
    ("device_uuid", "uuid5"): lambda s: bool(re.fullmatch(
        r"[0-9a-f]{8}-[0-9a-f]{4}-5[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", s)),
    ("last_ip", "ipv4"): ipv4, ("last_ip", "ipv6"): ipv6,
    ("last_ip", "ip"): lambda s: ipv4(s) or ipv6(s),
    ("subnet", "cidrv4"): lambda s: cidr(s, "4"), ("subnet", "cidrv6"): lambda s: cidr(s, "6"),
    ("subnet", "cidr"): lambda s: cidr(s, ""),
    ("guide_isbn", "isbn10"): isbn10, ("guide_isbn", "isbn13"): isbn13,
    ("guide_isbn", "isbn"): lambda s: isbn10(s) or isbn13(s),
    ("device_mac", "mac"): mac,
    ("server_addr", "tcp4_addr"): tcp4, ("server_addr", "tcp6_addr"): tcp6,
    ("server_addr", "tcp_addr"): lambda s: tcp4(s) or tcp6(s),
    ("server_addr", "unix_addr"): lambda s: True,
    ("device_uuid", "uuid4"): lambda s: bool(re.fullmatch(
        r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", s)),
    ("national_id", "ssn"): lambda s: bool(re.fullmatch(r"[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}",
                                                        s)),
}

QUERIES = [pc.ip_cidr_rules, pc.isbn_rules, pc.mac_rule, pc.socket_address_rules,
           pc.uuid_rules, pc.ssn_lat_long_rules, pc.base64_datauri_rules]


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_format_rules_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    values = {r["profile_id"]: r.asDict() for r in
              spark.read.parquet(f"{root}/player_profiles.parquet").collect()}
    checked = 0
    for q in QUERIES:
        for r in q(spark, root).collect():
            fn = EXPECT.get((r["field"], r["rule"]))
            if fn is None:
                continue
            v = values[r["profile_id"]][r["field"]]
            want = v is not None and bool(fn(v))
            assert r["passed"] == want, (r["field"], r["rule"], v)
            checked += 1
    assert checked > 0


def test_colour_examples(spark):
    rows = [(1, "#fff"), (2, "#ABCDEF"), (3, "#abcd"), (4, "rgb(0, 255 ,10)"),
            (5, "rgb(01,2,3)"), (6, "rgb(10%,20%,30%)"), (7, "rgb(10%,20,30%)"),
            (8, "rgba(1,2,3,0.5)"), (9, "rgba(1,2,3,0.05)"), (10, "rgba(1,2,3,1.0)"),
            (11, "hsl(360,100%,0%)"), (12, "hsl(361,0%,0%)"), (13, "hsla(0,0%,0%,1)"),
            (14, "rgb(256,0,0)"), (15, None), (16, "rgba(1,2,3,0.)")]
    df = spark.createDataFrame(rows, "profile_id long, colour string")
    got = {(r["profile_id"], r["rule"]): r["passed"] for r in pc.rule_matrix(
        df, [("colour", x) for x in ("hexcolor", "rgb", "rgba", "hsl", "hsla", "iscolor")])
        .collect()}
    passing = {1: "hexcolor", 2: "hexcolor", 4: "rgb", 6: "rgb", 8: "rgba", 11: "hsl",
               13: "hsla", 16: "rgba"}
    for pid, _ in rows:
        for rule in ("hexcolor", "rgb", "rgba", "hsl", "hsla"):
            assert got[(pid, rule)] == (passing.get(pid) == rule), (pid, rule)
        assert got[(pid, "iscolor")] == (pid in passing)


def _verdicts(spark, field, rules, values):
    df = spark.createDataFrame(list(enumerate(values)), f"profile_id long, {field} string")
    out = {}
    for r in pc.rule_matrix(df, [(field, x) for x in rules]).collect():
        out.setdefault(values[r["profile_id"]], {})[r["rule"]] = r["passed"]
    return out


def test_email_examples(spark):
    good = ["a@example.test", "A.B+c@sub.example.test", "x@example.test.", "名@例子.测试",
            '"a b"@example.test', "a@b-c.test", r'"say \"hi\""@example.test', '""@example.test', "ü@exämple.test"]
    bad = ["a@example", "a@@example.test", "a@example.1", "a.@example.test", "@example.test",
           "a@-b.test", "a b@example.test", "", "a@example..test", '"a"b"@example.test', '"a\\"@example.test',
           '"a\nb"@example.test']
    got = _verdicts(spark, "email", ["email"], good + bad)
    assert all(got[v]["email"] for v in good), [v for v in good if not got[v]["email"]]
    assert not any(got[v]["email"] for v in bad), [v for v in bad if got[v]["email"]]


def test_uri_and_url_examples(spark):
    cases = {
        "https://host.test/a b": (True, True), "/abs/path": (True, False),
        "tel:+49-30-1234": (True, True), "ftp://#top@files.test": (True, True),
        "http://h.test/p#frag ment": (True, True), "./rel": (False, False), "": (False, False),
        "http://bad host.test/": (False, False), "http://h.test:80x/": (False, False),
        "http://h.test/%zz": (False, False), "http://h.test/a\tb": (False, False),
        "1http://h.test": (False, False), "#only-fragment": (False, False),
        "http://[::1]:8080/x": (True, True),
    }
    got = _verdicts(spark, "homepage", ["uri", "url"], list(cases))
    for v, (u, l) in cases.items():
        assert (got[v]["uri"], got[v]["url"]) == (u, l), v
