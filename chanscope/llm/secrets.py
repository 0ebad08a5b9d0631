"""Find credentials in text by pattern and by what literals are assigned to.

Three token formats are matched directly.  Beyond them, a small lexer reads
source code, configuration and data syntax (``name = value``, ``name: value``,
``"name": "value"``, ``name => value``, ``name := value``,
``name: type = value``, subscripts, elements and attributes, defines, options,
headers, addresses with a password, and "the name is value" in prose) into
name-literal pairs.  A name that is assigned
another name takes over its literal (``KEY = "..."``, ``client_secret = KEY``,
also as ``$KEY`` or ``${KEY}``), and a literal is reported when the most
sensitive name that holds it and the literal's own look score high enough.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chanscope.session import ship_by_value

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "named")

# A declared type: words with their brackets, such as str, &'static str, String? or Map<String, String> | null.
_BRACKETS = r"""(?:<(?:[^<>=;\n"]|<[^<>=;\n"]*+>)*+>|\[(?:[^\[\]=\n"]|\[[^\[\]=\n"]*+\])*+\])"""
_TYPE_WORD = rf"""(?:[&*]*+(?:'\w++[ ])?(?:(?:mut|dyn)[ ])?[A-Za-z_][\w.]*+(?:::\w++)*+{_BRACKETS}*+|{_BRACKETS})[?!]?"""
PAIR = re.compile(
    r"""(?<![\w.$-])(?P<name>[A-Za-z_$][\w.$-]*+)["']?[ \t]*+"""
    rf"""(?:[?!]?:[ \t]*+(?P<type>{_TYPE_WORD}(?:[ ]?\|[ ]?{_TYPE_WORD})*+)[ \t]*+=(?![=>])|:=|=>|={{1,3}}|:(?!//))[ \t]*+"""
    r"""(?:\"{3}(?P<triple>(?:[^"]|"(?!""))*+)\"{3}|`(?P<tick>[^`]*+)`|[bBrRuU]{0,2}"""
    r"""(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)')"""
    r"""|(?P<bare>\$\{\w++\}(?![^\s"'#;,)\]}>])|[^\s"'#;,(){}\[\]<>]++))""")
_NAME = r"(?P<name>[A-Za-z_][\w.-]*+)"
_VALUE = r"""(?:[bBrRuU]{0,2}["'`](?P<quoted>[^"'`\n]*+)["'`]|(?P<bare>[^\s"'`<>,;(){}\[\]]++))"""
#: Syntaxes in which more than a sign stands between a name and its literal.
SYNTAXES = [re.compile(p) for p in (
    rf"""\[["']{_NAME}["']\][ \t]*+=[ \t]*+{_VALUE}""",  # config["name"] = "value"
    rf"""(?:\bdefine\(["']|\#define[ \t]++|(?<![\w-])--){_NAME}(?:["'],[ \t]*+|[ \t]++|=){_VALUE}""",
    rf"""<{_NAME}>(?P<quoted>[^<>]*+)</""",
    rf"""\b(?:name|key)=["']{_NAME}["'](?:[ \t]++value=["']|>)(?P<quoted>[^<>"']*+)""",
    rf"""\bname:[ \t]*+["']?{_NAME}["']?[ \t]*+\r?\n[ \t]++value:[ \t]*+{_VALUE}""",
    rf"""(?<![\w.-]){_NAME}:[ \t]*+[|>][+-]?[ \t]*+\r?\n[ \t]++(?P<quoted>[^\r\n]*+)""",  # a YAML block
    rf"""["']{_NAME}["']:[ \t]*+\{{[ \t]*+["']value["']:[ \t]*+{_VALUE}""",
    r"""(?P<name>Authorization):[ ](?:Basic|Bearer|Token)[ ](?P<bare>[^\s"'`]++)""",
    r"""(?P<name>)://[^\s/:@"'<>]*+:(?P<bare>[^\s/@"'<>]++)@""",
    r"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+(?:[ ]\w++){0,4}?)[ ]is[ ](?P<bare>(?=[^\s0-9]*+[0-9])[^\s"'`<>]++)""",  # prose
)]
WORTH_READING = re.compile(r"(?i)pass|pwd|secret|credential|token|key|auth|private|signing|encrypt|salt|://")
REFERENCE = re.compile(r"\$(?:(\w+)|\{(\w+)\})")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How much each part of a name speaks for (or against) a secret value.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8,
             "secret": 1.0, "credential": 0.9, "credentials": 0.9, "token": 0.8, "apikey": 1.0,
             "auth": 0.6, "private": 0.5, "access": 0.4, "api": 0.4, "key": 0.5, "signing": 0.4,
             "encryption": 0.4, "salt": 0.6, "bearer": 0.8, "authorization": 1.0}
HARMLESS = {"public": 0.8, "name": 0.6, "url": 0.8, "uri": 0.8, "path": 0.8, "file": 0.8,
            "length": 0.9, "len": 0.9, "count": 0.9, "max": 0.9, "min": 0.9, "type": 0.8,
            "hint": 0.8, "expires": 0.9, "ttl": 0.9, "id": 0.3, "field": 0.8, "label": 0.8}
PLACEHOLDER = re.compile(r"(?i)^(?:null|none|nil|true|false|undefined|todo|change.?me|replace.?me|your.*|my.*|x+|\*+|"
                         r"example.*|test|dummy|placeholder|redacted|secret|password|[$%<{].*)$")
THRESHOLD = 0.5


def name_score(name: str) -> float:
    """0 to 1: how strongly a name says that its value is secret."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    total = sum(SENSITIVE.get(p, 0.0) - HARMLESS.get(p, 0.0) for p in parts)
    return min(1.0, max(0.0, total))


def literal_score(text: str) -> float:
    """0 to 1: how much a literal looks like a generated or chosen secret."""
    n = len(text)
    if n < 6 or PLACEHOLDER.match(text):
        return 0.0
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(text).values())
    kinds = sum(bool(re.search(p, text)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    score = min(1.0, entropy / 3.5) * (0.4 + 0.2 * min(kinds, 3))
    return score * (0.5 if re.search(r"\s", text) else 1.0)


def _literals(text: str) -> dict[tuple[int, int], float]:
    """Every literal that is assigned to a name, with the score of its most sensitive name."""
    holds: dict[str, tuple[int, int]] = {}
    best: dict[tuple[int, int], float] = {}
    for m in PAIR.finditer(text):
        name, kind, value = m["name"], m["type"], m[m.lastgroup]
        span = m.span(m.lastgroup)
        if m["bare"] and value in holds:
            span = holds[value]
        elif m["single"] is None and (constant := REFERENCE.fullmatch(value)):
            span = holds.get(constant[constant.lastindex], span)
        elif m["bare"] and kind:
            # Not a declaration: the first word is the value, as in "password: word = more".
            span = m.span("type")
        holds[name] = span
        # In 'settings: password = "..."' what looks like a type is the name.
        best[span] = max(best.get(span, 0.0), name_score(name), name_score(kind or ""))
    for syntax in SYNTAXES:
        for m in syntax.finditer(text):
            span = m.span(m.lastgroup)
            # An address has no name before the password that it holds.
            best[span] = max(best.get(span, 0.0), name_score(m["name"]) if m["name"] else 1.0)
    return best


def _apart(spans: list[tuple], others: list[tuple]) -> list[tuple]:
    """The spans that overlap none of the others; both are walked once, in order."""
    kept, at, reach = [], 0, -1
    others = sorted(others)
    for span in sorted(spans):
        while at < len(others) and others[at][0] < span[1]:
            reach = max(reach, others[at][1])
            at += 1
        if reach <= span[0]:
            kept.append(span)
    return kept


def _outermost(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without those that overlap an earlier, longer one."""
    kept: list[tuple[int, int]] = []
    for span in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not kept or kept[-1][1] <= span[0]:
            kept.append(span)
    return kept


def secret_spans(text: str | None, judged: bool = False) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in order; ends are exclusive.

    ``judged`` leaves out token formats inside literals that don't count as
    secrets by their names, such as digests and commit ids.
    """
    if not text:
        return []
    low = text.lower()
    found = []
    if any(w in low for w in ("password", "passwd", "secret", "token", "apikey", "api_key")):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if judged or WORTH_READING.search(text):
        literals = _literals(text)
        named = _outermost([s for s, by_name in literals.items()
                            if by_name and by_name * literal_score(text[s[0]:s[1]]) >= THRESHOLD])
        if judged:
            found = _apart(found, [s for s in literals if s[0] < s[1]])
        found += [(a, b, "named") for a, b in _apart(named, found)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(text: str, judged: bool = False) -> Column:
    """Spans of a text column: ``array<struct<kind, start, end>>``, by start.

    Positions are code points, ``end`` exclusive.  Kinds: ``assign`` (a
    credential word and a value of 12 or more characters; the span covers
    both), ``access`` (an access key id), ``hex`` (16 or more lower-case hex
    digits) and ``named`` (any other literal assigned to a sensitive name).
    Spans of the first three kinds may overlap; a ``named`` span overlaps none
    of them.  NULL and empty texts have no spans.  For ``judged`` see
    :func:`secret_spans`.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(x.as_py(), judged)]
                         for x in texts], kind)

    return spans(F.col(text))


def planted_spans(text: str) -> list[tuple[int, int]]:
    """Spans of the runs whose last four characters are the first hex digits of the MD5 sum of the others."""
    return [m.span() for m in re.finditer(r"[A-Za-z0-9_-]{12,}", text)
            if hashlib.md5(m[0][:-4].encode()).hexdigest()[:4] == m[0][-4:].lower()]


def compare_with_planted(text: str, slack: int = 60) -> Column:
    """Counts of a text column's planted and reported secrets, and of those that match.

    Reported spans that overlap are merged.  One is correct if it holds a
    planted secret and at most ``slack`` characters outside planted ones.
    """
    def count(body: str | None) -> dict[str, int]:
        planted, merged = planted_spans(body or ""), []
        for a, b, _ in secret_spans(body, judged=True):
            if merged and a < merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        n = {"planted": len(planted), "found": 0, "reported": len(merged), "correct": 0}
        at = 0
        for a, b in merged:
            while at < len(planted) and planted[at][0] < a:
                at += 1
            held = []
            while at < len(planted) and planted[at][1] <= b:
                held.append(planted[at])
                at += 1
            if held and b - a - sum(y - x for x, y in held) <= slack:
                n["found"] += len(held)
                n["correct"] += 1
        return n

    @F.arrow_udf("planted bigint, found bigint, reported bigint, correct bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([count(x.as_py()) for x in texts], pa.struct(
            [(c, pa.int64()) for c in ("planted", "found", "reported", "correct")]))

    return of(F.col(text))


ship_by_value(__name__)
