"""Judge page addresses by host-and-path rules and by a weighted vocabulary.

Rules decide first.  Where none fits, one Aho-Corasick pass over the address
finds the vocabulary's terms; a hit counts only between characters that are
not letters.  One strict term blocks the page, and so do several distinct soft
terms.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chanscope.session import ship_by_value

STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "nudes", "warez", "keygen",
                "viagra", "cialis", "sexcam")
SOFT_TERMS = ("adult", "bet", "bonus", "casino", "cheap", "crack", "dating", "escort", "free", "jackpot",
              "loan", "loans", "nude", "payday", "pills", "poker", "serial", "sex", "sexy", "slots",
              "torrent", "win")
SOFT_LIMIT = 3
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    return host.translate(LOWER), re.match(r"[^?#]*", rest[len(host):])[0]


def best_rule(host: str, path: str, rules: dict[str, str]) -> str | None:
    """The longest rule whose host is this one or a parent, and whose path starts this path."""
    fits = []
    for rule in rules:
        name, slash, rest = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith(slash + rest):
            fits.append(rule)
    return max(fits, key=len, default=None)


def _terms(text: str, automaton: ahocorasick.Automaton) -> tuple[set[str], set[str]]:
    hits: tuple[set[str], set[str]] = set(), set()
    for end, (strict, term) in automaton.iter(text):
        before, after = end - len(term), end + 1
        if (before < 0 or not text[before].isalpha()) and (after == len(text) or not text[after].isalpha()):
            hits[0 if strict else 1].add(term)
    return hits


def judge_urls(url: str, rules: dict[str, str], strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> Column:
    """Struct (``host``, ``path``, ``rule``, ``verdict``, ``strict``, ``soft``) of a URL column.

    ``rules`` maps ``host/path-prefix`` to ``allow`` or ``block``; the longest
    fitting one decides.  ``strict`` and ``soft`` count distinct terms in the
    address after its scheme, in any case.  A NULL address, or one without
    ``://``, has an empty host and path, fits no rule and is judged by the
    terms in its whole text.
    """
    out = pa.struct([("host", pa.string()), ("path", pa.string()), ("rule", pa.string()),
                     ("verdict", pa.string()), ("strict", pa.int32()), ("soft", pa.int32())])
    weighted = {w.lower(): False for w in soft} | {w.lower(): True for w in strict}

    @F.arrow_udf("struct<host:string,path:string,rule:string,verdict:string,strict:int,soft:int>")
    def judge(urls: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for term, is_strict in weighted.items():
            automaton.add_word(term, (is_strict, term))
        automaton.make_automaton()
        rows = []
        for url in urls.to_pylist():
            host, path = split_url(url)
            rule = best_rule(host, path, rules)
            hard, mild = _terms((url or "").partition("://")[2].lower() or (url or "").lower(), automaton) \
                if weighted else (set(), set())
            verdict = rules[rule] if rule else "block" if hard or len(mild) >= soft_limit else "allow"
            rows.append({"host": host, "path": path, "rule": rule, "verdict": verdict,
                         "strict": len(hard), "soft": len(mild)})
        return pa.array(rows, out)

    return judge(F.col(url))


ship_by_value(__name__)
