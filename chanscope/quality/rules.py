"""The rule library: every rule is a function ``(value, type, context) -> Column``.

A rule returns a boolean column; callers treat NULL as a failure.  The
*measure* of a value is its character count for strings, its size for
lists and maps, and its value for numbers.  Times in order rules compare
with the context's ``as_of`` clock when no parameter is given.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.quality import patterns as P

RuleFn = Callable[[Column, T.DataType, "Context"], Column]


@dataclass
class Context:
    """What a rule may look at besides its own value."""
    sibling: Callable[[str], tuple[Column, T.DataType]]
    root: Callable[[str], tuple[Column, T.DataType]]
    as_of: Column = field(default_factory=lambda: F.current_timestamp())


def is_string(t: T.DataType) -> bool:
    """Whether a type is text."""
    return isinstance(t, (T.StringType, T.VarcharType, T.CharType))


def is_collection(t: T.DataType) -> bool:
    """Whether a type is a list or a map."""
    return isinstance(t, (T.ArrayType, T.MapType))


def is_time(t: T.DataType) -> bool:
    """Whether a type is a timestamp or a date."""
    return isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType))


def _kind(t: T.DataType) -> str:
    """What a type's values can be compared with."""
    named = {"text": is_string(t), "collection": is_collection(t), "time": is_time(t),
             "number": isinstance(t, T.NumericType)}
    return next((name for name, yes in named.items() if yes), t.typeName())


def measure(c: Column, t: T.DataType) -> Column:
    """Characters of a string, size of a collection, or the number itself."""
    if is_string(t):
        return F.length(c)
    if is_collection(t):
        return F.size(c)
    return c


def zero_of(c: Column, t: T.DataType) -> Column:
    """True for Go-style zero values: NULL, '', 0, false."""
    if is_string(t):
        return c.isNull() | (c == F.lit(""))
    if isinstance(t, T.BooleanType):
        return c.isNull() | ~c
    if isinstance(t, T.NumericType):
        return c.isNull() | (c == F.lit(0))
    return c.isNull()


def _num(param: str, t: T.DataType) -> Column:
    if isinstance(t, (T.IntegralType,)) or is_string(t) or is_collection(t):
        return F.lit(int(param)) if param.lstrip("+-").isdigit() else F.lit(float(param))
    return F.lit(float(param)) if "." in param or "e" in param.lower() else F.lit(int(param))


def _compare(op: str) -> Callable[[str | None], RuleFn]:
    def factory(param: str | None) -> RuleFn:
        def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
            if is_time(t) and not param:
                other = ctx.as_of
                left = c
            else:
                if param is None:
                    raise ValueError(f"rule {op} needs a parameter")
                left, other = measure(c, t), _num(param, t)
            return _apply(op, left, other)
        return fn
    return factory


def _apply(op: str, a: Column, b: Column) -> Column:
    return {"eq": a == b, "ne": a != b, "lt": a < b, "lte": a <= b,
            "gt": a > b, "gte": a >= b}[op]


def _eq(negate: bool) -> Callable[[str | None], RuleFn]:
    def factory(param: str | None) -> RuleFn:
        p = "" if param is None else param

        def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
            res = (c == F.lit(p)) if is_string(t) else (measure(c, t) == _num(p, t))
            return ~res if negate else res
        return fn
    return factory


def required(_: str | None = None) -> RuleFn:
    """Present and not a zero value ('', 0, false); an empty collection passes."""
    def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
        if is_collection(t) or isinstance(t, T.StructType):
            return c.isNotNull()
        return ~zero_of(c, t)
    return fn


def _field_rule(op: str, root: bool) -> Callable[[str | None], RuleFn]:
    """Comparisons with a sibling field (``*field``) or a root path (``*csfield``).

    Sibling order rules compare strings by UTF-8 byte length; root-path order
    rules compare strings by value.  Collections compare by size.  With a
    missing side, or fields of different kinds (text and a number, say), ``eq``
    fails, ``ne`` passes and order rules fail.
    """
    def factory(param: str | None) -> RuleFn:
        if not param:
            raise ValueError(f"rule {op}{'cs' if root else ''}field needs a field name")

        def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
            other, ot = (ctx.root if root else ctx.sibling)(param)
            a, b = c, other
            if _kind(t) != _kind(ot):
                return F.lit(op == "ne")
            if is_collection(t):
                a, b = F.size(c), F.size(other)
            elif is_string(t) and not root and op not in ("eq", "ne"):
                a, b = F.octet_length(c), F.octet_length(other)
            res = _apply(op, a, b)
            return F.coalesce(res, F.lit(op == "ne"))
        return fn
    return factory


def _regex(pattern: str) -> Callable[[str | None], RuleFn]:
    def factory(_: str | None = None) -> RuleFn:
        return lambda c, t, ctx: c.rlike(pattern)
    return factory


def _contains(kind: str, negate: bool) -> Callable[[str | None], RuleFn]:
    def factory(param: str | None) -> RuleFn:
        p = param or ""

        def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
            if kind == "all":
                res = F.lit(False)
                for ch in dict.fromkeys(p):
                    res = res | c.contains(ch)
            elif kind == "rune":
                res = c.contains(p[:1]) if p else F.lit(False)
            else:
                res = c.contains(p)
            return ~res if negate else res
        return fn
    return factory


def multibyte(_: str | None = None) -> RuleFn:
    """Holds a code point above 127, or is empty."""
    return lambda c, t, ctx: (c == F.lit("")) | c.rlike(P.NON_ASCII_RE)


def base64(_: str | None = None) -> RuleFn:
    """Non-empty, padded, standard-alphabet base64."""
    return lambda c, t, ctx: (c != "") & (F.length(c) % 4 == 0) & c.rlike(P.BASE64_CHARS_RE)


def datauri(_: str | None = None) -> RuleFn:
    """``data:<type>/<subtype>;base64,`` followed by valid base64."""
    def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
        head = F.substring_index(c, ",", 1)
        media_type = F.substr(head, F.lit(6), F.length(head) - len("data:;base64"))
        return (c.contains(",") & head.startswith("data:") & head.endswith(";base64") & media_type.rlike(P.MEDIA_TYPE_RE)
                & base64()(F.substr(c, F.length(head) + 2), t, ctx))
    return fn


def _strip_first(c: Column, sep: str, n: int) -> Column:
    """Remove the first ``n`` occurrences of ``sep`` (later ones stay)."""
    return F.array_join(F.split(c, "\\" + sep if sep in "-." else sep, n + 1), "")


def _digit(s: Column, i: Column) -> Column:
    ch = F.substring(s, i, 1)
    return F.when(ch == F.lit("X"), F.lit(10)).otherwise(ch.cast("int"))


def isbn10(_: str | None = None) -> RuleFn:
    """ISBN-10 after removing up to three hyphens and three blanks, with its check digit."""
    def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
        s = _strip_first(_strip_first(c, "-", 3), " ", 3)
        total = F.aggregate(F.sequence(F.lit(1), F.lit(10)), F.lit(0),
                            lambda acc, i: acc + i * _digit(s, i))
        return s.rlike(P.ISBN10_RE) & (F.when(s.rlike(P.ISBN10_RE), total) % 11 == 0)
    return fn


def isbn13(_: str | None = None) -> RuleFn:
    """ISBN-13 (978/979) after removing up to four hyphens and four blanks, with its check digit."""
    def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
        s = _strip_first(_strip_first(c, "-", 4), " ", 4)
        ok = s.rlike(P.ISBN13_RE)
        total = F.aggregate(F.sequence(F.lit(1), F.lit(12)), F.lit(0),
                            lambda acc, i: acc + F.substring(s, i, 1).cast("int")
                            * F.when(i % 2 == 1, F.lit(1)).otherwise(F.lit(3)))
        check = (F.lit(10) - total % 10) % 10
        return ok & (F.when(ok, F.substring(s, 13, 1).cast("int")) == check)
    return fn


def isbn(_: str | None = None) -> RuleFn:
    """Either ISBN form."""
    a, b = isbn10(), isbn13()
    return lambda c, t, ctx: F.coalesce(a(c, t, ctx), F.lit(False)) | \
        F.coalesce(b(c, t, ctx), F.lit(False))


def ssn(_: str | None = None) -> RuleFn:
    """Eleven characters: 3-2-4 digits split by hyphens or blanks."""
    return lambda c, t, ctx: (F.length(c) == 11) & c.rlike(P.SSN_RE)


def ipv6_text(c: Column) -> Column:
    """Whether text is an IPv6 address (eight groups, one '::', optional dotted tail)."""
    return c.rlike(P.IPV6_TEXT_RE)


def ipv4_mapped(c: Column) -> Column:
    """IPv6 text whose address is IPv4-mapped (0:0:0:0:0:ffff:a.b.c.d)."""
    has_gap = c.contains("::")
    left = F.substring_index(c, "::", 1)
    right = F.substring_index(c, "::", -1)
    empty = F.array().cast("array<string>")
    lgroups = F.when(left == F.lit(""), empty).otherwise(F.split(left, ":"))
    rgroups = F.when(right == F.lit(""), empty).otherwise(F.split(right, ":"))
    weight = F.aggregate(rgroups, F.lit(0),
                         lambda acc, g: acc + F.when(g.contains("."), 2).otherwise(1))
    zeros = F.greatest(F.lit(8) - F.size(lgroups) - weight, F.lit(0))
    full = F.when(has_gap, F.concat(lgroups, F.array_repeat(F.lit("0"), zeros), rgroups)) \
        .otherwise(F.split(c, ":"))
    return (F.forall(F.slice(full, 1, 5), lambda g: g.rlike(r"\A0{1,4}\z"))
            & F.try_element_at(full, F.lit(6)).rlike(r"\A[fF]{4}\z")
            & (F.size(full) >= 7))


def is_ipv4(c: Column) -> Column:
    """A dotted quad, or IPv6 text of an IPv4-mapped address."""
    return c.rlike(P.IPV4_QUAD_RE) | (ipv6_text(c) & F.coalesce(ipv4_mapped(c), F.lit(False)))


def is_ipv6(c: Column) -> Column:
    """IPv6 text that is not an IPv4-mapped address."""
    return ipv6_text(c) & ~F.coalesce(ipv4_mapped(c), F.lit(False))


def _ip(kind: str) -> Callable[[str | None], RuleFn]:
    def factory(_: str | None = None) -> RuleFn:
        def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
            if kind == "4":
                return is_ipv4(c)
            if kind == "6":
                return is_ipv6(c)
            return c.rlike(P.IPV4_QUAD_RE) | ipv6_text(c)
        return fn
    return factory


def _cidr(kind: str) -> Callable[[str | None], RuleFn]:
    def factory(_: str | None = None) -> RuleFn:
        def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
            addr = F.regexp_extract(c, r"\A([^/]*)/[0-9]+\z", 1)
            bits = F.regexp_extract(c, r"\A[^/]*/([0-9]+)\z", 1)
            n = bits.try_cast("int")
            quad = addr.rlike(P.IPV4_QUAD_RE)
            v6 = ipv6_text(addr)
            ok = c.rlike(r"\A[^/]*/[0-9]+\z") & (
                (quad & (n <= 32)) | (v6 & (n <= 128)))
            if kind == "4":
                return ok & is_ipv4(addr)
            if kind == "6":
                return ok & ~is_ipv4(addr)
            return ok
        return fn
    return factory


def _port_ok(port: Column) -> Column:
    return port.rlike(r"\A[0-9]{1,5}\z") & (port.try_cast("int") <= 65535)


def _socket(kind: str) -> Callable[[str | None], RuleFn]:
    def factory(_: str | None = None) -> RuleFn:
        def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
            host4 = F.regexp_extract(c, r"\A([^\[\]:]*):[0-9]+\z", 1)
            port4 = F.regexp_extract(c, r"\A[^\[\]:]*:([0-9]+)\z", 1)
            v4 = c.rlike(r"\A[^\[\]:]*:[0-9]+\z") & host4.rlike(P.IPV4_QUAD_RE) & \
                _port_ok(port4)
            host6 = F.regexp_extract(c, r"\A\[([^\[\]]*)\]:[0-9]+\z", 1)
            port6 = F.regexp_extract(c, r"\A\[[^\[\]]*\]:([0-9]+)\z", 1)
            v6 = c.rlike(r"\A\[[^\[\]]*\]:[0-9]+\z") & is_ipv6(host6) & _port_ok(port6)
            return {"4": v4, "6": v6, "": v4 | v6}[kind]
        return fn
    return factory


def unix_addr(_: str | None = None) -> RuleFn:
    """Any non-NULL text, even empty."""
    return lambda c, t, ctx: c.isNotNull()


def _request_uri(c: Column) -> tuple[Column, Column]:
    """(is a request URI, has a scheme) for text with its fragment already removed.

    A request URI is an absolute path, or a scheme followed by an opaque
    part or by ``//`` and an authority whose host holds no blanks or other
    disallowed characters and whose port is numeric.  Control characters
    fail, and so do malformed ``%`` escapes in the path.  Blanks inside a
    path or query are accepted.
    """
    scheme = c.rlike(P.URI_SCHEME_RE)
    rest = F.regexp_extract(c, r"\A[a-zA-Z][a-zA-Z0-9+.\-]*:((?s:.*))\z", 1)
    has_authority = scheme & rest.startswith("//")
    authority = F.regexp_extract(rest, r"\A//([^/?]*)", 1)
    after_authority = F.regexp_extract(rest, r"\A//[^/?]*((?s:.*))\z", 1)
    path = F.when(has_authority, F.substring_index(after_authority, "?", 1)) \
        .when(scheme, F.lit("")) \
        .otherwise(F.substring_index(c, "?", 1))
    good_escapes = ~path.rlike(P.BAD_ESCAPE_RE)
    ok = (~c.rlike(P.CONTROL_RE)) & good_escapes & (
        (~scheme & c.startswith("/"))
        | (scheme & ~rest.startswith("//"))
        | (has_authority & authority.rlike(P.AUTHORITY_RE)))
    return ok & (c != F.lit("")), scheme


def email(_: str | None = None) -> RuleFn:
    """A local part of dotted words or one quoted string, the last ``@``, and a dotted host.

    The host starts with a letter or digit, its last label starts and ends with
    a letter, and one final dot is allowed.
    """
    def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
        host = F.regexp_replace(F.substring_index(c, "@", -1), r"\.\z", "")
        local = F.substr(c, F.lit(1), F.length(c) - F.length(F.substring_index(c, "@", -1)) - 1)
        words = local.rlike(P.EMAIL_WORDS_RE) & ~local.rlike(P.EMAIL_BAD_DOTS_RE)
        # An escaped character may be anything, so only the others are left to check.
        quoted = F.regexp_replace(local, P.EMAIL_ESCAPE_RE, "").rlike(P.EMAIL_QUOTED_RE)
        return (c.contains("@") & (words | quoted) & host.rlike(P.HOST_CHARS_RE)
                & host.rlike(P.HOST_LAST_RE) & host.rlike(P.HOST_SPLIT_RE))
    return fn


def uri(_: str | None = None) -> RuleFn:
    """A request URI (absolute URI or absolute path) once the fragment is removed."""
    def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
        ok, _ = _request_uri(F.substring_index(c, "#", 1))
        return ok
    return fn


def url(_: str | None = None) -> RuleFn:
    """A request URI with a scheme, once the fragment is removed."""
    def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
        ok, scheme = _request_uri(F.substring_index(c, "#", 1))
        return ok & scheme
    return fn


def _any_of(*names: str) -> Callable[[str | None], RuleFn]:
    def factory(_: str | None = None) -> RuleFn:
        fns = [BUILTIN[n](None) for n in names]

        def fn(c: Column, t: T.DataType, ctx: Context) -> Column:
            res = F.lit(False)
            for f in fns:
                res = res | F.coalesce(f(c, t, ctx), F.lit(False))
            return res
        return fn
    return factory


BUILTIN: dict[str, Callable[[str | None], RuleFn]] = {
    "required": required,
    "len": lambda p: (lambda c, t, ctx: measure(c, t) == _num(p, t)),
    "min": _compare("gte"), "max": _compare("lte"),
    "eq": _eq(False), "ne": _eq(True),
    "lt": _compare("lt"), "lte": _compare("lte"), "gt": _compare("gt"), "gte": _compare("gte"),
    "eqfield": _field_rule("eq", False), "nefield": _field_rule("ne", False),
    "gtfield": _field_rule("gt", False), "gtefield": _field_rule("gte", False),
    "ltfield": _field_rule("lt", False), "ltefield": _field_rule("lte", False),
    "eqcsfield": _field_rule("eq", True), "necsfield": _field_rule("ne", True),
    "gtcsfield": _field_rule("gt", True), "gtecsfield": _field_rule("gte", True),
    "ltcsfield": _field_rule("lt", True), "ltecsfield": _field_rule("lte", True),
    "contains": _contains("sub", False), "containsany": _contains("all", False),
    "containsrune": _contains("rune", False), "excludes": _contains("sub", True),
    "excludesall": _contains("all", True), "excludesrune": _contains("rune", True),
    "alpha": _regex(P.ALPHA_RE), "alphanum": _regex(P.ALPHANUM_RE),
    "numeric": _regex(P.NUMERIC_RE), "number": _regex(P.NUMBER_RE),
    "hexadecimal": _regex(P.HEXADECIMAL_RE), "ascii": _regex(P.ASCII_RE),
    "printascii": _regex(P.PRINTASCII_RE), "multibyte": multibyte,
    "hexcolor": _regex(P.HEXCOLOR_RE), "rgb": _regex(P.RGB_RE), "rgba": _regex(P.RGBA_RE),
    "hsl": _regex(P.HSL_RE), "hsla": _regex(P.HSLA_RE),
    "email": email, "uri": uri, "url": url,
    "base64": base64, "datauri": datauri,
    "uuid": _regex(P.UUID_RE), "uuid3": _regex(P.UUID3_RE), "uuid4": _regex(P.UUID4_RE),
    "uuid5": _regex(P.UUID5_RE),
    "isbn10": isbn10, "isbn13": isbn13, "isbn": isbn,
    "ssn": ssn, "latitude": _regex(P.LATITUDE_RE), "longitude": _regex(P.LONGITUDE_RE),
    "ipv4": _ip("4"), "ipv6": _ip("6"), "ip": _ip(""),
    "cidrv4": _cidr("4"), "cidrv6": _cidr("6"), "cidr": _cidr(""),
    "mac": _regex(P.MAC_RE),
    "tcp4_addr": _socket("4"), "tcp6_addr": _socket("6"), "tcp_addr": _socket(""),
    "udp4_addr": _socket("4"), "udp6_addr": _socket("6"), "udp_addr": _socket(""),
    "ip4_addr": _ip("4"), "ip6_addr": _ip("6"), "ip_addr": _ip(""),
    "unix_addr": unix_addr,
}
# The colour alias: any of the five colour formats.
BUILTIN["iscolor"] = _any_of("hexcolor", "rgb", "rgba", "hsl", "hsla")
