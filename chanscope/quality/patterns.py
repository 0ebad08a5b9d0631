"""Regular expressions of the format rules (Java syntax, anchored with \\A and \\z).

They are written from the rule descriptions: a byte is 0-255 without
leading zeros, blanks are space, tab, CR, LF and FF, and so on.
"""

from __future__ import annotations

BLANK = r"[ \t\r\n\f]*"
BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
PERCENT = r"(?:100|[1-9][0-9]|[0-9])"
HUE = r"(?:360|3[0-5][0-9]|[12][0-9][0-9]|[1-9][0-9]|[0-9])"
ALPHA = r"(?:0\.[1-9]*|0|1)"
HEX = r"[0-9a-fA-F]"


def _anchored(body: str) -> str:
    return r"\A(?:" + body + r")\z"


def _list(item: str, n: int) -> str:
    return BLANK + (BLANK + "," + BLANK).join([item] * n) + BLANK


ALPHA_RE = _anchored(r"[a-zA-Z]+")
ALPHANUM_RE = _anchored(r"[a-zA-Z0-9]+")
NUMERIC_RE = _anchored(r"[-+]?[0-9]+(?:\.[0-9]+)?")
NUMBER_RE = _anchored(r"[0-9]+")
HEXADECIMAL_RE = _anchored(HEX + "+")
ASCII_RE = _anchored(r"[\x00-\x7F]*")
PRINTASCII_RE = _anchored(r"[\x20-\x7E]*")
NON_ASCII_RE = r"[^\x00-\x7F]"

HEXCOLOR_RE = _anchored("#(?:" + HEX + "{3}|" + HEX + "{6})")
RGB_RE = _anchored(r"rgb\((?:" + _list(BYTE, 3) + "|" + _list(BYTE + "%", 3) + r")\)")
RGBA_RE = _anchored(r"rgba\((?:" + _list(BYTE, 3) + "|" + _list(BYTE + "%", 3) + ")," +
                    BLANK + ALPHA + BLANK + r"\)")
HSL_RE = _anchored(r"hsl\(" + BLANK + HUE + BLANK + "," + _list(PERCENT + "%", 2) + r"\)")
HSLA_RE = _anchored(r"hsla\(" + BLANK + HUE + BLANK + "," + _list(PERCENT + "%", 2) + "," +
                    BLANK + ALPHA + BLANK + r"\)")

BASE64_CHARS_RE = r"\A[A-Za-z0-9+/]*+={0,2}\z"
# What stands between "data:" and ";base64": the first '/' but the first character divides it.
MEDIA_TYPE_RE = r"\A[^\n][^/\n]*+/(?s:.)"

_U = "[0-9a-f]"
UUID_RE = _anchored(f"{_U}{{8}}-{_U}{{4}}-{_U}{{4}}-{_U}{{4}}-{_U}{{12}}")
UUID3_RE = _anchored(f"{_U}{{8}}-{_U}{{4}}-3{_U}{{3}}-{_U}{{4}}-{_U}{{12}}")
UUID4_RE = _anchored(f"{_U}{{8}}-{_U}{{4}}-4{_U}{{3}}-[89ab]{_U}{{3}}-{_U}{{12}}")
UUID5_RE = _anchored(f"{_U}{{8}}-{_U}{{4}}-5{_U}{{3}}-[89ab]{_U}{{3}}-{_U}{{12}}")

ISBN10_RE = _anchored(r"[0-9]{9}[0-9X]")
ISBN13_RE = _anchored(r"97[89][0-9]{10}")
SSN_RE = _anchored(r"[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}")
LATITUDE_RE = _anchored(r"[-+]?(?:(?:[1-8][0-9]|[0-9])(?:\.[0-9]+)?|90(?:\.0+)?)")
LONGITUDE_RE = _anchored(r"[-+]?(?:(?:1[0-7][0-9]|[1-9][0-9]|[0-9])(?:\.[0-9]+)?|"
                         r"180(?:\.0+)?)")

QUAD = BYTE + r"(?:\." + BYTE + "){3}"
IPV4_QUAD_RE = _anchored(QUAD)


def _ipv6_body() -> str:
    h = HEX + "{1,4}"
    alts = [f"(?:{h}:){{7}}{h}", f"(?:{h}:){{6}}{QUAD}"]
    for groups, tail in ((8, None), (6, QUAD)):
        for left in range(groups):
            room = groups - 1 - left
            lhs = "" if left == 0 else f"{h}(?::{h}){{{left - 1}}}"
            if tail is None:
                rhs = "" if room == 0 else f"(?:{h}(?::{h}){{0,{room - 1}}})?"
            else:
                rhs = f"(?:{h}:){{0,{room}}}{tail}"
            alts.append(f"{lhs}::{rhs}")
    return "|".join(alts)


IPV6_TEXT_RE = _anchored(_ipv6_body())

_MAC2 = HEX + "{2}"
_MAC4 = HEX + "{4}"
MAC_RE = _anchored("|".join(
    [f"{_MAC2}(?:{sep}{_MAC2}){{{n - 1}}}" for sep in (":", "-") for n in (6, 8, 20)]
    + [rf"{_MAC4}(?:\.{_MAC4}){{{n - 1}}}" for n in (3, 4, 10)]))

PORT_RE = r"[0-9]{1,5}"

# E-mail addresses take any character outside ASCII.  Repetitions are possessive, so that long texts need no stack.
WIDE = r"\x{80}-\x{10FFFF}"
EMAIL_WORDS_RE = r"\A[a-zA-Z0-9!#$%&'*+\-/=?^_`{|}~." + WIDE + r"]++\z"
EMAIL_BAD_DOTS_RE = r"\A\.|\.\.|\.\z"
EMAIL_ESCAPE_RE = r"\\[^\r\n]"
EMAIL_QUOTED_RE = r'\A"[^"\\\x00-\x08\x0A-\x1F\x7F]*+"\z'
HOST_CHARS_RE = r"\A[a-zA-Z0-9" + WIDE + r"][a-zA-Z0-9\-._~" + WIDE + r"]*+\z"
HOST_LAST_RE = "[a-zA-Z" + WIDE + r"]\z"
HOST_SPLIT_RE = "[a-zA-Z0-9" + WIDE + r"]\.[a-zA-Z" + WIDE + "]"

# Request URIs: a scheme (a letter, then letters, digits, '+', '-' or '.', then ':'),
# an authority of optional user info, a bracketed IPv6 literal or a host of
# unreserved, sub-delimiter, '%' or non-ASCII characters, and an optional numeric port.
URI_SCHEME_RE = r"\A[a-zA-Z][a-zA-Z0-9+.\-]*:"
AUTHORITY_RE = (r"\A(?:[A-Za-z0-9\-._~!$&'()*+,;=:%\x{80}-\x{10FFFF}]*@)?"
                r"(?:\[[0-9A-Fa-f:.]+\]|[A-Za-z0-9\-._~!$&'()*+,;=%\x{80}-\x{10FFFF}]*)"
                r"(?::[0-9]*)?\z")
CONTROL_RE = r"[\x00-\x1F\x7F]"
BAD_ESCAPE_RE = r"%(?![0-9A-Fa-f]{2})"
