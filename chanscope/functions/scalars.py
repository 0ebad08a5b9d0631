"""Scalar column expressions: money, lenient integers, durations, trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as a Java regex class; Spark's trim only strips ' '.
WHITE_SPACE = r"\p{IsWhite_Space}"


def cents_to_amount(cents: Column) -> Column:
    """Cents to a decimal(18,2) amount, rounded half up (exact for integers)."""
    return F.round(cents.cast("decimal(38,0)") / F.lit(100), 2).cast("decimal(18,2)")


def lenient_int(text: Column) -> Column:
    """Signed decimal text to a 64-bit integer; anything else, or overflow, is 0."""
    ok = text.rlike(r"\A[+-]?[0-9]+\z")
    return F.coalesce(F.when(ok, text.try_cast("bigint")), F.lit(0).cast("bigint"))


def unicode_trim(text: Column) -> Column:
    """Strip Unicode white space (blanks, tabs, ideographic spaces) at both ends."""
    return F.regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def format_duration(seconds: Column) -> Column:
    """``H:M:S`` without padding; hours do not wrap (3725 gives '1:2:5')."""
    s = seconds.cast("bigint")
    return F.format_string("%d:%d:%d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)
