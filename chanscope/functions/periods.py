"""Calendar-month windows.

A report month is labelled ``yyyy-MM`` and carries ``date_time``, the epoch
second of its first local midnight.  Its window runs from local midnight of
``start_day`` to one second before the next month, both ends inclusive.  The
bounds are computed here, on the driver, from the month list the caller
passes (a parameter, never data), and enter the plan as literals, so the
filters on raw epoch columns push down to the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MONTH = re.compile(r"^(\d{4})-(\d{2})$")
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


@dataclass(frozen=True)
class MonthWindow:
    """One report month: its label, month-start epoch and inclusive window bounds."""
    date: str        # 'yyyy-MM'
    date_time: int   # epoch second of the month's first local midnight
    start: int       # first epoch second of the window
    end: int         # last epoch second of the window


def parse_month(text: str) -> tuple[int, int]:
    """Year and month of a ``yyyy-MM`` label; raises on anything else."""
    m = _MONTH.match(text or "")
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"bad month {text!r}; expected yyyy-MM")
    return int(m.group(1)), int(m.group(2))


def month_range(first: str, last: str) -> list[str]:
    """All months from ``first`` to ``last`` inclusive, as ``yyyy-MM``."""
    y, m = parse_month(first)
    ly, lm = parse_month(last)
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def current_month(tz: str = "UTC", as_of: int | None = None) -> str:
    """The ``yyyy-MM`` label of the month in ``tz`` at epoch second ``as_of``, by default now."""
    zone = ZoneInfo(tz)
    return (datetime.now(zone) if as_of is None else datetime.fromtimestamp(as_of, zone)).strftime("%Y-%m")


def months_or_current(months: Sequence[str] | None, tz: str) -> list[str]:
    """The given months, or the current one of ``tz`` where none are given."""
    return [current_month(tz)] if months is None else list(months)


def month_before(month: str) -> str:
    """The label of the month before."""
    y, m = parse_month(month)
    return f"{y - 1:04d}-12" if m == 1 else f"{y:04d}-{m - 1:02d}"


def month_windows(months: list[str], start_day: int = 1, tz: str = "UTC") -> list[MonthWindow]:
    """Window bounds for each month; ``start_day`` may be 1 to 28."""
    if not 1 <= start_day <= 28:
        raise ValueError("start_day must be between 1 and 28")
    zone = ZoneInfo(tz)
    out = []
    for label in sorted(set(months)):
        y, m = parse_month(label)
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        first = int(datetime(y, m, 1, tzinfo=zone).timestamp())
        start = int(datetime(y, m, start_day, tzinfo=zone).timestamp())
        end = int(datetime(ny, nm, 1, tzinfo=zone).timestamp()) - 1
        out.append(MonthWindow(label, first, start, end))
    return out


def window_label(col: Column, windows: list[MonthWindow]) -> Column:
    """The label of the window holding epoch ``col``, or NULL outside all of them."""
    expr = None
    for w in windows:
        cond = col.between(F.lit(w.start), F.lit(w.end))
        expr = F.when(cond, F.lit(w.date)) if expr is None else expr.when(cond, F.lit(w.date))
    return expr if expr is not None else F.lit(None).cast("string")


def span_filter(col: Column, windows: list[MonthWindow]) -> Column:
    """A literal range over all windows; pushes down to the Parquet scan."""
    return col.between(F.lit(min(w.start for w in windows)), F.lit(max(w.end for w in windows)))


def date_time_of(date: Column, windows: list[MonthWindow]) -> Column:
    """The month-start epoch of a ``date`` label, from the requested months (a literal map)."""
    pairs = [x for w in windows for x in (F.lit(w.date), F.lit(w.date_time).cast("bigint"))]
    return F.try_element_at(F.create_map(*pairs), date)


def with_months(df: DataFrame, windows: list[MonthWindow],
                start_days: list[int] | None = None) -> DataFrame:
    """Each row once per requested month (and start day): adds date and date_time.

    The month list is a parameter, so the grid is an ``inline`` over a
    literal array; no join is involved.
    """
    days = start_days or [None]
    items = []
    for d in days:
        for w in windows:
            fields = [F.lit(w.date).alias("date"), F.lit(w.date_time).cast("bigint")
                      .alias("date_time")]
            if d is not None:
                fields.insert(0, F.lit(d).cast("int").alias("start_day"))
            items.append(F.struct(*fields))
    return df.select("*", F.inline(F.array(*items)))


def _local_ntz(epoch: Column, tz: str) -> Column:
    ntz = F.timestamp_add("SECOND", epoch, F.expr(_EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz)


def month_of(epoch: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM`` of an epoch second in ``tz``, independent of the session zone."""
    return F.date_format(_local_ntz(epoch, tz), "yyyy-MM")


def month_start_of(epoch: Column, tz: str = "UTC") -> Column:
    """Epoch second of the first local midnight of the month holding ``epoch``."""
    start_local = F.date_trunc("MONTH", _local_ntz(epoch, tz))
    start_utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), start_local)
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), start_utc)


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")
