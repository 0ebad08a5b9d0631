import random
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from chanscope.functions.periods import (month_of, month_range, month_start_of, month_windows,
                                         window_label)
from chanscope.functions.scalars import cents_to_amount, format_duration, lenient_int


def test_windows_in_a_plus_eight_zone():
    (w,) = month_windows(["2019-11"], 1, "Asia/Shanghai")
    assert (w.date, w.date_time, w.start) == ("2019-11", 1572537600, 1572537600)
    assert w.end == 1575129600 - 1
    (w7,) = month_windows(["2019-11"], 7, "Asia/Shanghai")
    assert w7.start == 1572537600 + 6 * 86400 and w7.date_time == 1572537600


def test_window_ends_one_second_before_next_month_across_dst():
    (w,) = month_windows(["2020-03"], 1, "America/New_York")
    nxt = int(datetime(2020, 4, 1, tzinfo=ZoneInfo("America/New_York")).timestamp())
    assert w.end == nxt - 1


def test_bad_months_and_days_are_refused():
    with pytest.raises(ValueError):
        month_windows(["2020-13"])
    with pytest.raises(ValueError):
        month_windows(["2020-01"], start_day=29)
    assert month_range("2019-11", "2020-02") == ["2019-11", "2019-12", "2020-01", "2020-02"]


def test_month_of_ignores_the_session_zone(spark):
    rng = random.Random(7)
    epochs = [rng.randint(1_500_000_000, 1_650_000_000) for _ in range(300)] + [1572537599,
                                                                             1572537600]
    df = spark.createDataFrame([(e,) for e in epochs], "t long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for tz in ("UTC", "Asia/Shanghai", "America/New_York"):
            got = df.select("t", month_of(F.col("t"), tz).alias("m"),
                            month_start_of(F.col("t"), tz).alias("s")).collect()
            for r in got:
                local = datetime.fromtimestamp(r["t"], ZoneInfo(tz))
                first = datetime(local.year, local.month, 1, tzinfo=ZoneInfo(tz))
                assert r["m"] == local.strftime("%Y-%m")
                assert r["s"] == int(first.timestamp())
            ws = month_windows(month_range("2017-07", "2022-04"), 1, tz)
            labels = df.select("t", window_label(F.col("t"), ws).alias("m")).collect()
            for r in labels:
                assert r["m"] == datetime.fromtimestamp(r["t"], ZoneInfo(tz)).strftime("%Y-%m")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_scalars(spark):
    df = spark.createDataFrame([(" 12", 3725, 1050), ("+7", 0, -1), ("12x", 90061, None),
                                ("99999999999999999999", 59, 5), ("-3", 3600, 1)],
                               "s string, secs long, cents long")
    got = df.select(lenient_int(F.col("s")).alias("i"), format_duration(F.col("secs")).alias("d"),
                    cents_to_amount(F.col("cents")).cast("string").alias("a")).collect()
    assert [r["i"] for r in got] == [0, 7, 0, 0, -3]
    assert [r["d"] for r in got] == ["1:2:5", "0:0:0", "25:1:1", "0:0:59", "1:0:0"]
    assert [r["a"] for r in got] == ["10.50", "-0.01", None, "0.05", "0.01"]
