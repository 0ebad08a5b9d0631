"""Shared inputs of the jobs: the standard report period and table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chanscope.functions.periods import month_range
from chanscope.operators.filters import attributed_users
from chanscope.sources.tables import read_table

# The period the standard reports cover: 2019-01 to 2020-12.
REPORT_MONTHS: tuple[str, ...] = tuple(month_range("2019-01", "2020-12"))
# 2021-01-01 00:00:00 UTC, the clock of the standard per-user report.
REPORT_AS_OF = 1609459200


def load(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read the named tables; every schema is checked before any row is read."""
    return {n: read_table(spark, root, n) for n in names}


def players(spark: SparkSession, root: str) -> DataFrame:
    """Player rows with both a user id and an acquisition channel."""
    return attributed_users(read_table(spark, root, "game_users"))
