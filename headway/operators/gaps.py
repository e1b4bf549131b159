"""Hour gaps: the whole hours between a group's first and last activity that have none.

The expected hours are generated per group with ``sequence`` (one row per group and
hour, so the generated side grows with the covered time span, not with the number
of files), and the actual hours are de-duplicated before an anti join, so neither
side ever holds more than one row per (group, hour).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.relational import null_safe_join


def distinct_hours(df: DataFrame, keys: Sequence[str], ts: str, out: str = "hour") -> DataFrame:
    """Distinct (keys, truncated UTC hour of ``ts``) with a non-null ``ts``."""
    return (
        df.filter(F.col(ts).isNotNull())
        .select(*keys, F.date_trunc("hour", F.col(ts)).alias(out))
        .distinct()
    )


def expected_hours(hours: DataFrame, keys: Sequence[str], hour: str = "hour") -> DataFrame:
    """Every whole hour from each group's first to its last hour, inclusive."""
    bounds = hours.groupBy(*keys).agg(F.min(hour).alias("_first"), F.max(hour).alias("_last"))
    return bounds.select(
        *keys,
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias(hour),
    )


def hour_gaps(df: DataFrame, keys: Sequence[str], ts: str, out: str = "missing_hour") -> DataFrame:
    """One row per group and whole hour between its first and last ``ts`` with no row."""
    hours = distinct_hours(df, keys, ts, "hour")
    expected = expected_hours(hours, keys, "hour")
    return (
        null_safe_join(expected, hours, [*keys, "hour"], "left_anti")
        .withColumnRenamed("hour", out)
    )
