"""Service calendar: the weekly calendar unpivoted, and active service per date.

The date range join of a spine against version validity intervals is written as
a generator instead: each version explodes the dates it covers (``sequence``), so
no theta join and no spine broadcast is needed, and the generated rows grow with
versions x days, not with data volume. Calendar and exception rows then join on
equality keys (feed, snapshot, weekday or date) with the range as a residual.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.checks import report_repeated_keys
from headway.plans.staging import WEEKDAYS, calendar_dates_view, calendar_view
from headway.plans.versions import feed_versions, join_key, versions_with_snapshot
from headway.sources.tables import read_table

# Default service-date range of the calendar (both ends included).
SPINE_START = _dt.date(2023, 7, 1)
SPINE_END = _dt.date(2025, 12, 30)


def unpivot_calendar(calendar: DataFrame) -> DataFrame:
    """One row per calendar row and weekday field present; Sunday is day 1."""
    days = F.array(*[
        F.struct(F.lit(name).alias("day_name"), F.lit(i + 1).alias("day_num"), F.col(name).alias("v"))
        for i, name in enumerate(WEEKDAYS)
    ])
    long = calendar.select(
        "b64_url", "dt", "service_id", "start_date", "end_date", F.explode(days).alias("d")
    ).filter(F.col("d.v").isNotNull())
    flag = F.trim(F.col("d.v"))
    return long.select(
        "b64_url", "dt", "service_id",
        F.col("d.day_name").alias("day_name"),
        F.col("d.day_num").cast("int").alias("day_num"),
        F.when(flag == "1", F.lit(True)).when(flag == "0", F.lit(False)).alias("service_ind"),
        "start_date", "end_date",
    )


def long_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Weekly calendar as one row per service, weekday and snapshot."""
    return unpivot_calendar(calendar_view(read_table(spark, root, "gtfs_calendar")))


def version_dates(versions: DataFrame, start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Each version with every date d in [start, end] where valid_from <= d (midnight) < valid_to.

    Without ``start`` a version's dates begin with its validity; without ``end`` they go up to tomorrow.
    """
    v = versions_with_snapshot(versions)
    vf_day = F.to_date("valid_from")
    vt_day = F.to_date("valid_to")
    first = F.when(F.col("valid_from") == vf_day.cast("timestamp_ntz"), vf_day).otherwise(F.date_add(vf_day, 1))
    last = F.when(F.col("valid_to") == vt_day.cast("timestamp_ntz"), F.date_sub(vt_day, 1)).otherwise(vt_day)
    lo = F.greatest(first, F.lit(start).cast("date"))  # a null start sets no limit
    hi = F.least(last, F.lit(end) if end else F.date_add(F.current_date(), 1))
    return v.withColumn(
        "service_date",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))),
    )


def service_dates(versions: DataFrame, calendar: DataFrame, calendar_dates: DataFrame,
                  start: _dt.date = SPINE_START, end: _dt.date = SPINE_END) -> DataFrame:
    """Active service per date and feed version from the weekly calendar and its exceptions."""
    fd = version_dates(versions, start, end).select(
        "b64_url", "valid_from", "_fkey", "_snapshot_dt", "service_date"
    )
    cal = unpivot_calendar(calendar).select(
        join_key("b64_url").alias("c_fkey"), F.col("dt").alias("c_dt"),
        F.col("service_id").alias("c_service_id"), F.col("day_num").alias("c_day"),
        "service_ind", "start_date", "end_date",
    )
    with_cal = fd.join(
        cal,
        (fd["_fkey"] == cal["c_fkey"])
        & (fd["_snapshot_dt"] == cal["c_dt"])
        & (F.dayofweek(fd["service_date"]) == cal["c_day"])
        & fd["service_date"].between(cal["start_date"], cal["end_date"]),
        "left",
    )
    exc = calendar_dates.select(
        join_key("b64_url").alias("e_fkey"), F.col("dt").alias("e_dt"),
        F.col("service_id").alias("e_service_id"), F.col("date").alias("e_date"),
        "exception_type", "exception_service",
    )
    joined = with_cal.join(
        exc,
        (with_cal["_fkey"] == exc["e_fkey"])
        & (with_cal["_snapshot_dt"] == exc["e_dt"])
        & (with_cal["service_date"] == exc["e_date"])
        & ((exc["e_service_id"] == with_cal["c_service_id"]) | with_cal["c_service_id"].isNull()),
        "left",
    )
    return (
        joined.filter(F.col("c_fkey").isNotNull() | F.col("e_fkey").isNotNull())
        .select(
            "service_date",
            "b64_url",
            "valid_from",
            F.coalesce("c_service_id", "e_service_id").alias("service_id"),
            "service_ind",
            F.col("exception_type").cast("int").alias("exception_type"),
            F.coalesce("exception_service", "service_ind").alias("has_service"),
        )
        .distinct()
    )


def service_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Active service per calendar date and schedule feed version. Repeated services of a feed's date are reported in the log."""
    found = service_dates(
        feed_versions(read_table(spark, root, "parse_outcomes")),
        calendar_view(read_table(spark, root, "gtfs_calendar")),
        calendar_dates_view(read_table(spark, root, "gtfs_calendar_dates")),
    )
    return report_repeated_keys(found, ["service_id", "service_date", "b64_url"], "service_by_date")
