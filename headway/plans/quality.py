"""Data-quality checks: each returns its violations, so an empty result means it passed.

Checks are ordinary jobs over the model outputs. Uniqueness checks are one
partial aggregate (map-side combine, one row per key and task reaches the
shuffle); range checks run ``lead`` over the small version dimension only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.operators.checks import unique_violations
from headway.plans import calendar, schedule, versions
from headway.sources.tables import read_table

SCHEDULE_FEED_TYPE = "gtfs_schedule"


def range_overlaps(df: DataFrame, partition: Sequence[str], lo: str, hi: str,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Rows whose [lo, hi) range is empty or runs past the next row's start (gaps allowed).

    One output row per problem (``empty`` or ``overlap``); a row may have both.
    """
    w = Window.partitionBy(*partition).orderBy(lo, hi, *carry)
    with_next = df.select(*partition, *carry, lo, hi, F.lead(lo).over(w).alias("_next_lo"))
    problems = F.array(
        F.when(F.col(lo) >= F.col(hi), F.lit("empty")),
        F.when(F.col("_next_lo").isNotNull() & (F.col(hi) > F.col("_next_lo")), F.lit("overlap")),
    )
    return (
        with_next.select(*partition, *carry, lo, hi, F.explode(problems).alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def unique_service_check(spark: SparkSession, root: str) -> DataFrame:
    """(service_id, service_date, feed) combinations listed more than once in the service calendar."""
    return unique_violations(
        calendar.service_by_date(spark, root), ["service_id", "service_date", "b64_url"]
    )


def unique_scheduled_trip_check(spark: SparkSession, root: str) -> DataFrame:
    """(service_date, trip_id, feed) combinations listed more than once among scheduled trips."""
    return unique_violations(
        schedule.scheduled_trips(spark, root), ["service_date", "trip_id", "b64_url"]
    )


def version_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Feed versions with an empty validity interval or one that overlaps the next version's."""
    v = versions.schedule_feed_versions(spark, root)
    return range_overlaps(v, ["b64_url"], "valid_from", "valid_to", ["content_hash"]).select(
        "b64_url", "content_hash", "valid_from", "valid_to", "problem"
    )


def fetch_hours(parse_outcomes: DataFrame) -> DataFrame:
    """Distinct (feed_type, UTC hour) with at least one fetch, from the parse outcome log."""
    ts = F.to_timestamp(F.get_json_object("file", "$.ts"), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return (
        parse_outcomes.select("feed_type", F.date_trunc("hour", ts).alias("hour"))
        .filter(F.col("hour").isNotNull())
        .distinct()
    )


def empty_hours(hours: DataFrame) -> DataFrame:
    """Per feed type, hours between its first and last hour, on dates it was fetched, with no fetch.

    Expected hours are generated per (feed type, active date), 24 at most each and
    clipped to the feed type's overall range, so the generator never spans idle days.
    """
    bounds = hours.groupBy("feed_type").agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
    days = hours.select("feed_type", F.to_date("hour").alias("_day")).distinct()
    day_start = F.col("_day").cast("timestamp")
    lo = F.greatest(day_start, F.col("_first"))
    hi = F.least(day_start + F.expr("INTERVAL 23 HOURS"), F.col("_last"))
    expected = days.join(F.broadcast(bounds), "feed_type").select(
        "feed_type", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    return expected.join(hours, ["feed_type", "hour"], "left_anti")


def empty_hour_check(spark: SparkSession, root: str) -> DataFrame:
    """Hours with no archived fetch of a feed type, within its collected range and collection days."""
    return empty_hours(fetch_hours(read_table(spark, root, "parse_outcomes"))).select("feed_type", "hour")


def dangling_schedule_refs(feed_catalog: DataFrame) -> DataFrame:
    """Catalogue feeds whose ``schedule_url`` is not the url of any schedule feed."""
    schedules = feed_catalog.filter(F.col("feed_type") == SCHEDULE_FEED_TYPE).select(
        F.col("url").alias("schedule_url")
    )
    refs = feed_catalog.filter(F.col("schedule_url").isNotNull()).select("name", "schedule_url")
    return refs.join(schedules, "schedule_url", "left_anti").select("name", "schedule_url")


def catalog_schedule_ref_check(spark: SparkSession, root: str) -> DataFrame:
    """Realtime catalogue feeds pointing at a schedule feed the catalogue does not have."""
    return dangling_schedule_refs(read_table(spark, root, "feed_catalog"))
