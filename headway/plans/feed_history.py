"""What repeated fetches of a feed tell together: outages that lasted, how fresh reports were, trips that went unnamed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.operators.relational import null_safe_join
from headway.plans.observed import dedup_pings
from headway.plans.parsing import OUTAGES_SCHEMA, decoded_envelopes, with_outcome
from headway.plans.staging import vehicle_positions_view
from headway.session import spread
from headway.sources.tables import read_table

ELEVATOR = ["line", "station", "elevator"]
REPORT = ["b64_url", "service_date", "vehicle_id", "vehicle_ts", "latitude", "longitude", "trip_id"]
VEHICLE_DAY = ["b64_url", "service_date", "vehicle_id", "unknown_at"]


def outages(envelopes: DataFrame) -> DataFrame:
    """One row per unbroken run of successful fetches that list an elevator.

    Fetches of one instant count as one. Failed ones are passed over, so they neither end nor start an outage.
    """
    fetched = with_outcome(decoded_envelopes(envelopes.where(F.col("config.feed_type") == "metro__elevator_outages"))).where("success")
    items = F.coalesce(F.from_json("text", OUTAGES_SCHEMA)["results"], F.array().cast("array<string>"))
    elevators = F.transform(F.filter(items, lambda item: item.isNotNull()), lambda item: F.from_json(item, "line string, station string, elevator string"))
    in_order = Window.partitionBy("b64_url").orderBy("ts")
    lists = (
        fetched.select(F.col("base64url").alias("b64_url"), "ts", elevators.alias("listed"))
        .groupBy("b64_url", "ts").agg(F.array_distinct(F.flatten(F.collect_list("listed"))).alias("listed"))
        .withColumns({"place": F.row_number().over(in_order), "next_ts": F.lead("ts").over(in_order)}))
    # Places less ranks stay the same while an elevator is in every list.
    rank = F.row_number().over(Window.partitionBy("b64_url", *ELEVATOR).orderBy("place"))
    return (
        lists.select("b64_url", "ts", "place", "next_ts", F.inline("listed"))
        .withColumn("run", F.col("place") - rank)
        .groupBy("b64_url", *ELEVATOR, "run")
        .agg(F.min("ts").alias("first_listed"), F.max("ts").alias("last_listed"), F.count(F.lit(1)).alias("fetches"),
             F.max_by("next_ts", "place").alias("ended_by"))
        .drop("run"))


def elevator_outage_history(spark: SparkSession, root: str) -> DataFrame:
    """How long each elevator was out of service, by the lists of outages fetched one after another."""
    return outages(read_table(spark, root, "fetch_envelopes"))


def _seconds(later: str, earlier: str) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def feed_latency(positions: DataFrame) -> DataFrame:
    """Per feed and hour: messages, reports first served in it and their age, and the longest wait for a message."""
    served = positions.where(F.col("header_ts").isNotNull())
    hour = F.date_trunc("hour", "header_ts").alias("hour")
    before = F.lag("header_ts").over(Window.partitionBy("b64_url").orderBy("header_ts"))
    messages = (
        served.select("b64_url", "header_ts").distinct().withColumn("previous", before)
        .groupBy("b64_url", hour).agg(F.count(F.lit(1)).alias("messages"), F.max(_seconds("header_ts", "previous")).alias("longest_silence_s")))
    reports = (
        served.where(F.col("vehicle_id").isNotNull() & F.col("vehicle_ts").isNotNull())
        .groupBy("b64_url", "vehicle_id", "vehicle_ts").agg(F.min("header_ts").alias("header_ts"))
        .withColumn("age", _seconds("header_ts", "vehicle_ts"))
        .groupBy("b64_url", hour).agg(
            F.count(F.lit(1)).alias("new_reports"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY age)").cast("long").alias("median_age_s"),
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY age)").cast("long").alias("p95_age_s")))
    return null_safe_join(messages, reports, ["b64_url", "hour"], "left").select(
        "b64_url", "hour", "messages", F.coalesce("new_reports", F.lit(0)).cast("long").alias("new_reports"),
        "median_age_s", "p95_age_s", "longest_silence_s")


def realtime_feed_latency(spark: SparkSession, root: str) -> DataFrame:
    """How current each vehicle feed was, hour by hour."""
    return feed_latency(vehicle_positions_view(read_table(spark, root, "vehicle_positions")))


def by_vehicle(pings: DataFrame) -> DataFrame:
    """What likely trips are found from, with all reports of a vehicle's day in one part.

    Reports without a vehicle are grouped by instant, ``unknown_at``, as all of a day would be too many.
    """
    unknown_at = F.when(F.col("vehicle_id").isNull(), F.col("vehicle_ts")).alias("unknown_at")
    return spread(pings.select(*REPORT, unknown_at), *VEHICLE_DAY)


def with_likely_trips(pings: DataFrame) -> DataFrame:
    """Reports without a trip take the one that their vehicle named last before and first after, if both agree.

    An instant with reports of several trips decides nothing. ``imputed`` marks rows whose trip no report named.
    Reports without a vehicle take no trip. Distinct pings arranged ``by_vehicle`` are not shuffled again.
    """
    if "unknown_at" not in pings.columns:
        pings = by_vehicle(pings).distinct()
    instant = Window.partitionBy(*VEHICLE_DAY, "vehicle_ts").orderBy("latitude", "longitude")
    at_once = instant.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    at_place = instant.rangeBetween(Window.currentRow, Window.currentRow)
    low, high = F.min("trip_id").over(at_once), F.max("trip_id").over(at_once)
    # Null if no report of the instant names a trip; a struct with null if they name several.
    named = F.when(F.col("vehicle_id").isNotNull() & high.isNotNull(), F.struct(F.when(low == high, high).alias("trip_id")))

    def nearest(order: Column) -> Column:
        upto = Window.partitionBy(*VEHICLE_DAY).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("named", ignorenulls=True).over(upto)["trip_id"]

    agreed = F.when(F.col("before") == F.col("after"), F.col("before"))
    imputed = F.col("trip_id").isNull() & agreed.isNotNull()
    # A report that takes the trip which another one of the same instant and place names is the same report.
    return (
        pings.withColumns({"named": named, "named_here": F.max("trip_id").over(at_place).isNotNull()})
        .withColumns({"before": nearest(F.col("vehicle_ts").asc()), "after": nearest(F.col("vehicle_ts").desc())})
        .where(~(imputed & F.col("named_here")))
        .select(*REPORT[:-1], F.coalesce("trip_id", agreed).alias("trip_id"), imputed.alias("imputed")))


def impute_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated vehicle reports, with the trips that their vehicles were most likely running."""
    return with_likely_trips(dedup_pings(vehicle_positions_view(read_table(spark, root, "vehicle_positions")), arrange=by_vehicle))
