"""What riders got: service delivered, waiting times, predictions kept and alerts published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.plans.observed import Inputs, realtime_to_schedule
from headway.plans.schedule import scheduled_trips
from headway.plans.staging import alerts_view, predicted_arrivals
from headway.plans.versions import join_key
from headway.sources.tables import read_table

STOP_VISIT = ["schedule_b64_url", "service_date", "trip_id", "stop_sequence"]
LEAD_MINUTES = 5


def first_arrivals(observed: DataFrame, *columns: str) -> DataFrame:
    """The earliest observed arrival of each scheduled stop visit, with ``columns`` of its row."""
    taken = F.struct("observed_arrival", *columns)
    return observed.groupBy(*STOP_VISIT[1:], STOP_VISIT[0]).agg(F.min(taken).alias("first")).select(*STOP_VISIT, "first.*")


def accuracy_by_lead(predictions: DataFrame, feeds: DataFrame, observed: DataFrame) -> DataFrame:
    """Errors of predicted arrivals per schedule feed and per how long before the arrival they were made.

    ``feeds`` maps the key of a realtime feed (``_rtkey``) to its ``schedule_b64_url``. The arrivals are reduced to one per stop visit
    before they meet the predictions, of which each visit has many.
    """
    made = (predictions.withColumn("_rtkey", join_key("b64_url")).join(feeds, "_rtkey")
            .select(*STOP_VISIT, F.unix_seconds("predicted_at").alias("made"), F.unix_seconds("predicted_arrival").alias("predicted")))
    kept = made.join(first_arrivals(observed), [*STOP_VISIT[1:], STOP_VISIT[0]]).withColumn("arrived", F.unix_seconds("observed_arrival")).where("made <= arrived")
    error = F.col("predicted") - F.col("arrived")
    span = F.floor((F.col("arrived") - F.col("made")) / (60 * LEAD_MINUTES)) * LEAD_MINUTES
    return kept.groupBy("schedule_b64_url", span.cast("int").alias("lead_minutes")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(error).alias("mean_error_s"), F.avg(F.abs(error)).alias("mean_abs_error_s"))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far predicted arrivals were from the observed ones, by lead time."""
    feeds = realtime_to_schedule(read_table(spark, root, "binary_envelopes").select("config.url", "config.schedule_url"))
    return accuracy_by_lead(predicted_arrivals(read_table(spark, root, "trip_updates")), feeds, Inputs(spark, root).stop_times_observed())


def _gaps(times: str) -> Column:
    """The seconds between successive elements of a sorted list."""
    return F.expr(f"transform(slice({times}, 2, greatest(size({times}) - 1, 0)), (t, i) -> t - {times}[i])")


def waits_by_stop(observed: DataFrame) -> DataFrame:
    """Mean waits from observed and scheduled headways per shape, stop and period.

    A rider who comes at any time waits half the headway on average, but more often comes during a long one, hence the squares.
    One group holds one stop's arrivals of a day on one shape, so both orders are sorted lists within it.
    """
    place = ["schedule_b64_url", "shape_id", "stop_id", "pick_label"]
    arrivals = first_arrivals(observed, "scheduled_arrival", "shape_id", "stop_id", "pick_label")
    days = arrivals.groupBy("stop_id", "shape_id", "service_date", "pick_label", "schedule_b64_url").agg(
        *(F.sort_array(F.collect_list(F.unix_seconds(f"{kind}_arrival"))).alias(kind) for kind in ("observed", "scheduled")))
    zero = F.lit(0).cast("long")
    sums = days.select(*place, F.size(_gaps("observed")).alias("n"), *(
        column for kind in ("observed", "scheduled") for column in (
            F.aggregate(_gaps(kind), zero, lambda total, h: total + h).alias(f"{kind}_sum"),
            F.aggregate(_gaps(kind), zero, lambda total, h: total + h * h).alias(f"{kind}_squares"))))
    totals = sums.groupBy(*place).agg(F.sum("n").alias("headways"), *(F.sum(c).alias(c) for c in sums.columns[5:])).where("headways > 0")
    waits = totals.select(*place, "headways", *(
        (F.col(f"{kind}_squares") / F.nullif(2 * F.col(f"{kind}_sum"), F.lit(0))).alias(f"{kind}_wait_s") for kind in ("observed", "scheduled")))
    return waits.withColumn("excess_wait_s", F.col("observed_wait_s") - F.col("scheduled_wait_s"))


def excess_wait_time(spark: SparkSession, root: str) -> DataFrame:
    """How much longer riders wait at each stop than the timetable implies."""
    return waits_by_stop(Inputs(spark, root).stop_times_observed())


def delivered_trips(scheduled: DataFrame, pings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Scheduled and seen trips per schedule feed, service date and route, on dates with any ping of the feed."""
    seen = (pings.select(join_key("b64_url").alias("_rtkey"), "service_date", "trip_id").distinct().join(feeds, "_rtkey")
            .select(F.col("schedule_b64_url").alias("b64_url"), "service_date", "trip_id").distinct())
    running = seen.where("trip_id IS NOT NULL").withColumn("seen", F.lit(True))
    trips = (scheduled.where("has_service").select("b64_url", "service_date", "route_id", "trip_id").distinct()
             .join(seen.select("b64_url", "service_date").distinct(), ["b64_url", "service_date"], "left_semi")
             .join(running, ["b64_url", "service_date", "trip_id"], "left"))
    counts = trips.groupBy("b64_url", "service_date", "route_id").agg(
        F.count("trip_id").alias("scheduled_trips"), F.count_if("seen").alias("observed_trips"))
    return counts.withColumn("pct_observed", F.round(100 * F.col("observed_trips") / F.nullif("scheduled_trips", F.lit(0)), 2))


def service_delivery(spark: SparkSession, root: str) -> DataFrame:
    """The share of scheduled trips that were seen running, per service date and route."""
    return delivered_trips(scheduled_trips(spark, root), Inputs(spark, root).pings, realtime_to_schedule(read_table(spark, root, "feed_catalog")))


def folded_alerts(alerts: DataFrame) -> DataFrame:
    """One row per alert from all messages that carried it: its first and last, the latest cause and effect, and all that it affected."""
    folded = alerts.where("alert_id IS NOT NULL").groupBy("b64_url", "alert_id").agg(
        F.min("header_ts").alias("first_seen"), F.max("header_ts").alias("last_seen"), F.count_distinct("header_ts").alias("messages"),
        F.max(F.struct("header_ts", "cause", "effect")).alias("latest"),
        *(F.sort_array(F.array_distinct(F.flatten(F.collect_set(ids)))).alias(ids) for ids in ("route_ids", "stop_ids")))
    return folded.select("b64_url", "alert_id", "first_seen", "last_seen", "messages", "latest.cause", "latest.effect", "route_ids", "stop_ids")


def alert_history(spark: SparkSession, root: str) -> DataFrame:
    """When each service alert was published and what it affected."""
    return folded_alerts(alerts_view(read_table(spark, root, "service_alerts")))
