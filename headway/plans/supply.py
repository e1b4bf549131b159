"""How much service the timetable offers per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.functions.timefn import add_seconds_ntz
from headway.plans.schedule import scheduled_trips_full, shape_lines
from headway.plans.staging import stop_times_view
from headway.plans.versions import feed_versions, join_key
from headway.sources.tables import read_table

DAY = ["b64_url", "service_date"]


def trip_spans(stop_times: DataFrame) -> DataFrame:
    """The first and last second of each trip in each snapshot of a schedule, counted from the service day's midnight."""
    return stop_times.groupBy(join_key("b64_url").alias("_fkey"), F.col("dt").alias("_snapshot_dt"), "trip_id").agg(
        F.min(F.least("arrival_secs", "departure_secs")).alias("start"), F.max(F.greatest("arrival_secs", "departure_secs")).alias("end"))


def peaks(trips: DataFrame) -> DataFrame:
    """Per feed and day, the most trips under way at once and the earliest second at which they are."""
    changes = trips.where("start < end").select(*DAY, F.inline(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change")), F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")))))
    running = F.sum("change").over(Window.partitionBy(*DAY).orderBy("second"))
    return (
        changes.groupBy(*DAY, "second").agg(F.sum("change").alias("change")).withColumn("vehicles", running)
        .groupBy(*DAY).agg(F.max("vehicles").alias("peak_vehicles"), F.max_by("second", F.struct("vehicles", -F.col("second"))).alias("peak_second")))


def supply(trips: DataFrame, stop_times: DataFrame, lines: DataFrame) -> DataFrame:
    """Trips, hours, kilometres and vehicles per feed and service date; ``trips`` are those of each date with their version and snapshot."""
    version = F.struct("valid_from", "_fkey", "_snapshot_dt", "shape_id")
    once = trips.where("has_service").groupBy(*DAY, "trip_id").agg(F.min(version).alias("of")).select(*DAY, "trip_id", "of.*")
    lengths = lines.select("b64_url", "valid_from", "shape_id", "length_m")
    timed = (once.join(trip_spans(stop_times), ["_fkey", "_snapshot_dt", "trip_id"], "left")
             .join(lengths, ["b64_url", "valid_from", "shape_id"], "left"))
    totals = timed.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("trips"), (F.coalesce(F.sum(F.col("end") - F.col("start")), F.lit(0)) / 3600).alias("service_hours"),
        (F.coalesce(F.sum("length_m"), F.lit(0.0)) / 1000).alias("service_km"))
    return totals.join(peaks(timed), DAY, "left").select(
        *DAY, "trips", "service_hours", "service_km", F.coalesce("peak_vehicles", F.lit(0)).cast("long").alias("peak_vehicles"),
        add_seconds_ntz("service_date", "peak_second").alias("peak_time"))


def service_supply(spark: SparkSession, root: str) -> DataFrame:
    """What the timetable offers on every collection date."""
    lines = shape_lines(feed_versions(read_table(spark, root, "parse_outcomes")), read_table(spark, root, "gtfs_shapes"))
    return supply(scheduled_trips_full(spark, root), stop_times_view(read_table(spark, root, "gtfs_stop_times")), lines)
