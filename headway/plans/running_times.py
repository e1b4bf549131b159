"""How long vehicles take from stop to stop, against the timetable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.plans.observed import Inputs
from headway.plans.schedule import dim_shapes

TRIP = ["trip_id", "service_date", "schedule_b64_url"]
SEGMENT = ["schedule_b64_url", "stop_id", "next_stop_id", "pick_label", "hour_type"]
OBSERVED = ["observed_arrival", "scheduled_arrival", "stop_id", "stop_pct", "shape_id", "valid_from", "pick_label", "hour_type"]


def stop_runs(arrivals: DataFrame) -> DataFrame:
    """Each trip's ways from one observed stop to the next: the first stop's columns and the next one's with ``next_``.

    Of several arrivals at one stop of a trip the earliest counts. Ways that don't lead forward to another stop are left out.
    """
    once = (arrivals.groupBy(*TRIP, "stop_sequence").agg(F.min(F.struct(*OBSERVED)).alias("seen"))
            .withColumn("place", F.expr("try_cast(trim(stop_sequence) AS double)")).where("place IS NOT NULL"))
    following = F.lead("seen").over(Window.partitionBy(*TRIP).orderBy("place", "stop_sequence"))
    runs = once.withColumn("following", following).select(
        *TRIP, "seen.*", *(F.col(f"following.{c}").alias(f"next_{c}") for c in ("stop_id", "stop_pct", "observed_arrival", "scheduled_arrival")))
    return runs.where("next_stop_id != stop_id AND next_stop_pct > stop_pct")


def running_times(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Per stop pair, week and part of the day: runs, their mean observed and scheduled seconds, and their speed."""
    shape = lines.select(F.col("b64_url").alias("schedule_b64_url"), "valid_from", "shape_id", "length_m")

    def seconds(kind: str) -> Column:
        return F.unix_seconds(f"next_{kind}_arrival") - F.unix_seconds(f"{kind}_arrival")

    runs = stop_runs(arrivals).join(shape, ["schedule_b64_url", "valid_from", "shape_id"], "left").withColumns({
        "observed": seconds("observed"), "scheduled": seconds("scheduled"), "metres": (F.col("next_stop_pct") - F.col("stop_pct")) * F.col("length_m")})
    took = F.sum("observed")
    return runs.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("observed").alias("observed_s"), F.avg("scheduled").alias("scheduled_s"),
        F.when(took > 0, F.sum("metres") / F.nullif(took, F.lit(0)) * 3.6).alias("speed_kmh"))


def segment_running_times(spark: SparkSession, root: str) -> DataFrame:
    """Running times and speeds between all pairs of successive observed stops."""
    return running_times(Inputs(spark, root).stop_times_observed(), dim_shapes(spark, root))
