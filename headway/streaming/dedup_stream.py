"""Streaming deduplication of vehicle pings.

A vehicle report appears in one or more per-minute fetches, some hours late.
Each micro-batch counts its rows per report; the counts of all batches are
summed per report when read. The result is the same whatever the arrival order
or batch split, late reports included, and needs no unbounded state: the
per-batch partial counts are the state, kept in files beside the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.plans.staging import vehicle_positions_view
from headway.sources.tables import table_path
from headway.streaming.runner import file_stream, run_available, source_folder, write_batch

REPORT_KEY = ("b64_url", "vehicle_id", "vehicle_ts", "trip_id", "latitude", "longitude")


def count_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    pings = vehicle_positions_view(batch).filter(F.col("vehicle_ts").isNotNull())
    partial = pings.groupBy(*REPORT_KEY).agg(F.count(F.lit(1)).alias("fetch_count"))
    write_batch(partial.withColumn("day", F.to_date("vehicle_ts")), f"{out}/counts", batch_id, ["day"])


def start_dedup_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None):
    stream = file_stream(spark, source, max_files_per_trigger)
    builder = stream.writeStream.foreachBatch(lambda df, bid: count_batch(df, bid, out))
    return run_available(builder, f"{out}/_checkpoint")


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    """One row per distinct report with the number of fetches that carried it."""
    counts = spark.read.parquet(f"{out}/counts")
    return counts.groupBy(*REPORT_KEY).agg(F.sum("fetch_count").cast("bigint").alias("fetch_count"))


def vehicle_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Count the vehicle positions that arrived since the last call; returns all distinct reports."""
    source = table_path(root, "vehicle_positions")
    out = source_folder(spark, "vehicle_dedup_stream", source)
    start_dedup_stream(spark, source, out)
    return read_reports(spark, out)
