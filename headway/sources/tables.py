"""Parquet tables of the archive, read by name from a root folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers never infer
schemas from data and never collect: column pruning and filter pushdown are left
to the Parquet scan, so callers should select only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The archive's own tables.
TABLES = (
    "feed_catalog",
    "fetch_envelopes",
    "binary_envelopes",
    "parse_outcomes",
    "bucket_objects",
    "gtfs_stops",
    "gtfs_routes",
    "gtfs_trips",
    "gtfs_stop_times",
    "gtfs_shapes",
    "gtfs_calendar",
    "gtfs_calendar_dates",
    "vehicle_positions",
    "trip_updates",
    "service_alerts",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))
