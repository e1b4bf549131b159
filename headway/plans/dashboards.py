"""Dashboard queries over the realtime archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.sources.tables import read_table


def rows_by_day(df: DataFrame, day: str = "dt") -> DataFrame:
    """Rows per day and per month of that day.

    The scan only needs the partition column, and the count is a partial
    aggregate, so only one row per day and task is shuffled; the monthly total
    is a window over the (tiny) per-day result.
    """
    daily = df.groupBy(day).agg(F.count(F.lit(1)).alias("rows"))
    month = F.trunc(F.col(day), "month")
    return daily.select(
        day, "rows", month.alias("month"),
        F.sum("rows").over(Window.partitionBy(month)).alias("month_rows"),
    )


def positions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle-position rows per fetch day, with the total of that day's month."""
    return rows_by_day(read_table(spark, root, "vehicle_positions").select("dt"))
