"""Schedule facts per feed version: stops, shape lines, scheduled trips and stops.

Snapshot files belong to the version whose first sighting falls on their ``dt``.
Geometry is computed at the coarsest grain it depends on: a stop's fraction along
a shape is computed once per (version, shape, stop) and joined onto the per-date
stop events afterwards, so the projection work does not grow with the number of
service dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.functions.encoding import surrogate_key, timestamp_text
from headway.functions.geo import haversine_m, locate_on_line
from headway.functions.timefn import add_seconds_ntz
from headway.operators.checks import report_repeated_keys
from headway.plans.calendar import service_dates
from headway.plans.staging import (
    calendar_dates_view, calendar_view, shapes_view, stop_times_view, stops_view, trips_with_routes,
)
from headway.plans.versions import feed_versions, join_key, versions_with_snapshot
from headway.sources.tables import read_table


def _snapshot_rows(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of each version's snapshot: same feed (either base64 alphabet) and dt = date of valid_from."""
    v = versions_with_snapshot(versions).select(
        F.col("b64_url").alias("v_b64_url"), "valid_from", "_fkey", "_snapshot_dt"
    )
    r = rows.withColumn("_rkey", join_key("b64_url"))
    return r.join(v, (r["_rkey"] == v["_fkey"]) & (r["dt"] == v["_snapshot_dt"]), "inner").drop("_rkey")


def stops_of_versions(versions: DataFrame, gtfs_stops: DataFrame) -> DataFrame:
    s = _snapshot_rows(versions, stops_view(gtfs_stops))
    return s.select(
        surrogate_key(F.col("v_b64_url"), timestamp_text("valid_from"), F.col("stop_id")).alias("stop_key"),
        F.col("v_b64_url").alias("b64_url"),
        "valid_from",
        "stop_id",
        "stop_name",
        F.col("stop_lon").alias("lon"),
        F.col("stop_lat").alias("lat"),
        "_fkey",
        "_snapshot_dt",
    )


def dim_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stops of each schedule version with point coordinates and a surrogate key."""
    return stops_of_versions(
        feed_versions(read_table(spark, root, "parse_outcomes")), read_table(spark, root, "gtfs_stops")
    ).drop("_fkey", "_snapshot_dt")


def shape_lines(versions: DataFrame, gtfs_shapes: DataFrame) -> DataFrame:
    """One line per (version, shape_id): ordered points, vertex coordinate arrays and length.

    Cumulative length is a running window sum over the points of one shape; the
    window and the ``collect_list`` share the same partitioning, so the points
    are shuffled once.
    """
    s = _snapshot_rows(versions, shapes_view(gtfs_shapes))
    keys = ["v_b64_url", "valid_from", "_fkey", "_snapshot_dt", "shape_id"]
    w = Window.partitionBy(*keys).orderBy("seq", "line_number")
    leg = haversine_m(F.lag("lon").over(w), F.lag("lat").over(w), F.col("lon"), F.col("lat"))
    with_leg = s.withColumn("_leg", F.coalesce(leg, F.lit(0.0)))
    with_cum = with_leg.withColumn(
        "_cum", F.sum("_leg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    lines = with_cum.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("seq", "line_number", "lon", "lat", "_cum"))).alias("_pts")
    )
    return lines.select(
        F.col("v_b64_url").alias("b64_url"),
        "valid_from",
        "shape_id",
        F.size("_pts").cast("int").alias("n_points"),
        F.transform("_pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("points"),
        F.coalesce(F.try_element_at("_pts", F.lit(-1))["_cum"], F.lit(0.0)).alias("length_m"),
        F.transform("_pts", lambda p: p["lon"]).alias("lons"),
        F.transform("_pts", lambda p: p["lat"]).alias("lats"),
        "_fkey",
        "_snapshot_dt",
    )


def dim_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Shape polylines of each schedule version with point count and length."""
    return shape_lines(
        feed_versions(read_table(spark, root, "parse_outcomes")), read_table(spark, root, "gtfs_shapes")
    ).select("b64_url", "valid_from", "shape_id", "n_points", "points", "length_m")


def collection_dates(parse_outcomes: DataFrame) -> DataFrame:
    """Every date with a parse outcome, as a one-column frame (used as a semi-join filter)."""
    return parse_outcomes.select(F.col("dt").alias("service_date")).distinct()


def trips_on_dates(service: DataFrame, versions: DataFrame, trips: DataFrame,
                   dates: DataFrame | Sequence | None = None) -> DataFrame:
    """Service rows on the chosen dates joined to the trips of their version's snapshot."""
    if dates is not None:
        if isinstance(dates, DataFrame):
            service = service.join(dates.select("service_date").distinct(), "service_date", "left_semi")
        else:
            service = service.filter(F.col("service_date").isin(list(dates)))
    sv = service.select(
        "service_date", F.col("b64_url").alias("v_b64_url"), "valid_from", "service_id", "has_service",
        join_key("b64_url").alias("_fkey"), F.to_date("valid_from").alias("_snapshot_dt"),
    )
    t = trips.select(
        join_key("b64_url").alias("_tkey"), F.col("dt").alias("_tdt"), F.col("service_id").alias("_tsid"),
        "trip_id", "route_id", "route_short_name", "direction_id", "shape_id",
    )
    joined = sv.join(
        t,
        (sv["_fkey"] == t["_tkey"]) & (sv["_snapshot_dt"] == t["_tdt"]) & (sv["service_id"] == t["_tsid"]),
        "inner",
    )
    return joined.select(
        "service_date", "trip_id", F.col("v_b64_url").alias("b64_url"), "valid_from", "service_id",
        "route_id", "route_short_name", "direction_id", "shape_id", "has_service", "_fkey", "_snapshot_dt",
    )


SCHEDULED_TRIP_COLUMNS = (
    "service_date", "trip_id", "b64_url", "valid_from", "service_id", "route_id", "route_short_name",
    "direction_id", "shape_id", "has_service",
)


def _schedule_inputs(spark: SparkSession, root: str):
    versions = feed_versions(read_table(spark, root, "parse_outcomes"))
    service = service_dates(
        versions,
        calendar_view(read_table(spark, root, "gtfs_calendar")),
        calendar_dates_view(read_table(spark, root, "gtfs_calendar_dates")),
    )
    trips = trips_with_routes(read_table(spark, root, "gtfs_trips"), read_table(spark, root, "gtfs_routes"))
    dates = collection_dates(read_table(spark, root, "parse_outcomes"))
    return versions, service, trips, dates


def scheduled_trips_full(spark: SparkSession, root: str, service_dates_list: Sequence | None = None) -> DataFrame:
    versions, service, trips, dates = _schedule_inputs(spark, root)
    chosen = service_dates_list if service_dates_list is not None else dates
    return trips_on_dates(service, versions, trips, chosen)


def scheduled_trips(spark: SparkSession, root: str, service_dates_list: Sequence | None = None) -> DataFrame:
    """Trips scheduled on each chosen service date (default: every collection date). Repeated trips of a feed's date are reported in the log."""
    found = scheduled_trips_full(spark, root, service_dates_list).select(*SCHEDULED_TRIP_COLUMNS)
    return report_repeated_keys(found, ["service_date", "trip_id", "b64_url"], "scheduled_trips")


def first_stop_per_key(stops: DataFrame) -> DataFrame:
    """One stop per (feed key, snapshot, stop_id): the one with the smallest line number."""
    attrs = F.struct("stop_name", "stop_lat", "stop_lon")
    return (
        stops.withColumn("_skey", join_key("b64_url"))
        .groupBy("stop_id", "dt", "_skey")
        .agg(F.min_by(attrs, F.struct("line_number", attrs)).alias("a"))
        .select("_skey", F.col("dt").alias("_sdt"), "stop_id", "a.*")
    )


def stop_fractions(trip_stops: DataFrame, stops: DataFrame, lines: DataFrame) -> DataFrame:
    """Fraction along the shape for every distinct (feed, snapshot, shape, stop)."""
    pairs = trip_stops.select("_fkey", "_snapshot_dt", "shape_id", "stop_id").distinct()
    located = pairs.join(
        stops, (pairs["_fkey"] == stops["_skey"]) & (pairs["_snapshot_dt"] == stops["_sdt"])
        & (pairs["stop_id"] == stops["stop_id"]), "left",
    ).drop(stops["stop_id"])
    ln = lines.select(
        F.col("_fkey").alias("_lkey"), F.col("_snapshot_dt").alias("_ldt"), F.col("shape_id").alias("_lshape"),
        "lons", "lats",
    )
    with_line = located.join(
        ln, (located["_fkey"] == ln["_lkey"]) & (located["_snapshot_dt"] == ln["_ldt"])
        & (located["shape_id"] == ln["_lshape"]), "left",
    )
    return with_line.select(
        "_fkey", "_snapshot_dt", "shape_id", "stop_id",
        locate_on_line("stop_lon", "stop_lat", "lons", "lats").alias("stop_pct"),
    )


def scheduled_stop_events(trips_dated: DataFrame, stop_times: DataFrame, stops: DataFrame,
                          lines: DataFrame) -> DataFrame:
    """Every scheduled stop event of the dated trips, with local times and stop fraction."""
    st = stop_times.select(
        join_key("b64_url").alias("_stkey"), F.col("dt").alias("_stdt"), F.col("trip_id").alias("_sttrip"),
        "stop_id", "stop_sequence", "arrival_secs", "departure_secs",
    )
    events = trips_dated.join(
        st, (trips_dated["trip_id"] == st["_sttrip"]) & (trips_dated["_snapshot_dt"] == st["_stdt"])
        & (trips_dated["_fkey"] == st["_stkey"]), "inner",
    ).drop("_stkey", "_stdt", "_sttrip")
    snap_pairs = events.select("_fkey", "_snapshot_dt", "shape_id", "stop_id")
    one_stop = first_stop_per_key(stops)
    fractions = stop_fractions(snap_pairs, one_stop, lines)
    named = events.join(
        one_stop.select("_skey", "_sdt", F.col("stop_id").alias("_sstop"), "stop_name"),
        (events["_fkey"] == F.col("_skey")) & (events["_snapshot_dt"] == F.col("_sdt"))
        & (events["stop_id"] == F.col("_sstop")), "left",
    ).drop("_skey", "_sdt", "_sstop")
    fr = fractions.select(
        F.col("_fkey").alias("_pkey"), F.col("_snapshot_dt").alias("_pdt"), F.col("shape_id").alias("_pshape"),
        F.col("stop_id").alias("_pstop"), "stop_pct",
    )
    with_pct = named.join(
        fr, (named["stop_id"] == fr["_pstop"]) & named["shape_id"].eqNullSafe(fr["_pshape"])
        & (named["_snapshot_dt"] == fr["_pdt"]) & (named["_fkey"] == fr["_pkey"]), "left",
    ).drop("_pkey", "_pdt", "_pshape", "_pstop")
    return with_pct.select(
        "service_date", "trip_id", "b64_url", "stop_id", "stop_sequence", "stop_name",
        add_seconds_ntz("service_date", "arrival_secs").alias("arrival_time"),
        add_seconds_ntz("service_date", "departure_secs").alias("departure_time"),
        "shape_id", "stop_pct", "valid_from", "route_id", "_fkey", "_snapshot_dt",
    )


SCHEDULED_STOP_COLUMNS = (
    "service_date", "trip_id", "b64_url", "stop_id", "stop_sequence", "stop_name", "arrival_time",
    "departure_time", "shape_id", "stop_pct",
)


def scheduled_stops_full(spark: SparkSession, root: str, service_dates_list: Sequence | None = None) -> DataFrame:
    versions, service, trips, dates = _schedule_inputs(spark, root)
    chosen = service_dates_list if service_dates_list is not None else dates
    dated = trips_on_dates(service, versions, trips, chosen)
    return scheduled_stop_events(
        dated,
        stop_times_view(read_table(spark, root, "gtfs_stop_times")),
        stops_view(read_table(spark, root, "gtfs_stops")),
        shape_lines(versions, read_table(spark, root, "gtfs_shapes")),
    )


def scheduled_stops(spark: SparkSession, root: str, service_dates_list: Sequence | None = None) -> DataFrame:
    """Every scheduled stop event with local arrival/departure and fraction along the shape."""
    return scheduled_stops_full(spark, root, service_dates_list).select(*SCHEDULED_STOP_COLUMNS)
