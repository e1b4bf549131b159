"""Typed staging views of the parsed record tables.

Each parsed table holds one JSON object per row (``record``), scalar values as
text. A staging view parses the record once with ``from_json`` against an explicit
all-text schema (numbers arrive as their JSON text) and then casts, so a bad value
turns into NULL for that field only, never into a NULL record. Views are narrow
projections: Spark prunes the Parquet scan to ``record``, ``metadata``, ``dt``,
``hour`` and ``file_name``, and filters on ``dt`` prune partitions before parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.encoding import strip_jsonl_suffix
from headway.functions.json_records import json_fields
from headway.functions.timefn import gtfs_time_to_seconds
from headway.sources.tables import read_table

STOPS_SCHEMA = "stop_id STRING, stop_name STRING, stop_lat STRING, stop_lon STRING"
ROUTES_SCHEMA = (
    "route_id STRING, agency_id STRING, route_short_name STRING, route_long_name STRING, "
    "route_desc STRING, route_type STRING"
)
TRIPS_SCHEMA = (
    "route_id STRING, service_id STRING, trip_id STRING, trip_headsign STRING, "
    "trip_short_name STRING, direction_id STRING, block_id STRING, shape_id STRING"
)
STOP_TIMES_SCHEMA = (
    "trip_id STRING, arrival_time STRING, departure_time STRING, stop_id STRING, "
    "stop_sequence STRING, timepoint STRING"
)
SHAPES_SCHEMA = (
    "shape_id STRING, shape_pt_lat STRING, shape_pt_lon STRING, shape_pt_sequence STRING, "
    "shape_dist_traveled STRING"
)
# Weekday fields of the weekly calendar, in Sunday-first order (day_num 1..7).
WEEKDAYS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")
CALENDAR_SCHEMA = (
    "service_id STRING, " + ", ".join(f"{d} STRING" for d in WEEKDAYS)
    + ", start_date STRING, end_date STRING"
)
CALENDAR_DATES_SCHEMA = "service_id STRING, date STRING, exception_type STRING"
VEHICLE_SCHEMA = (
    "header STRUCT<gtfsRealtimeVersion: STRING, incrementality: STRING, timestamp: STRING>, "
    "entity STRUCT<id: STRING, vehicle: STRUCT<"
    "vehicle: STRUCT<id: STRING, label: STRING>, "
    "trip: STRUCT<tripId: STRING, routeId: STRING, directionId: STRING, startTime: STRING, "
    "startDate: STRING, scheduleRelationship: STRING>, "
    "position: STRUCT<latitude: STRING, longitude: STRING>, "
    "currentStopSequence: STRING, stopId: STRING, currentStatus: STRING, timestamp: STRING>>"
)
STOP_TIMES_FIELDS = {name: (name, "string") for name in ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "timepoint")}
# What the pings use of a vehicle record, with the types that vehicle feeds write.
VEHICLE_FIELDS = {
    "header_timestamp": ("header.timestamp", "string"),
    "timestamp": ("entity.vehicle.timestamp", "string"),
    "entity_id": ("entity.id", "string"),
    "trip_id": ("entity.vehicle.trip.tripId", "string"),
    "route_id": ("entity.vehicle.trip.routeId", "string"),
    "direction_id": ("entity.vehicle.trip.directionId", "bigint"),
    "start_date": ("entity.vehicle.trip.startDate", "string"),
    "vehicle_id": ("entity.vehicle.vehicle.id", "string"),
    "latitude": ("entity.vehicle.position.latitude", "double"),
    "longitude": ("entity.vehicle.position.longitude", "double"),
    "stop_id": ("entity.vehicle.stopId", "string"),
    "current_stop_sequence": ("entity.vehicle.currentStopSequence", "bigint"),
    "current_status": ("entity.vehicle.currentStatus", "string"),
}

TRIP_UPDATE_SCHEMA = (
    "header STRUCT<gtfsRealtimeVersion: STRING, incrementality: STRING, timestamp: STRING>, "
    "entity STRUCT<id: STRING, tripUpdate: STRUCT<"
    "trip: STRUCT<tripId: STRING, routeId: STRING, directionId: STRING, startTime: STRING, "
    "startDate: STRING, scheduleRelationship: STRING>, "
    "stopTimeUpdate: ARRAY<STRUCT<stopSequence: STRING, arrival: STRUCT<time: STRING>>>, "
    "vehicle: STRUCT<id: STRING, label: STRING, licensePlate: STRING, wheelchairAccessible: STRING>>>"
)
ALERT_SCHEMA = (
    "header STRUCT<timestamp: STRING>, entity STRUCT<id: STRING, alert: STRUCT<cause: STRING, effect: STRING, "
    "informedEntity: ARRAY<STRUCT<routeId: STRING, stopId: STRING>>>>"
)


def _parsed(df: DataFrame, schema: str, once: bool = False, fields: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Common partition and key columns plus the parsed record as ``r``, or just its ``fields``.

    Spark moves later conditions on a record's fields below this step and parses the record for them as well.
    With ``once`` the record comes out of ``explode``, which they don't pass; it suits the large tables.
    """
    record = json_fields(F.col("record"), schema, fields) if fields else F.from_json("record", schema)
    return df.select(
        strip_jsonl_suffix("file_name").alias("b64_url"),
        "dt",
        "hour",
        F.col("metadata.line_number").cast("int").alias("line_number"),
        (F.explode(F.array(record)) if once else record).alias("r"),
    )


def _num(c) -> F.Column:
    return F.trim(c).try_cast("double")


def stops_view(gtfs_stops: DataFrame) -> DataFrame:
    p = _parsed(gtfs_stops, STOPS_SCHEMA)
    return p.select(
        "b64_url", "dt", "hour", "line_number",
        F.col("r.stop_id").alias("stop_id"),
        F.trim(F.col("r.stop_name")).alias("stop_name"),
        _num(F.col("r.stop_lat")).alias("stop_lat"),
        _num(F.col("r.stop_lon")).alias("stop_lon"),
    )


def stage_stops(spark: SparkSession, root: str) -> DataFrame:
    """Typed stop records with feed key and partitions."""
    return stops_view(read_table(spark, root, "gtfs_stops"))


def routes_view(gtfs_routes: DataFrame) -> DataFrame:
    p = _parsed(gtfs_routes, ROUTES_SCHEMA)
    return p.select(
        "b64_url", "dt", "hour", "line_number",
        *[F.col(f"r.{c}").alias(c) for c in
          ("route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type")],
    )


def first_route_per_key(routes: DataFrame) -> DataFrame:
    """One routes row per (b64_url, dt, hour, route_id): the one with the smallest line number.

    ``min_by`` is a partial aggregate, so each map task sends at most one row per
    key to the shuffle.
    """
    attrs = F.struct("route_short_name", "route_long_name", "route_type", "agency_id")
    return (
        routes.groupBy("route_id", "dt", "hour", "b64_url")
        .agg(F.min_by(attrs, F.struct("line_number", attrs)).alias("a"))
        .select("b64_url", "dt", "hour", "route_id", "a.*")
    )


def trips_view(gtfs_trips: DataFrame) -> DataFrame:
    p = _parsed(gtfs_trips, TRIPS_SCHEMA)
    return p.select(
        "b64_url", "dt", "hour", "line_number",
        *[F.col(f"r.{c}").alias(c) for c in
          ("trip_id", "route_id", "service_id", "direction_id", "shape_id", "trip_headsign",
           "trip_short_name", "block_id")],
    )


def trips_with_routes(gtfs_trips: DataFrame, gtfs_routes: DataFrame) -> DataFrame:
    trips = trips_view(gtfs_trips)
    routes = first_route_per_key(routes_view(gtfs_routes))
    joined = trips.join(routes, ["route_id", "dt", "hour", "b64_url"], "left")
    return joined.select(
        "b64_url", "dt", "hour", "line_number", "trip_id", "route_id", "service_id",
        "direction_id", "shape_id", "trip_headsign", "route_short_name", "route_long_name",
        "route_type",
    )


def stage_trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed trip records with the route attributes of the same snapshot."""
    return trips_with_routes(read_table(spark, root, "gtfs_trips"),
                             read_table(spark, root, "gtfs_routes")).drop("hour")


def stop_times_view(gtfs_stop_times: DataFrame) -> DataFrame:
    p = _parsed(gtfs_stop_times, STOP_TIMES_SCHEMA, once=True, fields=STOP_TIMES_FIELDS)
    seq = F.col("r.stop_sequence")
    return p.select(
        "b64_url", "dt", "hour", "line_number",
        F.col("r.trip_id").alias("trip_id"),
        F.col("r.stop_id").alias("stop_id"),
        seq.alias("stop_sequence"),
        F.trim(seq).try_cast("int").alias("stop_seq_int"),
        gtfs_time_to_seconds(F.col("r.arrival_time")).alias("arrival_secs"),
        gtfs_time_to_seconds(F.col("r.departure_time")).alias("departure_secs"),
        F.col("r.timepoint").alias("timepoint"),
    )


def stage_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """Typed stop_times with arrival and departure as seconds after service-day midnight."""
    return stop_times_view(read_table(spark, root, "gtfs_stop_times")).drop("hour")


def shapes_view(gtfs_shapes: DataFrame) -> DataFrame:
    p = _parsed(gtfs_shapes, SHAPES_SCHEMA)
    return p.select(
        "b64_url", "dt", "hour", "line_number",
        F.col("r.shape_id").alias("shape_id"),
        _num(F.col("r.shape_pt_lat")).alias("lat"),
        _num(F.col("r.shape_pt_lon")).alias("lon"),
        _num(F.col("r.shape_pt_sequence")).alias("seq"),
        _num(F.col("r.shape_dist_traveled")).alias("dist_km"),
    )


def calendar_view(gtfs_calendar: DataFrame) -> DataFrame:
    p = _parsed(gtfs_calendar, CALENDAR_SCHEMA)
    return p.select(
        "b64_url", "dt", "hour", "line_number",
        F.col("r.service_id").alias("service_id"),
        *[F.col(f"r.{d}").alias(d) for d in WEEKDAYS],
        F.try_to_date(F.col("r.start_date"), "yyyyMMdd").alias("start_date"),
        F.try_to_date(F.col("r.end_date"), "yyyyMMdd").alias("end_date"),
    )


def calendar_dates_view(gtfs_calendar_dates: DataFrame) -> DataFrame:
    p = _parsed(gtfs_calendar_dates, CALENDAR_DATES_SCHEMA)
    code = F.trim(F.col("r.exception_type")).try_cast("int")
    return p.select(
        "b64_url", "dt", "hour", "line_number",
        F.col("r.service_id").alias("service_id"),
        F.try_to_date(F.col("r.date"), "yyyyMMdd").alias("date"),
        code.alias("exception_type"),
        F.when(code == 1, F.lit(True)).when(code == 2, F.lit(False)).alias("exception_service"),
    )


def vehicle_positions_view(vehicle_positions: DataFrame) -> DataFrame:
    p = _parsed(vehicle_positions, VEHICLE_SCHEMA, once=True, fields=VEHICLE_FIELDS)
    return p.select(
        "b64_url", "dt", "hour", "line_number",
        epoch_time("r.header_timestamp").alias("header_ts"),
        epoch_time("r.timestamp").alias("vehicle_ts"),
        "r.entity_id", "r.trip_id", "r.route_id",
        F.col("r.direction_id").try_cast("int").alias("direction_id"),
        "r.start_date", "r.vehicle_id", "r.latitude", "r.longitude", "r.stop_id", "r.current_stop_sequence", "r.current_status",
    )


def vehicle_moves_view(vehicle_positions: DataFrame) -> DataFrame:
    """When and where each vehicle was on which trip. Nothing else is read from the records."""
    wanted = ("timestamp", "trip_id", "vehicle_id", "latitude", "longitude")
    p = _parsed(vehicle_positions, VEHICLE_SCHEMA, once=True, fields={name: VEHICLE_FIELDS[name] for name in wanted})
    return p.select("b64_url", epoch_time("r.timestamp").alias("vehicle_ts"), *(f"r.{name}" for name in wanted[1:]))


def epoch_time(c: str) -> F.Column:
    """The instant that a text of epoch seconds names."""
    return F.timestamp_seconds(F.col(c).try_cast("bigint"))


def trip_updates_view(trip_updates: DataFrame) -> DataFrame:
    p = _parsed(trip_updates, TRIP_UPDATE_SCHEMA)
    trip, vehicle = "r.entity.tripUpdate.trip", "r.entity.tripUpdate.vehicle"
    return p.select(
        "b64_url", "dt", "hour", "line_number",
        F.col("r.header.gtfsRealtimeVersion").alias("gtfs_realtime_version"),
        F.col("r.header.incrementality").alias("incrementality"),
        epoch_time("r.header.timestamp").alias("header_ts"),
        F.col(f"{trip}.tripId").alias("trip_id"),
        F.col(f"{trip}.routeId").alias("route_id"),
        F.col(f"{trip}.directionId").try_cast("int").alias("direction_id"),
        F.col(f"{trip}.startDate").alias("start_date"),
        F.col(f"{trip}.startTime").alias("start_time"),
        F.col(f"{trip}.scheduleRelationship").alias("schedule_relationship"),
        F.col(f"{vehicle}.id").alias("vehicle_id"),
        F.col(f"{vehicle}.label").alias("vehicle_label"),
        F.col(f"{vehicle}.licensePlate").alias("license_plate"),
        F.col(f"{vehicle}.wheelchairAccessible").alias("wheelchair_accessible"),
    )


def stage_trip_updates(spark: SparkSession, root: str) -> DataFrame:
    """Typed trip updates, one row per parsed entity; the updates of single stops stay packed."""
    return trip_updates_view(read_table(spark, root, "trip_updates"))


def predicted_arrivals(trip_updates: DataFrame) -> DataFrame:
    """Every arrival that a trip update predicts, once per message however often that was served or stored."""
    p = _parsed(trip_updates, TRIP_UPDATE_SCHEMA, once=True).select(
        "b64_url", epoch_time("r.header.timestamp").alias("predicted_at"), F.col("r.entity.id").alias("entity_id"),
        F.col("r.entity.tripUpdate.trip.tripId").alias("trip_id"),
        F.try_to_date(F.col("r.entity.tripUpdate.trip.startDate"), "yyyyMMdd").alias("service_date"),
        F.explode("r.entity.tripUpdate.stopTimeUpdate").alias("stop"),
    )
    return p.select(
        "b64_url", "predicted_at", "entity_id", "trip_id", "service_date",
        F.col("stop.stopSequence").alias("stop_sequence"), epoch_time("stop.arrival.time").alias("predicted_arrival"),
    ).filter(F.col("predicted_arrival").isNotNull()).distinct()


def alerts_view(service_alerts: DataFrame) -> DataFrame:
    p = _parsed(service_alerts, ALERT_SCHEMA)
    informed = "r.entity.alert.informedEntity"  # a field of a list of structs is the list of its values
    return p.select(
        "b64_url", F.col("r.entity.id").alias("alert_id"), epoch_time("r.header.timestamp").alias("header_ts"),
        F.col("r.entity.alert.cause").alias("cause"), F.col("r.entity.alert.effect").alias("effect"),
        *(F.coalesce(F.array_compact(f"{informed}.{c}"), F.array()).alias(name) for name, c in (("route_ids", "routeId"), ("stop_ids", "stopId"))),
    )


def stage_vehicle_positions(spark: SparkSession, root: str) -> DataFrame:
    """Typed vehicle-position pings, one row per parsed entity."""
    return vehicle_positions_view(read_table(spark, root, "vehicle_positions"))
