"""Observed vehicle movement: deduplicated pings, map matching, stop arrivals, segments.

Pings are the largest input, so every step keeps them narrow and avoids
fan-out:

* the feed and version lookups are equality joins against small frames
  (realtime feed -> schedule feed, (schedule feed, date) -> version), never range
  joins against the pings;
* the stop arrival interval join (a stop lies between two consecutive pings'
  fractions) is binned: each interval is exploded into the few fraction buckets
  it spans and each stop into its one bucket, so candidate pairs are limited to
  nearby stops instead of every stop of the trip;
* geometry is carried as fractions; shape arrays join only at the map-matching
  and line-cutting steps;
* keys that many rows sort by name trips, stops and shapes first and the feed last:
  feed keys are long and begin alike, so each comparison of two would read them whole;
* on their way to the arrivals, pings carry a number in place of each feed key and only
  what the arrivals need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from headway.functions import sphere
from headway.functions.encoding import b64_standard, feed_number, surrogate_key
from headway.functions.geo import cut_line, line_length_m, locate_on_line
from headway.functions.timefn import (
    DEFAULT_TZ, hour_type, local_hour, local_service_date, local_to_instant, pick_label, punctuality,
)
from headway.plans.calendar import service_dates, version_dates
from headway.plans.schedule import scheduled_stop_events, shape_lines, trips_on_dates
from headway.plans.staging import (
    calendar_dates_view, calendar_view, stop_times_view, stops_view, trips_with_routes, vehicle_moves_view, vehicle_positions_view,
)
from headway.plans.versions import feed_versions, join_key
from headway.session import materialize
from headway.sources.tables import read_table

DEDUP_COLUMNS = (
    "b64_url", "dt", "service_date", "vehicle_ts", "latitude", "longitude", "trip_id", "route_id",
    "vehicle_id", "stop_id", "current_stop_sequence", "current_status",
)
# Number of fraction buckets used to bin the ping-interval / stop join.
FRACTION_BUCKETS = 16


def dated_pings(pings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Pings with their local service date, without header time and line; a report served repeatedly repeats."""
    return (
        pings.filter(F.col("vehicle_ts").isNotNull())
        .withColumn("service_date", local_service_date("vehicle_ts", tz))
        .select(*DEDUP_COLUMNS)
    )


def dedup_pings(pings: DataFrame, tz: str = DEFAULT_TZ, dts: Sequence | None = None,
                arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Distinct pings (header time and line ignored) with their local service date.

    ``arrange`` may choose columns and how pings are partitioned, before equal ones are removed. Partitioned by some
    of their columns, they aren't shuffled again for that, nor for a later step that groups by those columns.
    """
    if dts is not None:
        pings = pings.filter(F.col("dt").isin(list(dts)))
    dated = dated_pings(pings, tz)
    return (arrange(dated) if arrange else dated).distinct()


def vehicle_positions_dedup(spark: SparkSession, root: str, dts: Sequence | None = None) -> DataFrame:
    """Distinct vehicle pings with their local service date."""
    return dedup_pings(vehicle_positions_view(read_table(spark, root, "vehicle_positions")), dts=dts)


def realtime_to_schedule(feed_catalog: DataFrame) -> DataFrame:
    """Realtime feed key -> schedule feed (standard base64 key), from the catalogue."""
    return (
        feed_catalog.filter(F.col("schedule_url").isNotNull())
        .select(
            join_key(b64_standard("url")).alias("_rtkey"),
            b64_standard("schedule_url").alias("schedule_b64_url"),
        )
        .distinct()
    )


def first_trip_per_key(trips: DataFrame) -> DataFrame:
    """One trip row per (feed key, snapshot, trip_id): the one with the smallest line number."""
    attrs = F.struct("shape_id", F.col("route_id").alias("trip_route_id"))
    return (
        trips.withColumn("_tkey", join_key("b64_url"))
        .groupBy("trip_id", "dt", "_tkey")
        .agg(F.min_by(attrs, F.struct("line_number", attrs)).alias("a"))
        .select("_tkey", F.col("dt").alias("_tdt"), F.col("trip_id").alias("_ttrip"), "a.*")
    )


def match_pings(pings: DataFrame, feed_map: DataFrame, vdates: DataFrame, trips: DataFrame,
                lines: DataFrame, grouped: bool = True) -> DataFrame:
    """Each deduplicated ping with a trip, located on its scheduled trip's shape.

    ``grouped`` locates pings per (shape version, service day) group with one copy of
    the line per group; otherwise every ping row carries its line into a
    row-wise UDF (the form a streaming query can use). A ping whose trip is not in
    the schedule keeps its own columns, with every schedule column null.
    """
    p = scheduled_pings(pings, feed_map, vdates, trips).select(*[c for c in MATCHED_COLUMNS if c != "pct"], "_vkey", "_vdt")
    if grouped:
        return locate_by_shape_day(materialize(p.withColumn("_vkey", feed_number("_vkey")), "matched_pings"), lines)
    ln = lines.select(
        F.col("_fkey").alias("_lkey"), F.col("_snapshot_dt").alias("_ldt"), F.col("shape_id").alias("_lshape"),
        "lons", "lats",
    )
    p = p.join(
        ln, (p["_vkey"] == ln["_lkey"]) & (p["_vdt"] == ln["_ldt"]) & (p["shape_id"] == ln["_lshape"]), "left"
    ).withColumn("pct", locate_on_line("longitude", "latitude", "lons", "lats"))
    return p.select(*MATCHED_COLUMNS)


def scheduled_pings(pings: DataFrame, feed_map: DataFrame, vdates: DataFrame, trips: DataFrame) -> DataFrame:
    """Each ping with a trip, beside its trip's shape and route in the schedule version of its service date."""
    p = pings.filter(F.col("trip_id").isNotNull()).withColumn("_rtkey", join_key("b64_url"))
    p = p.join(feed_map, "_rtkey", "left").drop("_rtkey")
    vd = vdates.select(
        F.col("b64_url").alias("_vb64"), F.col("service_date").alias("_vdate"), "valid_from",
        F.col("_fkey").alias("_vkey"), F.col("_snapshot_dt").alias("_vdt"),
    )
    p = p.join(vd, (p["schedule_b64_url"] == vd["_vb64"]) & (p["service_date"] == vd["_vdate"]), "left")
    t = first_trip_per_key(trips)
    p = p.join(
        t, (p["trip_id"] == t["_ttrip"]) & (p["_vdt"] == t["_tdt"]) & (p["_vkey"] == t["_tkey"]), "left"
    )
    known = F.col("_ttrip").isNotNull()
    p = p.withColumns({c: F.when(known, F.col(c)) for c in ("schedule_b64_url", "valid_from", "_vkey", "_vdt")})
    return p.select(*pings.columns, "schedule_b64_url", "shape_id", "valid_from", "trip_route_id", "_vkey", "_vdt")


MATCHED_COLUMNS = (
    "b64_url", "dt", "service_date", "trip_id", "vehicle_id", "vehicle_ts", "latitude", "longitude",
    "schedule_b64_url", "shape_id", "pct", "valid_from", "trip_route_id",
)
_LINE_KEYS = ("shape_id", "_slot", "_vdt", "_vkey")


def locate_by_shape_day(pings: DataFrame, lines: DataFrame, columns: Sequence[str] = MATCHED_COLUMNS,
                        repeated: bool = False) -> DataFrame:
    """Fraction along its shape of every ping, one shape line per (shape version, service day) group.

    Pings are grouped by their shape's version and their service day, and each
    group meets its line once (``cogroup``): a line is copied only to the days on
    which it has pings, and no group holds more than one shape's pings of one
    day, however busy a route is or however long the archive grows. Inside a
    group the points are projected in fixed-size chunks. Pings without a known
    shape join no group and get a NULL fraction. ``pings`` is read twice, so it
    should be a stored table; its ``_vkey`` is the feed's number. Only ``columns`` are carried along and returned.

    With ``repeated``, rows of ``pings`` may repeat and count once. They are told apart where
    they meet their line, so that they are shuffled once for both.
    """
    p = pings.withColumn("_slot", F.col("service_date"))
    has_shape = F.col("_vkey").isNotNull() & F.col("shape_id").isNotNull()
    ln = lines.select(feed_number("_fkey").alias("_vkey"), F.col("_snapshot_dt").alias("_vdt"), "shape_id", "lons", "lats")
    used = p.filter(has_shape).select(*_LINE_KEYS).distinct()
    # Fresh column identities keep the two cogroup sides apart.
    line_slots = ln.join(used, ["_vkey", "_vdt", "shape_id"]).select(
        *[F.col(c).alias(c) for c in (*_LINE_KEYS, "lons", "lats")]
    )
    carried = [c for c in columns if c != "pct"]
    # Instants travel as numbers: Arrow would compare the names of their time zones.
    instants = [c for c in carried if isinstance(p.schema[c].dataType, TimestampType)]
    needed = dict.fromkeys([*_LINE_KEYS, *carried, "longitude", "latitude"])
    left, unknown = p.filter(has_shape), p.filter(~has_shape)
    if repeated:
        left, unknown = left.repartition(*_LINE_KEYS).distinct(), unknown.distinct()
    left = left.select(*needed).withColumns({c: F.unix_micros(c) for c in instants})
    schema = StructType([left.schema[c] for c in carried] + [StructField("pct", DoubleType())])

    def project(points: pa.Table, line: pa.Table) -> pa.Table:
        own = points.select(carried)
        if not len(points) or not len(line):
            return own.append_column("pct", pa.nulls(len(points), pa.float64()))
        lon, lat = (points[c].cast(pa.float64()).to_numpy() for c in ("longitude", "latitude"))
        return pa.concat_tables([
            own.append_column("pct", pa.array(sphere.locate_on_one_line(lon, lat, lons.values.to_numpy(), lats.values.to_numpy()), from_pandas=True))
            for lons, lats in zip(line["lons"], line["lats"], strict=True)])

    located = left.groupBy(*_LINE_KEYS).cogroup(line_slots.groupBy(*_LINE_KEYS)).applyInArrow(project, schema)
    located = located.withColumns({c: F.timestamp_micros(c) for c in instants})
    unknown = unknown.withColumn("pct", F.lit(None).cast("double"))
    return located.select(*columns).unionAll(unknown.select(*columns))


SHAPE_TIME_COLUMNS = (
    "b64_url", "service_date", "trip_id", "vehicle_id", "vehicle_ts", "schedule_b64_url", "shape_id", "pct",
)
MOVE_COLUMNS = ("feed", "service_date", "trip_id", "vehicle_id", "vehicle_ts", "schedule_feed", "shape_id", "pct")


class Inputs:
    """The staged inputs of the observation models, read once per job.

    The version dimension feeds most other inputs (lines, trips on dates,
    service), so it is computed once into a stored table; it holds one row per
    schedule version, so it stays small however large the outcome log grows.
    """

    def __init__(self, spark: SparkSession, root: str, tz: str = DEFAULT_TZ):
        self.tz = tz
        outcomes = read_table(spark, root, "parse_outcomes")
        self.versions = materialize(feed_versions(outcomes), "schedule_feed_versions")
        self.collection_dates = outcomes.select(F.col("dt").alias("service_date")).distinct()
        # The service dates of pings that are reported within a day. Batch jobs take the dates from the pings themselves.
        self.candidate_dates = self.collection_dates.select(
            F.explode(F.array("service_date", F.date_sub("service_date", 1))).alias("service_date")
        ).distinct()
        self.trips = trips_with_routes(read_table(spark, root, "gtfs_trips"), read_table(spark, root, "gtfs_routes"))
        self.lines = shape_lines(self.versions, read_table(spark, root, "gtfs_shapes"))
        self.feed_map = realtime_to_schedule(read_table(spark, root, "feed_catalog"))
        vehicle_positions = read_table(spark, root, "vehicle_positions")
        self.reports = dated_pings(vehicle_positions_view(vehicle_positions), tz)
        self.moves = vehicle_moves_view(vehicle_positions).withColumn("service_date", local_service_date("vehicle_ts", tz))
        self.pings = self.reports.distinct()
        self.service = service_dates(
            self.versions,
            calendar_view(read_table(spark, root, "gtfs_calendar")),
            calendar_dates_view(read_table(spark, root, "gtfs_calendar_dates")),
        )
        self.stop_times = stop_times_view(read_table(spark, root, "gtfs_stop_times"))
        self.stops = stops_view(read_table(spark, root, "gtfs_stops"))
        self._stored_arrivals: DataFrame | None = None
        self._stored_pings: DataFrame | None = None
        self._stored_moves: DataFrame | None = None
        self._stored_stop_times: DataFrame | None = None

    def matched_pings(self) -> DataFrame:
        """The reported pings, with repeats, beside their scheduled trips, computed once into a table."""
        if self._stored_pings is None:
            found = scheduled_pings(self.reports, self.feed_map, version_dates(self.versions), self.trips)
            self._stored_pings = materialize(
                found.drop("valid_from", "trip_route_id").withColumn("_vkey", feed_number("_vkey")), "matched_pings")
        return self._stored_pings

    def matched_moves(self) -> DataFrame:
        """Where vehicles were on trips with a known shape, with repeats, computed once into a table."""
        if self._stored_moves is None:
            found = scheduled_pings(self.moves.filter(F.col("vehicle_ts").isNotNull()), self.feed_map, version_dates(self.versions), self.trips)
            self._stored_moves = materialize(found.filter(F.col("_vkey").isNotNull() & F.col("shape_id").isNotNull()).select(
                "service_date", "trip_id", "vehicle_id", "vehicle_ts", "latitude", "longitude", "shape_id", "_vdt",
                feed_number("b64_url").alias("feed"), feed_number("schedule_b64_url").alias("schedule_feed"), feed_number("_vkey").alias("_vkey"),
            ), "matched_moves")
        return self._stored_moves

    def shape_times(self) -> DataFrame:
        return locate_by_shape_day(self.matched_pings(), self.lines, SHAPE_TIME_COLUMNS, repeated=True)

    def scheduled_stops(self, dates: DataFrame) -> DataFrame:
        dated = trips_on_dates(self.service, self.versions, self.trips, dates)
        if self._stored_stop_times is None:  # the stop events and their places on the shapes both start from it
            self._stored_stop_times = materialize(self.stop_times.select(
                "b64_url", "dt", "trip_id", "stop_id", "stop_sequence", "arrival_secs", "departure_secs"), "stop_times")
        return scheduled_stop_events(dated, self._stored_stop_times, self.stops, self.lines)

    def stop_times_observed(self, stored: bool = False) -> DataFrame:
        """Observed arrivals; with ``stored`` they are computed once into a table and read from there."""
        if stored:
            if self._stored_arrivals is None:
                self._stored_arrivals = materialize(self.stop_times_observed(), "observed_stop_times")
            return self._stored_arrivals
        moves = self.matched_moves()
        located = locate_by_shape_day(moves, self.lines, MOVE_COLUMNS, repeated=True)
        return match_intervals(ping_intervals(located), self.scheduled_stops(moves.select("service_date").distinct()), self.tz)


def observed_shape_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct ping with a trip, map-matched to its scheduled shape as a fraction."""
    return Inputs(spark, root).shape_times().select(*SHAPE_TIME_COLUMNS)


def _buckets(lo: F.Column, hi: F.Column, n: int) -> F.Column:
    b_lo = F.floor(lo * n).cast("int")
    b_hi = F.floor(hi * n).cast("int")
    return F.sequence(b_lo, b_hi)


def ping_intervals(shape_times: DataFrame) -> DataFrame:
    """Consecutive located pings of each (feed number, service date, trip) as forward intervals.

    Each ping with a previous one (by vehicle time) gives (prev_pct, prev_ts, pct,
    ts); intervals that do not move forward along the shape are dropped. Trip ids
    repeat across agencies, so the feed is part of the trip's identity. A trip's
    day is bounded by its service, so no window partition grows with the archive.
    """
    located = shape_times.filter(F.col("pct").isNotNull())
    w = Window.partitionBy("trip_id", "service_date", "feed").orderBy("vehicle_ts", "vehicle_id", "pct")
    lagged = located.select(
        "*",
        F.lag("pct").over(w).alias("prev_pct"),
        F.lag("vehicle_ts").over(w).alias("prev_ts"),
    )
    return lagged.filter(F.col("prev_pct").isNotNull() & (F.col("prev_pct") < F.col("pct"))).select(
        "schedule_feed", "service_date", "trip_id", "shape_id", "vehicle_id",
        "prev_pct", "pct", "prev_ts", "vehicle_ts",
    )


def match_intervals(intervals: DataFrame, sched_stops: DataFrame, tz: str = DEFAULT_TZ,
                    buckets: int = FRACTION_BUCKETS) -> DataFrame:
    """Interpolated arrival at every scheduled stop lying within a ping interval.

    The range condition prev_pct <= stop_pct <= pct is made an equi-join by
    exploding each interval into the fraction buckets it spans and each stop into
    its one bucket, with the exact range as a residual.
    """
    iv = intervals.select(
        F.col("schedule_feed").alias("_ifeed"), F.col("service_date").alias("_idate"),
        F.col("trip_id").alias("_itrip"), F.col("shape_id").alias("_ishape"),
        "prev_pct", "pct", "prev_ts", F.col("vehicle_ts").alias("_its"), "vehicle_id",
        F.explode(_buckets(F.col("prev_pct"), F.col("pct"), buckets)).alias("_bucket"),
    )
    stops = sched_stops.filter(F.col("stop_pct").isNotNull()).withColumn(
        "_sbucket", F.floor(F.col("stop_pct") * buckets).cast("int")
    ).withColumn("_sfeed", feed_number("b64_url"))
    joined = stops.join(
        iv,
        (stops["trip_id"] == iv["_itrip"]) & (stops["_sbucket"] == iv["_bucket"])
        & (stops["service_date"] == iv["_idate"]) & (stops["_sfeed"] == iv["_ifeed"])
        & stops["stop_pct"].between(iv["prev_pct"], iv["pct"]),
        "inner",
    )
    span = F.unix_seconds("_its") - F.unix_seconds("prev_ts")
    offset = F.round((F.col("stop_pct") - F.col("prev_pct")) / (F.col("pct") - F.col("prev_pct")) * span)
    observed = F.timestamp_seconds(F.unix_seconds("prev_ts") + offset.cast("bigint"))
    scheduled = local_to_instant("arrival_time", tz)
    out = joined.select(
        "service_date", "trip_id", "stop_id", "stop_sequence",
        F.col("b64_url").alias("schedule_b64_url"),
        F.col("_ishape").alias("shape_id"),
        "stop_pct",
        scheduled.alias("scheduled_arrival"),
        observed.alias("observed_arrival"),
        "stop_name", "valid_from", "route_id", "vehicle_id",
    )
    diff = F.unix_seconds("observed_arrival") - F.unix_seconds("scheduled_arrival")
    return out.select(
        "service_date", "trip_id", "stop_id", "stop_sequence", "schedule_b64_url", "shape_id", "stop_pct",
        "scheduled_arrival", "observed_arrival",
        diff.alias("seconds_diff"),
        punctuality(diff).alias("punctuality"),
        hour_type(local_hour("observed_arrival", tz)).alias("hour_type"),
        pick_label("service_date").alias("pick_label"),
        "stop_name", "valid_from", "route_id", "vehicle_id",
    )


def observe_stops(shape_times: DataFrame, sched_stops: DataFrame, tz: str = DEFAULT_TZ,
                  buckets: int = FRACTION_BUCKETS) -> DataFrame:
    """Interpolated arrival at every scheduled stop passed between two consecutive pings."""
    numbered = shape_times.withColumns({"feed": feed_number("b64_url"), "schedule_feed": feed_number("schedule_b64_url")})
    return match_intervals(ping_intervals(numbered), sched_stops, tz, buckets)


OBSERVED_STOP_COLUMNS = (
    "service_date", "trip_id", "stop_id", "stop_sequence", "schedule_b64_url", "shape_id", "stop_pct",
    "scheduled_arrival", "observed_arrival", "seconds_diff", "punctuality", "hour_type", "pick_label",
)


def observed_stop_times(spark: SparkSession, root: str) -> DataFrame:
    """Observed arrival at each scheduled stop, its deviation from schedule and punctuality class."""
    return Inputs(spark, root).stop_times_observed().select(*OBSERVED_STOP_COLUMNS)


def segments_of(observed: DataFrame) -> DataFrame:
    """Distinct consecutive observed stop pairs per schedule version, trip shape and fractions."""
    w = Window.partitionBy("trip_id", "service_date", "valid_from", "schedule_b64_url").orderBy(
        "stop_sequence", "observed_arrival", "stop_pct", "stop_id"
    )
    paired = observed.select(
        "schedule_b64_url", "valid_from", "shape_id", "stop_id", "stop_name", "stop_pct",
        F.lead("stop_id").over(w).alias("next_stop_id"),
        F.lead("stop_name").over(w).alias("next_stop_name"),
        F.lead("stop_pct").over(w).alias("next_pct"),
    ).filter(F.col("next_stop_id").isNotNull() & (F.col("next_stop_id") != F.col("stop_id")))
    distinct = paired.distinct()
    segment_id = F.concat(F.col("stop_id"), F.lit("-"), F.col("next_stop_id"))
    return distinct.select(
        surrogate_key("schedule_b64_url", "shape_id", segment_id).alias("segment_key"),
        "schedule_b64_url", "shape_id", "stop_id", "next_stop_id",
        segment_id.alias("segment_id"),
        F.concat(F.trim("stop_name"), F.lit("→"), F.trim("next_stop_name")).alias("segment_name"),
        "stop_pct", "next_pct", "valid_from",
    )


SEGMENT_COLUMNS = (
    "segment_key", "schedule_b64_url", "shape_id", "stop_id", "next_stop_id", "segment_id", "segment_name",
    "stop_pct", "next_pct",
)


def observed_segments(spark: SparkSession, root: str) -> DataFrame:
    """Distinct consecutive observed stop pairs per trip shape."""
    return one_version_per_segment(segments_of(Inputs(spark, root).stop_times_observed())).select(*SEGMENT_COLUMNS)


def one_version_per_segment(segments: DataFrame) -> DataFrame:
    """One row per distinct segment, with the newest schedule version that observed it and the name that it had there."""
    keys = [c for c in SEGMENT_COLUMNS if c != "segment_name"]
    newest = F.max(F.struct("valid_from", "segment_name"))
    return segments.groupBy(*keys).agg(newest.alias("newest")).select(*keys, "newest.*").select(*SEGMENT_COLUMNS, "valid_from")


def segment_lines(segments: DataFrame, lines: DataFrame) -> DataFrame:
    """Each forward segment with a known shape, cut from the shape between its two fractions."""
    ln = lines.select(
        F.col("b64_url").alias("_lb64"), F.col("valid_from").alias("_lvf"), F.col("shape_id").alias("_lshape"),
        "lons", "lats", "length_m",
    )
    fwd = segments.filter(F.col("stop_pct") < F.col("next_pct"))
    j = fwd.join(
        ln, (fwd["schedule_b64_url"] == ln["_lb64"]) & (fwd["valid_from"] == ln["_lvf"])
        & (fwd["shape_id"] == ln["_lshape"]), "inner",
    ).filter((F.col("length_m") > 0))
    cut = j.select(
        "segment_key", "segment_id", "segment_name", "schedule_b64_url", "valid_from", "shape_id",
        "stop_id", "next_stop_id",
        cut_line("lons", "lats", "stop_pct", "next_pct").alias("points"),
    )
    return cut.withColumn("length_m", line_length_m("points"))


def segment_geographies(spark: SparkSession, root: str) -> DataFrame:
    """Line geometry of each observed segment: its shape cut between the two stop fractions."""
    inputs = Inputs(spark, root)
    segs = one_version_per_segment(segments_of(inputs.stop_times_observed()))
    return segment_lines(segs, inputs.lines).select("segment_key", "shape_id", "points", "length_m")


def one_line_per_segment_key(lines: DataFrame, keep_points: bool = False) -> DataFrame:
    """One row per segment key among segment lines with geometry (the smallest stop pair wins).

    A segment key covers every stop-fraction variant of a segment; downstream
    metrics and comparisons need it once, with its feed, shape and stops.
    """
    cols = ["segment_id", "segment_name", "schedule_b64_url", "shape_id", "stop_id", "next_stop_id"]
    if keep_points:
        cols.append("points")
    return (
        lines.filter(F.col("points").isNotNull())
        .groupBy("segment_key")
        .agg(F.min_by(F.struct(*cols), F.struct("stop_id", "next_stop_id")).alias("s"))
        .select("segment_key", "s.*")
    )
