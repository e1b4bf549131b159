"""Streaming trip progress: each new ping extends its trip and yields observed stop arrivals.

Pings stream in, repeated reports are dropped within a three-hour watermark,
and each ping is map-matched onto its scheduled shape (stream-static joins with
the schedule models, which are small next to the pings). A stateful operator
keyed by (feed, service date, group of trips) keeps the last located ping of each trip and turns
every newer ping into a forward interval along the shape; each micro-batch then
matches its intervals to the scheduled stops they pass, exactly as the batch
job does. A trip's state expires three hours of event time after its last ping.

Pings older than a trip's last processed ping (reports arriving after a newer
one) cannot be placed between two pings any more and are skipped, so on input
that arrives out of order the stream finds a subset of the batch job's arrivals.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from headway.functions.encoding import feed_number
from headway.functions.timefn import local_service_date
from headway.plans import observed
from headway.plans.staging import vehicle_positions_view
from headway.sources.tables import table_path
from headway.session import job_folder, materialize
from headway.streaming.runner import file_stream, run_available, write_batch

LATENESS = "3 hours"
_LATENESS_MS = 3 * 3600 * 1000
# The trips of a feed's day are advanced in so many groups: calling Python for each trip alone takes far longer than its few pings.
TRIP_GROUPS = 64
STATE_SCHEMA = "trip_ids ARRAY<STRING>, pcts ARRAY<DOUBLE>, times ARRAY<BIGINT>"  # times in microseconds
INTERVAL_SCHEMA = (
    "schedule_b64_url STRING, service_date DATE, trip_id STRING, shape_id STRING, vehicle_id STRING, "
    "prev_pct DOUBLE, pct DOUBLE, prev_ts TIMESTAMP, vehicle_ts TIMESTAMP"
)
_OUT_COLUMNS = [f.split()[0] for f in INTERVAL_SCHEMA.split(", ")]


def advance_trips(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Extend each trip of a group by its new pings, emitting forward intervals."""
    if state.hasTimedOut:
        state.remove()
        return
    trip_ids, pcts, times = state.get if state.exists else ([], [], [])
    last_pct, last_time = dict(zip(trip_ids, pcts)), dict(zip(trip_ids, times))
    pings = pd.concat(list(batches), ignore_index=True).sort_values(["trip_id", "vehicle_ts", "vehicle_id", "pct"], kind="mergesort")
    pings["time"] = pings["vehicle_ts"].astype("datetime64[us]").astype("int64")
    pings = pings[~(pings["time"] <= pings["trip_id"].map(last_time).astype(float))]
    new = ~pings["trip_id"].duplicated()
    before_pct = pings["pct"].shift(1).where(~new, pings["trip_id"].map(last_pct).astype(float))
    before_time = pings["time"].shift(1).where(~new, pings["trip_id"].map(last_time).astype(float))
    out = pings.assign(prev_pct=before_pct, prev_ts=before_time)[before_pct.notna() & (before_pct < pings["pct"])]
    newest = pings[~pings["trip_id"].duplicated(keep="last")]
    expired = state.getCurrentWatermarkMs() - _LATENESS_MS
    last = {trip: (last_pct[trip], time) for trip, time in last_time.items() if time // 1000 >= expired}
    last |= dict(zip(newest["trip_id"], zip(newest["pct"].tolist(), newest["time"].tolist())))
    if last:
        state.update((list(last), [pct for pct, _ in last.values()], [time for _, time in last.values()]))
        state.setTimeoutTimestamp(max(time for _, time in last.values()) // 1000 + _LATENESS_MS)
    elif state.exists:
        state.remove()
    if not out.empty:
        yield out.assign(prev_ts=out["prev_ts"].astype("int64").astype("datetime64[us]"))[_OUT_COLUMNS]


def trip_intervals(located: DataFrame) -> DataFrame:
    """Streaming forward intervals of each (feed, service date, trip) from located pings (watermarked on vehicle_ts)."""
    return (
        located.filter(F.col("pct").isNotNull())
        .withColumn("trip_group", F.pmod(F.xxhash64("trip_id"), F.lit(TRIP_GROUPS)))
        .groupBy("b64_url", "service_date", "trip_group")
        .applyInPandasWithState(advance_trips, INTERVAL_SCHEMA, STATE_SCHEMA, "append",
                                GroupStateTimeout.EventTimeTimeout)
    )


def start_trip_stream(spark: SparkSession, root: str, source: str, out: str,
                      max_files_per_trigger: int | None = None):
    """Run the trip-progress stream over ping files under ``source`` with schedules from ``root``."""
    inputs = observed.Inputs(spark, root)
    raw = file_stream(spark, source, max_files_per_trigger)
    pings = (
        vehicle_positions_view(raw)
        .filter(F.col("vehicle_ts").isNotNull())
        .withWatermark("vehicle_ts", LATENESS)
        .dropDuplicatesWithinWatermark(["b64_url", "vehicle_id", "vehicle_ts", "trip_id", "latitude", "longitude"])
        .withColumn("service_date", local_service_date("vehicle_ts", inputs.tz))
    )
    located = observed.match_pings(pings, inputs.feed_map, observed.version_dates(inputs.versions),
                                   inputs.trips, inputs.lines, grouped=False)
    stops = materialize(inputs.scheduled_stops(inputs.candidate_dates), "stops-to-pass")  # once, for all micro-batches

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals = observed.match_intervals(batch.withColumn("schedule_feed", feed_number("schedule_b64_url")), stops, inputs.tz)
        write_batch(arrivals.select(*observed.OBSERVED_STOP_COLUMNS), f"{out}/arrivals", batch_id, ["service_date"])

    builder = trip_intervals(located).writeStream.foreachBatch(handle)
    return run_available(builder, f"{out}/_checkpoint")


def read_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Observed arrivals written by the stream so far."""
    return spark.read.parquet(f"{out}/arrivals").select(*observed.OBSERVED_STOP_COLUMNS)


def trip_progress_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the trip-progress stream over the whole vehicle-position table; returns its arrivals."""
    out = job_folder(spark, "trip_progress_stream")
    start_trip_stream(spark, root, table_path(root, "vehicle_positions"), out)
    return read_arrivals(spark, out)

