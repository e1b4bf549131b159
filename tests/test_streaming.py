"""Streaming jobs: split into batches, stopped and restarted, they equal the batch jobs."""

import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from headway.plans.observed import vehicle_positions_dedup
from headway.sources.tables import read_table
from headway.session import resumed_folder
from headway.streaming import dedup_stream, parse_stream, trip_stream


def _split_source(spark, root, table, folder, parts):
    """Copy one table into ``parts`` Parquet files under ``folder``; returns the file paths."""
    df = read_table(spark, root, table)
    staging = os.path.join(folder, "_all")
    df.repartition(parts).write.parquet(staging)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def _land(files, source, names):
    os.makedirs(source, exist_ok=True)
    for i in names:
        os.link(files[i], os.path.join(source, f"part-{i:03d}.parquet"))


def test_dedup_stream_equals_batch_distinct(spark, small_root, tmp_path):
    files = _split_source(spark, small_root, "vehicle_positions", str(tmp_path), 4)
    source = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    _land(files, source, [3, 1])
    dedup_stream.start_dedup_stream(spark, source, out, max_files_per_trigger=1)
    _land(files, source, [0, 2])
    dedup_stream.start_dedup_stream(spark, source, out)
    got = dedup_stream.read_reports(spark, out)
    keys = list(dedup_stream.REPORT_KEY)
    from headway.plans.staging import stage_vehicle_positions
    staged = stage_vehicle_positions(spark, small_root).filter(F.col("vehicle_ts").isNotNull())
    want = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("fetch_count"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    distinct_reports = vehicle_positions_dedup(spark, small_root).select(*keys).distinct().count()
    assert got.count() == distinct_reports


def test_trip_stream_matches_batch_arrivals(spark, small_root, tmp_path):
    from headway.plans import observed

    files = _split_source(spark, small_root, "vehicle_positions", str(tmp_path), 1)
    source = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    _land(files, source, [0])
    trip_stream.start_trip_stream(spark, small_root, source, out)
    got = trip_stream.read_arrivals(spark, out)
    want = observed.observed_stop_times(spark, small_root)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_next_call_takes_only_new_files(spark, small_root, tmp_path):
    folder = tmp_path / "fetch_envelopes.parquet"
    envelopes = spark.read.parquet(f"{small_root}/fetch_envelopes.parquet")
    whole = envelopes.count()
    for part in envelopes.randomSplit([0.5, 0.5], seed=1):
        part.coalesce(1).write.mode("append").parquet(str(folder))
        log = parse_stream.hourly_parse_stream(spark, str(tmp_path))
        assert log.count() == spark.read.parquet(str(folder)).count()
    out = resumed_folder(spark, "hourly_parse_stream", str(folder))
    batches = spark.read.parquet(f"{out}/outcomes").groupBy("batch_id").count().collect()
    assert len(batches) == 2 and sum(r["count"] for r in batches) == whole


def test_rewritten_table_starts_anew(spark, small_root, tmp_path):
    """A table stored as one file is read again when it is rewritten under the same name."""
    file = tmp_path / "vehicle_positions.parquet"
    whole = pq.read_table(f"{small_root}/vehicle_positions.parquet")
    for rows in (whole.slice(0, 50), whole.slice(50, 20)):
        pq.write_table(rows, file)
        found = dedup_stream.vehicle_dedup_stream(spark, str(tmp_path)).agg(F.sum("fetch_count")).first()[0]
        assert found == len(rows)
        assert dedup_stream.vehicle_dedup_stream(spark, str(tmp_path)).agg(F.sum("fetch_count")).first()[0] == found


def test_trips_of_a_group_go_on_apart():
    """One group holds several trips, and each goes on from its own last position in the next batch."""
    class Held:
        exists, hasTimedOut, get = False, False, None

        def update(self, value):
            self.exists, self.get = True, value

        def setTimeoutTimestamp(self, at):
            self.timeout = at

        def getCurrentWatermarkMs(self):
            return 0

    def advance(*pings):
        rows = pd.DataFrame([("feed", pd.Timestamp("2024-10-07").date(), trip, "line", "bus", "s", pct, pd.Timestamp(f"2024-10-07 12:{minute:02}"))
                             for trip, minute, pct in pings],
                            columns=["b64_url", "service_date", "trip_id", "vehicle_id", "schedule_b64_url", "shape_id", "pct", "vehicle_ts"])
        found = trip_stream.advance_trips(("feed", None, 0), iter([rows]), state)
        return [(r.trip_id, r.prev_pct, r.pct, r.prev_ts.minute, r.vehicle_ts.minute) for part in found for r in part.itertuples()]

    state = Held()
    assert advance(("a", 2, 0.3), ("b", 1, 0.5), ("a", 1, 0.1)) == [("a", 0.1, 0.3, 1, 2)]
    assert advance(("b", 3, 0.6), ("a", 4, 0.2), ("a", 1, 0.2), ("c", 3, 0.9)) == [("b", 0.5, 0.6, 1, 3)]
    assert advance(("a", 5, 0.4)) == [("a", 0.2, 0.4, 4, 5)]
    assert state.timeout == pd.Timestamp("2024-10-07 15:05").timestamp() * 1000
