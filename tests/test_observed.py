"""Observed arrivals against a plain-Python interpolation over the same pings and stops."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from headway.plans import observed
from headway.plans.staging import stop_times_view


def test_arrivals_match_brute_force(spark, small_root):
    inputs = observed.Inputs(spark, small_root)
    pings = [r for r in inputs.shape_times().collect() if r.pct is not None]
    stops = [r for r in inputs.scheduled_stops(inputs.candidate_dates).collect() if r.stop_pct is not None]

    by_trip = defaultdict(list)
    for p in pings:
        by_trip[(p.b64_url, p.service_date, p.trip_id)].append(p)
    stops_by_trip = defaultdict(list)
    for s in stops:
        stops_by_trip[(s.b64_url, s.service_date, s.trip_id)].append(s)

    want = []
    for (_, day, trip), ps in by_trip.items():
        ps.sort(key=lambda p: (p.vehicle_ts, p.vehicle_id or "", p.pct))
        for prev, cur in zip(ps, ps[1:]):
            if not prev.pct < cur.pct:
                continue
            span = (cur.vehicle_ts - prev.vehicle_ts).total_seconds()
            for s in stops_by_trip[(cur.schedule_b64_url, day, trip)]:
                if prev.pct <= s.stop_pct <= cur.pct:
                    offset = math.floor((s.stop_pct - prev.pct) / (cur.pct - prev.pct) * span + 0.5)
                    want.append((day, trip, s.stop_id, s.stop_sequence, prev.vehicle_ts + dt.timedelta(seconds=offset)))

    got = [(r.service_date, r.trip_id, r.stop_id, r.stop_sequence, r.observed_arrival)
           for r in inputs.stop_times_observed().collect()]
    assert len(want) > 100
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_arrivals_need_no_feed_keys_of_pings(spark, small_root):
    inputs = observed.Inputs(spark, small_root)
    moves = inputs.matched_moves()
    assert {moves.schema[c].dataType.typeName() for c in ("feed", "schedule_feed", "_vkey")} == {"long"}
    by_name = observed.observe_stops(inputs.shape_times(), inputs.scheduled_stops(inputs.candidate_dates))
    assert sorted(map(repr, inputs.stop_times_observed().collect())) == sorted(map(repr, by_name.collect()))


def test_punctuality_classes(spark, small_root):
    rows = observed.observed_stop_times(spark, small_root).collect()
    for r in rows:
        diff = int((r.observed_arrival - r.scheduled_arrival).total_seconds())
        assert r.seconds_diff == diff
        expected = "early" if diff < -59 else "late" if diff > 300 else "on_time"
        assert r.punctuality == expected
        assert r.pick_label == f"{r.service_date.year}-W{r.service_date.isocalendar()[1]}"


def test_reports_are_parsed_once(spark, small_root, capsys):
    observed.vehicle_positions_dedup(spark, small_root).explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_stop_times_are_parsed_once_per_row(spark):
    """Conditions on parsed fields must not parse the records again; stop times are the largest schedule table."""
    trip = F.to_json(F.struct(F.col("id").cast("string").alias("trip_id"), F.lit("8:05:00").alias("arrival_time")))
    rows = spark.range(3).select(trip.alias("record"), F.struct(F.col("id").alias("line_number")).alias("metadata"), F.current_date().alias("dt"),
                                 F.current_timestamp().alias("hour"), F.lit("feed.jsonl.gz").alias("file_name"))
    late = stop_times_view(rows).filter("trip_id > '0' AND arrival_secs > 60")
    assert late._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [(r["trip_id"], r["arrival_secs"]) for r in late.orderBy("trip_id").collect()] == [("1", 29100), ("2", 29100)]
