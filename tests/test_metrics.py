"""Punctuality metrics, segments and scheduled stops, with results worked out by hand."""

import datetime as dt
import logging

import pytest

from headway.operators.checks import report_repeated_keys
from headway.plans import observed, schedule

V1, V2 = dt.datetime(2024, 9, 1), dt.datetime(2024, 10, 1)
ARRIVALS = "schedule_b64_url string, stop_id string, shape_id string, pick_label string, hour_type string, seconds_diff long, punctuality string, valid_from timestamp_ntz"


def arrivals(spark):
    def rows(stop, shape, *diffs, version=V1):
        return [("S", stop, shape, "2024-W41", "peak", d, "early" if d < -59 else "late" if d > 300 else "on_time", version) for d in diffs]

    return spark.createDataFrame(rows("a", "x", -60, 0, 100, 301) + rows("a", "y", 50, version=V2) + rows("b", "x", 10, 20, 400), ARRIVALS)


def test_renamed_stop_gives_one_segment(spark):
    rows = [("S", version, dt.date(2024, 10, day), "t", "x", stop, name, seq, pct, dt.datetime(2024, 10, day, 12, int(seq)))
            for version, day, first in ((V1, 1, " Main St"), (V2, 2, "Main Street ")) for stop, name, seq, pct in (("a", first, "1", 0.0), ("b", "End", "2", 0.5))]
    table = spark.createDataFrame(rows, "schedule_b64_url string, valid_from timestamp_ntz, service_date date, trip_id string, shape_id string, stop_id string, "
                                        "stop_name string, stop_sequence string, stop_pct double, observed_arrival timestamp")
    (segment,) = observed.one_version_per_segment(observed.segments_of(table)).collect()
    assert (segment.segment_name, segment.valid_from, segment.stop_pct, segment.next_pct) == ("Main Street→End", V2, 0.0, 0.5)


def test_scheduled_stops(spark):
    """A trip along the equator that passes midnight."""
    day, snapshot = dt.date(2024, 10, 8), dt.date(2024, 10, 1)
    trips = spark.createDataFrame([(day, "t", "S", V2, "R", "x", "S", snapshot)],
                                  "service_date date, trip_id string, b64_url string, valid_from timestamp_ntz, route_id string, shape_id string, _fkey string, _snapshot_dt date")
    times = spark.createDataFrame([("S", snapshot, "t", "a", "1", 86399, 86399), ("S", snapshot, "t", "b", "2", 90061, None), ("S", day, "t", "a", "1", 1, 1)],
                                  "b64_url string, dt date, trip_id string, stop_id string, stop_sequence string, arrival_secs long, departure_secs long")
    stops = spark.createDataFrame([("S", snapshot, "a", " A", 0.0, 1.0, 0), ("S", snapshot, "b", "B", None, None, 1)],
                                  "b64_url string, dt date, stop_id string, stop_name string, stop_lat double, stop_lon double, line_number int")
    lines = spark.createDataFrame([("S", snapshot, "x", [0.0, 4.0], [0.0, 0.0])],
                                  "_fkey string, _snapshot_dt date, shape_id string, lons array<double>, lats array<double>")
    found = {r.stop_id: (r.arrival_time, r.departure_time, r.stop_pct) for r in schedule.scheduled_stop_events(trips, times, stops, lines).collect()}
    late = dt.datetime(2024, 10, 8, 23, 59, 59)
    assert found == {"a": (late, late, pytest.approx(0.25)), "b": (dt.datetime(2024, 10, 9, 1, 1, 1), None, None)}


def test_repeated_keys_are_reported_and_kept(spark, caplog):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "k string, v int")
    with caplog.at_level(logging.WARNING):
        assert report_repeated_keys(rows, ["k", "v"], "good").count() == 3 and not caplog.records
        assert report_repeated_keys(rows, ["k"], "model").count() == 3
    assert "model: 1 repeated combinations of (k)" in caplog.text and "'a'" in caplog.text
