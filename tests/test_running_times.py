"""Running times between stops, on arrivals made up for the test."""

import datetime as dt

from headway.plans.running_times import running_times, segment_running_times

NOON = dt.datetime(2024, 10, 8, 12)
SCHEMA = ("schedule_b64_url string, service_date date, trip_id string, stop_sequence string, stop_id string, stop_pct double, shape_id string, "
          "valid_from timestamp_ntz, observed_arrival timestamp, scheduled_arrival timestamp, pick_label string, hour_type string")


def arrival(trip, sequence, stop, pct, observed, scheduled):
    seen, due = (NOON + dt.timedelta(seconds=s) for s in (observed, scheduled))
    return ("f", NOON.date(), trip, sequence, stop, pct, "s", dt.datetime(2024, 10, 1), seen, due, "2024-W41", "midday")


def test_runs_join_successive_observed_stops(spark):
    rows = [
        arrival("t", "9", "A", 0.1, 0, 0), arrival("t", "9", "A", 0.1, 500, 0), arrival("t", "10", "B", 0.3, 100, 90), arrival("t", "x", "X", 0.35, 0, 0),
        arrival("t", "12", "C", 0.4, 90, 200), arrival("t", "13", "C", 0.5, 300, 300), arrival("t", "14", "D", 0.5, 400, 400),
        arrival("u", "1", "A", 0.1, 0, 0), arrival("u", "2", "B", 0.2, 200, 110)]
    lines = spark.createDataFrame([("f", dt.datetime(2024, 10, 1), "s", 10000.0)], "b64_url string, valid_from timestamp_ntz, shape_id string, length_m double")
    found = {(r.stop_id, r.next_stop_id): (r.runs, r.observed_s, r.scheduled_s, r.speed_kmh and round(r.speed_kmh, 6))
             for r in running_times(spark.createDataFrame(rows, SCHEMA), lines).collect()}
    assert found == {("A", "B"): (2, 150.0, 100.0, 36.0), ("B", "C"): (1, -10.0, 110.0, None)}


def test_whole_table(spark, small_root):
    found = segment_running_times(spark, small_root).collect()
    assert found and all(r.runs > 0 and r.stop_id != r.next_stop_id for r in found)
    assert any(5 < (r.speed_kmh or 0) < 100 for r in found)
