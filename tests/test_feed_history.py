"""Outages, feed latency and likely trips, on rows made up for the tests and against plain versions."""

import base64
import datetime as dt
import json
from collections import defaultdict

import pytest

from headway.plans import feed_history
from headway.plans.observed import vehicle_positions_dedup
from headway.plans.sql import load
from tests.compare import assert_same_rows

START = dt.datetime(2024, 10, 7, 12)


def minute(n):
    return START + dt.timedelta(minutes=n)


def fetch(n, *items, feed="f", code=200, feed_type="metro__elevator_outages"):
    body = base64.b64encode(json.dumps({"meta": {}, "results": list(items)}).encode()).decode()
    return (f"{feed}{n}{len(items)}{code}", minute(n), (feed_type, "u"), code, None, body, START.date(), START, feed)


SCHEMA = ("file_path string, ts timestamp, config struct<feed_type: string, url: string>, response_code int, exception string, "
          "contents string, dt date, hour timestamp, base64url string")


def test_outages_are_runs_of_successful_fetches(spark):
    a, b = {"line": "L", "station": "S", "elevator": "1", "message": "x"}, {"line": "L", "station": "S", "elevator": None}
    rows = [fetch(0, a, a), fetch(1, {**a, "message": "new"}, b), fetch(2, code=500), fetch(3, {"station": "S", "line": "L"}),
            fetch(3, a), fetch(9), fetch(10, a), fetch(0, a, feed="g"), fetch(4, b, feed_type="metro__alerts")]
    found = {tuple(r) for r in feed_history.outages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        ("f", "L", "S", "1", minute(0), minute(3), 3, minute(9)), ("f", "L", "S", None, minute(1), minute(3), 2, minute(9)),
        ("f", "L", "S", "1", minute(10), minute(10), 1, None), ("g", "L", "S", "1", minute(0), minute(0), 1, None)}


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_feed_latency_matches_sql(spark, root, request):
    root = request.getfixturevalue(root)
    assert assert_same_rows(feed_history.realtime_feed_latency(spark, root), root, load("realtime_feed_latency"))


def likely_trips(rows):
    """Every report's trip by looking through all reports of its vehicle and day."""
    days = defaultdict(list)
    for r in rows:
        if r.trip_id is not None and r.vehicle_id is not None:
            days[r.b64_url, r.service_date, r.vehicle_id].append((r.vehicle_ts, r.trip_id))
    found = {}
    for r in rows:
        trip, known = r.trip_id, days.get((r.b64_url, r.service_date, r.vehicle_id), [])
        before = max((ts for ts, _ in known if ts <= r.vehicle_ts), default=None)
        after = min((ts for ts, _ in known if ts >= r.vehicle_ts), default=None)
        named = {name for ts, name in known if ts in (before, after)}
        if trip is None and r.vehicle_id is not None and before and after and len(named) == 1:
            trip = named.pop()
        key = (r.b64_url, r.service_date, r.vehicle_id, r.vehicle_ts, r.latitude, r.longitude, trip)
        found[key] = found.get(key, True) and trip is not None and r.trip_id is None
    return {(*key, imputed) for key, imputed in found.items()}


def test_likely_trips_of_made_up_reports(spark):
    def report(vehicle, n, trip, lat=1.0):
        return ("f", START.date(), vehicle, minute(n), lat, 2.0, trip)

    rows = [report("v", 0, "a"), report("v", 1, None), report("v", 1, None, 3.0), report("v", 2, "a"), report("v", 2, None), report("v", 3, None),
            report("v", 4, "b"), report("v", 4, "c"), report("v", 4, None, 5.0), report("v", 5, None), report("v", 6, "b"), report("v", 7, None),
            report(None, 0, "a"), report(None, 1, None), report(None, 2, "a"), report("w", 1, None)]
    pings = spark.createDataFrame(rows, "b64_url string, service_date date, vehicle_id string, vehicle_ts timestamp, latitude double, "
                                        "longitude double, trip_id string")
    found = [tuple(r) for r in feed_history.with_likely_trips(pings).collect()]
    assert len(found) == len(set(found)) and set(found) == likely_trips(pings.collect())
    assert sum(imputed for *_, imputed in found) == 2


def test_likely_trips_of_whole_table(spark, odd_root):
    found = [tuple(r) for r in feed_history.impute_trip_ids(spark, odd_root).collect()]
    assert len(found) == len(set(found)) and set(found) == likely_trips(vehicle_positions_dedup(spark, odd_root).collect())


def test_likely_trips_are_found_in_as_many_parts_as_the_session_shuffles_into(spark, small_root):
    assert feed_history.impute_trip_ids(spark, small_root).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_reports_are_shuffled_once(spark, small_root):
    plan = feed_history.impute_trip_ids(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_repeated_reports_and_missing_places_change_no_trips(spark):
    def report(vehicle, n, trip, lat):
        return ("f", START.date(), vehicle, minute(n), lat, None, trip)

    # Some report the same place as another one of that minute, with a trip and without.
    rows = [report(v, n, trip, lat) for v in ("v", None) for n, trip in ((0, "a"), (1, None), (2, None), (2, "a"), (3, "b")) for lat in (None, 0.0)]
    pings = spark.createDataFrame([*rows, report("v", 2, None, -0.0), report("v", 2, None, 7.0), *rows], (
        "b64_url string, service_date date, vehicle_id string, vehicle_ts timestamp, latitude double, longitude double, trip_id string"))
    found = [tuple(r) for r in feed_history.with_likely_trips(pings).collect()]
    assert len(found) == len(set(found)) and set(found) == likely_trips(pings.collect())
    assert sum(imputed for *_, imputed in found) == 3
