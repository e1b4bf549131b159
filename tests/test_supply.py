"""The service that a timetable offers: against SQL, and on trips made up for the test."""

import datetime as dt

import pytest

from headway.plans import supply
from headway.plans.sql import load


def test_peak_excludes_ends_and_takes_the_earliest_time(spark):
    day, since = dt.date(2024, 10, 8), dt.datetime(2024, 10, 1)
    trips = [("f", day, trip, since, "f", since.date(), shape, trip != "off")
             for trip, shape in [("a", "s"), ("a", "s"), ("b", "s"), ("c", None), ("d", "lost"), ("e", "s"), ("off", "s")]]
    trips += [("g", day, "x", since, "g", since.date(), None, True)]
    times = [("f", since.date(), trip, arrival, departure) for trip, arrival, departure in [
        ("a", 0, None), ("a", None, 3600), ("b", 3600, 90000), ("c", 86400, 90000), ("d", 88000, 90000), ("e", 50, 50), ("off", 0, 90000)]]
    times += [("f", since.date(), "c", 86400 + 7200, None), ("f", since.date(), "d", None, 93600), ("f", since.date(), "b", None, 93600)]
    found = supply.supply(
        spark.createDataFrame(trips, "b64_url string, service_date date, trip_id string, valid_from timestamp_ntz, _fkey string, _snapshot_dt date, "
                                     "shape_id string, has_service boolean"),
        spark.createDataFrame(times, "b64_url string, dt date, trip_id string, arrival_secs long, departure_secs long"),
        spark.createDataFrame([("f", since, "s", 1500.0)], "b64_url string, valid_from timestamp_ntz, shape_id string, length_m double")).collect()
    hours = (3600 + 90000 + 7200 + 5600) / 3600
    assert {tuple(r) for r in found} == {
        ("f", day, 5, hours, 4.5, 3, dt.datetime(2024, 10, 9, 0, 26, 40)), ("g", day, 1, 0.0, 0.0, 0, None)}
