"""Reports on service, on small tables whose results are worked out by hand."""

import datetime as dt
import json

import pytest

from headway.plans import riders, staging

DAY, NEXT = dt.date(2024, 10, 8), dt.date(2024, 10, 9)


def at(minute, second=0, day=DAY):
    return dt.datetime.combine(day, dt.time(12)) + dt.timedelta(minutes=minute, seconds=second)


def epoch(time):
    return str(int(time.replace(tzinfo=dt.timezone.utc).timestamp()))


def parsed(spark, messages):
    """Parsed records of one feed from (header time, entity)."""
    rows = [(json.dumps({"header": {"timestamp": epoch(ts), "gtfsRealtimeVersion": "2.0"}, "entity": entity}), (i,), DAY, at(0), "ZmVlZA==.jsonl.gz")
            for i, (ts, entity) in enumerate(messages)]
    return spark.createDataFrame(rows, "record string, metadata struct<line_number:int>, dt date, hour timestamp, file_name string")


def update(trip, *stops, **more):
    stop_times = [{"stopSequence": n, "arrival": {"time": epoch(t)}} if t else {"stopSequence": n, "scheduleRelationship": "SKIPPED"} for n, t in stops]
    return {"id": trip, "tripUpdate": {"trip": {"tripId": trip, "startDate": "20241008", "directionId": 1}, "stopTimeUpdate": stop_times} | more}


def test_trip_updates_are_staged_once_per_row(spark):
    updates = [(at(0), update("a", (1, at(9)), vehicle={"id": "v", "label": " v ", "wheelchairAccessible": "UNKNOWN"})), (at(0), update("a"))]
    first, second = staging.trip_updates_view(parsed(spark, updates)).orderBy("line_number").collect()
    assert (first.b64_url, first.header_ts, first.trip_id, first.direction_id, first.start_date) == ("ZmVlZA==", at(0), "a", 1, "20241008")
    assert (first.vehicle_id, first.vehicle_label, first.license_plate, first.wheelchair_accessible) == ("v", " v ", None, "UNKNOWN")
    assert second.vehicle_id is None and second.trip_id == "a"


def test_prediction_errors_by_lead_time(spark):
    first = update("a", (1, at(10)), (2, at(20, 30)), (3, None), (9, at(50)))
    predictions = staging.predicted_arrivals(parsed(spark, [
        (at(0), first), (at(0), first),  # the same message served twice
        (at(8), update("a", (1, at(9)), (2, at(19)))),
        (at(12), update("a", (1, at(12)))),  # made after the arrival
        (at(8), update("unseen", (1, at(9)))),
    ]))
    feeds = spark.createDataFrame([("ZmVlZA", "S")], "_rtkey string, schedule_b64_url string")
    observed = spark.createDataFrame([("S", DAY, "a", "1", at(10)), ("S", DAY, "a", "1", at(11)), ("S", DAY, "a", "2", at(20)),
                                      ("S", NEXT, "a", "9", at(50)), ("T", DAY, "a", "9", at(50))],
                                     "schedule_b64_url string, service_date date, trip_id string, stop_sequence string, observed_arrival timestamp")
    found = {r.lead_minutes: (r.schedule_b64_url, r.predictions, r.mean_error_s, r.mean_abs_error_s)
             for r in riders.accuracy_by_lead(predictions, feeds, observed).collect()}
    # Stop 1: exact 10 minutes ahead, 60 s early 2 minutes ahead. Stop 2: 30 s late 20 minutes ahead, 60 s early 12 minutes ahead.
    assert found == {10: ("S", 2, -30.0, 30.0), 0: ("S", 1, -60.0, 60.0), 20: ("S", 1, 30.0, 30.0)}


def test_waits_from_headways(spark):
    def visit(trip, scheduled, observed, day=DAY, stop="s"):
        return "S", day, trip, 1, at(observed, day=day), at(scheduled, day=day), "shape", stop, "week"

    observed = spark.createDataFrame([
        # Every ten minutes by timetable; b overtakes a, so the gaps are 2 and 18 minutes.
        visit("a", 0, 2), visit("b", 10, 0), visit("c", 20, 20), visit("c", 20, 25),
        visit("d", 0, 0, NEXT), visit("e", 10, 10, NEXT), visit("f", 0, 0, stop="alone"), visit("g", 0, 5, stop="same"), visit("h", 9, 5, stop="same"),
    ], "schedule_b64_url string, service_date date, trip_id string, stop_sequence int, observed_arrival timestamp, scheduled_arrival timestamp, "
       "shape_id string, stop_id string, pick_label string")
    found = {r.stop_id: r for r in riders.waits_by_stop(observed).collect()}
    assert found.keys() == {"s", "same"}
    minutes = found["s"].observed_wait_s / 60, found["s"].scheduled_wait_s / 60, found["s"].excess_wait_s / 60
    assert found["s"].headways == 3 and minutes == pytest.approx(((4 + 324 + 100) / 60, 5, 428 / 60 - 5))
    assert (found["same"].observed_wait_s, found["same"].scheduled_wait_s, found["same"].excess_wait_s) == (None, 270.0, None)


def test_delivered_service(spark):
    scheduled = spark.createDataFrame([("S", DAY, "1", "a", True), ("S", DAY, "1", "b", True), ("S", DAY, "1", "b", True), ("S", DAY, "1", "c", True),
                                       ("S", DAY, "2", "d", True), ("S", DAY, "2", "off", False), ("S", NEXT, "1", "a", True), ("T", DAY, "1", "b", True)],
                                      "b64_url string, service_date date, route_id string, trip_id string, has_service boolean")
    pings = spark.createDataFrame([("rt=", DAY, "a"), ("rt=", DAY, "a"), ("rt", DAY, "c"), ("rt", DAY, None), ("rt", DAY, "extra"), ("ru", DAY, None)],
                                  "b64_url string, service_date date, trip_id string")
    feeds = spark.createDataFrame([("rt", "S"), ("ru", "T")], "_rtkey string, schedule_b64_url string")
    found = {tuple(r) for r in riders.delivered_trips(scheduled, pings, feeds).collect()}
    assert found == {("S", DAY, "1", 3, 2, 66.67), ("S", DAY, "2", 1, 0, 0.0), ("T", DAY, "1", 1, 0, 0.0)}


def test_alerts_are_folded(spark):
    def alert(name, cause, *informed):
        return {"alert": {"informedEntity": list(informed), "effect": "DETOUR"} | ({"cause": cause} if cause else {})} | ({"id": name} if name else {})

    messages = [(at(5), alert("x", "STRIKE", {"routeId": "9"}, {"stopId": "b"})), (at(9), alert("x", None, {"routeId": "10", "stopId": "a"}, {})),
                (at(9), alert("x", None, {"routeId": "10", "stopId": "a"}, {})), (at(1), alert("x", "WEATHER", {"routeId": "9"})),
                (at(2), {"id": "y", "alert": {}}), (at(3), alert(None, "STRIKE"))]
    found = {r.alert_id: tuple(r)[2:] for r in riders.folded_alerts(staging.alerts_view(parsed(spark, messages))).collect()}
    assert found == {"x": (at(1), at(9), 3, None, "DETOUR", ["10", "9"], ["a", "b"]), "y": (at(2), at(2), 1, None, None, [], [])}
