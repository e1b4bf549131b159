"""Parse jobs of the binary feeds, on schedules and messages made up for the tests."""

import base64
import datetime as dt
import hashlib
import io
import json
import struct
import zipfile

import pytest

from headway.functions.realtime_messages import decode_message
from headway.functions.schedule_archives import Schedule
from headway.plans import binary_parsing
from headway.plans.parse_output import read_parsed

HOUR = dt.datetime(2024, 10, 8, 11)


def varint(n):
    n &= (1 << 64) - 1
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def field(number, value):
    """One field: whole numbers as varints, floats in four bytes, text and messages with their length."""
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    value = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(value)) + value


HEADER = field(1, field(1, "2.0") + field(2, 0) + field(3, 1728385200))
TRIP = field(1, "t1") + field(4, 3) + field(5, "R") + field(6, 0)
UPDATE = field(2, field(1, "e1") + field(3, field(1, TRIP) + field(2, field(1, 7) + field(2, field(1, -90) + field(2, 1728385110))
                                                                   + field(4, "Señal 1") + field(5, 0)) + field(4, 1728385190)))
VEHICLE = field(2, field(1, "e2") + field(4, field(2, field(1, 40.123456) + field(2, -75.5)) + field(4, 1) + field(8, field(2, "bus")))
                + field(99, "unknown") + field(98, 5))
DECODED = {
    "header": {"gtfsRealtimeVersion": "2.0", "incrementality": "FULL_DATASET", "timestamp": "1728385200"},
    "entity": [
        {"id": "e1", "tripUpdate": {"trip": {"tripId": "t1", "scheduleRelationship": "CANCELED", "routeId": "R", "directionId": 0},
                                    "stopTimeUpdate": [{"stopSequence": 7, "arrival": {"delay": -90, "time": "1728385110"}, "stopId": "Señal 1",
                                                        "scheduleRelationship": "SCHEDULED"}], "timestamp": "1728385190"}},
        {"id": "e2", "vehicle": {"position": {"latitude": 40.123455, "longitude": -75.5}, "currentStatus": "STOPPED_AT",
                                 "vehicle": {"label": "bus"}}},
    ],
}


def test_messages_decode_to_their_json_form():
    assert decode_message(HEADER + UPDATE + VEHICLE) == DECODED
    assert decode_message(HEADER) == {"header": DECODED["header"]}
    # A single message may come in pieces.
    assert decode_message(field(1, field(1, "2.0")) + field(1, field(1, "2.0") + field(3, 5)))["header"] == {"gtfsRealtimeVersion": "2.0", "timestamp": "5"}


def test_messages_that_break_off_are_errors():
    whole = HEADER + UPDATE + VEHICLE
    for cut in set(range(len(whole))) - {len(HEADER), len(HEADER + UPDATE)}:
        with pytest.raises(ValueError):
            decode_message(whole[:cut])
    for wrong in (b"<html>busy</html>", UPDATE, HEADER + field(2, field(4, b"")), HEADER + b"\x0b", HEADER + field(2, field(1, b"\xff"))):
        with pytest.raises(ValueError):
            decode_message(wrong)


def zipped(*members, method=zipfile.ZIP_DEFLATED):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as archive:
        for name, text in members:
            archive.writestr(name, text)
    return out.getvalue()


STOPS = ("stops.txt", '﻿stop_id,stop_name\r\n1," Main, ""A"" St "\r\n\r\n2,\r\n3\r\n')
ROUTES = ("routes.txt", "route_id\r\nÄ\r\n")
NOTES = ("notes.txt", "free text")


def test_schedules_open_into_tables():
    schedule = Schedule(zipped(STOPS, NOTES, ROUTES))
    assert schedule.unknown == ["notes.txt"]
    assert list(schedule.records()) == [
        ("gtfs_schedule__stops_txt", 0, '{"stop_id":"1","stop_name":" Main, \\"A\\" St "}'),
        ("gtfs_schedule__stops_txt", 1, '{"stop_id":"2","stop_name":""}'),
        ("gtfs_schedule__stops_txt", 2, '{"stop_id":"3","stop_name":""}'),
        ("gtfs_schedule__routes_txt", 0, '{"route_id":"Ä"}'),
    ]


def test_schedule_hash_depends_on_contents_and_order_only():
    digest = Schedule(zipped(STOPS, ROUTES)).digest
    assert digest == hashlib.md5(b"".join(hashlib.md5(text.encode()).digest() for _, text in (STOPS, ROUTES))).hexdigest()
    assert Schedule(zipped(STOPS, ROUTES, method=zipfile.ZIP_STORED)).digest == digest
    assert Schedule(zipped(ROUTES, STOPS)).digest != digest


def test_damaged_schedules_are_errors():
    whole = zipped(STOPS, ROUTES, method=zipfile.ZIP_STORED)
    for wrong in (b"", b"text", whole[:-30], whole.replace(b"Main", b"Mein"), zipped(("stops.txt", b"stop_id\n\xff\n"))):
        with pytest.raises(ValueError):
            Schedule(wrong)


def envelopes(spark, tmp_path, bodies):
    """A table of envelopes, one per (name, feed type, body, response code)."""
    rows = [(name, HOUR, ("n", "https://feeds.example/x", kind, "a", None), code, None if body is None else base64.b64encode(body).decode(),
             None, HOUR.date(), HOUR, "key") for name, kind, body, code in bodies]
    schema = ("file_path string, ts timestamp, config struct<name:string,url:string,feed_type:string,agency:string,schedule_url:string>, "
              "response_code int, contents string, exception string, dt date, hour timestamp, base64url string")
    root = str(tmp_path / f"archive{len(list(tmp_path.iterdir()))}")
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/binary_envelopes.parquet")
    return root


def test_realtime_job_writes_and_returns_whole_messages(spark, tmp_path):
    kind, out, whole = "gtfs_rt__trip_updates", str(tmp_path / "out"), HEADER + UPDATE + VEHICLE
    root = envelopes(spark, tmp_path, [("good", kind, whole, 200), ("again", kind, whole, 200), ("cut", kind, whole[:-3], 200),
                                       ("none", kind, HEADER, 200), ("busy", kind, b"<html>", 503), ("lost", kind, None, None)])
    for _ in range(2):  # a re-run replaces the hour
        rows = binary_parsing.parse_realtime_hour(spark, root, kind, HOUR, out).collect()
        assert sorted((r.file_path, r.line_number, r.entity_id) for r in rows) == [
            ("again", 0, "e1"), ("again", 1, "e2"), ("good", 0, "e1"), ("good", 1, "e2")]
    assert all(json.loads(r.record) == {"header": DECODED["header"], "entity": DECODED["entity"][r.line_number]} for r in rows)
    assert {(r.table, r.hour, r.b64_url, r.header_ts) for r in rows} == {(kind, HOUR, "key", dt.datetime(2024, 10, 8, 11))}
    outcomes = {r.file_path: r for r in read_parsed(spark, out, "outcomes").collect()}
    assert {name for name, r in outcomes.items() if r.success} == {"good", "again", "none"} and len(outcomes) == 6
    assert outcomes["good"].content_md5 == hashlib.md5(whole).hexdigest() and "breaks off" in outcomes["cut"].error
    assert {r.file_path for r in read_parsed(spark, out, "dead_letter").collect()} == {"cut", "busy", "lost"}
    assert read_parsed(spark, out, "records").count() == 4
    assert binary_parsing.parse_realtime_hour(spark, root, "gtfs_rt__service_alerts", HOUR, str(tmp_path / "empty")).count() == 0


def test_schedule_job_names_unknown_members(spark, tmp_path):
    out = str(tmp_path / "out")
    root = envelopes(spark, tmp_path, [("good", "gtfs_schedule", zipped(STOPS, NOTES, ROUTES), 200), ("bad", "gtfs_schedule", b"PK", 200),
                                       ("other", "gtfs_rt__trip_updates", HEADER + UPDATE, 200)])
    rows = binary_parsing.parse_schedule_hour(spark, root, out_root=out).collect()
    assert sorted((r.file_path, r.table, r.line_number) for r in rows) == [
        ("good", "gtfs_schedule__routes_txt", 0), *(("good", "gtfs_schedule__stops_txt", n) for n in range(3))]
    outcomes = {r.file_path: (r.success, r.unknown_members) for r in read_parsed(spark, out, "outcomes").collect()}
    assert outcomes == {"good": (True, ["notes.txt"]), "bad": (False, [])}
    files = list((tmp_path / "out" / "records").rglob("*.json.gz"))
    assert len(files) == 2  # one per table, hour and feed
