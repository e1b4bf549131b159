"""Stored schedule tables and published versions, from zipped schedules made up for the tests."""

import base64
import datetime as dt
import io
import os
import zipfile

from headway.plans import schedule_archive
from headway.plans.staging import stops_view

DAY = dt.datetime(2024, 10, 8)
SCHEMA = ("file_path string, ts timestamp, config struct<feed_type: string, url: string>, response_code int, exception string, "
          "contents string, dt date, hour timestamp, base64url string")


def fetched(name, days, members, feed="f", code=200):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for member, text in members.items():
            archive.writestr(member, text)
    ts = DAY + dt.timedelta(days=days)
    contents = base64.b64encode(out.getvalue() if members else b"busy").decode()
    return name, ts, ("gtfs_schedule", "u"), code, None, contents, ts.date(), ts, feed


STOPS = "stop_id,stop_name\n1,A\n1,A\n"
FIRST = {"stops.txt": STOPS, "notes.txt": "x", "zeta.txt": "z"}
SECOND = {"stops.txt": STOPS + "2,B\n", "routes.txt": "route_id\n", "notes.txt": "x"}


def test_versions_name_the_members_that_changed(spark):
    rows = [fetched("a", 0, FIRST), fetched("b", 1, SECOND), fetched("c", 2, FIRST), fetched("d", 3, {}), fetched("e", 4, SECOND, code=500),
            fetched("g", 0, SECOND, feed="g")]
    found = schedule_archive.content_versions(schedule_archive.schedule_contents(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {(r.b64_url, r.first_seen, r.last_seen, r.fetches, tuple(r.changed_members or ["none before"])) for r in found} == {
        ("f", DAY, DAY + dt.timedelta(days=2), 2, ("none before",)),
        ("f", DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=1), 1, ("routes.txt", "stops.txt", "zeta.txt")),
        ("g", DAY, DAY, 1, ("none before",))}


def test_all_declared_tables_are_stored(spark, tmp_path):
    rows = [fetched("a", 0, FIRST), fetched("b", 0, SECOND), fetched("c", 1, {"routes.txt": "route_id\nr\n"}), fetched("d", 2, {})]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "in" / "binary_envelopes.parquet"))
    out = str(tmp_path / "out")
    for _ in range(2):  # loading again gives the same
        found = {(r.table, r.dt): (r.records, r.fields)
                 for r in schedule_archive.schedule_tables_load(spark, str(tmp_path / "in"), out).collect()}
    tomorrow = DAY.date() + dt.timedelta(days=1)
    held = {("gtfs_schedule__stops_txt", DAY.date()): (5, ["stop_id", "stop_name"]), ("gtfs_schedule__routes_txt", tomorrow): (1, ["route_id"])}
    assert found == {(t, day): held.get((t, day), (0, [])) for t in schedule_archive.SCHEDULE_TABLES for day in (DAY.date(), tomorrow)}
    assert sorted(os.listdir(out)) == sorted(schedule_archive.SCHEDULE_TABLES)
    stops = schedule_archive.read_schedule_table(spark, out, "gtfs_schedule__stops_txt")
    assert [r.stop_name for r in stops_view(stops).orderBy("stop_id").collect()] == ["A"] * 4 + ["B"]
    assert schedule_archive.read_schedule_table(spark, out, "gtfs_schedule__trips_txt").count() == 0
