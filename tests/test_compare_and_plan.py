"""Two-period comparison and fetch plan on small made-up inputs."""

import pytest
from headway.plans.fetching import expand_fetch_plan

METRICS = ("pct_early", "pct_late", "pct_on_time", "avg_seconds_diff")
SCHEMA = ("feed STRING, hour_type STRING, pick_label STRING, stop_id STRING, lon DOUBLE, lat DOUBLE, "
          "observations BIGINT, pct_early DOUBLE, pct_late DOUBLE, pct_on_time DOUBLE, avg_seconds_diff DOUBLE")


def _rows():
    # Made-up stop metrics. One degree of latitude is about 111 km, so 0.0001 deg is about 11 m.
    e, l = "2023-W41", "2024-W41"
    return [
        # exact match (same point), earlier side has two versions to average
        ("f", "am_peak", e, "A", -75.0, 40.0, 10, 10.0, 10.0, 80.0, 30.0),
        ("f", "am_peak", e, "A2", -75.0, 40.0, 30, 20.0, 20.0, 60.0, 50.0),
        ("f", "am_peak", l, "A", -75.0, 40.0, 20, 5.0, 5.0, 90.0, 10.0),
        # geographic match: 11 m apart; a farther candidate 22 m away loses
        ("f", "am_peak", e, "B", -75.1, 40.0, 10, 10.0, 10.0, 80.0, 0.0),
        ("f", "am_peak", l, "B'", -75.1, 40.0001, 10, 20.0, 20.0, 60.0, 60.0),
        ("f", "am_peak", l, "B''", -75.1, 40.0002, 10, 20.0, 20.0, 60.0, 60.0),
        # too far for any match: 300 m
        ("f", "am_peak", e, "C", -75.2, 40.0, 10, 10.0, 10.0, 50.0, 0.0),
        ("f", "am_peak", l, "C'", -75.2, 40.0027, 10, 10.0, 10.0, 50.0, 0.0),
        # invalid on-time share (100) is dropped
        ("f", "am_peak", e, "D", -75.3, 40.0, 10, 0.0, 0.0, 100.0, 0.0),
        # another feed never matches this one
        ("g", "am_peak", e, "E", -75.1, 40.0, 10, 10.0, 10.0, 80.0, 0.0),
        # second hour type of the exact-match stop, for the weighted "all" row
        ("f", "pm_peak", e, "A", -75.0, 40.0, 10, 0.0, 40.0, 60.0, 100.0),
        ("f", "pm_peak", l, "A", -75.0, 40.0, 30, 10.0, 10.0, 80.0, 20.0),
    ]


CATALOG_SCHEMA = (
    "name STRING, url STRING, feed_type STRING, agency STRING, "
    "query ARRAY<STRUCT<key: STRING, value: STRING, valueSecret: STRING>>, "
    "pages ARRAY<STRUCT<key: STRING, values: ARRAY<STRING>>>"
)


def test_fetch_plan(spark):
    # Made-up catalogue; the secret value is invented for the test.
    cat = spark.createDataFrame([
        ("plain", "https://x.example/a.json", "metro__alerts", "x", [], []),
        ("paged", "https://x.example/b.json", "metro__arrivals", "x",
         [("format", "json", None), ("api_key", None, "SECRET_1")],
         [("station", ["Elm St & 3rd Av", "Elm St & 3rd Av", "Ñandú~*"])]),
        ("withq", "https://x.example/c?format=pb", "gtfs_rt__vehicle_positions", "x",
         [("agency", "1", None)], []),
    ], CATALOG_SCHEMA)
    rows = [(r.name, r.page_key, r.page_value, r.request_url) for r in expand_fetch_plan(cat).drop("_base_url").collect()]
    assert ("plain", None, None, "https://x.example/a.json") in rows
    paged = [r for r in rows if r[0] == "paged"]
    assert len(paged) == 3
    assert paged[0][3] == "https://x.example/b.json?format=json&station=Elm+St+%26+3rd+Av"
    assert paged[2][3] == "https://x.example/b.json?format=json&station=%C3%91and%C3%BA~%2A"
    assert ("withq", None, None, "https://x.example/c?format=pb&agency=1") in rows
    assert not any("SECRET" in str(v) for r in rows for v in r)
    only = expand_fetch_plan(cat, ["metro__alerts"]).collect()
    assert [r.name for r in only] == ["plain"]


def test_fetch_plan_rejects_two_page_keys(spark):
    cat = spark.createDataFrame([
        ("two", "https://x.example/a", "metro__alerts", "x", [], [("a", ["1"]), ("b", ["2"])]),
    ], CATALOG_SCHEMA)
    with pytest.raises(Exception, match="more than one page key"):
        expand_fetch_plan(cat).collect()


def test_archive_paths_rebuild_every_envelope_path(spark, small_root):
    from pyspark.sql import functions as F

    from headway.plans.fetching import archive_paths
    from headway.sources.tables import read_table

    plan = expand_fetch_plan(read_table(spark, small_root, "feed_catalog"))
    env = read_table(spark, small_root, "fetch_envelopes").select(
        "file_path", "ts", F.col("config.name").alias("name"),
        F.try_element_at("page", F.lit(1))["value"].alias("page_value"))
    joined = env.join(plan, (env["name"] == plan["name"]) & env["page_value"].eqNullSafe(plan["page_value"]))
    paths = archive_paths(joined.drop(plan["name"]).drop(plan["page_value"]), F.col("ts"))
    rows = paths.select("file_path", "object_name").collect()
    assert len(rows) == env.count()
    assert all(r.file_path == r.object_name for r in rows), [r for r in rows if r.file_path != r.object_name][:2]
