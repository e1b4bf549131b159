"""Data-quality checks on made-up inputs that break them."""

import datetime as dt

from headway.plans.quality import dangling_schedule_refs, range_overlaps, unique_violations


def test_unique_violations(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 3)], "k string, v int")
    got = {(r.k, r.v, r.n) for r in unique_violations(df, ["k", "v"]).collect()}
    assert got == {("a", 1, 2), (None, 3, 2)}


def test_range_overlaps(spark):
    t = dt.datetime
    rows = [
        ("f", "h1", t(2024, 1, 1), t(2024, 1, 5)),
        ("f", "h2", t(2024, 1, 4), t(2024, 1, 4)),   # overlaps h1's end, and is empty
        ("f", "h3", t(2024, 1, 10), t(2024, 1, 12)),  # gap before it is allowed
        ("g", "h4", t(2024, 1, 1), t(2024, 1, 3)),    # other feed, alone
    ]
    df = spark.createDataFrame(rows, "b64_url string, content_hash string, valid_from timestamp, valid_to timestamp")
    got = {(r.content_hash, r.problem) for r in
           range_overlaps(df, ["b64_url"], "valid_from", "valid_to", ["content_hash"]).collect()}
    assert got == {("h1", "overlap"), ("h2", "empty")}


def test_dangling_schedule_refs(spark):
    cat = spark.createDataFrame([
        ("s", "https://a/s.zip", "gtfs_schedule", None),
        ("rt_ok", "https://a/rt", "gtfs_rt__vehicle_positions", "https://a/s.zip"),
        ("rt_bad", "https://b/rt", "gtfs_rt__vehicle_positions", "https://b/missing.zip"),
        ("rt_case", "https://c/rt", "gtfs_rt__vehicle_positions", "https://A/s.zip"),
    ], "name string, url string, feed_type string, schedule_url string")
    got = {(r.name, r.schedule_url) for r in dangling_schedule_refs(cat).collect()}
    assert got == {("rt_bad", "https://b/missing.zip"), ("rt_case", "https://A/s.zip")}


def test_empty_hours_only_on_collection_days(spark):
    from headway.plans.quality import empty_hours

    t = dt.datetime
    hours = spark.createDataFrame([
        ("a", t(2024, 1, 1, 22)), ("a", t(2024, 1, 2, 1)), ("a", t(2024, 1, 5, 0)), ("a", t(2024, 1, 5, 2)),
        ("b", t(2024, 1, 1, 5)),
    ], "feed_type string, hour timestamp")
    got = sorted((r.feed_type, r.hour) for r in empty_hours(hours).collect())
    want = [("a", t(2024, 1, 1, 23)), ("a", t(2024, 1, 2, 0))] + [("a", t(2024, 1, 2, h)) for h in range(2, 24)] \
        + [("a", t(2024, 1, 5, 1))]
    assert got == sorted(want)
