"""Scalar Column functions against plain-Python definitions, on generated inputs."""

import base64
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from headway.functions.encoding import b64_standard, b64_urlsafe, b64url_decode, surrogate_key
from headway.functions.timefn import gtfs_time_to_seconds, hour_type, punctuality

TIMES = st.one_of(
    st.tuples(st.integers(0, 47), st.integers(0, 59), st.integers(0, 59)).map(lambda t: "%d:%02d:%02d" % t),
    st.sampled_from(["", " ", "25:00", "1:2:3:4", "ab:cd:ef", "-1:00:00", " 7:05:09 "]),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(TIMES, min_size=30, max_size=60))
def test_gtfs_time_to_seconds(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.s for r in df.select(gtfs_time_to_seconds("t").alias("s")).collect()]
    for v, g in zip(values, got):
        parts = v.strip().split(":")
        ok = len(parts) == 3 and all(p.isdigit() for p in parts) and 1 <= len(parts[1]) <= 2 and 1 <= len(parts[2]) <= 2
        assert g == (int(parts[0]) * 3600 + int(parts[1]) * 60 + int(parts[2]) if ok else None), v


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=80), min_size=20, max_size=40))
def test_base64_keys_round_trip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "u string")
    rows = df.select("u", b64_standard("u").alias("std"), b64_urlsafe("u").alias("safe")).select(
        "u", "std", "safe", b64url_decode("safe").alias("back"), b64url_decode("std").alias("back_std")).collect()
    for r in rows:
        raw = r.u.encode("utf-8")
        assert r.std == base64.b64encode(raw).decode()
        assert r.safe == base64.urlsafe_b64encode(raw).decode()
        assert r.back == r.u and r.back_std == r.u


def test_surrogate_key_and_classes(spark):
    df = spark.createDataFrame([("a", None, 1), ("b", "c", 400), ("x", "y", -60)], "p string, q string, d int")
    rows = df.select(surrogate_key("p", "q").alias("k"), punctuality("d").alias("c"),
                     hour_type("d").alias("h")).collect()
    assert rows[0].k == hashlib.md5(b"a-_dbt_utils_surrogate_key_null_").hexdigest()
    assert rows[1].k == hashlib.md5(b"b-c").hexdigest()
    assert [r.c for r in rows] == ["on_time", "late", "early"]
    assert [r.h for r in rows] == ["off_peak", "off_peak", "off_peak"]
