"""Great-circle kernels against dense sampling, and their Spark wrappers."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.functions import geo, sphere


def _sampled_fraction(plon, plat, lon, lat, k=3000):
    """Fraction of the closest of k samples per edge (slerp), by brute force."""
    verts = sphere.unit_vectors(np.asarray(lon), np.asarray(lat))
    ang = sphere.arc_angles(verts[:-1], verts[1:])
    cum = np.concatenate([[0.0], np.cumsum(ang)])
    p = sphere.unit_vectors(np.array([plon]), np.array([plat]))[0]
    best = (np.inf, None)
    t = np.linspace(0.0, 1.0, k)
    for i, a in enumerate(ang):
        if a < 1e-15:
            pts = np.repeat(verts[i][None], k, 0)
        else:
            s = np.sin(a)
            pts = (np.sin((1 - t) * a) / s)[:, None] * verts[i] + (np.sin(t * a) / s)[:, None] * verts[i + 1]
        d = np.arccos(np.clip(pts @ p, -1, 1))
        j = int(np.argmin(d))
        if d[j] < best[0] - 1e-12:
            best = (d[j], (cum[i] + t[j] * a) / cum[-1])
    return best[1]


def _random_lines(seed, n_rows):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n_rows):
        n = int(rng.integers(2, 9))
        lon = -75 + np.cumsum(rng.normal(0, 0.01, n))
        lat = 40 + np.cumsum(rng.normal(0, 0.01, n))
        rows.append((lon.mean() + rng.normal(0, 0.01), lat.mean() + rng.normal(0, 0.01), lon, lat))
    return rows


def test_locate_matches_dense_sampling():
    rows = _random_lines(7, 150)
    got = sphere.locate_fractions(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]),
                                  [r[2] for r in rows], [r[3] for r in rows])
    for g, r in zip(got, rows):
        assert abs(g - _sampled_fraction(*r)) < 2e-3


def test_locate_does_not_depend_on_batch():
    rows = _random_lines(11, 60)
    whole = sphere.locate_fractions(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]),
                                    [r[2] for r in rows], [r[3] for r in rows])
    for i in (0, 17, 59):
        r = rows[i]
        alone = sphere.locate_fractions(np.array([r[0]]), np.array([r[1]]), [r[2]], [r[3]])
        assert alone[0] == whole[i]


def test_locate_degenerate_lines_are_null():
    out = sphere.locate_fractions(
        np.array([1.0, 1.0, np.nan, 1.0]), np.array([1.0, 1.0, 1.0, 1.0]),
        [np.array([0.0]), np.array([0.0, 0.0]), np.array([0.0, 1.0]), None],
        [np.array([0.0]), np.array([0.0, 0.0]), np.array([0.0, 1.0]), None],
    )
    assert np.isnan(out).all()


def test_cut_line_lengths_add_up():
    lon = np.array([0.0, 0.01, 0.02, 0.02])
    lat = np.array([0.0, 0.0, 0.01, 0.02])
    whole = sphere.cut_line(lon, lat, 0.0, 1.0)
    first = sphere.cut_line(lon, lat, 0.0, 0.4)
    second = sphere.cut_line(lon, lat, 0.4, 1.0)

    def length(flat):
        pts = np.array(flat).reshape(-1, 2)
        v = sphere.unit_vectors(pts[:, 0], pts[:, 1])
        return sphere.arc_angles(v[:-1], v[1:]).sum()

    assert length(first) + length(second) == pytest.approx(length(whole), rel=1e-9)
    assert first[-2:] == pytest.approx(second[:2], abs=1e-9)


def test_spark_wrappers(spark):
    df = spark.createDataFrame(
        [(0.005, 0.001, [0.0, 0.01], [0.0, 0.0]), (0.0, 0.0, [0.0], [0.0]), (None, 0.0, [0.0, 1.0], [0.0, 0.0])],
        "lon double, lat double, lons array<double>, lats array<double>",
    )
    got = [r.f for r in df.select(geo.locate_on_line("lon", "lat", "lons", "lats").alias("f")).collect()]
    assert got[0] == pytest.approx(0.5, abs=1e-6)
    assert got[1] is None and got[2] is None
    cut = df.limit(1).select(geo.cut_line("lons", "lats", F.lit(0.25), F.lit(0.75)).alias("p")).first().p
    assert [round(p.lon, 6) for p in cut] == [0.0025, 0.0075]


def test_one_line_kernel_equals_row_kernel():
    rng = np.random.default_rng(3)
    lon = -75 + np.cumsum(rng.normal(0, 0.01, 12))
    lat = 40 + np.cumsum(rng.normal(0, 0.01, 12))
    plon = lon.mean() + rng.normal(0, 0.02, 200)
    plat = lat.mean() + rng.normal(0, 0.02, 200)
    plon[5] = np.nan
    grid = sphere.locate_on_one_line(plon, plat, lon, lat)
    rows = sphere.locate_fractions(plon, plat, [lon] * 200, [lat] * 200)
    assert np.array_equal(grid, rows, equal_nan=True)


def test_many_points_on_a_long_line_take_little_memory():
    lon = np.linspace(-75, -74, 3000)
    tracemalloc.start()
    found = sphere.locate_on_one_line(np.linspace(-75, -74, 500), np.full(500, 40.0), lon, np.full(3000, 40.0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[[0, -1]] == pytest.approx([0, 1], abs=1e-6) and (np.diff(found) > 0).all()
    assert peak < 50e6
