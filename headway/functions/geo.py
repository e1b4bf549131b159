"""Great-circle geometry for Spark: Column expressions and Arrow-batched UDFs.

Points are ``STRUCT<lon DOUBLE, lat DOUBLE>`` in degrees, lines are arrays of
points. Lengths use the haversine formula on a sphere of radius 6,371,010 m and
stay JVM-side Column expressions.

Projecting a point onto a line (``locate_on_line``) and cutting a line between
two fractions (``cut_line``) need a scan over the line's edges per row. As
higher-order functions those scans run interpreted, one row at a time, so they
are pandas UDFs instead: Arrow ships a batch of rows with their lines and
:mod:`headway.functions.sphere` solves the whole batch with numpy.
"""

from __future__ import annotations

from collections import defaultdict

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from headway.functions import sphere

EARTH_RADIUS_M = 6371010.0
_EPS = 1e-12
_D2R = math.pi / 180.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clamp(x: Column, lo: float, hi: float) -> Column:
    """``x`` limited to [lo, hi]; NULL stays NULL (``least``/``greatest`` would skip it)."""
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def point(lon: Column | str, lat: Column | str) -> Column:
    """A point struct from longitude and latitude in degrees."""
    return F.struct(_col(lon).cast("double").alias("lon"), _col(lat).cast("double").alias("lat"))


def haversine_m(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres between two lon/lat positions (degrees)."""
    p1 = _col(lat1) * _D2R
    p2 = _col(lat2) * _D2R
    dp = p2 - p1
    dl = (_col(lon2) - _col(lon1)) * _D2R
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(_clamp(F.sqrt(h), 0.0, 1.0))


def distance_m(p: Column, q: Column) -> Column:
    """Great-circle distance in metres between two point structs."""
    return haversine_m(p["lon"], p["lat"], q["lon"], q["lat"])


def line_length_m(points: Column | str) -> Column:
    """Sum of great-circle distances between consecutive points (0 for fewer than two)."""
    pts = _col(points)
    n = F.size(pts)
    legs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.when(i < n, distance_m(pts[i - 1], pts[i])).otherwise(F.lit(0.0)),
    )
    return F.when(n >= 2, F.aggregate(legs, F.lit(0.0), lambda acc, x: acc + x)).otherwise(F.lit(0.0))


def wkt_point(p: Column, digits: int = 6) -> Column:
    """``POINT(lon lat)`` text with a fixed number of decimals, usable as a match key."""
    fmt = f"%.{digits}f"
    return F.concat(
        F.lit("POINT("), F.format_string(fmt, p["lon"]), F.lit(" "), F.format_string(fmt, p["lat"]), F.lit(")")
    )


def grid_cell(lat: Column | str, lon: Column | str, cell_deg_lat: float, cell_deg_lon: float) -> tuple[Column, Column]:
    """Integer grid cell of a position for distance-join blocking."""
    return (
        F.floor(_col(lat) / F.lit(cell_deg_lat)).cast("bigint"),
        F.floor(_col(lon) / F.lit(cell_deg_lon)).cast("bigint"),
    )


def line_lons(points: Column | str) -> Column:
    """Longitudes of a line's vertices as ``ARRAY<DOUBLE>``."""
    return F.transform(_col(points), lambda p: p["lon"])


def line_lats(points: Column | str) -> Column:
    """Latitudes of a line's vertices as ``ARRAY<DOUBLE>``."""
    return F.transform(_col(points), lambda p: p["lat"])


@pandas_udf(DoubleType())
def _locate_udf(lon: pd.Series, lat: pd.Series, lons: pd.Series, lats: pd.Series) -> pd.Series:
    x, y = (v.to_numpy(dtype=float, na_value=np.nan) for v in (lon, lat))
    # Many points of a batch lie on the same few lines.
    rows = defaultdict(list)
    for i, (a, b) in enumerate(zip(lons, lats, strict=True)):
        if a is not None and b is not None:
            rows[a.tobytes(), b.tobytes()].append(i)
    found = np.full(len(x), np.nan)
    for own in rows.values():
        found[own] = sphere.locate_on_one_line(x[own], y[own], lons.iloc[own[0]], lats.iloc[own[0]])
    return pd.Series(found)


def locate_on_line(lon: Column | str, lat: Column | str, lons: Column | str, lats: Column | str) -> Column:
    """Fraction 0..1 along a line of the point closest to (lon, lat).

    The line is given by its vertex longitudes and latitudes (see :func:`line_lons`).
    NULL when the point is missing, the line has fewer than two vertices or zero
    length. Among equally close edges the first one wins.
    """
    return _locate_udf(_col(lon).cast("double"), _col(lat).cast("double"), _col(lons), _col(lats))


POINT_TYPE = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])


@pandas_udf(ArrayType(POINT_TYPE))
def _cut_udf(lons: pd.Series, lats: pd.Series, f1: pd.Series, f2: pd.Series) -> pd.Series:
    out = []
    for lo, la, a, b in zip(lons, lats, f1, f2):
        ok = lo is not None and la is not None and not pd.isna(a) and not pd.isna(b)
        flat = sphere.cut_line(lo, la, float(a), float(b)) if ok else None
        out.append(None if flat is None else
                   [{"lon": flat[i], "lat": flat[i + 1]} for i in range(0, len(flat), 2)])
    return pd.Series(out, dtype=object)


def cut_line(lons: Column | str, lats: Column | str, f1: Column | str, f2: Column | str) -> Column:
    """The part of a line from fraction ``f1`` to ``f2`` as an array of points.

    Interpolated start point, every vertex strictly inside, interpolated end point,
    in line order (great-circle interpolation).
    """
    return _cut_udf(_col(lons), _col(lats), _col(f1).cast("double"), _col(f2).cast("double"))
