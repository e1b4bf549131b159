"""Vectorised great-circle kernels used inside Arrow-batched pandas UDFs.

A line is a sequence of lon/lat vertices; each edge is the minor arc of a great
circle between two vertices. The closest point of an arc to a point P is P's
projection onto the arc's plane when that projection falls inside the arc, else
the nearer end. Fractions along a line are ratios of arc lengths, so the sphere
radius cancels out of them.

:func:`locate_fractions` handles a whole Arrow batch at once: the edges of every
row's line are laid end to end in flat numpy arrays and the closest edge per row
is picked with one sort; only the offsets along each line are summed line by
line, so that a row's result never depends on the other rows of its batch.
"""

from __future__ import annotations

import numpy as np

_EPS = 1e-12
# Pairs of a point and an edge that are computed at a time, so that they stay in the processor's cache.
_CELLS = 32768


def unit_vectors(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Unit vectors (n, 3) of lon/lat positions in degrees."""
    la = np.radians(lat)
    lo = np.radians(lon)
    c = np.cos(la)
    return np.stack([c * np.cos(lo), c * np.sin(lo), np.sin(la)], axis=-1)


def _dot(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    # Always summed in this order, so that equal positions give equal bits in every kernel.
    return u[..., 0] * v[..., 0] + u[..., 2] * v[..., 2] + u[..., 1] * v[..., 1]


def _norm(u: np.ndarray) -> np.ndarray:
    return np.sqrt(_dot(u, u))


def arc_angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle angle in radians between rows of unit vectors."""
    return np.arctan2(_norm(np.cross(a, b)), _dot(a, b))


def _chord_angle(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return 2.0 * np.arcsin(np.clip(_norm(p - q) / 2.0, 0.0, 1.0))


def _plane(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each edge is too short to span a plane with the centre, and the unit normal of that plane."""
    r = np.cross(a, b)
    rn = _norm(r)
    flat = ~(rn > _EPS)
    return flat, r / np.where(flat, 1.0, rn)[:, None]


def _share_of_edge(a: np.ndarray, c: np.ndarray, ang: np.ndarray) -> np.ndarray:
    """How far along its edge, which starts at ``a``, each point ``c`` of the edge's plane lies."""
    return np.where(ang > _EPS, np.arctan2(_norm(np.cross(a, c)), _dot(a, c)) / np.where(ang > _EPS, ang, 1.0), 0.0)


def _as_array(v) -> np.ndarray | None:
    if v is None:
        return None
    arr = np.asarray(v, dtype=float)
    return arr


def locate_fractions(plon: np.ndarray, plat: np.ndarray, line_lons, line_lats) -> np.ndarray:
    """Fraction 0..1 along each row's line of the point closest to the row's point.

    ``line_lons``/``line_lats`` hold one vertex array per row. The result is NaN
    where the point is missing, the line has fewer than two vertices, or the line
    has zero length. Among equally close edges the first one wins.
    """
    n = len(plon)
    out = np.full(n, np.nan)
    lons = [_as_array(v) for v in line_lons]
    lats = [_as_array(v) for v in line_lats]
    sizes = np.array([0 if v is None else len(v) for v in lons], dtype=np.int64)
    plon = np.asarray(plon, dtype=float)
    plat = np.asarray(plat, dtype=float)
    rows = np.nonzero((sizes >= 2) & ~np.isnan(plon) & ~np.isnan(plat))[0]
    if len(rows) == 0:
        return out
    counts = sizes[rows]
    vlon = np.concatenate([lons[i] for i in rows])
    vlat = np.concatenate([lats[i] for i in rows])
    first_vertex = np.concatenate([[0], np.cumsum(counts)[:-1]])
    last_vertex = first_vertex + counts - 1
    is_last = np.zeros(len(vlon), dtype=bool)
    is_last[last_vertex] = True
    a_idx = np.nonzero(~is_last)[0]
    edge_row = np.repeat(np.arange(len(rows)), counts - 1)

    verts = unit_vectors(vlon, vlat)
    a = verts[a_idx]
    b = verts[a_idx + 1]
    ang = np.nan_to_num(arc_angles(a, b))
    # Offsets along each line are summed per line, never across the batch, so a
    # row's result does not depend on which other rows share its batch.
    first_edge = np.concatenate([[0], np.cumsum(counts - 1)[:-1]])
    cum = np.empty_like(ang)
    total = np.empty(len(rows))
    for row, (start, n_edges) in enumerate(zip(first_edge, counts - 1)):
        run = np.cumsum(ang[start:start + n_edges])
        cum[start:start + n_edges] = run - ang[start:start + n_edges]
        total[row] = run[-1]

    p = unit_vectors(plon[rows], plat[rows])[edge_row]
    result = _closest_fraction(p, a, b, ang, cum, total, edge_row)
    out[rows] = result
    return out


def _closest_fraction(p, a, b, ang, cum, total, edge_row) -> np.ndarray:
    """Per line (rows grouped by ``edge_row``): fraction of the closest point to ``p`` over its edges.

    Inputs are flat per-edge arrays; every operation is elementwise or a per-row
    reduction, so equal inputs give equal bits whatever else is in the batch.
    """
    flat, normal = _plane(a, b)
    pn = _dot(p, normal)
    c = p - pn[:, None] * normal
    inside = (
        ~flat
        & (_dot(c, np.cross(normal, a)) >= 0)
        & (_dot(c, np.cross(b, normal)) >= 0)
        & (_norm(c) > _EPS)
    )
    t_in = _share_of_edge(a, c, ang)
    da = _chord_angle(p, a)
    db = _chord_angle(p, b)
    near_a = flat | (da <= db)
    t = np.where(inside, t_in, np.where(near_a, 0.0, 1.0))
    dist = np.where(inside, np.arcsin(np.clip(np.abs(pn), 0.0, 1.0)), np.where(near_a, da, db))
    dist = np.where(np.isnan(dist), np.inf, dist)
    frac = (cum + np.clip(t, 0.0, 1.0) * ang) / np.where(total > 0, total, 1.0)[edge_row]

    order = np.lexsort((np.arange(len(dist)), dist, edge_row))
    keep = np.ones(len(order), dtype=bool)
    keep[1:] = edge_row[order][1:] != edge_row[order][:-1]
    best = order[keep]
    result = np.clip(frac[best], 0.0, 1.0)
    result[~(total > 0)] = np.nan
    return result


def _slerp(a: np.ndarray, b: np.ndarray, ang: float, t: float) -> tuple[float, float]:
    if ang <= _EPS:
        v = (1.0 - t) * a + t * b
    else:
        s = np.sin(ang)
        v = np.sin((1.0 - t) * ang) / s * a + np.sin(t * ang) / s * b
    lon = np.degrees(np.arctan2(v[1], v[0]))
    lat = np.degrees(np.arctan2(v[2], np.hypot(v[0], v[1])))
    return float(lon), float(lat)


def cut_line(lon: np.ndarray, lat: np.ndarray, f1: float, f2: float) -> list[float] | None:
    """The part of a line between fractions ``f1`` and ``f2`` as flat ``[lon, lat, ...]``.

    Interpolated start point, every vertex strictly inside, interpolated end point,
    in line order. None when the line has fewer than two vertices or zero length.
    """
    if lon is None or len(lon) < 2 or f1 is None or f2 is None:
        return None
    lon = np.asarray(lon, dtype=float)
    lat = np.asarray(lat, dtype=float)
    verts = unit_vectors(lon, lat)
    ang = np.nan_to_num(arc_angles(verts[:-1], verts[1:]))
    cum = np.concatenate([[0.0], np.cumsum(ang)])
    total = cum[-1]
    if not total > 0:
        return None

    def at(f: float) -> tuple[float, float]:
        s = min(max(f, 0.0), 1.0) * total
        hits = np.nonzero((ang > 0) & (cum[:-1] + ang >= s))[0]
        i = int(hits[0]) if len(hits) else len(ang) - 1
        t = min(max((s - cum[i]) / ang[i], 0.0), 1.0) if ang[i] > 0 else 1.0
        return _slerp(verts[i], verts[i + 1], ang[i], t)

    lo, hi = f1 * total, f2 * total
    inner = np.nonzero((cum > lo) & (cum < hi))[0]
    flat: list[float] = list(at(f1))
    for k in inner:
        flat.extend((float(lon[k]), float(lat[k])))
    flat.extend(at(f2))
    return flat


def locate_on_one_line(plon: np.ndarray, plat: np.ndarray, lon, lat, chunk: int = 2048) -> np.ndarray:
    """Fractions along one line for many points (NaN for missing points or a degenerate line).

    What depends on the line alone is computed once. The points are processed in
    chunks, against all edges for the distance and against the closest edge for
    the place on it, with the same elementwise steps as :func:`locate_fractions`.
    So a point gets bit for bit the fraction it gets there: stops and vehicle
    positions at the same coordinates land on the same fraction.
    """
    plon = np.asarray(plon, dtype=float)
    plat = np.asarray(plat, dtype=float)
    out = np.full(len(plon), np.nan)
    if lon is None or len(lon) < 2:
        return out
    verts = unit_vectors(np.asarray(lon, dtype=float), np.asarray(lat, dtype=float))
    a, b = verts[:-1], verts[1:]
    ang = np.nan_to_num(arc_angles(a, b))
    run = np.cumsum(ang)
    cum, total = run - ang, run[-1]
    if not total > 0:
        return out
    flat, normal = _plane(a, b)
    past_a, before_b = np.cross(normal, a), np.cross(b, normal)
    chunk = max(1, min(chunk, _CELLS // len(ang)))
    ok_rows = np.nonzero(~np.isnan(plon) & ~np.isnan(plat))[0]
    for s in range(0, len(ok_rows), chunk):
        idx = ok_rows[s:s + chunk]
        p = unit_vectors(plon[idx], plat[idx])
        each = p[:, None, :]
        pn = _dot(each, normal)
        c = each - pn[..., None] * normal
        inside = ~flat & (_dot(c, past_a) >= 0) & (_dot(c, before_b) >= 0) & (_norm(c) > _EPS)
        ends = _chord_angle(each, verts)
        near_a = flat | (ends[:, :-1] <= ends[:, 1:])
        dist = np.where(near_a, ends[:, :-1], ends[:, 1:])
        dist[inside] = np.arcsin(np.clip(np.abs(pn[inside]), 0.0, 1.0))
        best = np.argmin(np.where(np.isnan(dist), np.inf, dist), axis=1)
        at = np.arange(len(idx)), best
        t = np.where(inside[at], _share_of_edge(a[best], c[at], ang[best]), np.where(near_a[at], 0.0, 1.0))
        out[idx] = np.clip((cum[best] + np.clip(t, 0.0, 1.0) * ang[best]) / total, 0.0, 1.0)
    return out
