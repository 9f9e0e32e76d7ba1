"""WKT geometry on the sphere: parsing, measures, containment and clipping.

Coordinates are WGS84 longitude/latitude; edges are great-circle arcs and
measures use a sphere of radius ``EARTH_RADIUS_M``.  These helpers run
inside Arrow-batched pandas UDFs on whole column batches; Spark partitions
and shuffles the rows around them.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_M = 6371008.8

_NUMERIC = re.compile(r"[-+.eE,\d\s]*")
_INNER = re.compile(r"\(([^()]*)\)")
_KIND = re.compile(r"^\s*([A-Za-z]+)\s*(.*?)\s*$", re.S)
_SKELETON = {
    "POINT": re.compile(r"^X$"),
    "LINESTRING": re.compile(r"^X$"),
    "POLYGON": re.compile(r"^\(X(,X)*\)$"),
    "MULTILINESTRING": re.compile(r"^\(X(,X)*\)$"),
    "MULTIPOLYGON": re.compile(r"^\(\(X(,X)*\)(,\(X(,X)*\))*\)$"),
}


def _coords(text):
    if not _NUMERIC.fullmatch(text):
        return None
    points = [p.split() for p in text.split(",")]
    try:
        numbers = [[float(x) for x in p] for p in points]
    except ValueError:
        return None
    if any(not 2 <= len(p) <= 4 or abs(p[0]) > 180 or abs(p[1]) > 90 for p in numbers):
        return None
    return np.array([p[:2] for p in numbers], dtype=np.float64)


def parse_wkt(wkt):
    """(kind, parts) or None when unreadable or empty.

    parts: POINT -> [array 1x2]; LINESTRING -> [line]; MULTILINESTRING ->
    [line, ...]; POLYGON -> [[outer, hole, ...]]; MULTIPOLYGON -> [[outer,
    hole, ...], ...].  Arrays hold (lon, lat) rows.
    """
    if wkt is None:
        return None
    m = _KIND.match(wkt)
    if not m:
        return None
    kind, body = m.group(1).upper(), m.group(2)
    if kind not in _SKELETON or not body.startswith("("):
        return None
    lists = _INNER.findall(body)
    skeleton = re.sub(r"\s+", "", _INNER.sub("X", body))
    if not lists or not _SKELETON[kind].match(skeleton):
        return None
    arrays = [_coords(t) for t in lists]
    if any(a is None for a in arrays):
        return None
    if kind == "POINT":
        return (kind, arrays) if len(arrays[0]) == 1 else None
    if kind in ("LINESTRING", "MULTILINESTRING"):
        return (kind, arrays) if all(len(a) >= 2 for a in arrays) else None
    if any(len(a) < 3 for a in arrays):
        return None
    if kind == "POLYGON":
        return kind, [arrays]
    # split the rings of a multipolygon by polygon, following the skeleton
    polys, pos = [], 0
    for group in re.findall(r"\((X(?:,X)*)\)", skeleton[1:-1]):
        n = group.count("X")
        polys.append(arrays[pos:pos + n])
        pos += n
    return kind, polys


_PAIR = r"-?[0-9]{1,3}(\.[0-9]+)? -?[0-9]{1,2}(\.[0-9]+)?"
#: The common notation of points, lines and single polygons without holes: pattern, length of the text before and after the points.
_PLAIN = {"POINT": (rf"^POINT \({_PAIR}\)$", 7, 1),
          "LINESTRING": (rf"^LINESTRING \({_PAIR}(, {_PAIR})+\)$", 12, 1),
          "POLYGON": (rf"^POLYGON \(\({_PAIR}(, {_PAIR}){{2,}}\)\)$", 10, 2),
          "MULTIPOLYGON": (rf"^MULTIPOLYGON \(\(\({_PAIR}(, {_PAIR}){{2,}}\)\)\)$", 16, 3)}
#: Any notation of a point with two coordinates.
_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_POINT = re.compile(rf"\s*(?i:POINT)\s*\(\s*{_NUMBER}\s+{_NUMBER}\s*\)\s*", re.A)


def _read_plain(texts):
    """``kind, rows, points, start, end`` for the texts in the common notation, whose points lie end to end."""
    for kind, (pattern, before, after) in _PLAIN.items():
        rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, pattern), False).to_numpy(zero_copy_only=False))
        if not len(rows):
            continue
        pairs = pc.split_pattern(pc.utf8_slice_codeunits(texts.take(pa.array(rows)), before, -after), ", ")
        points = pc.split_pattern(pairs.flatten(), " ").flatten().cast(pa.float64()).to_numpy().reshape(-1, 2)
        end = np.cumsum(pc.list_value_length(pairs).to_numpy())
        yield kind, rows, points, np.append(0, end[:-1]), end


def _in_range(points, start):
    """Whether all points from each ``start`` to the next are on the globe."""
    return np.logical_and.reduceat((np.abs(points) <= (180, 90)).all(axis=1), start)


def parse_wkts(wkt) -> list:
    """What ``parse_wkt`` gives for each text; those in the common notation are read as whole columns."""
    texts = pa.array(wkt, type=pa.string(), from_pandas=True)
    found = np.full(len(texts), None, dtype=object)
    rest = texts.is_valid().to_numpy(zero_copy_only=False)
    for kind, rows, points, start, end in _read_plain(texts):
        good = _in_range(points, start)
        for row, a, b in zip(rows[good].tolist(), start[good].tolist(), end[good].tolist()):
            found[row] = (kind, [[points[a:b]]] if "POLYGON" in kind else [points[a:b]])
        rest[rows] = False
    for row in np.flatnonzero(rest).tolist():
        found[row] = parse_wkt(texts[row].as_py())
    return found.tolist()


# --- spherical measures ---------------------------------------------------------

def _xyz(lonlat):
    lon, lat = np.radians(lonlat[:, 0]), np.radians(lonlat[:, 1])
    c = np.cos(lat)
    return np.stack([c * np.cos(lon), c * np.sin(lon), np.sin(lat)], axis=1)


def _haversine(a, b):
    lon1, lat1 = np.radians(a[..., 0]), np.radians(a[..., 1])
    lon2, lat2 = np.radians(b[..., 0]), np.radians(b[..., 1])
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def ring_area_m2(ring, radius=EARTH_RADIUS_M):
    """Unsigned area of a closed ring with geodesic edges (spherical excess)."""
    if len(ring) < 3:
        return 0.0
    r = ring if np.array_equal(ring[0], ring[-1]) else np.vstack([ring, ring[:1]])
    lon, lat = np.radians(r[:, 0]), np.radians(r[:, 1])
    dlon = np.diff(lon)
    dlon = np.where(np.abs(dlon) > np.pi, (dlon + np.pi) % (2 * np.pi) - np.pi, dlon)
    t1, t2 = np.tan(lat[:-1] / 2), np.tan(lat[1:] / 2)
    excess = 2 * np.arctan2(np.tan(dlon / 2) * (t1 + t2), 1 + t1 * t2)
    return float(abs(excess.sum()) * radius * radius)


def ring_successors(owner):
    """The place of the next point of the same ring, the first after the last; rings lie end to end, ``owner`` names each point's."""
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    after = np.arange(1, len(owner) + 1)
    after[np.append(first[1:], len(owner)) - 1] = first
    return after


def ring_areas_m2(points, owner, n, radius=EARTH_RADIUS_M):
    """Unsigned areas of ``n`` rings with geodesic edges, laid end to end in ``points``; ``owner`` names the ring of each point."""
    if not len(points):
        return np.zeros(n)
    after = ring_successors(owner)
    lon, half = np.radians(points[:, 0]), np.tan(np.radians(points[:, 1]) / 2)
    dlon = lon[after] - lon
    dlon = np.where(np.abs(dlon) > np.pi, (dlon + np.pi) % (2 * np.pi) - np.pi, dlon)
    excess = 2 * np.arctan2(np.tan(dlon / 2) * (half + half[after]), 1 + half * half[after])
    return np.abs(np.bincount(owner, excess, n)) * radius * radius


def _ring_planar(ring, lat0):
    """Planar area and first moments (area x centroid) of a ring, orientation removed."""
    k = np.cos(np.radians(lat0))
    x, y = ring[:, 0] * k, ring[:, 1]
    x1, y1 = np.roll(x, -1), np.roll(y, -1)
    cross = x * y1 - x1 * y
    a = cross.sum() / 2.0
    cx = ((x + x1) * cross).sum() / 6.0
    cy = ((y + y1) * cross).sum() / 6.0
    return abs(a), (np.sign(a) * cx if a != 0 else 0.0), (np.sign(a) * cy if a != 0 else 0.0), k


def measure(parsed):
    """(centroid lon, centroid lat, area m2, length m) of a parsed geometry."""
    lon, lat, area, length = measure_batch([parsed])
    return float(lon[0]), float(lat[0]), float(area[0]), float(length[0])


def measure_batch(parsed):
    """Centroid, geodesic area and length of many parsed geometries at once.

    All rings and lines of the batch are laid end to end in one coordinate
    array; per-segment terms are summed back to rings and rows with
    ``bincount``, so the arithmetic runs once over the batch.  Points are
    their own centroid; lines use length-weighted segment midpoints on the
    sphere; polygons use area moments in a local equirectangular plane (holes
    subtracted) and spherical-excess areas.
    """
    n = len(parsed)
    lon, lat = np.full(n, np.nan), np.full(n, np.nan)
    area, length = np.zeros(n), np.zeros(n)
    arrays, ring_row, ring_sign, ring_line = [], [], [], []
    lat0 = np.zeros(n)
    for r, p in enumerate(parsed):
        if p is None:
            continue
        kind, parts = p
        if kind == "POINT":
            lon[r], lat[r] = parts[0][0]
            continue
        if kind in ("LINESTRING", "MULTILINESTRING"):
            for line in parts:
                arrays.append(line)
                ring_row.append(r)
                ring_sign.append(1.0)
                ring_line.append(True)
            continue
        lat0[r] = np.add.reduce(parts[0][0][:, 1]) / len(parts[0][0])
        for rings in parts:
            for m, ring in enumerate(rings):
                closed = ring if ring[0].tolist() == ring[-1].tolist() else np.vstack([ring, ring[:1]])
                arrays.append(closed)
                ring_row.append(r)
                ring_sign.append(1.0 if m == 0 else -1.0)
                ring_line.append(False)
    if not arrays:
        return lon, lat, area, length
    sizes = np.array([len(x) for x in arrays])
    ring_row, ring_sign, ring_line = np.array(ring_row), np.array(ring_sign), np.array(ring_line)
    x, y, area, length, no_length, no_area = _measure_rings(np.concatenate(arrays), sizes, ring_row, ring_sign, ring_line, lat0)
    lon, lat = np.where(np.isnan(x), lon, x), np.where(np.isnan(y), lat, y)
    for r in no_length:
        lon[r], lat[r] = parsed[r][1][0][0]
    for r in no_area:
        every = np.vstack([x for rings in parsed[r][1] for x in rings])
        lon[r], lat[r] = every[:, 0].mean(), every[:, 1].mean()
    return lon, lat, area, length


def _measure_rings(pts, sizes, ring_row, ring_sign, ring_line, lat0):
    """Centroid, area and length of rows whose lines and closed rings lie end to end in ``pts``.

    ``ring_row`` names each ring's row; ``lat0`` is a latitude near each row.
    Also gives the rows whose lines have no length and those whose rings
    have no area, which have no centroid yet.
    """
    n, nr = len(lat0), len(sizes)
    lon, lat = np.full(n, np.nan), np.full(n, np.nan)
    ring_of_pt = np.repeat(np.arange(nr), sizes)
    same = ring_of_pt[:-1] == ring_of_pt[1:]
    seg_ring = ring_of_pt[:-1][same]
    a, b = pts[:-1][same], pts[1:][same]
    seg_row, seg_line = ring_row[seg_ring], ring_line[seg_ring]

    # lines: total length and length-weighted midpoint direction
    seg_len = _haversine(a, b)
    mids = _xyz(a) + _xyz(b)
    norms = np.linalg.norm(mids, axis=1)
    norms[norms == 0] = 1.0
    wmid = mids / norms[:, None] * seg_len[:, None]
    lw = np.where(seg_line, 1.0, 0.0)
    length = np.bincount(seg_row, seg_len * lw, n)
    acc = np.stack([np.bincount(seg_row, wmid[:, c] * lw, n) for c in range(3)], axis=1)
    has_line = np.bincount(ring_row[ring_line], minlength=n) > 0
    norm_acc = np.linalg.norm(acc, axis=1)
    ok = has_line & (length > 0) & (norm_acc > 0)
    v = acc[ok] / norm_acc[ok][:, None]
    lon[ok] = np.degrees(np.arctan2(v[:, 1], v[:, 0]))
    lat[ok] = np.degrees(np.arcsin(np.clip(v[:, 2], -1.0, 1.0)))
    no_length = np.where(has_line & ~ok)[0]
    length[no_length] = 0.0

    # polygons: spherical excess per ring, planar moments for the centroid
    pw = np.where(seg_line, 0.0, 1.0)
    la1, la2 = np.radians(a[:, 1]), np.radians(b[:, 1])
    dl = np.radians(b[:, 0] - a[:, 0])
    # wrap only across the antimeridian: shifting small steps by pi would cost their precision
    dl = np.where(np.abs(dl) > np.pi, (dl + np.pi) % (2 * np.pi) - np.pi, dl)
    t1, t2 = np.tan(la1 / 2), np.tan(la2 / 2)
    exc = 2 * np.arctan2(np.tan(dl / 2) * (t1 + t2), 1 + t1 * t2)
    ring_area = np.abs(np.bincount(seg_ring, exc * pw, nr)) * EARTH_RADIUS_M ** 2
    poly_ring = ~ring_line
    area = np.bincount(ring_row[poly_ring], (ring_sign * ring_area)[poly_ring], n)
    k = np.cos(np.radians(lat0))
    kx = k[seg_row]
    xa, ya, xb, yb = a[:, 0] * kx, a[:, 1], b[:, 0] * kx, b[:, 1]
    cross = (xa * yb - xb * ya) * pw
    ra = np.bincount(seg_ring, cross, nr) / 2.0
    rcx = np.bincount(seg_ring, (xa + xb) * cross, nr) / 6.0
    rcy = np.bincount(seg_ring, (ya + yb) * cross, nr) / 6.0
    sgn = np.sign(ra)
    sa = np.bincount(ring_row[poly_ring], (ring_sign * np.abs(ra))[poly_ring], n)
    sx = np.bincount(ring_row[poly_ring], (ring_sign * sgn * rcx)[poly_ring], n)
    sy = np.bincount(ring_row[poly_ring], (ring_sign * sgn * rcy)[poly_ring], n)
    has_poly = np.bincount(ring_row[poly_ring], minlength=n) > 0
    good = has_poly & (sa != 0)
    lon[good] = sx[good] / sa[good] / k[good]
    lat[good] = sy[good] / sa[good]
    area = np.where(has_poly, np.maximum(area, 0.0), 0.0)
    length = np.where(has_line, length, 0.0)
    return lon, lat, area, length, no_length, np.where(has_poly & (sa == 0))[0]


def _rings_clash(rings) -> bool:
    """Whether a closed ring meets itself, or crosses another one.

    A ring may pass each place once; different rings may touch.  Edges are
    ordered by their least longitude, so each is tested only against those
    whose longitude range overlaps its own.
    """
    rings = [r[np.r_[True, (r[1:] != r[:-1]).any(axis=1)]] for r in rings]  # Without points given twice in a row.
    if any(len(r) < 4 for r in rings):
        return True
    start, end = np.concatenate([r[:-1] for r in rings]), np.concatenate([r[1:] for r in rings])
    size = np.repeat([len(r) - 1 for r in rings], [len(r) - 1 for r in rings])
    ring = np.repeat(np.arange(len(rings)), [len(r) - 1 for r in rings])
    place = np.concatenate([np.arange(len(r) - 1) for r in rings])
    order = np.argsort(np.minimum(start[:, 0], end[:, 0]), kind="stable")
    start, end, size, ring, place = start[order], end[order], size[order], ring[order], place[order]
    low, high = np.minimum(start, end), np.maximum(start, end)
    until = np.searchsorted(low[:, 0], high[:, 0], side="right")

    def side(a, b, c):
        return (b[..., 0] - a[..., 0]) * (c[..., 1] - a[..., 1]) - (b[..., 1] - a[..., 1]) * (c[..., 0] - a[..., 0])

    for k in range(len(start)):
        o = slice(k + 1, until[k])
        if o.start >= o.stop:
            continue
        p, q, s, e = start[k], end[k], start[o], end[o]
        sides = side(s, e, p), side(s, e, q), side(p, q, s), side(p, q, e)
        cross = (sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0)
        on = lambda point, a, b: ((point >= a) & (point <= b)).all(axis=-1)
        touch = ((sides[0] == 0) & on(p, low[o], high[o])) | ((sides[1] == 0) & on(q, low[o], high[o])) \
            | ((sides[2] == 0) & on(s, low[k], high[k])) | ((sides[3] == 0) & on(e, low[k], high[k]))
        gap = np.abs(place[o] - place[k])
        next_to = (gap == 1) | (gap == size[k] - 1)
        # Edges next to each other share a point; they clash only where one runs back along the other.
        back = (sides[0] == 0) & (sides[1] == 0) & (((q - p) * (e - s)).sum(axis=-1) < 0)
        if np.where(ring[o] == ring[k], np.where(next_to, back, cross | touch), cross).any():
            return True
    return False


def _lies_in(hole, shell) -> bool:
    """Whether a ring that does not cross ``shell`` lies inside it; points where the two touch are outvoted."""
    points = np.concatenate([hole[:-1], (hole[:-1] + hole[1:]) / 2])
    return 2 * sum(_point_in_parts(x, y, [[shell]]) for x, y in points) > len(points)


def is_valid(parsed) -> bool:
    """Closed rings that do not meet themselves or cross others, with holes inside their shell; lines and points are valid."""
    kind, parts = parsed
    if kind not in ("POLYGON", "MULTIPOLYGON"):
        return True
    rings = [ring for part in parts for ring in part]
    return (all(len(ring) >= 4 and np.array_equal(ring[0], ring[-1]) for ring in rings) and not _rings_clash(rings)
            and all(_lies_in(hole, part[0]) for part in parts for hole in part[1:]))


GEOM_TYPE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("wkt", T.StringType()),
    T.StructField("is_valid", T.BooleanType()),
    T.StructField("cen_lon", T.DoubleType()),
    T.StructField("cen_lat", T.DoubleType()),
    T.StructField("area_m2", T.DoubleType()),
    T.StructField("length_m", T.DoubleType()),
])


def _mean_latitudes(points, start, size):
    """The mean latitude of each ring, summed in the order in which ``measure_batch`` sums it."""
    mean = np.empty(len(start))
    for m in np.unique(size):
        same = np.flatnonzero(size == m)
        mean[same] = np.add.reduce(points[start[same][:, None] + np.arange(m), 1], axis=1) / m
    return mean


def geometry_struct(texts: pa.Array, validity: bool = False) -> pa.Array:
    """Geometry struct for a batch of WKT texts; all fields of unreadable ones are NULL.

    Points, lines and closed rings in the common notation are measured as
    whole columns, without an object for each.  Points are always valid; other
    shapes are only tested with ``validity``.
    """
    texts = texts.cast(pa.string())
    n = len(texts)
    kind, wkt, valid = np.full(n, None, dtype=object), texts, np.full(n, None, dtype=object)
    measures = np.full((4, n), np.nan)
    rest = texts.is_valid().to_numpy(zero_copy_only=False)
    for name, rows, points, start, end in () if validity else _read_plain(texts):
        if name == "POINT":
            good = _in_range(points, start)
            measures[:, rows[good]] = np.column_stack([points[good], np.zeros((good.sum(), 2))]).T
            kind[rows[good]], valid[rows[good]], rest[rows[good]] = name, True, False
            continue
        line = name == "LINESTRING"
        plain = _in_range(points, start) & (line | (points[start] == points[end - 1]).all(axis=1))
        rings, size = np.full(len(rows), 1.0), end - start
        *found, no_length, no_area = _measure_rings(
            points, size, np.arange(len(rows)), rings, np.full(len(rows), line), _mean_latitudes(points, start, size))
        plain[no_length] = plain[no_area] = False
        measures[:, rows[plain]] = np.array(found)[:, plain]
        kind[rows[plain]] = name
        rest[rows[plain]] = False
    rest = np.flatnonzero(rest)
    if len(rest):
        own = texts.take(pa.array(rest)).to_pylist()
        parsed = parse_wkts(own)
        measures[:, rest] = np.where([p is not None for p in parsed], measure_batch(parsed), np.nan)
        kind[rest] = [p and p[0] for p in parsed]
        point = [p is not None and p[0] == "POINT" and _POINT.fullmatch(w) is not None for w, p in zip(own, parsed)]
        valid[rest] = [True if at else is_valid(p) if p and validity else None for at, p in zip(point, parsed)]
        chosen = np.zeros(n, dtype=bool)
        chosen[rest] = True
        wkt = pc.replace_with_mask(texts, pa.array(chosen), pa.array(
            [w.strip(" " if at else None) if p else None for w, p, at in zip(own, parsed, point)], pa.string()))
    fields = [pa.array(kind, pa.string()), wkt, pa.array(valid, pa.bool_()), *(pa.array(m, from_pandas=True) for m in measures)]
    return pa.StructArray.from_arrays(fields, GEOM_TYPE.names)


def _geom_batch(wkt: pa.Array) -> pa.Array:
    return geometry_struct(wkt)


def _geom_batch_with_validity(wkt: pa.Array) -> pa.Array:
    return geometry_struct(wkt, validity=True)


# Spark copies deterministic functions into every filter on their result and would read each text again there.
_geom_udf = F.arrow_udf(_geom_batch, GEOM_TYPE).asNondeterministic()
_geom_valid_udf = F.arrow_udf(_geom_batch_with_validity, GEOM_TYPE).asNondeterministic()


def ingest_geometry(wkt: Column, validity: bool = False) -> Column:
    """Struct of the readable geometry: kind, trimmed WKT, validity, centroid, area, length.

    All fields are NULL when the text is NULL, blank, truncated, EMPTY or
    otherwise unreadable.  Invalid shapes are flagged, not repaired; the
    ring self-crossing test only runs with ``validity=True`` (``is_valid`` is
    NULL otherwise, but for points).
    """
    return (_geom_valid_udf if validity else _geom_udf)(wkt)


# --- containment ------------------------------------------------------------------

def _point_in_parts(x, y, parts):
    inside = False
    for rings in parts:
        for ring in rings:
            xs, ys = ring[:, 0], ring[:, 1]
            x1, y1 = np.roll(xs, -1), np.roll(ys, -1)
            cond = (ys > y) != (y1 > y)
            with np.errstate(divide="ignore", invalid="ignore"):
                xin = (x1 - xs) * (y - ys) / (y1 - ys) + xs
            if (cond & (x < xin)).sum() % 2 == 1:
                inside = not inside
    return inside


def _contains_batch(wkt: pd.Series, lon: pd.Series, lat: pd.Series) -> pd.Series:
    cache: dict = {}
    out = []
    for w, x, y in zip(wkt, lon, lat):
        if w is None or x is None or y is None or np.isnan(x) or np.isnan(y):
            out.append(None)
            continue
        if w not in cache:
            cache[w] = parse_wkt(w)
        p = cache[w]
        if p is None or p[0] not in ("POLYGON", "MULTIPOLYGON"):
            out.append(False)
            continue
        out.append(_point_in_parts(x, y, p[1]))
    return pd.Series(out, dtype=object)


_contains_udf = F.pandas_udf(_contains_batch, T.BooleanType())


def polygon_contains(wkt: Column, lon: Column, lat: Column) -> Column:
    """Whether the (multi)polygon ``wkt`` contains the point (even-odd rule, holes excluded)."""
    return _contains_udf(wkt, lon, lat)


def bbox(wkt: Column) -> Column:
    """Bounding box struct (min_lon, min_lat, max_lon, max_lat) from the WKT numbers, JVM-side."""
    nums = F.regexp_extract_all(wkt, F.lit(r"(-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?)\s+(-?\d+(?:\.\d+)?)"), 0)
    pts = F.transform(nums, lambda s: F.split(F.trim(s), r"\s+"))
    lons = F.transform(pts, lambda p: p.getItem(0).cast("double"))
    lats = F.transform(pts, lambda p: p.getItem(1).cast("double"))
    return F.struct(F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
                    F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"))


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres, JVM-side."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def point_wkt(lon: Column, lat: Column) -> Column:
    """``POINT (lon lat)`` text."""
    return F.concat(F.lit("POINT ("), lon.cast("string"), F.lit(" "), lat.cast("string"), F.lit(")"))
