"""H3 cell columns for Spark: index points, describe cells, expand disks, clip polygons.

Each function wraps vectorised NumPy code (``hexsite.functions.hexgrid``) in
an Arrow-batched pandas UDF: Spark ships whole column batches, the grid
arithmetic runs over arrays, and no per-row Python appears on the point
indexing path.  Cell ids are 15 lower-case hex digits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexsite.functions import hexgrid as H
from hexsite.functions.geometry import GEOM_TYPE, geometry_struct, parse_wkts, ring_area_m2, ring_areas_m2, ring_successors


# --- point -> cell ----------------------------------------------------------------

def _cells_at(lat, lng, res) -> np.ndarray:
    """Cell ids of points at ``res``, one for all or one for each; None for places off the globe."""
    out = np.full(len(lat), None, dtype=object)
    ok = np.isfinite(lat) & np.isfinite(lng) & (np.abs(lat) <= 90) & (np.abs(lng) <= 180)
    for r in np.unique(np.broadcast_to(res, len(lat))[ok]):
        sel = ok & (res == r)
        out[sel] = H.to_string(H.latlng_to_cell(lat[sel], lng[sel], int(r)))
    return out


def _cells_batch(lat: pd.Series, lng: pd.Series, res: pd.Series) -> pd.Series:
    return pd.Series(_cells_at(lat.to_numpy(dtype=np.float64, na_value=np.nan), lng.to_numpy(dtype=np.float64, na_value=np.nan),
                               res.to_numpy(dtype=np.int64)))


# Not deterministic for Spark, which would otherwise index each point again for every filter on its cell.
_cells_udf = F.pandas_udf(_cells_batch, T.StringType()).asNondeterministic()


def cell_of(lat: Column, lng: Column, res: int) -> Column:
    """H3 cell (string) of the point at ``res``; NULL when a coordinate is NULL or out of range."""
    return _cells_udf(lat, lng, F.lit(res))


#: The geometry of a map feature with its cells at the resolutions of the marts.
PLACED_TYPE = T.StructType([*GEOM_TYPE.fields, T.StructField("h3_r7", T.StringType()), T.StructField("h3_r10", T.StringType())])


def _placed_batch(wkt: pa.Array) -> pa.Array:
    shape = geometry_struct(wkt)
    lat, lng = (shape.field(c).to_numpy(zero_copy_only=False) for c in ("cen_lat", "cen_lon"))
    cells = [pa.array(_cells_at(lat, lng, res), pa.string()) for res in (7, 10)]
    return pa.StructArray.from_arrays([*shape.flatten(), *cells], PLACED_TYPE.names)


_placed_udf = F.arrow_udf(_placed_batch, PLACED_TYPE).asNondeterministic()


def placed_geometry(wkt: Column) -> Column:
    """``ingest_geometry`` with the cells ``h3_r7`` and ``h3_r10`` of the centroid, so that no later step indexes it again."""
    return _placed_udf(wkt)


# --- cell -> geometry -------------------------------------------------------------

CELL_SHAPE_TYPE = T.StructType([
    T.StructField("cell_area_m2", T.DoubleType()),
    T.StructField("cell_wkt_4326", T.StringType()),
    T.StructField("cell_center_wkt_4326", T.StringType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lng", T.DoubleType()),
])


def cell_boundary_lonlat(h: np.ndarray, res: int) -> list:
    """Boundary (lon, lat) vertex arrays of cells, one m x 2 array per cell."""
    return [b[:, ::-1] for b in H.cell_to_boundary(h, res)]


def _number_texts(x: np.ndarray) -> pa.Array:
    """Each number as Python writes it."""
    texts = pa.array(x).cast(pa.string())
    odd = (np.abs(x) < 1e-3) | (np.abs(x) >= 1e6) | (x == np.rint(x))  # Arrow writes these in another way.
    return pc.replace_with_mask(texts, pa.array(odd), pa.array([repr(v) for v in x[odd].tolist()], pa.string())) if odd.any() else texts


def _shape_batch(cell: pd.Series, res: pd.Series) -> pd.DataFrame:
    n = len(cell)
    area = np.full(n, np.nan)
    poly = np.full(n, None, dtype=object)
    cen = np.full(n, None, dtype=object)
    clat = np.full(n, np.nan)
    clng = np.full(n, np.nan)
    ids = H.from_string(list(cell))
    rs = res.to_numpy(dtype=np.int64)
    ok = ids >= 0
    for r in np.unique(rs[ok]):
        sel = np.where(ok & (rs == r))[0]
        h = ids[sel]
        clat[sel], clng[sel] = H.cell_to_latlng(h, int(r))
        outlines = cell_boundary_lonlat(h, int(r))
        size = np.array([len(b) for b in outlines])
        corners = np.concatenate(outlines)
        area[sel] = ring_areas_m2(corners, np.repeat(np.arange(len(sel)), size), len(sel), H.EARTH_RADIUS_M)
        start, end = np.cumsum(size) - size, np.cumsum(size)
        pairs = pc.binary_join_element_wise(*(_number_texts(c) for c in corners.T), " ")
        closed = pairs.take(pa.array(np.insert(np.arange(len(corners)), end, start)))
        rings = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, end + np.arange(1, len(sel) + 1)), pa.int32()), closed), ", ")
        poly[sel] = pc.binary_join_element_wise("POLYGON ((", rings, "))", "").to_numpy(zero_copy_only=False)
        cen[sel] = pc.binary_join_element_wise(
            "POINT (", pc.binary_join_element_wise(_number_texts(clng[sel]), _number_texts(clat[sel]), " "), ")", "").to_numpy(zero_copy_only=False)
    return pd.DataFrame({"cell_area_m2": area, "cell_wkt_4326": poly, "cell_center_wkt_4326": cen,
                         "center_lat": clat, "center_lng": clng})


_shape_udf = F.pandas_udf(_shape_batch, CELL_SHAPE_TYPE)


def cell_shape(cell: Column, res: int) -> Column:
    """Struct of geodesic cell area (m2), boundary polygon WKT, centre point WKT and centre lat/lng."""
    return _shape_udf(cell, F.lit(res))


# --- disks ------------------------------------------------------------------------

def _disk_batch(cell: pd.Series, k: pd.Series, res: pd.Series) -> pd.Series:
    out = np.full(len(cell), None, dtype=object)
    ids = H.from_string(list(cell))
    ks = k.to_numpy(dtype=np.float64, na_value=-1).astype(np.int64)
    rs = res.to_numpy(dtype=np.int64)
    ok = (ids >= 0) & (ks >= 0)
    for r in np.unique(rs[ok]):
        for kk in np.unique(ks[ok & (rs == r)]):
            sel = np.where(ok & (rs == r) & (ks == kk))[0]
            disk = H.grid_disk(ids[sel], int(r), int(kk))
            for m, row in enumerate(sel):
                out[row] = [format(int(v), "x") for v in dict.fromkeys(disk[m].tolist()) if v >= 0]
    return pd.Series(out)


_disk_udf = F.pandas_udf(_disk_batch, T.ArrayType(T.StringType()))


def grid_disk(cell: Column, k: Column, res: int) -> Column:
    """Array of the cells within ``k`` grid steps of ``cell`` (centre included, 1 + 3k(k+1) cells)."""
    return _disk_udf(cell, k, F.lit(res))


# --- validity ---------------------------------------------------------------------

def _valid_batch(cell: pd.Series) -> pd.Series:
    txt = [c if isinstance(c, str) and len(c) == 15 and c == c.lower() else None for c in cell]
    ids = H.from_string(txt)
    return pd.Series(H.is_valid_cell(ids) & (ids >= 0))


_valid_udf = F.pandas_udf(_valid_batch, T.BooleanType())


def is_valid_cell(cell: Column) -> Column:
    """True when ``cell`` is a well-formed H3 cell id in 15 lower-case hex digits (NULL gives false)."""
    return F.coalesce(_valid_udf(cell), F.lit(False))


# --- polygon / cell overlap ---------------------------------------------------------

#: Ring points that are clipped, and places that are indexed, at once.
_AT_ONCE = 200_000


def _gnomonic(lonlat, lon0, lat0):
    lon, lat = np.radians(lonlat[..., 0]), np.radians(lonlat[..., 1])
    l0, p0 = np.radians(lon0), np.radians(lat0)
    cosc = np.sin(p0) * np.sin(lat) + np.cos(p0) * np.cos(lat) * np.cos(lon - l0)
    x = np.cos(lat) * np.sin(lon - l0) / cosc
    y = (np.cos(p0) * np.sin(lat) - np.sin(p0) * np.cos(lat) * np.cos(lon - l0)) / cosc
    return np.stack([x, y], axis=-1)


def _inverse_gnomonic(xy, lon0, lat0):
    x, y = xy[:, 0], xy[:, 1]
    l0, p0 = np.radians(lon0), np.radians(lat0)
    rho = np.hypot(x, y)
    c = np.arctan(rho)
    with np.errstate(invalid="ignore", divide="ignore"):
        lat = np.where(rho == 0, p0, np.arcsin(np.cos(c) * np.sin(p0) + y * np.sin(c) * np.cos(p0) / rho))
    lon = l0 + np.arctan2(x * np.sin(c), rho * np.cos(p0) * np.cos(c) - y * np.sin(p0) * np.sin(c))
    return np.stack([np.degrees(lon), np.degrees(lat)], axis=1)


def _ranges(start, size):
    """The numbers ``start[i], start[i] + 1, ...``, ``size[i]`` of them, for every ``i`` in turn."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _clip_convex(points, owner, windows):
    """Planar rings clipped against convex counter-clockwise windows, all rings at once (Sutherland-Hodgman).

    ``owner`` names the ring of each point, ``windows[ring]`` has the corners to clip that ring against.
    """
    n_corners = windows.shape[1]
    for e in range(n_corners):
        if not len(points):
            break
        a, b = windows[owner, e], windows[owner, (e + 1) % n_corners]
        side = (b[:, 0] - a[:, 0]) * (points[:, 1] - a[:, 1]) - (b[:, 1] - a[:, 1]) * (points[:, 0] - a[:, 0])
        after = ring_successors(owner)
        inside = side >= 0
        cross = np.flatnonzero(inside != inside[after])
        n = inside.astype(np.int64)
        n[cross] += 1
        at = np.cumsum(n) - n
        out = np.empty((n.sum(), 2))
        out[at[inside]] = points[inside]
        p, q = points[cross], points[after[cross]]
        out[at[cross] + inside[cross]] = p + (side[cross] / (side[cross] - side[after[cross]]))[:, None] * (q - p)
        points, owner = out, np.repeat(owner, n)
    return points, owner


def _windows(outlines, lon0, lat0):
    """Convex windows, each with six corners on the plane around its cell's centre, and the cell of each.

    A cell with extra corners on an icosahedron edge may be concave: it is cut into triangles around the centre.
    """
    size = np.array([len(b) for b in outlines])
    plain = np.flatnonzero(size == 6)
    whole = np.array([outlines[c] for c in plain]).reshape(-1, 6, 2)
    corners, cell = [_gnomonic(whole, lon0[plain, None], lat0[plain, None])], [plain]
    for c in np.flatnonzero(size != 6):
        flat = _gnomonic(outlines[c], lon0[c], lat0[c])
        parts = [flat] if len(flat) < 6 else [np.array([(0.0, 0.0), a, b]) for a, b in zip(flat, np.roll(flat, -1, axis=0))]
        # A corner given again adds an edge without length, which cuts nothing off.
        corners.append(np.array([np.vstack([p, np.repeat(p[-1:], 6 - len(p), axis=0)]) for p in parts]))
        cell.append(np.full(len(parts), c))
    corners, cell = np.concatenate(corners), np.concatenate(cell)
    x, y = corners[..., 0], corners[..., 1]
    clockwise = (x * np.roll(y, -1, axis=1) - np.roll(x, -1, axis=1) * y).sum(axis=1) < 0
    corners[clockwise] = corners[clockwise, ::-1]
    order = np.argsort(cell, kind="stable")
    return corners[order], cell[order]


def overlap_areas_m2(shapes, shape, cells, cell, res: int, outlines=None) -> np.ndarray:
    """Geodesic area of (multi)polygon ``shapes[shape[i]]`` inside ``cells[cell[i]]``, for every ``i``."""
    total = np.zeros(len(shape))
    if not len(shape):
        return total
    lat0, lon0 = H.cell_to_latlng(cells, res)
    windows, window_cell = _windows(cell_boundary_lonlat(cells, res) if outlines is None else outlines, lon0, lat0)
    n_windows = np.bincount(window_cell, minlength=len(cells))
    first_window = np.cumsum(n_windows) - n_windows
    rings = [ring[:-1] if len(ring) > 1 and np.array_equal(ring[0], ring[-1]) else ring
             for parts in shapes for rings in parts for ring in rings]
    sign = np.array([1.0 if n == 0 else -1.0 for parts in shapes for rings in parts for n, _ in enumerate(rings)])
    points, n_points = np.concatenate(rings), np.array([len(r) for r in rings])
    first_point = np.cumsum(n_points) - n_points
    n_rings = np.array([sum(map(len, parts)) for parts in shapes])
    first_ring = np.cumsum(n_rings) - n_rings
    weight = np.add.reduceat(n_points, first_ring)[shape] * n_windows[cell]
    piece = np.cumsum(weight) // _AT_ONCE
    for some in np.split(np.arange(len(shape)), np.flatnonzero(np.diff(piece)) + 1):
        # Every ring of a shape meets every window of its cell.
        pair = np.repeat(some, n_rings[shape[some]])
        ring = _ranges(first_ring[shape[some]], n_rings[shape[some]])
        times = n_windows[cell[pair]]
        window = _ranges(first_window[cell[pair]], times)
        pair, ring = np.repeat(pair, times), np.repeat(ring, times)
        owner = np.repeat(np.arange(len(ring)), n_points[ring])
        centre = cell[pair]
        flat = _gnomonic(points[_ranges(first_point[ring], n_points[ring])], lon0[centre][owner], lat0[centre][owner])
        flat, owner = _clip_convex(flat, owner, windows[window])
        clipped = _inverse_gnomonic(flat, lon0[centre][owner], lat0[centre][owner])
        total += np.bincount(pair, sign[ring] * ring_areas_m2(clipped, owner, len(ring), H.EARTH_RADIUS_M), len(shape))
    return np.maximum(total, 0.0)


def overlap_area_m2(parts, cell_h: int, res: int) -> float:
    """Geodesic area of (multi)polygon ``parts`` inside one cell."""
    one = np.zeros(1, dtype=np.int64)
    return float(overlap_areas_m2([parts], one, np.array([cell_h]), one, res)[0])


def _polygons(wkt) -> tuple[np.ndarray, list]:
    """Rows that hold a readable (multi)polygon, and its parts."""
    parsed = parse_wkts(list(wkt))
    rows = [n for n, p in enumerate(parsed) if p is not None and p[0] in ("POLYGON", "MULTIPOLYGON")]
    return np.array(rows, dtype=np.int64), [parsed[n][1] for n in rows]


def _clip_batch(wkt: pd.Series, cell: pd.Series, res: pd.Series) -> pd.Series:
    out = np.full(len(wkt), np.nan)
    ids = H.from_string(list(cell))
    rs = res.to_numpy(dtype=np.int64)
    rows, shapes = _polygons(w if h >= 0 else None for w, h in zip(wkt, ids))
    for r in np.unique(rs[rows]):
        shape = np.flatnonzero(rs[rows] == r)
        cells, at = np.unique(ids[rows[shape]], return_inverse=True)
        out[rows[shape]] = overlap_areas_m2(shapes, shape, cells, at, int(r))
    return pd.Series(out)


_clip_udf = F.pandas_udf(_clip_batch, T.DoubleType())


def area_in_cell(wkt: Column, cell: Column, res: int) -> Column:
    """Geodesic area (m2) of the polygon ``wkt`` that lies inside ``cell``."""
    return _clip_udf(wkt, cell, F.lit(res))


COVER_TYPE = T.ArrayType(T.StructType([
    T.StructField("cell", T.StringType()),
    T.StructField("overlap_m2", T.DoubleType()),
    T.StructField("polygon_m2", T.DoubleType()),
]))

# mean H3 cell edge length in metres by resolution, for sampling density
_EDGE_M = {r: 1281256.0 / (7 ** (r / 2.0)) for r in range(16)}


def _cover(shapes, res: int):
    """``shape, cell id, overlap m2`` for every cell that a (multi)polygon of ``shapes`` overlaps with positive area.

    Places less than an edge of the smallest cells apart are indexed: any
    cell in reach is one of theirs or next to one.
    """
    step_deg = _EDGE_M[res] * 0.7 / 111320.0
    corners = [np.vstack([ring for rings in parts for ring in rings]) for parts in shapes]
    low, high = np.array([c.min(0) for c in corners]), np.array([c.max(0) for c in corners])
    shrink = np.maximum(np.cos(np.radians((low[:, 1] + high[:, 1]) / 2)), 0.1)
    nx = np.ceil((high[:, 0] - low[:, 0]) / (step_deg / shrink)).astype(np.int64) + 2
    ny = np.ceil((high[:, 1] - low[:, 1]) / step_deg).astype(np.int64) + 2
    piece = np.cumsum(nx * ny) // _AT_ONCE
    found = []
    for some in np.split(np.arange(len(shapes)), np.flatnonzero(np.diff(piece)) + 1):
        n = nx[some] * ny[some]
        of = np.repeat(some, n)
        k = _ranges(np.zeros(len(some), dtype=np.int64), n)
        lon = low[of, 0] + (high[of, 0] - low[of, 0]) * (k % nx[of]) / (nx[of] - 1)
        lat = low[of, 1] + (high[of, 1] - low[of, 1]) * (k // nx[of]) / (ny[of] - 1)
        own = np.concatenate([corners[s] for s in some])
        of = np.concatenate([of, np.repeat(some, [len(corners[s]) for s in some])])
        seed = H.latlng_to_cell(np.concatenate([lat, own[:, 1]]), np.concatenate([lon, own[:, 0]]), res)
        of, seed = of[seed >= 0], seed[seed >= 0]
        cells, seed = np.unique(seed, return_inverse=True)
        near, disk = np.unique(H.grid_disk(cells, res, 1), return_inverse=True)
        met = np.unique(of * len(cells) + seed)
        pairs = np.unique(((met // len(cells))[:, None] * len(near) + disk.reshape(len(cells), -1)[met % len(cells)]).ravel())
        shape, cell = pairs // len(near), pairs % len(near)
        valid = near[cell] >= 0
        shape, (near, cell) = shape[valid], np.unique(near[cell[valid]], return_inverse=True)
        outlines = cell_boundary_lonlat(near, res)
        first = np.cumsum([0, *(len(b) for b in outlines[:-1])])
        least, most = (f.reduceat(np.concatenate(outlines), first) for f in (np.minimum, np.maximum))
        close = ((most[cell] >= low[shape]) & (least[cell] <= high[shape])).all(axis=1)
        shape, cell = shape[close], cell[close]
        area = overlap_areas_m2([shapes[s] for s in some], shape - some[0], near, cell, res, outlines)
        found.append((shape[area > 0], near[cell[area > 0]], area[area > 0]))
    return [np.concatenate(x) for x in zip(*found)]


def cover_cells(parts, res: int):
    """[(cell id, overlap m2)] for every cell the polygon overlaps with positive area."""
    _, cells, area = _cover([parts], res)
    return list(zip(H.to_string(cells), area.tolist()))


def _cover_batch(wkt: pd.Series, res: pd.Series) -> pd.Series:
    out = np.full(len(wkt), None, dtype=object)
    rs = res.to_numpy(dtype=np.int64)
    rows, shapes = _polygons(wkt)
    for r in np.unique(rs[rows]):
        same = np.flatnonzero(rs[rows] == r)
        shape, cells, area = _cover([shapes[s] for s in same], int(r))
        whole = [sum(ring_area_m2(ring) * (1 if k == 0 else -1) for rings in shapes[s] for k, ring in enumerate(rings)) for s in same]
        end = np.searchsorted(shape, np.arange(len(same)), side="right").tolist()
        cells, area = H.to_string(cells), area.tolist()
        for row, polygon_m2, a, b in zip(rows[same], whole, [0, *end], end):
            out[row] = [{"cell": c, "overlap_m2": x, "polygon_m2": polygon_m2} for c, x in zip(cells[a:b], area[a:b])]
    return pd.Series(out)


_cover_udf = F.pandas_udf(_cover_batch, COVER_TYPE)


def cover_polygon(wkt: Column, res: int) -> Column:
    """Array of (cell, overlap_m2, polygon_m2) for every cell a polygon overlaps, centre inside or not."""
    return _cover_udf(wkt, F.lit(res))
