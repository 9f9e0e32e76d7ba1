"""Spatial joins written as equi-joins on tile keys plus an exact refine step.

Catalyst has no spatial join; a bare containment or distance predicate would
compare all pairs.  These joins give both sides a tile key and equi-join on
it.  For containment, outlines are cut by tile first, so a point meets only the
edges near it, and none at all where a tile lies inside an outline.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsite.functions.geometry import EARTH_RADIUS_M, haversine_m
from hexsite.session import scratch_folder


def _tile(x, size: float):
    return F.floor(x / F.lit(size)).cast("long")


def _edges(outline: Column) -> Column:
    """All edges of a polygon's rings as ``x1, y1, x2, y2``."""
    number = lambda pair, k: F.split(F.trim(pair), r"\s+").getItem(k).try_cast("double")
    rings = F.transform(F.regexp_extract_all(outline, F.lit(r"\(([^()]+)\)"), 1), lambda ring: F.transform(
        F.split(ring, ","), lambda pair: F.struct(number(pair, 0).alias("x"), number(pair, 1).alias("y"))))
    return F.flatten(F.transform(rings, lambda ring: F.transform(ring, lambda a, k: F.struct(
        a.x.alias("x1"), a.y.alias("y1"), ring[(k + 1) % F.size(ring)].x.alias("x2"), ring[(k + 1) % F.size(ring)].y.alias("y2")))))


def _inside(edges: Column, x: Column, y: Column) -> Column:
    """Whether an odd number of ``edges`` lies to the east of a point."""
    return F.aggregate(edges, F.lit(False), lambda inside, e: inside != (
        ((e.y1 > y) != (e.y2 > y)) & (x < F.try_divide((e.x2 - e.x1) * (y - e.y1), e.y2 - e.y1) + e.x1)))


def polygon_tiles(polygons: DataFrame, poly: str, tile_deg: float) -> DataFrame:
    """``polygons`` cut by tile: their other columns with ``_tx, _ty`` and the ``_edges`` that decide about points there.

    A tile that lies inside the polygon has no edges but NULL, one outside no
    row.  Edges to the west of a tile are left out; those to the east count,
    as a point is inside when an odd number of edges lies to its east.
    """
    west, south = F.col("_tx") * F.lit(tile_deg), F.col("_ty") * F.lit(tile_deg)
    rest = [c for c in polygons.columns if c != poly]
    kind = F.upper(F.ltrim(F.col(poly)))
    edges = polygons.where(kind.startswith("POLYGON") | kind.startswith("MULTIPOLYGON")).select(*rest, _edges(F.col(poly)).alias("_edges"))
    bands = (edges.where(F.size("_edges") > 0)
             .withColumn("_ty", F.explode(F.sequence(
                 _tile(F.array_min(F.transform("_edges", lambda e: F.least(e.y1, e.y2))), tile_deg),
                 _tile(F.array_max(F.transform("_edges", lambda e: F.greatest(e.y1, e.y2))), tile_deg))))
             .withColumn("_edges", F.filter("_edges", lambda e: (F.least(e.y1, e.y2) <= south + tile_deg) & (F.greatest(e.y1, e.y2) >= south))))
    tiles = (bands.where(F.size("_edges") > 0)
             .withColumn("_tx", F.explode(F.sequence(
                 _tile(F.array_min(F.transform("_edges", lambda e: F.least(e.x1, e.x2))), tile_deg),
                 _tile(F.array_max(F.transform("_edges", lambda e: F.greatest(e.x1, e.x2))), tile_deg))))
             .withColumn("_edges", F.filter("_edges", lambda e: F.greatest(e.x1, e.x2) >= west - 1e-9)))
    cut = F.exists("_edges", lambda e: F.least(e.x1, e.x2) <= west + tile_deg + 1e-9)
    return (tiles.withColumn("_cut", cut)
            .where(F.col("_cut") | _inside(F.col("_edges"), west + tile_deg / 2, south + tile_deg / 2))
            .withColumn("_edges", F.when(F.col("_cut"), F.col("_edges"))).drop("_cut"))


def point_in_polygon_join(points: DataFrame, polygons: DataFrame, lon: str, lat: str, poly: str,
                          how: str = "inner", point_key: Sequence[str] | None = None,
                          tile_deg: float = 0.25) -> DataFrame:
    """Pair each point with every polygon containing it (even-odd rule, holes excluded).

    The result has the columns of both sides but the outline ``poly``.
    ``point_key`` names columns without NULLs that tell points apart: only
    these and the coordinates meet the polygons, and wide rows are joined once
    by key.  ``how='left'`` needs it and keeps points without a polygon.
    """
    here = points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    if point_key:
        here = here.select(*point_key, F.col(lon).alias("_x"), F.col(lat).alias("_y")).distinct()
    else:
        here = here.select("*", F.col(lon).alias("_x"), F.col(lat).alias("_y"))
    here = here.withColumn("_tx", _tile(F.col("_x"), tile_deg)).withColumn("_ty", _tile(F.col("_y"), tile_deg))
    found = (here.join(polygon_tiles(polygons, poly, tile_deg), ["_tx", "_ty"])
             .where(F.col("_edges").isNull() | _inside(F.col("_edges"), F.col("_x"), F.col("_y")))
             .drop("_tx", "_ty", "_x", "_y", "_edges"))
    return points.join(found, list(point_key), how) if point_key else found


def nearest_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_lonlat: tuple[str, str],
                 right_lonlat: tuple[str, str], first_radius_m: float = 2000) -> DataFrame:
    """``left_key, right_key, dist_m``: for each left point the nearest right point, ties to the smallest ``right_key``.

    The search radius grows threefold for the points that have found none yet,
    up to the whole globe, so there is no distance limit.  Points without
    coordinates have no row, and none has one where ``right`` is empty.
    """
    spark = left.sparkSession
    folder = scratch_folder(spark, "nearest")
    place = lambda df, key, lonlat, side: df.select(F.col(key).alias(f"{side}_key"), *(
        F.col(c).cast("double").alias(f"{side}_{x}") for c, x in zip(lonlat, ("lon", "lat")))).dropna(subset=[f"{side}_lon", f"{side}_lat"])
    place(left, left_key, left_lonlat, "left").write.parquet(f"{folder}/left")
    place(right, right_key, right_lonlat, "right").write.parquet(f"{folder}/right")
    open_, targets = spark.read.parquet(f"{folder}/left"), spark.read.parquet(f"{folder}/right")
    radius, found = first_radius_m, []
    while not targets.isEmpty() and not open_.isEmpty():
        found.append(f"{folder}/found-{len(found)}")
        (distance_join(open_, targets, ("left_lon", "left_lat"), ("right_lon", "right_lat"), radius)
         .groupBy("left_key").agg(F.min(F.struct("dist_m", "right_key")).alias("best"))
         .select("left_key", "best.*").write.parquet(found[-1]))
        if radius > math.pi * EARTH_RADIUS_M:
            break
        open_ = open_.join(spark.read.parquet(found[-1]), "left_key", "left_anti")
        radius *= 3
    types = f"left_key {left.schema[left_key].dataType.simpleString()}, dist_m double, right_key {right.schema[right_key].dataType.simpleString()}"
    nearest = spark.read.schema(types).parquet(*found) if found else spark.createDataFrame([], types)
    return nearest.select(F.col("left_key").alias(left_key), F.col("right_key").alias(right_key), "dist_m")


def distance_join(left: DataFrame, right: DataFrame, left_lonlat: tuple[str, str],
                  right_lonlat: tuple[str, str], radius_m: float, on: Sequence[str] = ()) -> DataFrame:
    """Pairs of points at most ``radius_m`` apart (great circle), optionally also equal on ``on``.

    The right side is keyed by its tile, the left side exploded over all tiles
    within the radius.  A degree of longitude shrinks towards the poles, so
    that range widens with latitude; it wraps around the date line.  Adds
    ``dist_m``.
    """
    reach = radius_m / EARTH_RADIUS_M * 1.001
    n_around = max(1, int(360 / max(2 * math.degrees(reach), 0.01)))
    tile_deg = 360 / n_around
    llon, llat = left_lonlat
    rlon, rlat = right_lonlat
    lat, width = F.radians(F.col(llat)), F.lit(math.sin(min(reach, math.pi / 2)))
    lon_reach = F.when(F.cos(lat) > width, F.degrees(F.asin(width / F.cos(lat)))).otherwise(180.0)
    around = F.sequence(_tile(F.col(llon) - lon_reach, tile_deg), _tile(F.col(llon) + lon_reach, tile_deg))
    lt = (left.withColumn("_tx", F.explode(F.array_distinct(F.transform(around, lambda x: F.pmod(x, F.lit(n_around))))))
          .withColumn("_ty", F.explode(F.sequence(_tile(F.col(llat) - math.degrees(reach), tile_deg),
                                                  _tile(F.col(llat) + math.degrees(reach), tile_deg)))))
    rt = (right.withColumn("_tx", F.pmod(_tile(F.col(rlon), tile_deg), F.lit(n_around)))
          .withColumn("_ty", _tile(F.col(rlat), tile_deg)))
    joined = lt.join(rt, ["_tx", "_ty", *on], "inner").drop("_tx", "_ty")
    joined = joined.withColumn("dist_m", haversine_m(F.col(llon), F.col(llat), F.col(rlon), F.col(rlat)))
    return joined.filter(F.col("dist_m") <= F.lit(radius_m))


def densify(cells: DataFrame, sparse: DataFrame, keys: Sequence[str], zero_cols: Sequence[str],
            flag: str | None = None) -> DataFrame:
    """One row per dimension row: counts and sums of absent cells become 0, other columns stay NULL."""
    marked = sparse.withColumn("__present", F.lit(True)) if flag else sparse
    out = cells.join(marked, list(keys), "left")
    for c in zero_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(sparse.schema[c].dataType)))
    if flag:
        out = out.withColumn(flag, F.coalesce(F.col("__present"), F.lit(False))).drop("__present")
    return out
