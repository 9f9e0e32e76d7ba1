import math
import os
import random
import shutil

from pyspark.sql import functions as F

from hexsite.functions.geometry import polygon_contains
from hexsite.operators.candidates import nearest_chargers
from hexsite.operators.spatial import distance_join, point_in_polygon_join, polygon_tiles
from hexsite.plans import jobs


def _metres(a, b):
    (lon1, lat1), (lon2, lat2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def test_distance_join_equals_all_pairs_at_any_latitude(spark):
    rng = random.Random(8)
    points = [((lon + rng.uniform(-0.2, 0.2) + 180) % 360 - 180, lat + rng.uniform(-0.1, 0.1))
              for lon, lat in ((10, 0), (10, 50), (25, 70), (180, 68), (5, 89.9)) for _ in range(60)]
    rows = [(k, lon, lat) for k, (lon, lat) in enumerate(points)]
    left = spark.createDataFrame(rows, "a long, a_lon double, a_lat double")
    right = spark.createDataFrame(rows, "b long, b_lon double, b_lat double")
    for radius in (300, 9000):
        found = distance_join(left, right, ("a_lon", "a_lat"), ("b_lon", "b_lat"), radius).select("a", "b").collect()
        expected = {(i, j) for i, p in enumerate(points) for j, q in enumerate(points) if _metres(p, q) <= radius}
        assert len(found) == len(expected)
        assert {tuple(x) for x in found} == expected


def test_left_containment_join_gives_points_with_nulls_one_row(spark):
    points = spark.createDataFrame([(1, None, 0.5, 0.5), (2, "x", 5.0, 5.0), (3, None, None, None)],
                                   "id long, name string, lon double, lat double")
    area = spark.createDataFrame([("in", "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))")], "area string, wkt string")
    found = point_in_polygon_join(points, area, "lon", "lat", "wkt", how="left", point_key=["id"]).select("id", "area").collect()
    assert sorted(map(tuple, found)) == [(1, "in"), (2, None), (3, None)]


def _star(rng, x, y, size, n=24):
    """A closed ring that winds in and out around a point."""
    corners = [(x + r * math.cos(a), y + r * math.sin(a)) for a, r in ((2 * math.pi * k / n, rng.uniform(0.3, 1) * size) for k in range(n))]
    return "(" + ", ".join(f"{u} {v}" for u, v in [*corners, corners[0]]) + ")"


def test_containment_join_equals_all_pairs(spark):
    rng = random.Random(12)
    shapes = [(k, f"POLYGON ({_star(rng, rng.uniform(-2, 2), rng.uniform(-2, 2), 1.5)})") for k in range(12)]
    shapes += [(20, f"POLYGON ({_star(rng, 0, 0, 3)}, {_star(rng, 0, 0, 0.8)})"),
               (21, f"MULTIPOLYGON (({_star(rng, -1, 1, 1)}), ({_star(rng, 2, 1, 1)}, {_star(rng, 2, 1, 0.2)}))"),
               (22, "POLYGON ((-2 -2, 2 -2, 2 2, -2 2, -2 -2))"), (23, None), (24, "POINT (0 0)")]
    spots = [(k, rng.uniform(-3, 3), rng.uniform(-3, 3)) for k in range(400)]
    spots += [(500 + k, x, y) for k, (x, y) in enumerate([(-2.0, -2.0), (2.0, 2.0), (0.25, 0.5), (0.0, -2.0), (2.0, 0.0), (-2.0, 0.25)])]
    points = spark.createDataFrame(spots, "id long, lon double, lat double")
    polygons = spark.createDataFrame(shapes, "area long, wkt string")
    expected = points.crossJoin(polygons).where(polygon_contains(F.col("wkt"), F.col("lon"), F.col("lat"))).select("id", "area").collect()
    for key in (None, ["id"]):
        found = point_in_polygon_join(points, polygons, "lon", "lat", "wkt", point_key=key)
        assert "wkt" not in found.columns
        assert sorted(map(tuple, found.select("id", "area").collect())) == sorted(map(tuple, expected))


def test_tiles_inside_a_polygon_hold_no_edges(spark):
    square = spark.createDataFrame([("in", "POLYGON ((0.5 0.5, 9.5 0.5, 9.5 9.5, 0.5 9.5, 0.5 0.5))")], "area string, wkt string")
    tiles = {(r._tx, r._ty): r._edges for r in polygon_tiles(square, "wkt", 1.0).collect()}
    assert len(tiles) == 100
    assert all((edges is None) == (0 < x < 9 and 0 < y < 9) for (x, y), edges in tiles.items())


def test_every_station_finds_its_nearest_charger(spark):
    """Invented places: near ones, equal distances, a remote station and one without a name."""
    chargers = spark.createDataFrame([("7", 10.0, 50.0005), ("10", 10.0, 49.9995), ("9", 10.5, 50.0), ("8", 179.9, 0.0)], "osm_id string, lon double, lat double")
    chargers = chargers.select("osm_id", F.lit("op").alias("operator"), F.lit(2).alias("total_sockets_cnt"),
                               F.struct(F.col("lon").alias("cen_lon"), F.col("lat").alias("cen_lat")).alias("geom"))
    stations = spark.createDataFrame([("tie", "a", 10.0, 50.0), ("east", None, 10.4, 50.0), ("remote", "c", -175.0, -60.0)],
                                     "provider_poi_id string, name string, lon double, lat double")
    stations = stations.withColumn("brand", F.lit(None).cast("string")).withColumn("country_code", F.lit("DE"))
    found = {r.provider_poi_id: (r.charger_osm_id, r.dist_m) for r in nearest_chargers(stations, chargers).collect()}
    assert {k: v[0] for k, v in found.items()} == {"tie": "10", "east": "9", "remote": "8"}
    assert abs(found["remote"][1] - _metres((-175, -60), (179.9, 0)) * 6371008.8 / 6371000) < 1
    none = nearest_chargers(stations, chargers.limit(0)).collect()
    assert len(none) == 3 and all(r.charger_osm_id is None and r.dist_m is None for r in none)


def test_files_that_arrive_between_two_calls_are_read(spark, small, tmp_path):
    for name in ("osm_charging", "osm_admin"):
        os.makedirs(f"{tmp_path}/{name}.parquet")
        shutil.copy(f"{small}/{name}.parquet", f"{tmp_path}/{name}.parquet/first.parquet")
    before = jobs.ev_chargers(spark, str(tmp_path)).count()
    more = spark.read.parquet(f"{small}/osm_charging.parquet").withColumn("osm_id", F.concat("osm_id", F.lit("77")))
    more.write.mode("append").parquet(f"{tmp_path}/osm_charging.parquet")
    assert jobs.ev_chargers(spark, str(tmp_path)).count() == 2 * before > 0
