"""Where charging is: sites without double counting, people's way to a charger, and gaps in provider searches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsite.functions.cells import cell_of
from hexsite.functions.dedup import latest_per_key
from hexsite.functions.geometry import ingest_geometry
from hexsite.operators.components import connected_components
from hexsite.operators.spatial import distance_join, nearest_join, point_in_polygon_join
from hexsite.session import scratch_folder


def _on_earth(lat: str, lon: str) -> Column:
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def charging_sites(chargers: DataFrame, stations: DataFrame, radius_m: float = 100) -> DataFrame:
    """One row per site: mapped chargers and provider stations linked by steps of at most ``radius_m``.

    Records at the very same point are summed first, so a point that very many
    share is one place, and only places are compared.
    """
    spark = chargers.sparkSession
    mapped = chargers.select(F.col("feature_id").alias("id"), F.col("geom.cen_lat").alias("lat"), F.col("geom.cen_lon").alias("lon"),
                             F.lit(1).alias("charger"), F.coalesce("total_sockets_cnt", F.lit(0)).cast("long").alias("sockets"))
    provided = stations.select(F.concat(F.lit("P"), "provider_poi_id").alias("id"), "lat", "lon", F.lit(0).alias("charger"),
                               F.lit(0).cast("long").alias("sockets"))
    folder = scratch_folder(spark, "charging-places")
    (mapped.unionByName(provided).where(_on_earth("lat", "lon")).groupBy("lat", "lon")
     .agg(F.min("id").alias("place"), F.count("*").alias("records"), F.sum("charger").alias("chargers"), F.sum("sockets").alias("sockets"))
     .write.parquet(folder))
    places = spark.read.parquet(folder)
    side = lambda name: places.select(F.col("place").alias(name), F.col("lat").alias(f"{name}_lat"), F.col("lon").alias(f"{name}_lon"))
    links = distance_join(side("a"), side("b"), ("a_lon", "a_lat"), ("b_lon", "b_lat"), radius_m).where("a < b").select("a", "b")
    roots = connected_components(links).withColumnRenamed("node", "place")
    mean = lambda c: (F.sum(F.col(c) * F.col("records")) / F.sum("records")).alias(c)
    return (places.join(roots, "place", "left").groupBy(F.coalesce("root", "place").alias("site_id"))
            .agg(F.sum("chargers").alias("chargers_cnt"), F.sum(F.col("records") - F.col("chargers")).alias("stations_cnt"),
                 F.sum("sockets").alias("map_sockets_cnt"), mean("lat"), mean("lon")))


def charger_access(municipalities: DataFrame, squares: DataFrame, chargers: DataFrame) -> DataFrame:
    """How far people live from the nearest charger, for the latest version of each municipality.

    A census square counts in every municipality that contains its centroid.
    Distances have no limit and cross borders.
    """
    key = ["cntr_code", "lau_id"]
    latest = latest_per_key(municipalities, key, [F.col("year").desc()], tiebreak=["region_code", "region"])
    at = squares.select("grid_id", "pop_total", ingest_geometry(F.col("cell_wkt_4326")).alias("_g")).select(
        "grid_id", "pop_total", F.col("_g.cen_lon").alias("lon"), F.col("_g.cen_lat").alias("lat"))
    places = chargers.select("feature_id", F.col("geom.cen_lon").alias("charger_lon"), F.col("geom.cen_lat").alias("charger_lat"))
    away = nearest_join(at, places, "grid_id", "feature_id", ("lon", "lat"), ("charger_lon", "charger_lat")).select("grid_id", "dist_m")
    inside = point_in_polygon_join(at, latest.select(*key, "geom_wkt_4326"), "lon", "lat", "geom_wkt_4326", point_key=["grid_id"])
    people = F.col("pop_total")
    within = lambda metres: F.sum(F.when(F.col("dist_m") <= metres, people).otherwise(0))
    sums = inside.join(away, "grid_id", "left").groupBy(*key).agg(
        F.sum(people).alias("pop_total"), within(1000).alias("pop_within_1km"), within(5000).alias("pop_within_5km"),
        F.sum(F.col("dist_m") * people).alias("_metres"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return latest.select(*key, "year", "lau_name", "degurba").join(sums, key, "left").select(
        *key, "year", "lau_name", "degurba", count("pop_total"), count("pop_within_1km"), count("pop_within_5km"),
        F.when(people > 0, F.col("_metres") / people).alias("dist_m_avg"))


SEARCH = ["query_lat", "query_lon", "radius_m", "load_ts"]


def search_gaps(answers: DataFrame, stations: DataFrame) -> DataFrame:
    """For each provider search, the known stations within its radius that it did not return.

    Searches are joined to stations by tiles that suit their radius: those up
    to 4, 16, 64, ... metres each have their own tile size.
    """
    asked = answers.where(_on_earth("query_lat", "query_lon") & (F.col("radius_m") > 0))
    returned = asked.select(*SEARCH, "provider_poi_id").distinct()
    known = stations.select("provider_poi_id", F.lit(True).alias("_known"))
    counts = returned.join(known, "provider_poi_id", "left").groupBy(*SEARCH).agg(
        F.count("provider_poi_id").alias("returned_cnt"),
        F.count_if(F.col("provider_poi_id").isNotNull() & F.col("_known").isNull()).alias("unknown_cnt"))
    searches = asked.select(*SEARCH).distinct().withColumn("_size", F.ceil(F.log(4.0, F.least("radius_m", F.lit(4 ** 13)))))
    places = stations.where(_on_earth("lat", "lon")).select("provider_poi_id", "lat", "lon")
    # A radius is below 4 ** 13 metres, more than half way round the earth, so there are at most 14 sizes.
    sizes = [r[0] for r in searches.select("_size").distinct().collect()] or [0]
    near = reduce(DataFrame.unionByName, [distance_join(
        searches.where(F.col("_size") == size), places, ("query_lon", "query_lat"), ("lon", "lat"), 4.0 ** size) for size in sizes])
    missed = (near.where("dist_m <= radius_m").join(returned, [*SEARCH, "provider_poi_id"], "left_anti").groupBy(*SEARCH)
              .agg(F.count("*").alias("missed_cnt"), F.min("dist_m").alias("missed_nearest_m")))
    return counts.join(missed, SEARCH, "left").select(
        *SEARCH, cell_of(F.col("query_lat"), F.col("query_lon"), 7).alias("h3_r7"), "returned_cnt", "unknown_cnt",
        F.coalesce("missed_cnt", F.lit(0)).cast("long").alias("missed_cnt"), "missed_nearest_m")
