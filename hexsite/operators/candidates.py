"""Candidate roads and stations for shortlisted cells, and fine cells inside the shortlist.

The shortlist holds at most ``n`` (default 50) rows by construction, so it is
the side that is broadcast; road and station tables are never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexsite.functions.cells import cell_of, cell_shape
from hexsite.functions.geometry import point_wkt
from hexsite.operators.features import CANDIDATE_ROADS
from hexsite.operators.grid import CELL_COLUMNS, cell_col, key_cols, with_cell
from hexsite.operators.scoring import DEFAULT_PARAMS, ScoreParams
from hexsite.operators.spatial import distance_join, nearest_join

ROAD_OUT = ["road_feature_id", "road_osm_id", "highway", "maxspeed_kph", "lanes", "road_len_m",
            "road_centroid_wkt_4326"]
CANDIDATE_COLUMNS = ["region_code", "region", "h3_r7", "degurba", "macro_score", "traffic_scope",
                     "near_ev_station", "ev_station_id", *ROAD_OUT]


def candidate_road_table(roads: DataFrame, res: int = 7) -> DataFrame:
    """Major and tertiary roads with geodesic length, centroid and the centroid's cell."""
    r = with_cell(roads.filter(F.lower(F.col("highway")).isin(*CANDIDATE_ROADS)), res)
    return r.select(
        "region_code", "region",
        F.col("feature_id").alias("road_feature_id"), F.col("osm_id").alias("road_osm_id"),
        "highway", "maxspeed_kph", "lanes",
        F.col("geom.length_m").alias("road_len_m"),
        F.col("geom.cen_lon").alias("_clon"), F.col("geom.cen_lat").alias("_clat"),
        point_wkt(F.col("geom.cen_lon"), F.col("geom.cen_lat")).alias("road_centroid_wkt_4326"),
        cell_col(res),
    )


def _top_roads(df: DataFrame, group, n: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col("road_len_m").desc_nulls_last(),
                                           F.col("road_feature_id").asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def roads_in_cells(shortlist: DataFrame, roads: DataFrame, params: ScoreParams = DEFAULT_PARAMS,
                   res: int = 7) -> DataFrame:
    """For each shortlisted cell, the longest candidate roads of its region whose centroid lies in it."""
    keys = key_cols(res)
    cand = candidate_road_table(roads, res)
    j = cand.join(F.broadcast(shortlist.select(*keys, "degurba", "macro_score")), keys, "inner")
    top = _top_roads(j, keys, params.roads_per_candidate_area)
    return top.select(
        *keys, "degurba", "macro_score", F.lit("candidate_area").alias("traffic_scope"),
        F.lit(False).alias("near_ev_station"), F.lit(None).cast("string").alias("ev_station_id"), *ROAD_OUT)


def stations_in_cells(shortlist: DataFrame, stations: DataFrame, params: ScoreParams = DEFAULT_PARAMS,
                      res: int = 7) -> DataFrame:
    """Provider stations inside shortlisted cells that rank among the nearest to the cell centre.

    A station inside a cell is closer to the centre than the cell's
    circumradius, and so is every station ranked before it; ranking only the
    stations within that radius therefore gives the rank among all stations
    without pairing every cell with every station.
    """
    keys = key_cols(res)
    sl = shortlist.select(*keys, "degurba", "macro_score").withColumn("_s", cell_shape(F.col(cell_col(res)), res))
    sl = sl.select(*keys, "degurba", "macro_score", F.col("_s.center_lng").alias("_lon"),
                   F.col("_s.center_lat").alias("_lat"))
    st = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "provider_poi_id", F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"))
    radius = 2.0 * 1281256.0 / (7 ** (res / 2.0))
    pairs = distance_join(F.broadcast(sl), st, ("_lon", "_lat"), ("station_lon", "station_lat"), radius)
    w = Window.partitionBy(*keys).orderBy(F.col("dist_m").asc(), F.col("provider_poi_id").asc())
    ranked = pairs.withColumn("rank_by_dist", F.row_number().over(w).cast("int"))
    inside = cell_of(F.col("station_lat"), F.col("station_lon"), res) == F.col(cell_col(res))
    out = ranked.filter((F.col("rank_by_dist") <= params.stations_rank_max) & inside)
    return out.select(*keys, "degurba", "macro_score", "provider_poi_id", "station_lat", "station_lon",
                      "dist_m", "rank_by_dist")


def roads_near_stations(stations: DataFrame, roads: DataFrame, params: ScoreParams = DEFAULT_PARAMS,
                        res: int = 7) -> DataFrame:
    """Per (cell, station), the longest candidate roads of the cell's region with centroid within the radius."""
    keys = key_cols(res)
    cand = candidate_road_table(roads, res).drop(cell_col(res))
    st = stations.select(*keys, "degurba", "macro_score", "provider_poi_id", "station_lat", "station_lon")
    pairs = distance_join(st, cand, ("station_lon", "station_lat"), ("_clon", "_clat"),
                          params.ev_station_radius_m, on=["region_code", "region"])
    top = _top_roads(pairs, [*keys, "provider_poi_id"], params.roads_per_station)
    return top.select(
        *keys, "degurba", "macro_score", F.lit("station_centric").alias("traffic_scope"),
        F.lit(True).alias("near_ev_station"), F.col("provider_poi_id").alias("ev_station_id"), *ROAD_OUT)


def candidate_roads(area_roads: DataFrame, station_roads: DataFrame, res: int = 7) -> DataFrame:
    """One row per (cell, road): station scope first, then longer, then the greatest station id."""
    keys = key_cols(res)
    u = area_roads.select(*CANDIDATE_COLUMNS).unionByName(station_roads.select(*CANDIDATE_COLUMNS))
    w = Window.partitionBy(*keys, "road_feature_id").orderBy(
        F.when(F.col("traffic_scope") == "station_centric", 0).otherwise(1),
        F.col("road_len_m").desc_nulls_last(), F.col("ev_station_id").desc_nulls_last())
    return u.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*CANDIDATE_COLUMNS)


def fine_cells_in_shortlist(fine_cells: DataFrame, shortlist: DataFrame, fine_res: int = 10,
                            coarse_res: int = 7) -> DataFrame:
    """Fine-grid dimension rows whose centre lies in a shortlisted coarse cell of the same region."""
    fine = fine_cells.withColumn("_s", cell_shape(F.col(cell_col(fine_res)), fine_res))
    fine = fine.withColumn(cell_col(coarse_res), cell_of(F.col("_s.center_lat"), F.col("_s.center_lng"),
                                                         coarse_res)).drop("_s")
    sl = F.broadcast(shortlist.select("region_code", "region", cell_col(coarse_res)))
    out = fine.join(sl, ["region_code", "region", cell_col(coarse_res)], "inner")
    return out.select("region_code", "region", cell_col(fine_res), cell_col(coarse_res), *CELL_COLUMNS)


def candidate_road_traffic(candidates: DataFrame, traffic: DataFrame) -> DataFrame:
    """How congested each candidate road is: usual speed ratio, delay and closures over all landed responses.

    Responses are summed per road before the join, so a road polled often
    stays one row.  Roads without traffic keep counts of 0.
    """
    per_road = traffic.groupBy("road_feature_id").agg(
        F.count(F.lit(1)).alias("responses_cnt"), F.count("speed_ratio").alias("measured_cnt"),
        F.avg("speed_ratio").alias("speed_ratio_avg"), F.min("speed_ratio").alias("speed_ratio_min"),
        F.avg("delay_sec").alias("delay_sec_avg"), F.max("delay_sec").alias("delay_sec_max"),
        F.count_if("road_closure").alias("closures_cnt"), F.max("snapshot_ts").alias("last_snapshot_ts"))
    return (candidates.select("region_code", "region", "h3_r7", "road_feature_id", "degurba", "macro_score",
                              "traffic_scope", "near_ev_station", "ev_station_id", "highway")
            .join(per_road, "road_feature_id", "left")
            .select("region_code", "region", "h3_r7", "road_feature_id", "degurba", "macro_score", "traffic_scope",
                    "near_ev_station", "ev_station_id", "highway",
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in ["responses_cnt", "measured_cnt"]),
                    "speed_ratio_avg", "speed_ratio_min", "delay_sec_avg", "delay_sec_max",
                    F.coalesce("closures_cnt", F.lit(0)).alias("closures_cnt"), "last_snapshot_ts"))


def shortlist_features(fine_cells: DataFrame, shortlist: DataFrame, urbanisation: DataFrame,
                       marts: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One wide row per fine cell inside the shortlist: its coarse cell's score and columns of the fine marts.

    ``marts`` pairs a table of one row per fine cell with the columns to
    take; a cell without a row there, or with a null, gets 0.
    """
    keys = key_cols(10)
    out = (fine_cells.select(*keys, "h3_r7")
           .join(F.broadcast(shortlist.select("region_code", "region", "h3_r7", "macro_score")),
                 ["region_code", "region", "h3_r7"])
           .join(urbanisation.select(*keys, "degurba"), keys, "left"))
    for mart, columns in marts:
        out = out.join(mart.select(*keys, *columns), keys, "left")
    taken = [c for _, columns in marts for c in columns]
    return out.select(*keys, "h3_r7", "macro_score", "degurba", *(F.coalesce(c, F.lit(0)).alias(c) for c in taken))


def nearest_chargers(stations: DataFrame, chargers: DataFrame) -> DataFrame:
    """Every provider station with the nearest mapped charger and its distance in metres.

    Of chargers at the same distance the one with the smallest ``osm_id`` as
    text counts.  Where no charger is mapped at all, its columns are NULL.
    """
    places = chargers.select("osm_id", F.col("geom.cen_lon").alias("lon"), F.col("geom.cen_lat").alias("lat"))
    nearest = nearest_join(stations, places, "provider_poi_id", "osm_id", ("lon", "lat"), ("lon", "lat"))
    described = chargers.select("osm_id", F.col("operator").alias("charger_operator"), F.col("total_sockets_cnt").alias("charger_sockets_cnt"))
    return (stations.select("provider_poi_id", "name", "brand", "country_code")
            .join(nearest.join(described, "osm_id"), "provider_poi_id", "left")
            .select("provider_poi_id", "name", "brand", "country_code", F.col("osm_id").alias("charger_osm_id"),
                    "charger_operator", "charger_sockets_cnt", "dist_m"))
