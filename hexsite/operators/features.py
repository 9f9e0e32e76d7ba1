"""Per-cell feature marts of buildings, roads, points of interest, transit and urbanisation.

Lines and polygons count wholly in the cell of their centroid.  Sparse marts
hold cells with data; dense marts hold every dimension row with counts
zero-filled.  Each mart aggregates first (partial aggregation before the
shuffle) and joins the much smaller result to the dimension after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexsite.operators.grid import CELL_COLUMNS, cell_col, key_cols, per_km2, share_of, with_cell
from hexsite.operators.spatial import point_in_polygon_join

# Building types that are not counted at all.
EXCLUDED_BUILDING_TYPES = ["no", "yes", "outbuilding", "farm_auxiliary", "shed", "barn", "sty", "stable",
                           "garage", "garages", "roof", "greenhouse", "allotment_house", "hut", "cabin"]
RESIDENTIAL_TYPES = ["house", "detached", "apartments", "residential", "semidetached_house", "terrace",
                     "bungalow", "dormitory"]
NON_RESIDENTIAL_TYPES = ["retail", "commercial", "office", "industrial", "manufacture", "warehouse", "service",
                         "school", "kindergarten", "university", "hospital", "fire_station", "government",
                         "supermarket", "hotel", "train_station", "church", "chapel"]


def _pct(col, q, approx: bool):
    if approx:
        return F.percentile_approx(col, q, 10000).cast("double")
    return F.percentile(col, F.lit(q))


def building_features(places: DataFrame, cells: DataFrame, res: int, approx: bool = False) -> DataFrame:
    """Sparse building stock per cell: counts by use, footprint, floor area, levels, percentiles, densities.

    ``places`` is the activity-place table with its parsed ``geom``.
    """
    t = F.lower(F.coalesce(F.col("building_type"), F.col("activity_type_lc")))
    b = (places.filter((F.col("activity_class") == "building")
                       & F.col("geom.kind").isin("POLYGON", "MULTIPOLYGON"))
         .withColumn("_t", t)
         .filter(F.col("_t").isNotNull() & ~F.col("_t").isin(*EXCLUDED_BUILDING_TYPES)
                 & (F.col("geom.area_m2") > 0))
         .withColumn("_area", F.col("geom.area_m2")))
    b = with_cell(b, res)
    keys = key_cols(res)
    agg = b.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("buildings_cnt"),
        F.count_if(F.col("_t").isin(*RESIDENTIAL_TYPES)).alias("res_buildings_cnt"),
        F.count_if(F.col("_t").isin(*NON_RESIDENTIAL_TYPES)).alias("nonres_buildings_cnt"),
        F.count_if(F.col("_t") == "yes").alias("unknown_buildings_cnt"),
        F.sum("_area").alias("footprint_area_m2_sum"),
        F.sum(F.col("_area") * F.col("building_levels")).alias("floor_area_m2_est_sum"),
        F.avg("building_levels").alias("levels_avg"),
        _pct(F.col("building_levels").cast("double"), 0.5, approx).alias("levels_p50"),
        _pct(F.col("_area"), 0.5, approx).alias("footprint_area_p50_m2"),
        _pct(F.col("_area"), 0.9, approx).alias("footprint_area_p90_m2"),
        F.max("load_ts").alias("last_load_ts"),
    )
    out = cells.join(agg, keys, "inner")
    return out.select(
        *keys, *CELL_COLUMNS,
        "buildings_cnt", "res_buildings_cnt", "nonres_buildings_cnt", "unknown_buildings_cnt",
        "footprint_area_m2_sum", "floor_area_m2_est_sum", "levels_avg", "levels_p50",
        "footprint_area_p50_m2", "footprint_area_p90_m2",
        per_km2(F.col("buildings_cnt")).alias("buildings_per_km2"),
        per_km2(F.col("footprint_area_m2_sum")).alias("footprint_m2_per_km2"),
        per_km2(F.col("floor_area_m2_est_sum")).alias("floor_area_m2_per_km2"),
        F.try_divide(F.col("footprint_area_m2_sum"), F.when(F.col("cell_area_m2") != 0, F.col("cell_area_m2")))
        .alias("built_up_share"),
        F.lit("activity_places_polygon").alias("building_method"),
        "last_load_ts",
    )


# Road classes: class name -> highway values (lower case).
ROAD_CLASSES = {
    "motorway": ["motorway", "motorway_link"],
    "trunk": ["trunk", "trunk_link"],
    "primary": ["primary", "primary_link"],
    "secondary": ["secondary", "secondary_link"],
    "tertiary": ["tertiary", "tertiary_link"],
    "residential": ["residential", "living_street"],
    "service": ["service"],
}
MAJOR_ROADS = [v for c in ("motorway", "trunk", "primary", "secondary") for v in ROAD_CLASSES[c]]
CANDIDATE_ROADS = MAJOR_ROADS + ROAD_CLASSES["tertiary"]


def road_features(roads: DataFrame, cells: DataFrame, res: int, approx: bool = False,
                  with_classes: bool = True) -> DataFrame:
    """Dense road-network features per cell (``roads``: road segments with parsed ``geom``)."""
    hw = F.lower(F.col("highway"))
    r = with_cell(roads.withColumn("_len", F.col("geom.length_m")).withColumn("_hw", hw), res)
    keys = key_cols(res)
    speed = F.col("maxspeed_kph").cast("double")
    class_aggs = [F.sum(F.when(F.col("_hw").isin(*vals), F.col("_len")).otherwise(F.lit(0.0)))
                  .alias(f"{c}_length_m_sum") for c, vals in ROAD_CLASSES.items()] if with_classes else []
    agg = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("road_segments_cnt"),
        F.sum("_len").alias("roads_len_m_sum"),
        F.sum(F.when(F.col("_hw").isin(*MAJOR_ROADS), F.col("_len")).otherwise(F.lit(0.0))).alias("roads_major_len_m_sum"),
        *class_aggs,
        F.avg("lanes").alias("lanes_avg"),
        _pct(F.col("lanes").cast("double"), 0.5, approx).alias("lanes_p50"),
        F.avg(speed).alias("maxspeed_kph_avg"),
        _pct(speed, 0.5, approx).alias("maxspeed_kph_p50"),
        _pct(speed, 0.9, approx).alias("maxspeed_kph_p90"),
        (F.count_if(F.col("oneway")) / F.count(F.lit(1))).alias("oneway_share"),
        (F.count_if(F.col("lit")) / F.count(F.lit(1))).alias("lit_share"),
        F.count_if(F.col("bridge")).alias("bridge_cnt"),
        F.count_if(F.col("tunnel")).alias("tunnel_cnt"),
        F.max("load_ts").alias("last_load_ts"),
        F.lit(True).alias("has_roads"),
    )
    zero = ["road_segments_cnt", "roads_len_m_sum", "roads_major_len_m_sum"]
    if with_classes:
        zero += [f"{c}_length_m_sum" for c in ROAD_CLASSES] + ["bridge_cnt", "tunnel_cnt"]
    out = cells.join(agg, keys, "left")
    for c in zero:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(agg.schema[c].dataType)))
    out = out.withColumn("has_roads", F.coalesce(F.col("has_roads"), F.lit(False)))
    cols = [*keys, *CELL_COLUMNS, "has_roads", "road_segments_cnt", "roads_len_m_sum", "roads_major_len_m_sum"]
    if with_classes:
        cols += [f"{c}_length_m_sum" for c in ROAD_CLASSES]
    cols += ["lanes_avg", "lanes_p50", "maxspeed_kph_avg", "maxspeed_kph_p50", "maxspeed_kph_p90",
             "oneway_share", "lit_share"]
    if with_classes:
        cols += ["bridge_cnt", "tunnel_cnt",
                 per_km2(F.col("road_segments_cnt")).alias("road_segments_per_km2"),
                 per_km2(F.col("roads_len_m_sum")).alias("roads_len_m_per_km2"),
                 per_km2(F.col("roads_major_len_m_sum")).alias("roads_major_len_m_per_km2")]
    cols += [F.lit(f"road_segments_to_h3_r{res}").alias("road_method"), "last_load_ts"]
    return out.select(*cols)


# Point POI themes: theme -> lower-cased poi types.
POI_THEMES = {
    "parking": ["parking", "parking_entrance", "bicycle_parking"],
    "mobility_services": ["fuel", "charging_station", "car_wash", "car_rental", "car_sharing", "parking_space"],
    "retail_core": ["supermarket", "convenience", "mall", "department_store", "hardware", "doityourself"],
    "food": ["restaurant", "fast_food", "cafe", "bar", "pub"],
    "lodging": ["hotel", "motel", "hostel", "guest_house", "apartments"],
    "health": ["hospital", "clinic", "doctors", "pharmacy"],
}


def poi_point_features(points: DataFrame, cells: DataFrame, res: int) -> DataFrame:
    """Dense point-of-interest counts per cell by class and theme, with densities."""
    from hexsite.operators.entities import POI_POINT_CLASSES

    p = with_cell(points, res)
    keys = key_cols(res)
    agg = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("poi_points_cnt"),
        F.count_distinct("poi_class").alias("poi_classes_cnt"),
        F.count_distinct("poi_type").alias("poi_types_cnt"),
        *[F.count_if(F.col("poi_class") == c).alias(f"{c}_cnt") for c in POI_POINT_CLASSES],
        *[F.count_if(F.col("poi_type").isin(*v)).alias(f"{t}_cnt") for t, v in POI_THEMES.items()],
        F.max("load_ts").alias("last_load_ts"),
    )
    counts = ["poi_points_cnt", "poi_classes_cnt", "poi_types_cnt",
              *[f"{c}_cnt" for c in POI_POINT_CLASSES], *[f"{t}_cnt" for t in POI_THEMES]]
    out = cells.join(agg, keys, "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return out.select(
        *keys, *CELL_COLUMNS, *counts,
        per_km2(F.col("poi_points_cnt")).alias("poi_points_per_km2"),
        per_km2(F.col("parking_cnt")).alias("parking_per_km2"),
        per_km2(F.col("mobility_services_cnt")).alias("mobility_services_per_km2"),
        "last_load_ts",
    )


def poi_area_counts(areas: DataFrame, cells: DataFrame, res: int) -> DataFrame:
    """Dense counts of POI polygons per cell by class, each counted once in its centroid's cell."""
    from hexsite.operators.entities import POI_AREA_CLASSES

    a = with_cell(areas, res)
    keys = key_cols(res)
    agg = a.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("poi_areas_cnt"),
        *[F.count_if(F.col("poi_class") == c).alias(f"{c}_areas_cnt") for c in POI_AREA_CLASSES],
        F.max("load_ts").alias("last_load_ts"),
    )
    counts = ["poi_areas_cnt", *[f"{c}_areas_cnt" for c in POI_AREA_CLASSES]]
    out = cells.join(agg, keys, "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    dens = [c for c in POI_AREA_CLASSES if c not in ("building", "landuse")]
    return out.select(
        *keys, *CELL_COLUMNS, *counts,
        per_km2(F.col("poi_areas_cnt")).alias("poi_areas_per_km2"),
        *[per_km2(F.col(f"{c}_areas_cnt")).alias(f"{c}_areas_per_km2") for c in dens],
        "last_load_ts",
    )


STATION_LIKE = ["station", "halt", "tram_stop", "subway_entrance"]
STOP_LIKE = ["bus_stop", "platform"]


def transit_point_features(points: DataFrame, cells: DataFrame, res: int) -> DataFrame:
    """Dense public-transport point counts per cell: by class, station-like, stop-like, shares, densities."""
    p = with_cell(points, res)
    keys = key_cols(res)
    pt = F.lower(F.col("poi_type"))
    agg = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transit_points_cnt"),
        F.count_if(F.col("poi_class") == "transport").alias("transport_points_cnt"),
        F.count_if(F.col("poi_class") == "amenity").alias("amenity_points_cnt"),
        F.count_if(F.col("poi_class") == "emergency").alias("emergency_points_cnt"),
        F.count_if(pt.isin(*STATION_LIKE)).alias("station_like_cnt"),
        F.count_if(pt.isin(*STOP_LIKE)).alias("stop_like_cnt"),
        F.max("load_ts").alias("last_load_ts"),
    )
    counts = ["transit_points_cnt", "transport_points_cnt", "amenity_points_cnt", "emergency_points_cnt",
              "station_like_cnt", "stop_like_cnt"]
    out = cells.join(agg, keys, "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    n = F.col("transit_points_cnt")
    return out.select(
        *keys, *CELL_COLUMNS, *counts,
        share_of(F.col("transport_points_cnt"), n).alias("transport_points_share"),
        share_of(F.col("emergency_points_cnt"), n).alias("emergency_points_share"),
        per_km2(n).alias("transit_points_per_km2"),
        per_km2(F.col("transport_points_cnt")).alias("transport_points_per_km2"),
        (n > 0).alias("has_transit_points"),
        "last_load_ts",
    )


def _side_region():
    return F.when(F.count_distinct("region") == 1, F.max("region"))


def transit_network_features(points: DataFrame, lines: DataFrame, cells: DataFrame, res: int) -> DataFrame:
    """Dense transit points and line length per (country, cell), with a region rule across both sides."""
    c = cell_col(res)
    pts = with_cell(points, res).groupBy("region_code", c).agg(
        F.count(F.lit(1)).alias("transit_points_cnt"), _side_region().alias("_pr"),
        F.max("load_ts").alias("_pts_ts"))
    lns = with_cell(lines.withColumn("_len", F.col("geom.length_m")), res).groupBy("region_code", c).agg(
        F.sum("_len").alias("transit_lines_len_m_sum"), _side_region().alias("_lr"),
        F.max("load_ts").alias("_lns_ts"))
    dim = cells.groupBy("region_code", c).agg(*[F.min(x).alias(x) for x in CELL_COLUMNS])
    out = dim.join(pts, ["region_code", c], "left").join(lns, ["region_code", c], "left")
    region = (F.when(F.col("_pr").isNotNull() & F.col("_lr").isNotNull(),
                     F.when(F.col("_pr") == F.col("_lr"), F.col("_pr")))
              .otherwise(F.coalesce(F.col("_pr"), F.col("_lr"))))
    npts = F.coalesce(F.col("transit_points_cnt"), F.lit(0).cast("bigint"))
    nlen = F.coalesce(F.col("transit_lines_len_m_sum"), F.lit(0.0))
    return out.select(
        "region_code", region.alias("region"), c, *CELL_COLUMNS,
        npts.alias("transit_points_cnt"), nlen.alias("transit_lines_len_m_sum"),
        per_km2(npts).alias("transit_points_per_km2"),
        per_km2(nlen).alias("transit_lines_m_per_km2"),
        ((npts > 0) | (nlen > 0)).alias("has_transit"),
        F.greatest(F.col("_pts_ts"), F.col("_lns_ts")).alias("last_load_ts"),
    )


def urbanisation_features(lau: DataFrame, cells: DataFrame, res: int) -> DataFrame:
    """Dense degree of urbanisation of the municipality holding each cell centre (same region)."""
    from hexsite.functions.cells import cell_shape

    keys = key_cols(res)
    centres = cells.select(*keys).withColumn("_s", cell_shape(F.col(cell_col(res)), res)).select(
        *keys, F.col("_s.center_lng").alias("_lon"), F.col("_s.center_lat").alias("_lat"))
    polys = lau.select(F.col("geom_wkt_4326").alias("_poly"), F.col("region_code").alias("_rc"),
                       F.col("region").alias("_rg"), "year", "lau_id", "lau_name", "degurba",
                       F.col("load_ts").alias("_lts"))
    m = point_in_polygon_join(centres, polys, "_lon", "_lat", "_poly", how="inner")
    m = m.filter((F.col("_rc") == F.col("region_code")) & (F.col("_rg") == F.col("region")))
    w = Window.partitionBy(*keys).orderBy(F.col("year").desc_nulls_last(), F.col("_lts").desc_nulls_last(),
                                          F.col("lau_id").asc_nulls_last())
    best = m.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        *keys, "year", "lau_id", "lau_name", "degurba", "_lts")
    out = cells.join(best, keys, "left")
    def one(v):
        return F.when(F.col("degurba") == v, F.lit(1)).otherwise(F.lit(0))

    return out.select(
        *keys, *CELL_COLUMNS, "year", "lau_id", "lau_name", "degurba",
        one(1).alias("degurba_1_city"), one(2).alias("degurba_2_towns_suburbs"), one(3).alias("degurba_3_rural"),
        F.col("_lts").alias("last_load_ts"),
    )


def charger_supply(chargers: DataFrame, res: int) -> DataFrame:
    """Charger and socket counts per cell holding at least one charger (no population needed)."""
    keys = key_cols(res)
    c = with_cell(chargers, res).dropna(subset=["region_code", "region"])
    return c.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("chargers_cnt"),
        F.sum("total_sockets_cnt").cast("bigint").alias("sockets_cnt_sum"),
        F.count_if(F.col("has_dc")).alias("chargers_dc_cnt"),
        F.count_if(F.col("has_ac")).alias("chargers_ac_cnt"),
        F.max("load_ts").alias("last_load_ts"),
    ).filter(F.col(cell_col(res)).isNotNull())
