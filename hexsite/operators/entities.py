"""Cleaned map, census and municipality entities ("silver" tables).

Every OSM entity parses its tags and geometry, keeps the rows that pass its
filters and only then keeps the latest load per key, so an older good row
outlives a newer unreadable one.  Each job is one narrow projection plus one
shuffle on its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexsite.functions.cells import cell_of, placed_geometry
from hexsite.functions.dedup import latest_load_order, latest_per_key
from hexsite.functions.geometry import ingest_geometry, polygon_contains
from hexsite.functions.tags import (blank_to_null, is_yes, null_if_missing, once, parse_tags, tag,
                                    trim_blank_to_null, whole_number, with_class, yes_no)
from hexsite.operators.spatial import point_in_polygon_join


def prepare_osm(raw: DataFrame, placed: bool = False) -> DataFrame:
    """Add parsed ``tags``, the readable geometry ``geom`` and the region columns; keep raw columns.

    With ``placed`` the geometry also names the cells of its centroid.
    """
    # Filters on a generated column stay above it. On a plain one they would parse the tags a second time.
    tags = F.inline(F.array(F.struct(parse_tags(F.col("other_tags")).alias("tags"))))
    return (raw.select("*", tags)
            .withColumn("geom", (placed_geometry if placed else ingest_geometry)(F.col("geom_wkt")))
            .withColumn("region_code", F.lower(F.col("country")))
            .withColumn("region", trim_blank_to_null(F.col("region"))))


def _dedup(df: DataFrame, keys, raw_cols) -> DataFrame:
    return latest_per_key(df, keys, latest_load_order(), tiebreak=list(raw_cols))


def _latest(df: DataFrame, keys, raw_cols, columns, keep) -> DataFrame:
    """``columns`` of the latest row per ``keys``; of these only ``keep``, if given, which needs the geometry.

    The rows of one feature in one load are copies, so with ``keep`` its ids
    settle ties, and only the columns kept are worked out, shuffled and sorted.
    """
    if keep is None:
        return _dedup(df, keys, raw_cols).select(*columns)
    narrow = df.select(*columns).withColumn("geom", F.col("geom").dropFields("wkt", "is_valid"))
    ids = [c for c in ("osm_id", "osm_way_id") if c in raw_cols]
    return latest_per_key(narrow, keys, latest_load_order(), tiebreak=ids).select(*keep)


_LIN = ["region_code", "region", "source_file", "load_ts"]


def admin_areas(raw: DataFrame) -> DataFrame:
    """Administrative boundaries, one latest row per ``osm_id``, typed population and tags."""
    raw_cols = raw.columns
    df = prepare_osm(raw).filter(F.col("osm_id").isNotNull() & F.col("geom.kind").isNotNull())
    df = _dedup(df, ["osm_id"], raw_cols)
    t = F.col("tags")
    return df.select(
        F.concat(F.lit("A"), F.col("osm_id")).alias("feature_id"),
        "osm_id",
        blank_to_null(F.col("name")).alias("name"),
        tag(t, "name:en").alias("name_en"),
        F.col("admin_level").try_cast("int").alias("admin_level"),
        "boundary",
        whole_number(tag(t, "population"), "bigint").alias("population"),
        F.try_to_date(tag(t, "population:date"), "yyyy-MM-dd").alias("population_date"),
        "type",
        F.col("tags"),
        F.col("other_tags").alias("other_tags_raw"),
        F.col("geom.wkt").alias("geom_wkt_4326"),
        *_LIN,
    )


def level4_areas(admin: DataFrame) -> DataFrame:
    """Level-4 administrative areas (``admin_level = 4`` and ``boundary = 'administrative'``)."""
    return admin.filter((F.col("admin_level") == 4) & (F.col("boundary") == "administrative"))


def ev_chargers(raw: DataFrame, keep_geometry: bool = False) -> DataFrame:
    """Mapped charging stations: one latest row per ``osm_id`` with socket counts and AC/DC flags."""
    raw_cols = raw.columns
    df = prepare_osm(raw, keep_geometry)
    df = df.filter(F.col("osm_id").isNotNull()
                   & (F.lower(tag(F.col("tags"), "amenity")) == "charging_station")
                   & F.col("geom.kind").isNotNull())
    df = _dedup(df, ["osm_id"], raw_cols)
    t = F.col("tags")
    t2 = whole_number(tag(t, "socket:type2"))
    ch = whole_number(tag(t, "socket:chademo"))
    cc = whole_number(tag(t, "socket:type2_combo"))
    z = F.lit(0)
    return df.select(
        F.concat(F.lit("N"), F.col("osm_id")).alias("feature_id"),
        "osm_id",
        blank_to_null(F.col("name")).alias("name"),
        tag(t, "name:en").alias("name_en"),
        tag(t, "amenity").alias("amenity"),
        tag(t, "operator").alias("operator"),
        yes_no(tag(t, "fee")).alias("fee_bool"),
        whole_number(tag(t, "capacity")).alias("capacity"),
        t2.alias("socket_type2_cnt"),
        ch.alias("socket_chademo_cnt"),
        cc.alias("socket_type2_combo_cnt"),
        (F.coalesce(t2, z) + F.coalesce(ch, z) + F.coalesce(cc, z)).cast("int").alias("total_sockets_cnt"),
        F.when(F.coalesce(ch, z) + F.coalesce(cc, z) > 0, F.lit(True)).alias("has_dc"),
        F.when(F.coalesce(t2, z) > 0, F.lit(True)).alias("has_ac"),
        tag(t, "ref:EU:EVSE").alias("ref_eu_evse"),
        tag(t, "ref:EU:EVSE:pool").alias("ref_eu_evse_pool"),
        F.col("geom.wkt").alias("geom_wkt_4326"),
        *_LIN, *([F.col("geom")] if keep_geometry else []),
    )


# Point-of-interest classes, in priority order.
POI_POINT_CLASSES = ["amenity", "shop", "tourism", "leisure", "office", "craft", "man_made", "emergency",
                     "public_transport", "railway", "highway", "place"]
# Polygon POI classes, in priority order (a native column beats its tag).
POI_AREA_CLASSES = ["amenity", "shop", "tourism", "office", "leisure", "sport", "building", "landuse"]
# Activity-place classes, in priority order (a native column beats its tag).
ACTIVITY_CLASSES = ["amenity", "shop", "office", "tourism", "leisure", "sport", "craft", "building"]


def poi_points(raw: DataFrame, keep_geometry: bool = False, keep: Sequence[str] | None = None) -> DataFrame:
    """Point POIs: class by tag priority, lower-cased type, address; latest per region and node."""
    raw_cols = raw.columns
    df = prepare_osm(raw, keep_geometry)
    df = with_class(df, POI_POINT_CLASSES, "poi_class", "poi_type").withColumn("poi_type", F.lower("poi_type"))
    df = df.filter(F.col("osm_id").isNotNull() & F.col("geom.kind").isNotNull()
                   & F.col("poi_class").isNotNull() & F.col("region").isNotNull())
    t = F.col("tags")
    columns = [
        F.concat(F.lit("N"), F.col("osm_id")).alias("feature_id"),
        "osm_id",
        blank_to_null(F.col("name")).alias("name"),
        "poi_class", "poi_type",
        tag(t, "addr:housenumber").alias("addr_housenumber"),
        tag(t, "addr:street").alias("addr_street"),
        tag(t, "addr:postcode").alias("addr_postcode"),
        F.coalesce(tag(t, "addr:city"), tag(t, "addr:place")).alias("addr_city_or_place"),
        "tags",
        F.col("other_tags").alias("other_tags_raw"),
        F.col("geom.wkt").alias("geom_wkt_4326"),
        *_LIN, *([F.col("geom")] if keep_geometry else []),
    ]
    return _latest(df, ["region_code", "region", "osm_id"], raw_cols, columns, keep)


def poi_areas(raw: DataFrame, keep_geometry: bool = False, keep: Sequence[str] | None = None) -> DataFrame:
    """POI polygons: id from relation or way, class by priority, geodesic area; latest per country and feature."""
    raw_cols = raw.columns
    df = prepare_osm(raw, keep_geometry)
    fid = F.when(F.col("osm_id").isNotNull() & (F.col("osm_id") != ""), F.col("osm_id")) \
        .otherwise(F.concat(F.lit("W"), F.col("osm_way_id")))
    df = with_class(df, POI_AREA_CLASSES, "poi_class", "poi_type", use_columns=True).withColumn("feature_id", fid)
    df = df.filter(F.col("feature_id").isNotNull() & F.col("poi_class").isNotNull()
                   & F.col("geom.kind").isNotNull() & (F.trim(F.col("region_code")) != ""))
    extra = [F.col("geom")] if keep_geometry else []
    columns = [
        "feature_id", "osm_id", "osm_way_id",
        blank_to_null(F.col("name")).alias("name"),
        "poi_class", "poi_type",
        F.col("geom.area_m2").alias("area_m2"),
        "tags",
        F.col("other_tags").alias("other_tags_raw"),
        F.col("geom.wkt").alias("geom_wkt_4326"),
        *_LIN, *extra,
    ]
    return _latest(df, ["region_code", "feature_id"], raw_cols, columns, keep)


def transit_points(raw: DataFrame, keep_geometry: bool = False, keep: Sequence[str] | None = None) -> DataFrame:
    """Public-transport points classed transport, amenity or emergency; latest per node."""
    raw_cols = raw.columns
    df = prepare_osm(raw, keep_geometry)
    t = F.col("tags")
    transport = lambda t: (tag(t, "public_transport").isNotNull() | tag(t, "railway").isNotNull()
                           | F.lower(tag(t, "highway")).isin("bus_stop", "platform"))
    cls = once(t, lambda t: F.when(transport(t), F.lit("transport"))
               .when(tag(t, "amenity").isNotNull(), F.lit("amenity"))
               .when(tag(t, "emergency").isNotNull(), F.lit("emergency")))
    ptype = F.coalesce(*[tag(t, k) for k in ["public_transport", "railway", "highway", "amenity", "emergency"]])
    df = df.withColumn("poi_class", cls).withColumn("poi_type", ptype)
    df = df.filter(F.col("osm_id").isNotNull() & F.col("geom.kind").isNotNull() & F.col("poi_class").isNotNull())
    extra = [F.col("geom")] if keep_geometry else []
    columns = [
        F.concat(F.lit("N"), F.col("osm_id")).alias("feature_id"),
        "osm_id",
        F.coalesce(blank_to_null(F.col("name")), tag(F.col("tags"), "name")).alias("name"),
        "poi_class", "poi_type",
        F.col("geom.wkt").alias("geom_wkt_4326"),
        *_LIN, *extra,
    ]
    return _latest(df, ["osm_id"], raw_cols, columns, keep)


def transit_lines(raw: DataFrame, keep_geometry: bool = False, keep: Sequence[str] | None = None) -> DataFrame:
    """Rail, water and aerial lines classed by the first of railway, waterway, aerialway; latest per way."""
    raw_cols = raw.columns
    df = prepare_osm(raw, keep_geometry)
    df = with_class(df, ["railway", "waterway", "aerialway"], "line_class", "line_type", use_columns=True)
    df = df.filter(F.col("osm_id").isNotNull() & F.col("geom.kind").isNotNull() & F.col("line_class").isNotNull())
    extra = [F.col("geom")] if keep_geometry else []
    columns = [
        F.concat(F.lit("W"), F.col("osm_id")).alias("feature_id"),
        "osm_id", "line_class", "line_type",
        F.col("geom.wkt").alias("geom_wkt_4326"),
        *_LIN, *extra,
    ]
    return _latest(df, ["osm_id"], raw_cols, columns, keep)


def activity_places(raw: DataFrame, keep_geometry: bool = False, keep: Sequence[str] | None = None) -> DataFrame:
    """Buildings and activity places: class by priority, levels, operator; latest per region and feature."""
    raw_cols = raw.columns
    df = prepare_osm(raw, keep_geometry)
    osm_id = trim_blank_to_null(F.col("osm_id"))
    way_id = trim_blank_to_null(F.col("osm_way_id"))
    df = df.withColumn("osm_id", osm_id).withColumn("osm_way_id", way_id)
    fid = F.coalesce(F.concat(F.lit("N"), F.col("osm_id")), F.concat(F.lit("W"), F.col("osm_way_id")))
    t = F.col("tags")
    df = (with_class(df, ACTIVITY_CLASSES, "activity_class", "activity_type_lc", use_columns=True)
          .withColumn("feature_id", fid).withColumn("activity_type_lc", F.lower("activity_type_lc")))
    df = df.filter(F.col("feature_id").isNotNull() & F.col("activity_class").isNotNull()
                   & F.col("geom.kind").isNotNull() & (F.trim(F.col("region_code")) != "")
                   & F.col("region").isNotNull())
    extra = [F.col("geom")] if keep_geometry else []
    columns = [
        "feature_id", "osm_id", "osm_way_id",
        blank_to_null(F.col("name")).alias("name"),
        tag(t, "name:en").alias("name_en"),
        "activity_class", "activity_type_lc",
        F.lower(F.coalesce(F.col("building"), tag(t, "building"))).alias("building_type"),
        F.greatest(F.lit(1), F.coalesce(whole_number(tag(t, "building:levels")), F.lit(1))).alias("building_levels"),
        F.coalesce(tag(t, "operator"), tag(t, "network"), tag(t, "brand")).alias("operator_name"),
        tag(t, "opening_hours").alias("opening_hours"),
        "tags",
        F.col("other_tags").alias("other_tags_raw"),
        F.col("geom.wkt").alias("geom_wkt_4326"),
        *_LIN, *extra,
    ]
    return _latest(df, ["region_code", "region", "feature_id"], raw_cols, columns, keep)


# Road classes that are not for motor traffic, and service roads and access values to drop.
NON_DRIVABLE_HIGHWAYS = ["footway", "path", "steps", "corridor", "bridleway", "cycleway", "pedestrian"]
DROPPED_SERVICE = ["driveway", "parking_aisle", "alley", "emergency_access", "private"]
DROPPED_ACCESS = ["no", "private"]


def road_segments(raw: DataFrame, keep_geometry: bool = False, keep: Sequence[str] | None = None) -> DataFrame:
    """Drivable roads with parsed speed, lanes, layer and flags; latest per way."""
    raw_cols = raw.columns
    df = prepare_osm(raw, keep_geometry)
    t = F.col("tags")
    access = lambda t: F.coalesce(tag(t, "motorcar"), tag(t, "motor_vehicle"), tag(t, "vehicle"), tag(t, "access"))
    hw = F.lower(F.col("highway"))
    df = df.withColumn("access_raw", access(t))
    drop = once(t, lambda t: hw.isin(*NON_DRIVABLE_HIGHWAYS)
                | ((hw == "service") & F.coalesce(F.lower(tag(t, "service")).isin(*DROPPED_SERVICE), F.lit(False)))
                | F.coalesce(F.lower(access(t)).isin(*DROPPED_ACCESS), F.lit(False)))
    df = df.filter(F.col("osm_id").isNotNull() & F.col("geom.kind").isNotNull()
                   & F.col("highway").isNotNull() & ~drop)
    layer_txt = tag(t, "layer")
    maxspeed = tag(t, "maxspeed")
    digits = F.regexp_substr(maxspeed, F.lit(r"\d+")).try_cast("decimal(20,0)")
    kph = F.when(F.lower(maxspeed).contains("mph"), digits * F.lit(1.60934).cast("decimal(6,5)")).otherwise(digits)
    extra = [F.col("geom")] if keep_geometry else []
    columns = [
        F.concat(F.lit("W"), F.col("osm_id")).alias("feature_id"),
        "osm_id",
        blank_to_null(F.col("name")).alias("name"),
        "highway",
        tag(t, "ref").alias("ref"),
        tag(t, "service").alias("service"),
        "access_raw",
        is_yes(tag(t, "oneway")).alias("oneway"),
        tag(t, "oneway").alias("oneway_raw"),
        whole_number(tag(t, "lanes")).alias("lanes"),
        tag(t, "surface").alias("surface"),
        is_yes(tag(t, "lit")).alias("lit"),
        is_yes(tag(t, "bridge")).alias("bridge"),
        is_yes(tag(t, "tunnel")).alias("tunnel"),
        F.coalesce(whole_number(layer_txt),
                   whole_number(F.regexp_substr(layer_txt, F.lit(r"^-?\d+"))), F.lit(0)).alias("layer"),
        maxspeed.alias("maxspeed_raw"),
        kph.try_cast("decimal(10,2)").alias("maxspeed_kph"),
        F.col("geom.wkt").alias("geom_wkt_4326"),
        *_LIN, *extra,
    ]
    return _latest(df, ["osm_id"], raw_cols, columns, keep)


def lau_degurba(lau: DataFrame, admin: DataFrame) -> DataFrame:
    """Municipalities with urbanisation class per year and the level-4 region holding each centroid.

    The latest version per (country, id, year) is chosen first and only then
    dropped if its WKT is unreadable, so a broken newest version removes the
    municipality for that year.  A centroid in several level-4 areas gives one
    row per area; none gives NULL region columns.
    """
    raw_cols = lau.columns
    df = lau.filter(F.col("cntr_code").isNotNull() & F.col("lau_id").isNotNull()
                    & F.col("year").isNotNull() & F.col("geom_wkt").isNotNull())
    df = latest_per_key(df, ["cntr_code", "lau_id", "year"], latest_load_order(), tiebreak=raw_cols)
    df = df.withColumn("geom", ingest_geometry(F.col("geom_wkt"), validity=True)).filter(F.col("geom.kind").isNotNull())
    df = df.select(
        F.concat(F.lit("LAU:"), F.col("cntr_code"), F.lit(":"), F.col("lau_id"), F.lit(":"), F.col("year"))
        .alias("feature_id"),
        "gisco_id", "cntr_code", "lau_id", "lau_name",
        F.col("dgurba").alias("degurba"),
        F.col("fid").cast("decimal(38,0)").alias("fid"),
        "year",
        F.col("geom.is_valid").alias("is_valid"),
        F.col("geom.wkt").alias("geom_wkt_4326"),
        "source_file", "load_ts",
        F.col("geom.cen_lon").alias("_lon"), F.col("geom.cen_lat").alias("_lat"),
    )
    areas = level4_areas(admin).select(F.col("geom_wkt_4326").alias("_poly"), "region_code", "region")
    joined = point_in_polygon_join(df, areas, "_lon", "_lat", "_poly", how="left", point_key=["feature_id"])
    return joined.select(
        "feature_id", "gisco_id", "cntr_code", "lau_id", "lau_name", "degurba", "fid", "year", "is_valid",
        "geom_wkt_4326", "region_code", "region", "source_file", "load_ts")


CENSUS_MEASURES = {"t": "pop_total", "m": "pop_male", "f": "pop_female", "y_lt15": "pop_age_lt15",
                   "y_1564": "pop_age_1564", "y_ge65": "pop_age_ge65", "emp": "emp_total"}


def census_grid_admin4(grid: DataFrame, admin: DataFrame, cell_res: int = 10) -> DataFrame:
    """1 km census squares with -9999 as NULL, kept when their centroid lies in a level-4 area.

    One latest row per square (ties: smallest level-4 id), indexed to the
    fine cell of its centroid.
    """
    df = grid.select(
        F.col("grd_id").alias("grid_id"),
        *[null_if_missing(F.col(src)).alias(dst) for src, dst in CENSUS_MEASURES.items()],
        "land_surface",
        null_if_missing(F.col("populated")).alias("populated"),
        ingest_geometry(F.col("geom_wkt")).alias("geom"),
        "source_file", "load_ts",
    ).filter(F.col("pop_total").isNotNull() & F.col("geom.kind").isNotNull())
    df = df.withColumn("_lon", F.col("geom.cen_lon")).withColumn("_lat", F.col("geom.cen_lat"))
    areas = level4_areas(admin).select(
        F.col("geom_wkt_4326").alias("_poly"), F.col("osm_id").alias("admin4_osm_id"),
        F.col("name").alias("admin4_name"), F.col("region_code").alias("admin4_region_code"))
    joined = point_in_polygon_join(df, areas, "_lon", "_lat", "_poly", point_key=["grid_id", "load_ts", "_lon", "_lat"])
    joined = latest_per_key(joined, ["grid_id"], latest_load_order(), tiebreak=["admin4_osm_id"])
    return joined.select(
        "grid_id", *CENSUS_MEASURES.values(), "land_surface", "populated",
        "admin4_osm_id", "admin4_name", "admin4_region_code",
        F.col("geom.wkt").alias("cell_wkt_4326"),
        cell_of(F.col("_lat"), F.col("_lon"), cell_res).alias(f"h3_r{cell_res}"),
        "source_file", "load_ts",
    )


__all__ = ["admin_areas", "ev_chargers", "poi_points", "poi_areas", "transit_points", "transit_lines",
           "activity_places", "road_segments", "lau_degurba", "census_grid_admin4", "prepare_osm",
           "level4_areas", "polygon_contains"]
