"""Declared schemas of the raw tables as the loaders deliver them.

Reading with a fixed ``StructType`` keeps a job's types independent of how a
particular file happened to be written and lets Spark prune columns at the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(),
                     T.TimestampNTZType())


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_LINEAGE = (("geom_wkt", S), ("country", S), ("region", S), ("source_file", S), ("load_ts", TS))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "osm_admin": _schema(("osm_id", S), ("name", S), ("admin_level", S), ("boundary", S), ("type", S),
                         ("other_tags", S), *_LINEAGE),
    "osm_charging": _schema(("osm_id", S), ("name", S), ("other_tags", S), *_LINEAGE),
    "osm_poi_points": _schema(("osm_id", S), ("name", S), ("other_tags", S), *_LINEAGE),
    "osm_poi_polygons": _schema(("osm_id", S), ("osm_way_id", S), ("name", S), ("amenity", S), ("shop", S),
                                ("tourism", S), ("office", S), ("leisure", S), ("sport", S), ("building", S),
                                ("landuse", S), ("other_tags", S), *_LINEAGE),
    "osm_pt_points": _schema(("osm_id", S), ("name", S), ("other_tags", S), *_LINEAGE),
    "osm_pt_lines": _schema(("osm_id", S), ("railway", S), ("waterway", S), ("aerialway", S),
                            ("other_tags", S), *_LINEAGE),
    "osm_roads": _schema(("osm_id", S), ("name", S), ("highway", S), ("other_tags", S), *_LINEAGE),
    "osm_buildings": _schema(("osm_id", S), ("osm_way_id", S), ("name", S), ("amenity", S), ("shop", S),
                             ("office", S), ("tourism", S), ("leisure", S), ("sport", S), ("craft", S),
                             ("building", S), ("other_tags", S), *_LINEAGE),
    "census_grid": _schema(("grd_id", S), ("t", L), ("m", L), ("f", L), ("y_lt15", L), ("y_1564", L),
                           ("y_ge65", L), ("emp", L), ("land_surface", D), ("populated", I), ("geom_wkt", S),
                           ("source_file", S), ("load_ts", TS)),
    "lau_units": _schema(("gisco_id", S), ("cntr_code", S), ("lau_id", S), ("lau_name", S), ("dgurba", I),
                         ("fid", L), ("year", S), ("geom_wkt", S), ("source_file", S), ("load_ts", TS)),
    "ev_stations": _schema(("provider_poi_id", S), ("charging_availability_id", S), ("name", S), ("brand", S),
                           ("category", S), ("country_code", S), ("country_subdivision", S),
                           ("municipality", S), ("street", S), ("street_number", S), ("postal_code", S),
                           ("freeform_address", S), ("lat", D), ("lon", D), ("connectors_static_json", S),
                           ("raw_poi_json", S), ("updated_at", TS)),
    "ev_availability": _schema(("charging_availability_id", S), ("snapshot_ts", TS), ("connector_type", S),
                               ("power_kw", D), ("total", L), ("available", L), ("occupied", L),
                               ("reserved", L), ("unknown", L), ("out_of_service", L), ("raw_avail_json", S)),
    "stat_region_outlines": _schema(("nuts_id", S), ("cntr_code", S), ("name_latn", S), ("levl_code", S),
                                    ("level", I), ("year", S), ("scale", S), ("crs", S), ("geom_wkt", S),
                                    ("source_file", S), ("load_ts", TS)),
    "vehicle_stock_series": _schema(("snapshot", S), ("dataset", S), ("freq", S), ("vehicle", S), ("unit", S),
                                    ("geo", S), ("year", I), ("value", D), ("ingest_ts", TS), ("source_file", S),
                                    ("load_ts", TS)),
    "traffic_snapshots": _schema(("run_id", S), ("snapshot_ts", TS), ("request_point_key", S),
                                 ("request_point_lat", D), ("request_point_lon", D), ("road_feature_id", S),
                                 ("road_osm_id", S), ("frc", S), ("current_speed", I), ("free_flow_speed", I),
                                 ("current_travel_time", I), ("free_flow_travel_time", I), ("confidence", D),
                                 ("road_closure", B), ("http_status", I), ("error_message", S), ("raw_json", S)),
    "station_matches": _schema(("region_code", S), ("region", S), ("query_lat", D), ("query_lon", D), ("radius_m", L),
                               ("provider_poi_id", S), ("dist_m", D), ("score", D), ("load_ts", TS), ("raw_search_json", S)),
}

# Raw map layer behind each cleaned map entity.
ENTITY_SOURCES = {
    "admin_areas": "osm_admin",
    "ev_chargers": "osm_charging",
    "poi_points": "osm_poi_points",
    "poi_areas": "osm_poi_polygons",
    "transit_points": "osm_pt_points",
    "transit_lines": "osm_pt_lines",
    "road_segments": "osm_roads",
    "activity_places": "osm_buildings",
}
