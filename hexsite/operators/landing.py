"""Landing of provider deliveries that feed or follow the ranking: station matches and traffic.

A delivery is conformed to the landing schema (absent columns become typed
NULLs, raw JSON becomes a variant) and appended; re-landing a delivery adds
nothing because rows already present by key are skipped.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexsite.functions.cells import cell_of
from hexsite.functions.dedup import latest_per_key
from hexsite.operators.quarantine import TRAFFIC_RULES, broken_rules

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(),
                     T.TimestampNTZType())
V = T.VariantType()

STATION_MATCH_COLUMNS = [
    ("region_code", S), ("region", S), ("h3_r7", S), ("query_lat", D), ("query_lon", D), ("radius_m", L),
    ("provider_poi_id", S), ("dist_m", D), ("score", D), ("rank_by_dist", L), ("load_ts", TS),
    ("raw_search_json", V)]
STATION_MATCH_KEY = ["h3_r7", "provider_poi_id", "load_ts"]

TRAFFIC_COLUMNS = [
    ("run_id", S), ("snapshot_ts", TS), ("request_point_key", S), ("request_point_lat", D),
    ("request_point_lon", D), ("provider_zoom", I), ("provider_version", S), ("region_code", S), ("region", S),
    ("h3_r7", S), ("degurba", I), ("macro_score", D), ("traffic_scope", S), ("near_ev_station", B),
    ("ev_station_id", S), ("road_feature_id", S), ("road_osm_id", S), ("highway", S), ("maxspeed_kph", D),
    ("lanes", D), ("road_len_m", D), ("road_centroid_wkt_4326", S), ("frc", S), ("current_speed", I),
    ("free_flow_speed", I), ("current_travel_time", I), ("free_flow_travel_time", I), ("confidence", D),
    ("road_closure", B), ("segment_linestring_wkt_4326", S), ("segment_coords_json", V), ("speed_ratio", D),
    ("delay_sec", I), ("delay_ratio", D), ("http_status", I), ("error_message", S), ("raw_json", V)]
TRAFFIC_KEY = ["run_id", "road_feature_id", "h3_r7", "snapshot_ts"]


def conform(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` in order with their types; absent columns are typed NULLs, JSON text becomes variant."""
    out = []
    for name, dtype in columns:
        if name not in df.columns:
            out.append(F.lit(None).cast(dtype).alias(name))
        elif isinstance(dtype, T.VariantType):
            src = df.schema[name].dataType
            col = F.col(name) if isinstance(src, T.VariantType) else F.try_parse_json(F.col(name).cast("string"))
            out.append(col.alias(name))
        else:
            out.append(F.col(name).try_cast(dtype).alias(name))
    return df.select(*out)


def _append_new(delivery: DataFrame, existing: DataFrame | None, columns, key) -> DataFrame:
    """One row per key, of differing ones the smallest, without those in ``existing``; nulls in a key are equal."""
    d = conform(latest_per_key(delivery, [k for k in key if k in delivery.columns], [], [
        f.name for f in delivery.schema if isinstance(f.dataType, T.AtomicType) and f.name not in key]), columns)
    if existing is None:
        return d
    landed = existing.select(*(F.col(k).alias(f"landed_{k}") for k in key))
    return d.join(landed, reduce(and_, (d[k].eqNullSafe(landed[f"landed_{k}"]) for k in key)), "left_anti")


def station_matches(answers: DataFrame) -> DataFrame:
    """Stations found by the provider's searches, with the coarse cell of the search point and the rank by distance.

    An answer without a station matches nothing and is left out.  Rows equal
    in search, station and time are one match; a missing or negative distance
    is unknown and ranks last.
    """
    search = ["query_lat", "query_lon", "radius_m", "load_ts"]
    found = latest_per_key(answers.where(F.col("provider_poi_id").isNotNull()), [*search, "provider_poi_id"], [])
    nearest = Window.partitionBy(*search).orderBy(F.col("dist_m").asc_nulls_last(), "provider_poi_id")
    return (found.withColumn("region_code", F.upper("region_code"))
            .withColumn("dist_m", F.when(F.col("dist_m") >= 0, F.col("dist_m")))
            .withColumn("h3_r7", cell_of(F.col("query_lat"), F.col("query_lon"), 7))
            .withColumn("rank_by_dist", F.row_number().over(nearest)))


def land_station_matches(delivery: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Rows of a station-match delivery to append: candidate cell, query point, station, distance and rank."""
    return _append_new(delivery, existing, STATION_MATCH_COLUMNS, STATION_MATCH_KEY)


def land_traffic(delivery: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Rows of a traffic-flow delivery to append, with speed ratio, delay seconds and delay ratio derived.

    Rows that break a rule of ``TRAFFIC_RULES`` are left to the quarantine.
    """
    d = delivery.where(broken_rules(r for r in TRAFFIC_RULES if r[0] in delivery.columns) == "")
    if "speed_ratio" not in d.columns:
        d = d.withColumn("speed_ratio", F.try_divide(F.col("current_speed").cast("double"),
                                                     F.col("free_flow_speed").cast("double")))
    if "delay_sec" not in d.columns:
        d = d.withColumn("delay_sec", (F.col("current_travel_time") - F.col("free_flow_travel_time")).cast("int"))
    if "delay_ratio" not in d.columns:
        d = d.withColumn("delay_ratio", F.try_divide(F.col("current_travel_time").cast("double"),
                                                     F.col("free_flow_travel_time").cast("double")))
    return _append_new(d, existing, TRAFFIC_COLUMNS, TRAFFIC_KEY)
