"""Provider rows that cannot be landed, with every rule they break."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARANTINE_COLUMNS = ["source_table", "provider_id", "event_ts", "broken_rules", "raw_json"]
_COUNTS = ["total", "available", "occupied", "reserved", "unknown", "out_of_service"]
_FAULTS = {
    "missing": lambda name: F.col(name).isNull(),
    "negative": lambda name: F.col(name) < 0,
    "out of range": lambda name: F.abs(name) > (90 if name.endswith("lat") else 180),
}

# The rules of each delivery in the order of its columns.
STATION_RULES = [(c, "missing") for c in ["provider_poi_id", "lat", "lon", "updated_at"]]
AVAILABILITY_RULES = [*((c, "missing") for c in ["charging_availability_id", "snapshot_ts", "connector_type"]),
                      *((c, "negative") for c in ["power_kw", *_COUNTS])]
TRAFFIC_RULES = [*((c, "out of range") for c in ["request_point_lat", "request_point_lon"]),
                 *((c, "negative") for c in ["current_speed", "free_flow_speed", "current_travel_time",
                                             "free_flow_travel_time"])]


def broken_rules(rules: Iterable[tuple[str, str]]) -> Column:
    """The broken rules of a row joined by a comma, empty when it breaks none."""
    return F.concat_ws(", ", *(F.when(_FAULTS[fault](name), F.lit(f"{name} {fault}")) for name, fault in rules))


def rejected(delivery: DataFrame, source: str, provider_id: str, event_ts: str, raw_json: str, rules) -> DataFrame:
    """Rows of ``delivery`` that break a rule, in the form of the quarantine table."""
    return delivery.select(F.lit(source).alias("source_table"), F.col(provider_id).alias("provider_id"),
                           F.col(event_ts).alias("event_ts"), broken_rules(rules).alias("broken_rules"),
                           F.col(raw_json).alias("raw_json")).where("broken_rules <> ''")


def provider_quarantine(stations: DataFrame, availability: DataFrame, traffic: DataFrame,
                        existing: DataFrame | None = None) -> DataFrame:
    """The quarantine table after these deliveries; a delivery that comes again adds nothing."""
    rows = (rejected(stations, "ev_stations", "provider_poi_id", "updated_at", "raw_poi_json", STATION_RULES)
            .unionByName(rejected(availability, "ev_availability", "charging_availability_id", "snapshot_ts",
                                  "raw_avail_json", AVAILABILITY_RULES))
            .unionByName(rejected(traffic, "traffic_snapshots", "road_feature_id", "snapshot_ts", "raw_json",
                                  TRAFFIC_RULES)))
    return (rows if existing is None else rows.unionByName(existing)).distinct()
