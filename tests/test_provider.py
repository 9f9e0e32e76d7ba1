"""Provider rows in quarantine and traffic beside candidate roads, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from hexsite.operators import availability as AV
from hexsite.operators import candidates as C
from hexsite.operators import landing as LD
from hexsite.operators.quarantine import provider_quarantine
from hexsite.sources.schemas import RAW_SCHEMAS

T1, T2 = dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 2)


def _rows(spark, table, *rows):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def _response(road="W1", ts=T1, now=20, free=40, seconds=20, **more):
    return {"run_id": "r1", "road_feature_id": road, "snapshot_ts": ts, "current_speed": now, "free_flow_speed": free,
            "current_travel_time": seconds, "free_flow_travel_time": 10, "road_closure": False, "raw_json": "{", **more}


def test_quarantine_names_every_broken_rule_once(spark):
    counts = dict.fromkeys(["total", "available", "occupied", "reserved", "unknown", "out_of_service"], 1)
    stations = _rows(spark, "ev_stations", {"provider_poi_id": "s", "updated_at": T1}, {"provider_poi_id": "s", "updated_at": T1},
                     {"provider_poi_id": "fine", "lat": 1.0, "lon": 2.0, "updated_at": T1})
    availability = _rows(spark, "ev_availability", {"snapshot_ts": T1, "power_kw": -1.0, **counts, "reserved": -2},
                         {"charging_availability_id": "a", "snapshot_ts": T1, "connector_type": "t", **counts})
    traffic = _rows(spark, "traffic_snapshots", _response(now=-1, request_point_lat=91.0, request_point_lon=180.0), _response())
    found = provider_quarantine(stations, availability, traffic)
    assert {(r.source_table, r.provider_id): r.broken_rules for r in found.collect()} == {
        ("ev_stations", "s"): "lat missing, lon missing",
        ("ev_availability", None): "charging_availability_id missing, connector_type missing, power_kw negative, "
                                   "reserved negative",
        ("traffic_snapshots", "W1"): "request_point_lat out of range, current_speed negative"}
    assert found.count() == provider_quarantine(stations, availability, traffic, existing=found).count() == 3


def test_traffic_of_candidate_roads(spark):
    failed = _response(ts=T2, now=None, free=None, seconds=None, road_closure=None)
    landed = LD.land_traffic(_rows(spark, "traffic_snapshots", _response(), _response(), failed,
                                   _response(ts=dt.datetime(2025, 9, 1, 1), now=40, seconds=10, road_closure=True),
                                   _response(ts=dt.datetime(2025, 9, 3), now=-5)))
    assert LD.land_traffic(_rows(spark, "traffic_snapshots", _response()), existing=landed).count() == 0
    names = ["region_code", "region", "h3_r7", "road_feature_id", "degurba", "macro_score", "traffic_scope",
             "near_ev_station", "ev_station_id", "highway"]
    roads = spark.createDataFrame([("de", "R", cell, road, 1, 0.5, "area", False, "", "primary")
                                   for cell, road in [("c1", "W1"), ("c2", "W1"), ("c1", "W2")]], names)
    rows = {(r.h3_r7, r.road_feature_id): tuple(r)[10:] for r in C.candidate_road_traffic(roads, landed).collect()}
    assert rows["c1", "W1"] == rows["c2", "W1"] == (3, 2, 0.75, 0.5, 5.0, 10, 1, T2)
    assert rows["c1", "W2"] == (0, 0, None, None, None, None, 0, None)


def test_station_table_keeps_the_latest_row_in_any_order(spark, tmp_path):
    row = lambda key, ts, name, lat=1.0: {"provider_poi_id": key, "updated_at": ts, "name": name, "lat": lat, "lon": 2.0, "raw_poi_json": '{"a": 1}'}
    first = _rows(spark, "ev_stations", row("s", T1, "old"), row("t", T1, "only"), row("bad", T1, "no latitude", None))
    second = _rows(spark, "ev_stations", row("s", T2, "new"), row("u", T2, "more"))
    for name, deliveries in (("a", (first, second)), ("b", (second, first, first, second))):
        for delivery in deliveries:
            AV.store_stations(delivery, f"{tmp_path}/{name}")
        found = AV.read_stations(spark, f"{tmp_path}/{name}")
        assert {r.provider_poi_id: r.name for r in found.collect()} == {"s": "new", "t": "only", "u": "more"}
        assert found.count() == 3 and found.schema["raw_poi_json"].dataType.typeName() == "variant"
        assert [r.provider_poi_id for r in spark.read.parquet(f"{tmp_path}/{name}/rejected").collect()] == ["bad"]


def test_snapshots_go_to_their_own_date_once(spark, tmp_path):
    counts = dict.fromkeys(["total", "available", "occupied", "reserved", "unknown", "out_of_service"], 1)
    row = lambda ts, text="{}", **more: {"charging_availability_id": "a", "connector_type": "t", "snapshot_ts": ts, "raw_avail_json": text, **counts, **more}
    AV.store_availability(_rows(spark, "ev_availability", row(T2, '{"b": 1}'), row(T2, '{"b": 1}'), row(T2, total=-1)), str(tmp_path))
    files = lambda day: sorted(p.name for p in (tmp_path / "snapshots" / f"snapshot_date={day}").glob("*.parquet"))
    before = files("2025-09-02")
    AV.store_availability(_rows(spark, "ev_availability", row(T1)), str(tmp_path))
    assert files("2025-09-02") == before and len(files("2025-09-01")) == 1
    AV.store_availability(_rows(spark, "ev_availability", row(T2, '{"a": 1}'), row(T1), row(T2, total=-1)), str(tmp_path))
    found = AV.read_snapshots(spark, str(tmp_path)).select("snapshot_ts", F.col("raw_avail_json").cast("string").alias("json")).collect()
    assert sorted(map(tuple, found)) == [(T1, "{}"), (T2, '{"a":1}')]
    assert [r.rule for r in spark.read.parquet(f"{tmp_path}/rejected").collect()] == ["total < 0 or null"]


def test_station_matches_rank_by_distance(spark):
    row = lambda key, dist, ts=T1: {"region_code": "de", "region": "R", "query_lat": 47.23, "query_lon": 6.0451, "radius_m": 5000,
                                    "provider_poi_id": key, "dist_m": dist, "load_ts": ts, "raw_search_json": "{"}
    found = LD.land_station_matches(LD.station_matches(_rows(
        spark, "station_matches", row("far", 900.0), row("near", 5.0), row("near", 5.0), row("odd", -1.0), row(None, None), row("far", 800.0, T2))))
    assert sorted((r.load_ts, r.rank_by_dist, r.provider_poi_id, r.dist_m, r.region_code, r.h3_r7) for r in found.collect()) == [
        (T1, 1, "near", 5.0, "DE", "871f82881ffffff"), (T1, 2, "far", 900.0, "DE", "871f82881ffffff"),
        (T1, 3, "odd", None, "DE", "871f82881ffffff"), (T2, 1, "far", 800.0, "DE", "871f82881ffffff")]


def test_snapshots_are_dealt_before_they_are_sorted(spark):
    """A well-compressed file of repeated texts must not be sorted whole by the task that reads it."""
    rows = spark.createDataFrame([], RAW_SCHEMAS["ev_availability"])
    plan = AV.distinct_snapshots(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]
