"""Statistical regions, vehicle stock and landing on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from hexsite.operators import landing as LD
from hexsite.operators import statistics as ST
from hexsite.sources.schemas import RAW_SCHEMAS

T1 = dt.datetime(2025, 9, 1)
T2 = dt.datetime(2025, 10, 1)
SQ = "POLYGON ((6 47, 6.2 47, 6.2 47.2, 6 47.2, 6 47))"


def test_nuts_latest_then_geometry(spark):
    rows = [("DE1", "DE", "Eins", "2", 2, "2024", "01m", "4326", SQ, "a", T1),
            ("DE1", "DE", "Eins", "2", 2, "2024", "01m", "4326", "POLYGON ((1 2, 3 4", "b", T2),
            ("DE2", "DE", "Zwei", "2", 2, "2024", "01m", "4326", SQ, "a", T1),
            ("DE2", "DE", "Zwei", "2", 2, "2024", "01m", "4326", SQ.replace("6.2", "6.3"), "b", T2),
            (None, "DE", "Nix", "2", 2, "2024", "01m", "4326", SQ, "a", T1)]
    out = {r.nuts_id: r for r in ST.nuts_regions(spark.createDataFrame(rows, RAW_SCHEMAS["stat_region_outlines"])).collect()}
    # the newest DE1 version is unreadable, so DE1 vanishes instead of falling back
    assert set(out) == {"DE2"}
    assert out["DE2"].feature_id == "NUTS:2024:01m:4326:2:DE2" and out["DE2"].source_file == "b"


def test_vehicle_stock_and_pivot(spark):
    rows = [("s1", "d", "A", "CAR", "NR", "DE1", 2022, 10.4, T1, "a", T1),
            ("s1", "d", "A", "CAR", "NR", "DE1", 2023, 11.6, T1, "a", T1),
            ("s2", "d", "A", "CAR", "NR", "DE1", 2023, 12.5, T2, "b", T2),
            ("s1", "d", "A", "CAR", "PC", "DE1", 2023, 1.2, T1, "a", T1),
            ("s1", "d", "A", "BUS_MCO_TRO", "NR", "DE1", 2023, 3.0, T1, "a", T1),
            ("s1", "d", "A", "VG_LE3P5", "PC", "DE1", 2022, 0.4, T1, "a", T1),
            ("s1", "d", "Q", "CAR", "NR", "DE1", 2024, 99.0, T1, "a", T1),
            ("s1", "d", "A", None, "NR", "DE1", 2024, 1.0, T1, "a", T1)]
    stock = ST.vehicle_stock(spark.createDataFrame(rows, RAW_SCHEMAS["vehicle_stock_series"]))
    got = {(r.year, r.vehicle, r.unit, r.freq): r for r in stock.collect()}
    assert len(got) == 6
    assert got[(2023, "CAR", "NR", "A")].value == 13.0
    assert got[(2023, "CAR", "NR", "A")].record_id == \
        spark.sql("select md5('DE1|2023|CAR|NR|A') m").collect()[0].m
    p = ST.latest_stock_pivot(stock).collect()[0]
    assert p.car_year_latest == 2023 and p.car_ev_nr_latest == 13.0 and p.car_ev_pc_latest == 1.0
    assert p.vg_le3p5_ev_pc_latest is None and p.bus_ev_nr_latest == 3.0


def test_landing_conforms_and_skips_landed_rows(spark):
    d = spark.createDataFrame(
        [("r1", T1, "W1", "871f8288dffffff", 20, 30, 100, 120, '{"ok": true}'),
         ("r1", T1, "W2", "871f8288dffffff", 20, 0, 100, 0, "{bad")],
        "run_id string, snapshot_ts timestamp_ntz, road_feature_id string, h3_r7 string, current_speed int, "
        "free_flow_speed int, current_travel_time int, free_flow_travel_time int, raw_json string")
    t = LD.land_traffic(d)
    rows = {r.road_feature_id: r for r in t.select("road_feature_id", "speed_ratio", "delay_sec", "delay_ratio",
                                                   F.col("raw_json").isNull().alias("nj")).collect()}
    assert abs(rows["W1"].speed_ratio - 2 / 3) < 1e-12 and rows["W1"].delay_sec == -20
    assert rows["W2"].speed_ratio is None and rows["W2"].delay_ratio is None and rows["W2"].nj
    assert len(t.columns) == 37
    assert LD.land_traffic(d, existing=t).count() == 0
    m = spark.createDataFrame([("de", "R", "871f8288dffffff", "p1", 12.5, 1, T1)],
                              "region_code string, region string, h3_r7 string, provider_poi_id string, "
                              "dist_m double, rank_by_dist int, load_ts timestamp_ntz")
    landed = LD.land_station_matches(m)
    assert len(landed.columns) == 12 and landed.count() == 1
    assert LD.land_station_matches(m, existing=landed).count() == 0
