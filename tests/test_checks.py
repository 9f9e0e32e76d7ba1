"""Single data checks and cleaning helpers on made-up rows that plant one fault each."""

from pyspark.sql import functions as F

from hexsite.functions.tags import classify_by_priority, clean_columns, parse_tags
from hexsite.operators import quality as Q


def test_each_check_finds_its_fault(spark):
    df = spark.createDataFrame(
        [("a", "1", 5, "POINT (1 2)", "POLYGON ((0 0, 1 0, 1 1, 0 0))", "POINT (0.5 0.5)", "8928308280fffff", "NR"),
         ("b", None, -1, "LINESTRING (0 0, 1 1)", "POINT (1 1)", None, "zzz", "PC"),
         ("c", None, None, "   ", None, "POLYGON ((0 0, 1 0, 1 1, 0 0))", None, "XX")],
        "id string, way string, v int, w string, cell_wkt_4326 string, cell_center_wkt_4326 string, "
        "h3 string, unit string")
    assert Q.check_non_negative(df, "v").count() == 1
    assert Q.check_positive(df, "v").count() == 2 and Q.check_positive(df, "v", allow_null=True).count() == 1
    assert Q.check_between(df, "v", 0, 4).count() == 2
    assert Q.check_values(df, "unit", ["NR", "PC"]).count() == 1
    assert Q.check_any_present(df, ["way", "v"]).count() == 1
    assert Q.check_not_blank(df, "w").count() == 1
    assert Q.check_prefix(df, "w", ["POINT"]).count() == 2
    assert Q.check_geometry_kind(df, "w", ["POINT"]).count() == 2
    assert Q.check_cell_id(df, "h3").count() == 2
    assert Q.check_cell_wkt(df).count() == 2
    assert Q.check_unique(df.union(df.limit(1)), ["id"]).count() == 1
    assert Q.check_has_rows(df.limit(0)).count() == 1 and Q.check_has_rows(df).count() == 0
    assert Q.check_distinct_limit(df.withColumn("g", F.lit(1)), ["g"], "unit", 2).count() == 1


def test_classify_and_clean(spark):
    # made-up tag text, with an empty value that still counts
    df = spark.createDataFrame([('"shop"=>"","amenity"=>"cafe"', None, None, " x ", "-9999", "Yes", 1.5)],
                               "t string, shop string, amenity string, b string, m string, f string, s double")
    df = df.withColumn("tags", parse_tags(F.col("t")))
    cls, val = classify_by_priority(F.col("tags"), ["amenity", "shop"])
    r = df.select(cls.alias("c"), val.alias("v")).first()
    assert (r.c, r.v) == ("amenity", "cafe")
    cls2, _ = classify_by_priority(F.col("tags"), ["shop", "amenity"], use_columns=True)
    assert df.select(cls2).first()[0] == "shop"
    out = clean_columns(df.withColumn("m", F.col("m").cast("int")),
                        {"b": "blank", "m": "missing", "f": "flag", "s": "clamp01"}).first()
    assert (out.b, out.m, out.f, out.s) == ("x", None, True, 1.0)


def test_candidate_roads_prefer_station_scope_then_greatest_station(spark):
    from hexsite.operators.candidates import CANDIDATE_COLUMNS, candidate_roads

    schema = ("region_code string, region string, h3_r7 string, degurba int, macro_score double, "
              "traffic_scope string, near_ev_station boolean, ev_station_id string, road_feature_id string, "
              "road_osm_id string, highway string, maxspeed_kph decimal(10,2), lanes int, road_len_m double, "
              "road_centroid_wkt_4326 string")
    base = ("de", "R", "871f8288dffffff", 3, 0.5)
    road = ("W1", "1", "primary", None, 2, 120.0, "POINT (6 47)")
    area = spark.createDataFrame([(*base, "candidate_area", False, None, *road)], schema)
    near = spark.createDataFrame([(*base, "station_centric", True, "a", *road),
                                  (*base, "station_centric", True, "b", *road)], schema)
    out = candidate_roads(area, near).collect()
    assert len(out) == 1 and out[0].traffic_scope == "station_centric" and out[0].ev_station_id == "b"
    only_area = candidate_roads(area, near.limit(0)).select(*CANDIDATE_COLUMNS).collect()
    assert only_area == area.select(*CANDIDATE_COLUMNS).collect()


def test_charging_per_10k_example(spark):
    from hexsite.operators.overlay import charging_features

    pop = spark.createDataFrame(
        [("de", "R", "871f8288dffffff", 5e6, "POLYGON", "POINT", 500.0, 0.0, None),
         ("de", "R", "871f8288cffffff", 5e6, "POLYGON", "POINT", 0.0, 0.0, None)],
        "region_code string, region string, h3_r7 string, cell_area_m2 double, cell_wkt_4326 string, "
        "cell_center_wkt_4326 string, pop_total double, emp_total double, last_load_ts timestamp_ntz")
    ch = spark.createDataFrame(
        [("de", "R", "871f8288dffffff", 2, True, None, None), ("de", "R", "871f8288dffffff", 1, None, True, None),
         ("de", "R", "871f8288cffffff", 3, None, None, None)],
        "region_code string, region string, h3_r7 string, total_sockets_cnt int, has_dc boolean, has_ac boolean, "
        "load_ts timestamp_ntz")
    out = {r.h3_r7: r for r in charging_features(ch, pop, 7).collect()}
    a, b = out["871f8288dffffff"], out["871f8288cffffff"]
    assert (a.chargers_cnt, a.sockets_cnt_sum, a.chargers_dc_cnt, a.chargers_ac_cnt) == (2, 3, 1, 1)
    assert a.chargers_per_10k_pop == 40.0 and abs(a.chargers_per_km2 - 0.4) < 1e-12
    assert b.chargers_per_10k_pop is None and b.chargers_cnt == 1
