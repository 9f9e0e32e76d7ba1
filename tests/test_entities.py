"""Cleaning jobs on small hand-made rows (names, ids and tags are made up for the tests)."""

import datetime as dt

from hexsite.operators import entities as E
from hexsite.sources.schemas import RAW_SCHEMAS

T1 = dt.datetime(2025, 9, 1, 1, 0, 0)
T2 = dt.datetime(2025, 10, 16, 1, 0, 0)
T3 = dt.datetime(2026, 1, 14, 1, 0, 0)


def _df(spark, table, rows):
    cols = RAW_SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], RAW_SCHEMAS[table])


def test_tags_and_charger_flags(spark):
    rows = [
        dict(osm_id="1", other_tags='"amenity"=>"charging_station","socket:type2"=>"2","socket:chademo"=>"1",'
             '"fee"=>"Yes","capacity"=>"2.5"', geom_wkt="POINT (6.1 47.2)", country="DE", region=" Nord ",
             source_file="a", load_ts=T1),
        dict(osm_id="2", other_tags='"amenity"=>"Charging_Station","socket:type2"=>"0","fee"=>"maybe"',
             geom_wkt="POINT (6.2 47.2)", country=" de", region="", source_file="a", load_ts=T1),
        # a repeated key makes the whole tag text unreadable
        dict(osm_id="3", other_tags='"amenity"=>"charging_station","amenity"=>"charging_station"',
             geom_wkt="POINT (6.3 47.2)", country="DE", region="Nord", source_file="a", load_ts=T1),
        dict(osm_id="4", other_tags='"amenity"=>"fuel"', geom_wkt="POINT (6.4 47.2)", country="DE",
             region="Nord", source_file="a", load_ts=T1),
    ]
    out = {r.osm_id: r for r in E.ev_chargers(_df(spark, "osm_charging", rows)).collect()}
    assert set(out) == {"1", "2"}
    a = out["1"]
    assert (a.fee_bool, a.capacity, a.total_sockets_cnt, a.has_dc, a.has_ac) == (True, 3, 3, True, True)
    assert (a.region_code, a.region, a.feature_id) == ("de", "Nord", "N1")
    b = out["2"]
    assert (b.fee_bool, b.has_dc, b.has_ac, b.total_sockets_cnt, b.region_code, b.region) == \
        (None, None, None, 0, " de", None)


def test_filter_first_then_latest(spark):
    rows = [
        dict(osm_id="7", highway="primary", other_tags='"maxspeed"=>"30 mph","layer"=>"-1;0","lanes"=>"2;3"',
             geom_wkt="LINESTRING (6 47, 6.01 47)", country="DE", region="Nord", source_file="a", load_ts=T1),
        # newer but unreadable geometry: the older good row stays
        dict(osm_id="7", highway="primary", other_tags=None, geom_wkt="POLYGON ((1 2, 3 4",
             country="DE", region="Nord", source_file="b", load_ts=T2),
        dict(osm_id="8", highway="service", other_tags='"service"=>"driveway"',
             geom_wkt="LINESTRING (6 47, 6.01 47)", country="DE", region="Nord", source_file="a", load_ts=T1),
        dict(osm_id="9", highway="Footway", other_tags=None, geom_wkt="LINESTRING (6 47, 6.01 47)",
             country="DE", region="Nord", source_file="a", load_ts=T1),
        dict(osm_id="10", highway="residential", other_tags='"access"=>"private"',
             geom_wkt="LINESTRING (6 47, 6.01 47)", country="DE", region="Nord", source_file="a", load_ts=T3),
        dict(osm_id="11", highway="residential", other_tags='"maxspeed"=>"DE:urban","layer"=>"1.5","oneway"=>"TRUE"',
             geom_wkt="LINESTRING (6 47, 6.01 47)", country="DE", region="Nord", source_file="a", load_ts=T3),
    ]
    out = {r.osm_id: r for r in E.road_segments(_df(spark, "osm_roads", rows)).collect()}
    assert set(out) == {"7", "11"}
    r7 = out["7"]
    assert r7.source_file == "a" and float(r7.maxspeed_kph) == 48.28 and r7.layer == -1 and r7.lanes is None
    r11 = out["11"]
    assert r11.maxspeed_kph is None and r11.layer == 2 and r11.oneway is True and r11.lit is False


def test_classes_by_priority(spark):
    rows = [
        dict(osm_id=None, osm_way_id="5", building="House", shop=None, other_tags='"shop"=>"bakery"',
             geom_wkt="POLYGON ((6 47, 6.001 47, 6.001 47.001, 6 47))", country="DE", region="Nord",
             source_file="a", load_ts=T1),
        dict(osm_id=" ", osm_way_id="6", building="yes", amenity="", other_tags='"building:levels"=>"-2"',
             geom_wkt="POINT (6 47)", country="DE", region="Nord", source_file="a", load_ts=T1),
    ]
    out = {r.feature_id: r for r in E.activity_places(_df(spark, "osm_buildings", rows)).collect()}
    assert out["W5"].activity_class == "shop" and out["W5"].activity_type_lc == "bakery"
    assert out["W5"].building_type == "house" and out["W5"].building_levels == 1
    assert out["W6"].activity_class == "amenity" and out["W6"].osm_id is None and out["W6"].building_levels == 1


def test_transit_and_poi_points(spark):
    pts = [
        dict(osm_id="1", name="", other_tags='"highway"=>"Bus_Stop","name"=>"Halt"', geom_wkt="POINT (6 47)",
             country="DE", region="Nord", source_file="a", load_ts=T1),
        dict(osm_id="2", name="X", other_tags='"emergency"=>"siren","amenity"=>"shelter"',
             geom_wkt="POINT (6 47)", country="DE", region="Nord", source_file="a", load_ts=T1),
        dict(osm_id="3", name="Y", other_tags='"highway"=>"crossing"', geom_wkt="POINT (6 47)",
             country="DE", region="Nord", source_file="a", load_ts=T1),
    ]
    out = {r.osm_id: r for r in E.transit_points(_df(spark, "osm_pt_points", pts)).collect()}
    assert set(out) == {"1", "2"}
    assert (out["1"].poi_class, out["1"].poi_type, out["1"].name) == ("transport", "Bus_Stop", "Halt")
    assert (out["2"].poi_class, out["2"].poi_type) == ("amenity", "amenity" and "shelter")
    poi = [dict(osm_id="9", other_tags='"shop"=>"","amenity"=>"Cafe"', geom_wkt="POINT (6 47)", country="DE",
                region="Nord", source_file="a", load_ts=T1)]
    p = E.poi_points(_df(spark, "osm_poi_points", poi)).collect()[0]
    assert (p.poi_class, p.poi_type) == ("amenity", "cafe")


def test_each_geometry_is_read_once(spark):
    """Filters on the readable geometry must not make Spark read every text again."""
    for job, table in [(E.road_segments, "osm_roads"), (E.activity_places, "osm_buildings"), (E.poi_areas, "osm_poi_polygons")]:
        plan = job(_df(spark, table, [dict(osm_id="1")]), keep_geometry=True)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1, table


def test_marts_read_only_what_they_need(spark):
    """Tags are parsed once, and long texts that no mart reads are neither shuffled nor sorted."""
    rows = [dict(osm_way_id=str(n // 2), building="house", other_tags='"building:levels"=>"%d"' % (n % 2 + 1), country="DE",
                 region="Nord", source_file="a", geom_wkt="POLYGON ((6 47, 6.1 47, 6.1 47.1, 6 47))",
                 load_ts=T1.replace(hour=n % 2)) for n in range(6)]
    raw = _df(spark, "osm_buildings", rows)
    keep = ["feature_id", "building_type", "building_levels", "load_ts", "geom"]
    narrow = E.activity_places(raw, keep_geometry=True, keep=keep)
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "other_tags" not in plan[:plan.index("Exchange")]
    columns = [*keep[:-1], "geom.kind", "geom.cen_lon", "geom.cen_lat", "geom.area_m2"]
    full = E.activity_places(raw, keep_geometry=True)
    assert sorted(narrow.select(*columns).collect()) == sorted(full.select(*columns).collect())
    assert {r.building_levels for r in narrow.collect()} == {2}
