"""The point and line cleaning jobs against their SQL statement, on the small and the odd tables."""

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from hexsite.operators import entity_sql as S
from hexsite.plans import jobs

CASES = [("ev_chargers", S.EV_CHARGERS_SQL, "osm_charging"),
         ("road_segments", S.ROAD_SEGMENTS_SQL, "osm_roads"),
         ("transit_points", S.TRANSIT_POINTS_SQL, "osm_pt_points"),
         ("transit_lines", S.TRANSIT_LINES_SQL, "osm_pt_lines")]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    try:
        return float(v) if not isinstance(v, (bool, str)) else v
    except (TypeError, ValueError):
        return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,table", CASES)
def test_entity_matches_sql(spark, data_root, folder, name, sql, table):
    root = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, root).toPandas()
    con = duckdb.connect()
    con.execute(f"create view {table} as select * from '{os.path.join(root, table + '.parquet')}'")
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    got = got.sort_values("osm_id").reset_index(drop=True)
    want = want.sort_values("osm_id").reset_index(drop=True)
    for c in want.columns:
        a = [_norm(x) for x in got[c]]
        b = [_norm(x) for x in want[c]]
        assert a == b, (c, [(x, y) for x, y in zip(a, b) if x != y][:3])


def test_charger_quality_report_matches_sql(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = jobs.quality_report_ev_chargers(spark, root).toPandas().sort_values("check_name").reset_index(drop=True)
    con = duckdb.connect()
    con.execute(f"create view osm_charging as select * from '{os.path.join(root, 'osm_charging.parquet')}'")
    want = con.execute(S.QUALITY_REPORT_EV_CHARGERS_SQL).df().sort_values("check_name").reset_index(drop=True)
    assert got.check_name.tolist() == want.check_name.tolist()
    assert got.failures.tolist() == want.failures.tolist() and got.status.tolist() == want.status.tolist()


def test_latest_status_matches_sql(spark, data_root):
    from hexsite.operators.availability import LATEST_STATUS_SQL, latest_status
    from hexsite.sources.raw import read_raw

    root = os.path.join(data_root, "odd")
    key = ["charging_availability_id", "connector_type"]
    got = latest_status(read_raw(spark, root, "ev_availability")).toPandas().sort_values(key).reset_index(drop=True)
    con = duckdb.connect()
    con.execute(f"create view ev_availability as select * from '{os.path.join(root, 'ev_availability.parquet')}'")
    want = con.execute(LATEST_STATUS_SQL).df().sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for c in want.columns:
        assert [_norm(x) for x in got[c]] == [_norm(x) for x in want[c]], c


MAP_CASES = [("admin_areas", S.ADMIN_AREAS_SQL, "osm_admin", ["osm_id"]),
             ("poi_points", S.POI_POINTS_SQL, "osm_poi_points", ["region_code", "region", "osm_id"]),
             ("poi_areas", S.POI_AREAS_SQL, "osm_poi_polygons", ["region_code", "feature_id"]),
             ("activity_places", S.ACTIVITY_PLACES_SQL, "osm_buildings", ["region_code", "region", "feature_id"])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,table,key", MAP_CASES)
def test_tagged_entity_matches_sql(spark, data_root, folder, name, sql, table, key):
    root = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, root).drop("tags").toPandas()
    con = duckdb.connect()
    con.execute(f"create view {table} as select * from '{os.path.join(root, table + '.parquet')}'")
    want = con.execute(sql).df()
    assert len(got) == len(want)
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want.sort_values(key, na_position="first").reset_index(drop=True)
    for c in want.columns:
        a = [_norm(x) for x in got[c]]
        b = [_norm(x) for x in want[c]]
        assert a == b, (c, [(x, y) for x, y in zip(a, b) if x != y][:3])


def test_entity_load_audit_matches_sql(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = jobs.entity_load_audit(spark, root).toPandas().sort_values("raw_table").reset_index(drop=True)
    con = duckdb.connect()
    for t, _ in S._RAW_ENTITY:
        con.execute(f"create view {t} as select * from '{os.path.join(root, t + '.parquet')}'")
    want = con.execute(S.ENTITY_LOAD_AUDIT_SQL).df().sort_values("raw_table").reset_index(drop=True)
    for c in want.columns:
        assert [_norm(x) for x in got[c]] == [_norm(x) for x in want[c]], c


def test_activity_quality_report_matches_sql(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = jobs.quality_report_activity_places(spark, root).toPandas().sort_values("check_name").reset_index(drop=True)
    con = duckdb.connect()
    con.execute(f"create view osm_buildings as select * from '{os.path.join(root, 'osm_buildings.parquet')}'")
    want = con.execute(S.QUALITY_REPORT_ACTIVITY_PLACES_SQL).df().sort_values("check_name").reset_index(drop=True)
    assert got.check_name.tolist() == want.check_name.tolist()
    assert got.failures.tolist() == want.failures.tolist() and got.status.tolist() == want.status.tolist()
