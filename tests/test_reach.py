"""Charging sites, people's way to a charger, search gaps and full spells, on small made-up rows."""

import datetime as dt
import itertools
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from hexsite.operators import availability as AV
from hexsite.operators import reach
from hexsite.sources.schemas import RAW_SCHEMAS

DAY = dt.datetime(2025, 9, 1)


def _metres(a, b):
    (lat1, lon1), (lat2, lon2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


def _chargers(spark, rows):
    df = spark.createDataFrame(rows, "feature_id string, lat double, lon double, total_sockets_cnt int")
    return df.withColumn("geom", F.struct(F.col("lat").alias("cen_lat"), F.col("lon").alias("cen_lon")))


def _stations(spark, rows):
    return spark.createDataFrame(rows, "provider_poi_id string, lat double, lon double")


def _spells(spark, rows):
    """``rows``: minutes after the start, available, occupied."""
    df = spark.createDataFrame([("s", "t", DAY + dt.timedelta(minutes=m), a, o) for m, a, o in rows],
                               "charging_availability_id string, connector_type string, snapshot_ts timestamp_ntz, available long, occupied long")
    found = AV.full_spells(df).collect()
    minute = lambda ts: None if ts is None else int((ts - DAY).total_seconds() // 60)
    return sorted((minute(r.spell_start), minute(r.spell_end), r.snapshots_cnt, r.occupied_max, minute(r.freed_ts)) for r in found)


def test_spells_end_when_freed_or_after_a_gap(spark):
    assert _spells(spark, [(600, 0, 2), (605, 0, 3), (610, 1, 2), (660, 0, 1), (700, 0, 0)]) == [(600, 605, 2, 3, 610), (660, 660, 1, 1, None)]
    assert _spells(spark, []) == []


def test_spells_go_on_over_midnight(spark):
    long = [(m, 0, 1) for m in range(1425, 4335, 15)]
    assert _spells(spark, [*long, (4340, 1, 0)]) == [(1425, 4320, 194, 1, 4340 if 4340 - 4320 <= 15 else None)]
    assert _spells(spark, [(1430, 0, 1), (1440, 1, 0), (1441, 0, 1)]) == [(1430, 1430, 1, 1, 1440), (1441, 1441, 1, 1, None)]
    assert _spells(spark, [(1430, 0, 1), (1446, 0, 1), (2879, 0, 1), (2880, 0, 1)]) == [
        (1430, 1430, 1, 1, None), (1446, 1446, 1, 1, None), (2879, 2880, 2, 1, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spells_equal_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}/ev_availability.parquet"
    con = duckdb.connect()
    con.execute(f"create view ev_availability as select * from read_parquet('{path}')")
    expected = con.execute(AV.FULL_STATION_SPELLS_SQL).fetchall()
    rows = spark.read.schema(RAW_SCHEMAS["ev_availability"]).parquet(path)
    found = [tuple(r) for r in AV.full_spells(AV.distinct_snapshots(rows)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and found


def test_sites_equal_links_between_all_records(spark):
    rng = random.Random(3)
    spot = lambda: (50 + rng.uniform(0, 0.01), 8 + rng.uniform(0, 0.015))
    chargers = [(f"n{k}", *spot(), rng.choice([None, 0, 3])) for k in range(60)]
    chargers += [(f"x{k}", 50.0, 8.0, 1) for k in range(20)] + [("bad", 91.0, 8.0, 1), ("none", None, 8.0, 1)]
    stations = [(f"s{k}", *spot()) for k in range(50)] + [("s", 50.0, 8.0), ("bad", 50.0, 181.0)]
    records = {i: (lat, lon, True, n or 0) for i, lat, lon, n in chargers if i not in ("bad", "none")}
    records |= {f"P{i}": (lat, lon, False, 0) for i, lat, lon in stations if i != "bad"}
    root = {i: i for i in records}
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in itertools.combinations(records, 2):
        if _metres(records[a][:2], records[b][:2]) <= 100:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    sites = {}
    for i in records:
        sites.setdefault(find(i), []).append(records[i])
    found = {r.site_id: r for r in reach.charging_sites(_chargers(spark, chargers), _stations(spark, stations)).collect()}
    assert found.keys() == sites.keys() and 1 < len(sites) < 60
    for i, members in sites.items():
        r = found[i]
        n = sum(m[2] for m in members)
        assert (r.chargers_cnt, r.stations_cnt, r.map_sockets_cnt) == (n, len(members) - n, sum(m[3] for m in members))
        assert abs(r.lat - sum(m[0] for m in members) / len(members)) < 1e-9 and abs(r.lon - sum(m[1] for m in members) / len(members)) < 1e-9


def test_people_near_chargers_by_municipality(spark):
    square = lambda x, y: f"POLYGON (({x} {y}, {x + .01} {y}, {x + .01} {y + .01}, {x} {y + .01}, {x} {y}))"
    area = lambda x: f"POLYGON (({x} 50, {x + 1} 50, {x + 1} 51, {x} 51, {x} 50))"
    towns = spark.createDataFrame(
        [("DE", "1", "2021", "New", 1, "de", "A", area(8)), ("DE", "1", "2021", "New", 1, "de", "B", area(8)),
         ("DE", "1", "2020", "Old", 2, "de", "A", area(20)), ("DE", "2", "2021", "Empty", None, None, None, area(12))],
        "cntr_code string, lau_id string, year string, lau_name string, degurba int, region_code string, region string, geom_wkt_4326 string")
    squares = spark.createDataFrame([("a", 100, square(8.1, 50.1)), ("b", 300, square(8.1, 50.13)), ("c", 50, square(8.1, 50.9)), ("out", 9, square(30, 50))],
                                    "grid_id string, pop_total long, cell_wkt_4326 string")
    chargers = _chargers(spark, [("n1", 50.105, 8.105, 1)])
    found = {r.lau_id: r for r in reach.charger_access(towns, squares, chargers).collect()}
    assert tuple(found["1"])[2:8] == ("2021", "New", 1, 450, 100, 400) and tuple(found["2"])[2:] == ("2021", "Empty", None, 0, 0, 0, None)
    expected = sum(n * _metres((50.105, 8.105), (y, 8.105)) for n, y in ((100, 50.105), (300, 50.135), (50, 50.905))) / 450
    assert abs(found["1"].dist_m_avg - expected) < 1
    none = {r.lau_id: tuple(r)[5:] for r in reach.charger_access(towns, squares, chargers.limit(0)).collect()}
    assert none == {"1": (450, 0, 0, None), "2": (0, 0, 0, None)}


def test_search_gaps_equal_all_pairs(spark):
    rng = random.Random(5)
    stations = [(f"s{k}", 50 + rng.uniform(-0.1, 0.1), 8 + rng.uniform(-0.1, 0.1)) for k in range(80)] + [("far", -50.0, -172.0), ("odd", 95.0, 8.0)]
    searches = [(50 + rng.uniform(-0.1, 0.1), 8.0, radius, DAY + dt.timedelta(days=k)) for k, radius in enumerate([1, 500, 4096, 5000, 20000, 30_000_000])]
    rows = []
    for s in searches:
        rows += [(*s, None), *((*s, i) for i in rng.sample([x[0] for x in stations], 5)), (*s, "unheard")] * 2
    rows += [(50.0, 8.0, 0, DAY, "s1"), (91.0, 8.0, 10, DAY, "s1"), (10.0, 8.0, 10, DAY, None)]
    answers = spark.createDataFrame(rows, "query_lat double, query_lon double, radius_m long, load_ts timestamp_ntz, provider_poi_id string")
    found = {r.load_ts if r.query_lat > 20 else None: r for r in reach.search_gaps(answers, _stations(spark, stations)).collect()}
    assert len(found) == len(searches) + 1 and tuple(found[None])[5:] == (0, 0, 0, None)
    for s in searches:
        got = {r[4] for r in rows if r[:4] == s}
        away = [_metres(s[:2], (lat, lon)) for i, lat, lon in stations if i not in got and i != "odd"]
        missed = [d for d in away if d <= s[2]]
        r = found[s[3]]
        assert (r.returned_cnt, r.unknown_cnt, r.missed_cnt) == (6, 1, len(missed))
        assert r.missed_nearest_m == (pytest.approx(min(missed)) if missed else None)
    assert reach.search_gaps(answers.limit(0), _stations(spark, stations)).count() == 0
