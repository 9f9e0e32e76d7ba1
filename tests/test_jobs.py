"""Jobs on the smallest data folder, checked against brute-force versions of the same rules."""

import os

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from hexsite.functions.geometry import parse_wkt, _point_in_parts
from hexsite.operators import quality as Q
from hexsite.operators.grid import cell_dimension
from hexsite.operators.spatial import point_in_polygon_join
from hexsite.plans import jobs
from hexsite.plans.model import SiteModel


def test_charger_supply_matches_direct_grouping(spark, small):
    chargers = jobs.ev_chargers(spark, small)
    from hexsite.operators.grid import with_cell
    from hexsite.functions.geometry import ingest_geometry
    direct = (with_cell(chargers.withColumn("geom", ingest_geometry(F.col("geom_wkt_4326"))), 7)
              .dropna(subset=["region_code", "region"]).groupBy("region_code", "region", "h3_r7")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("total_sockets_cnt").alias("s")).toPandas())
    got = jobs.charger_supply_r7(spark, small).toPandas()
    m = direct.merge(got, on=["region_code", "region", "h3_r7"], how="outer")
    assert len(m) == len(got) == len(direct)
    assert (m.n == m.chargers_cnt).all() and (m.s.fillna(0) == m.sockets_cnt_sum.fillna(0)).all()


def test_tiled_containment_join_equals_all_pairs(spark, small):
    admin = jobs.admin_areas(spark, small).filter("admin_level = 4 and boundary = 'administrative'")
    pts = jobs.ev_chargers(spark, small).select("osm_id", "geom_wkt_4326").withColumn(
        "lon", F.regexp_extract("geom_wkt_4326", r"\(\s*(\S+)", 1).cast("double")).withColumn(
        "lat", F.regexp_extract("geom_wkt_4326", r"\(\s*\S+\s+([^ )]+)", 1).cast("double"))
    got = point_in_polygon_join(pts, admin.select(F.col("geom_wkt_4326").alias("poly"), F.col("osm_id").alias("a")),
                                "lon", "lat", "poly").select("osm_id", "a").toPandas()
    p = pts.toPandas()
    polys = admin.select("osm_id", "geom_wkt_4326").toPandas()
    brute = []
    for _, r in p.iterrows():
        for _, a in polys.iterrows():
            g = parse_wkt(a.geom_wkt_4326)
            if g and g[0] in ("POLYGON", "MULTIPOLYGON") and _point_in_parts(r.lon, r.lat, g[1]):
                brute.append((r.osm_id, a.osm_id))
    assert sorted(map(tuple, got.values.tolist())) == sorted(brute)


def test_hourly_occupancy_matches_sql(spark, small):
    from hexsite.operators.availability import HOURLY_OCCUPANCY_SQL

    got = jobs.availability_hourly_occupancy(spark, small).toPandas()
    con = duckdb.connect()
    con.execute(f"create view ev_availability as select * from '{os.path.join(small, 'ev_availability.parquet')}'")
    ref = con.execute(HOURLY_OCCUPANCY_SQL).df()
    key = ["charging_availability_id", "connector_type", "hour_start"]
    m = ref.merge(got, on=key, how="outer", suffixes=("_sql", ""))
    assert len(m) == len(ref) == len(got)
    for c in ["snapshots_cnt", "total_sum", "available_sum", "occupied_sum", "out_of_service_sum", "any_available"]:
        assert (m[c + "_sql"] == m[c]).all(), c
    assert ((m.occupancy_ratio_sql - m.occupancy_ratio).abs().fillna(0) < 1e-12).all()


def test_quality_report_counts_planted_faults(spark):
    # made-up rows with one fault of each kind
    df = spark.createDataFrame(
        [("a", 1, "POINT (1 2)"), ("a", -1, "LINESTRING (0 0, 1 1)"), (None, None, "  ")],
        "k string, v int, w string")
    rep = Q.quality_report(df, "t", [
        Q.RowCheck("k_not_null", F.col("k").isNull()),
        Q.RowCheck("v_non_negative", Q.fails_non_negative(F.col("v"))),
        Q.RowCheck("w_point", Q.fails_prefix(F.col("w"), ["POINT"]), severity="warn"),
        Q.RowCheck("w_blank", Q.fails_blank(F.col("w")), error_from=5)],
        [Q.UniqueCheck("k_unique", ("k",), True)]).toPandas().set_index("check_name")
    assert rep.loc["rowcount_gt_0", "failures"] == 0 and rep.loc["rowcount_gt_0", "status"] == "pass"
    assert rep.loc["k_not_null", "failures"] == 1 and rep.loc["k_not_null", "status"] == "error"
    assert rep.loc["v_non_negative", "failures"] == 1
    assert rep.loc["w_point", "failures"] == 2 and rep.loc["w_point", "status"] == "warn"
    assert rep.loc["w_blank", "failures"] == 1 and rep.loc["w_blank", "status"] == "warn"
    assert rep.loc["k_unique", "failures"] == 1
    empty = Q.quality_report(df.limit(0), "t", []).toPandas()
    assert empty.failures.tolist() == [1]


def test_shortlist_quota_and_order(spark):
    from hexsite.operators.scoring import shortlist_cells
    rows = [("de", "R", f"c{i:03d}", 1 + i % 3, float(i), 1.0, "POLYGON", "POINT") for i in range(120)]
    rows += [("de", "R", "x", 1, None, 1.0, "POLYGON", "POINT"), ("de", "R", "y", 4, 999.0, 1.0, "POLYGON", "POINT")]
    df = spark.createDataFrame(rows, "region_code string, region string, h3_r7 string, degurba int, "
                                     "macro_score double, cell_area_m2 double, cell_wkt_4326 string, "
                                     "cell_center_wkt_4326 string")
    out = shortlist_cells(df, 50).toPandas()
    assert len(out) == 50 and out.groupby("degurba").size().max() <= 17
    assert "y" not in set(out.h3_r7) and out.macro_score.notna().all()
    top = out.sort_values("macro_score", ascending=False)
    assert top.macro_score.min() >= df.filter("degurba in (1, 2, 3) and macro_score is not null").toPandas() \
        .groupby("degurba").macro_score.apply(lambda s: s.nlargest(17).min()).min()


def test_whole_build_equals_single_jobs(spark, small):
    import glob

    from hexsite.plans.site_ranking import build_site_ranking
    import tempfile

    out = tempfile.mkdtemp(prefix="hexsite-build-")
    built = build_site_ranking(spark, small, out).toPandas()
    direct = jobs.candidate_roads_r7(spark, small).toPandas()
    key = ["region_code", "region", "h3_r7", "road_feature_id"]
    assert built.sort_values(key).reset_index(drop=True).equals(direct.sort_values(key).reset_index(drop=True))
    # every table was written as a complete version
    for name in ["ev_chargers", "road_segments", "h3_r7_cells", "site_scores_r7", "candidate_roads_r7"]:
        assert glob.glob(os.path.join(out, name, "v=*", "_SUCCESS")), name
    scores = spark.read.parquet(glob.glob(os.path.join(out, "site_scores_r7", "v=*"))[0]).count()
    assert scores == jobs.site_scores_r7(spark, small).count()


def test_cells_come_from_features_indexed_once(spark, small):
    m = SiteModel(spark, small, persist=True, features=["poi_areas"])
    cells = cell_dimension([m.entity_geo(n) for n in ("activity_places", "poi_areas", "ev_chargers")], 10)
    assert "_cells_batch" not in cells._jdf.queryExecution().analyzed().toString()
    assert m.entity_geo("poi_areas").is_cached and not m.entity_geo("activity_places").is_cached
