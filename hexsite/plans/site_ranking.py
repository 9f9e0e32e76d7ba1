"""One run that rebuilds every table of the site ranking from the raw tables.

Each table is written as a new version folder and read back before the
tables that depend on it are planned, which cuts the lineage (an executor
lost late in the run recomputes from the last written table, not from the
raw files) and keeps every plan small.  Readers (``read_published``) see the
tables of the previous run until all of this one are complete.
"""

from __future__ import annotations

import os
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexsite.operators import candidates as C
from hexsite.operators import entities as E
from hexsite.operators import features as FT
from hexsite.operators import overlay as OV
from hexsite.operators.grid import key_cols
from hexsite.plans import jobs
from hexsite.plans.model import SiteModel
from hexsite.sources.schemas import ENTITY_SOURCES
from hexsite.sources.sinks import publish_build, write_clustered, write_version

GEO_ENTITIES = ["ev_chargers", "poi_points", "poi_areas", "transit_points", "transit_lines",
                "activity_places", "road_segments"]
REGION = ("region_code", "region")


def build_site_ranking(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Rebuild entities, cell tables, coarse marts, neighbourhoods, scores and candidate roads.

    Returns the candidate road table of this run.
    """
    run = time.strftime("%Y%m%dT%H%M%S") + f"{time.time_ns() % 10**9:09d}"
    m = SiteModel(spark, root)

    def put(key: str, df: DataFrame, name: str, partition_by=()) -> DataFrame:
        path = write_version(df, os.path.join(out_root, name), partition_by, version=run)
        table = spark.read.parquet(path)
        m._tables[key] = table
        return table

    for e in GEO_ENTITIES:
        table = put(f"{e}+geom", getattr(E, e)(m.raw(ENTITY_SOURCES[e]), keep_geometry=True), os.path.join("_work", e))
        write_version(table.drop("geom"), os.path.join(out_root, e), version=run)
    for e in ["admin_areas", "lau_degurba", "census_grid_admin4"]:
        put(e, m.entity(e), e)
    for res in (7, 10):
        path = os.path.join(out_root, f"h3_r{res}_cells", f"v={run}")
        write_clustered(m.cells(res), path, ["region_code", f"h3_r{res}"])
        m._tables[f"cells_r{res}"] = spark.read.parquet(path)
    put("population_r7", jobs._population(m, 7), "population_features_r7", REGION)
    marts = {
        "building_r7_False": ("building_features_r7", lambda: jobs._building(m, 7)),
        "road_r7_False": ("road_features_r7", lambda: jobs._road(m, 7)),
        "poi_points_r7": ("poi_point_features_r7", lambda: jobs._poi_points(m, 7)),
        "charging_r7": ("charging_features_r7", lambda: jobs._charging(m, 7)),
        "transit_network_r7": ("transit_network_features_r7", lambda: jobs._transit_network(m, 7)),
        "urbanisation_r7": ("urbanisation_features_r7", lambda: jobs._urbanisation(m, 7)),
        "poi_buckets_r7": ("poi_class_buckets_r7", lambda: jobs._buckets(m, 7)),
        "poi_buckets_dense_r7": ("poi_class_buckets_dense_r7", lambda: OV.poi_class_buckets_dense(jobs._buckets(m, 7), m.cells(7), 7)),
        "poi_overlap_r7": ("poi_area_overlap_r7", lambda: OV.poi_area_overlap(m.entity_geo("poi_areas"), m.cells(7), 7)),
        "poi_areas_r7": ("poi_area_counts_r7", lambda: FT.poi_area_counts(m.entity_geo("poi_areas"), m.cells(7), 7)),
        "transit_points_r7": ("transit_point_features_r7", lambda: FT.transit_point_features(m.entity_geo("transit_points"), m.cells(7), 7)),
    }
    for key, (name, mart) in marts.items():
        put(key, mart(), name, REGION)
    put("neighbourhoods_r7", jobs._neighbourhoods(m), "neighbourhood_features_r7", REGION)
    put("scores_r7", jobs._scores(m), "site_scores_r7", REGION)
    put("shortlist_r7", jobs._shortlist(m), "shortlist_cells_r7")
    put("stations", jobs._stations(m), "stations")
    roads = C.candidate_roads(jobs._area_roads(m), jobs._station_roads(m))
    found = put("candidate_roads_r7", roads, "candidate_roads_r7")
    publish_build(spark, out_root, run)
    return found


def build_fine_marts(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Rebuild the fine marts for the cells inside shortlisted areas and publish them together.

    Returns one row per mart: ``mart, rows_cnt, cells_cnt, last_load_ts``.
    The vehicle stock of the same cells is published with them.
    """
    run = time.strftime("%Y%m%dT%H%M%S") + f"{time.time_ns() % 10**9:09d}"
    m = SiteModel(spark, root, persist=True)
    keys = key_cols(10)
    path = write_version(C.fine_cells_in_shortlist(m.cells(10), jobs._shortlist(m)), os.path.join(out_root, "fine_cells_in_shortlist"), version=run)
    fine = spark.read.parquet(path)
    m._tables["cells_r10"] = fine.drop("h3_r7")  # Marts are computed for these cells alone.
    areas, cells = m.entity_geo("poi_areas"), m.cells(10)
    marts = {
        "building_features_r10": lambda: jobs._building(m, 10),
        "road_features_r10": lambda: jobs._road(m, 10),
        "poi_point_features_r10": lambda: jobs._poi_points(m, 10),
        "poi_area_counts_r10": lambda: FT.poi_area_counts(areas, cells, 10),
        "poi_area_overlap_r10": lambda: OV.poi_area_overlap(areas, cells, 10),
        "poi_class_buckets_r10": lambda: jobs._buckets(m, 10),
        "poi_class_buckets_dense_r10": lambda: OV.poi_class_buckets_dense(jobs._buckets(m, 10), cells, 10),
        "population_features_r10": lambda: jobs._population(m, 10),
        "charging_features_r10": lambda: jobs._charging(m, 10),
        "transit_point_features_r10": lambda: FT.transit_point_features(m.entity_geo("transit_points"), cells, 10),
        "transit_network_features_r10": lambda: jobs._transit_network(m, 10),
        "urbanisation_features_r10": lambda: jobs._urbanisation(m, 10),
        "ev_stock_features_r10": lambda: jobs._ev_stock(m, 10),
    }
    written = []
    for name, build in marts.items():
        mart = build().join(fine.select(*keys), keys, "left_semi")
        path = write_version(mart, os.path.join(out_root, name), REGION, version=run)
        if name != "ev_stock_features_r10":
            loaded = F.max("last_load_ts") if "last_load_ts" in mart.columns else F.lit(None)
            written.append(spark.read.schema(mart.schema).parquet(path).agg(
                F.lit(name).alias("mart"), F.count("*").alias("rows_cnt"), F.count_distinct(*keys).alias("cells_cnt"),
                loaded.cast("timestamp_ntz").alias("last_load_ts")))
    publish_build(spark, out_root, run)
    return reduce(DataFrame.unionByName, written)


def fine_marts_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the fine marts into a fresh folder under the session's ``spark.checkpoint.dir``."""
    from hexsite.streaming.refresh import run_folder

    return build_fine_marts(spark, root, run_folder(spark, "fine-marts"))


def site_ranking_build(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole build into a fresh folder under the session's ``spark.checkpoint.dir``."""
    from hexsite.streaming.refresh import run_folder

    return build_site_ranking(spark, root, run_folder(spark, "site-ranking"))
