"""Neighbourhood sums, site scores and the shortlist of coarse cells.

Neighbourhoods are never stored as a graph: each centre cell expands to its
disk of ``1 + 3k(k+1)`` cells, which are equi-joined to one per-cell measure
table (all marts joined once per cell) and summed back to the centre.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexsite.functions.cells import grid_disk
from hexsite.operators.grid import CELL_COLUMNS, cell_col, key_cols


@dataclass(frozen=True)
class ScoreParams:
    """Tunable parameters of the neighbourhood, score and candidate jobs (defaults as published)."""

    k_urban: int = 1
    k_suburban: int = 2
    k_rural: int = 4
    k_default: int = 2
    min_pop_for_per10k: float = 500.0
    coverage_floor: float = 0.7
    pop_gate_min: float = 1000.0
    w_pop: float = 0.30
    w_emp: float = 0.15
    w_bld: float = 0.15
    w_poi: float = 0.10
    w_transit_pts: float = 0.10
    w_transit_len: float = 0.05
    w_roads: float = 0.15
    w_supply_km2: float = 0.70
    w_supply_10k: float = 0.30
    top_candidates: int = 50
    roads_per_candidate_area: int = 30
    roads_per_station: int = 30
    ev_station_radius_m: float = 300.0
    stations_rank_max: int = 10


DEFAULT_PARAMS = ScoreParams()

KRING_MEASURES = ["pop_total", "emp_total", "chargers_cnt", "poi_points_cnt", "buildings_cnt",
                  "roads_len_m_sum", "roads_major_len_m_sum", "transit_points_cnt", "transit_lines_len_m_sum"]


def cell_measures(cells: DataFrame, population_cell: DataFrame, charging: DataFrame, poi_points: DataFrame,
                  buildings: DataFrame, roads: DataFrame, transit: DataFrame, res: int = 7) -> DataFrame:
    """One row per dimension cell with every neighbourhood measure (NULL where a mart has no row)."""
    keys = key_cols(res)
    m = cells.select(*keys, "cell_area_m2")
    for df, cols in [(population_cell, ["pop_total", "emp_total"]), (charging, ["chargers_cnt"]),
                     (poi_points, ["poi_points_cnt"]), (buildings, ["buildings_cnt"]),
                     (roads, ["roads_len_m_sum", "roads_major_len_m_sum"]),
                     (transit.filter(F.col("region").isNotNull()), ["transit_points_cnt", "transit_lines_len_m_sum"])]:
        m = m.join(df.select(*keys, *cols), keys, "left")
    return m


def neighbourhood_features(cells: DataFrame, urbanisation: DataFrame, measures: DataFrame,
                           params: ScoreParams = DEFAULT_PARAMS, res: int = 7) -> DataFrame:
    """Sums of demand and supply measures over each cell's disk within the same region.

    ``k`` is 1, 2 or 4 for urbanisation class 1, 2 or 3 (else 2); disk cells
    count only when the dimension lists them with the same region.
    """
    keys = key_cols(res)
    c = cell_col(res)
    k = (F.when(F.col("degurba") == 1, F.lit(params.k_urban))
         .when(F.col("degurba") == 2, F.lit(params.k_suburban))
         .when(F.col("degurba") == 3, F.lit(params.k_rural))
         .otherwise(F.lit(params.k_default)))
    centres = cells.select(*keys).join(urbanisation.select(*keys, "degurba"), keys, "left").withColumn("k", k)
    disk = centres.select(*keys, "degurba", "k",
                          F.explode(grid_disk(F.col(c), F.col("k"), res)).alias("_n"))
    nb = measures.withColumnRenamed(c, "_n")
    j = disk.join(nb, ["region_code", "region", "_n"], "inner")
    agg = j.groupBy(*keys, "degurba", "k").agg(
        F.sum("cell_area_m2").alias("kring_area_m2"),
        *[F.coalesce(F.sum(F.col(m).cast("double")), F.lit(0.0)).alias(f"{m}_kring") for m in KRING_MEASURES])
    area = F.col("kring_area_m2")

    def dens(x):
        return F.try_divide(F.col(x) * F.lit(1e6), F.when(area != 0, area))

    pop = F.col("pop_total_kring")
    return agg.select(
        *keys, F.col("degurba").cast("int").alias("degurba"), F.col("k").cast("int").alias("k"),
        "kring_area_m2", *[f"{m}_kring" for m in KRING_MEASURES],
        dens("chargers_cnt_kring").alias("chargers_per_km2_kring"),
        dens("poi_points_cnt_kring").alias("poi_points_per_km2_kring"),
        dens("buildings_cnt_kring").alias("buildings_per_km2_kring"),
        dens("roads_len_m_sum_kring").alias("roads_len_m_per_km2_kring"),
        F.when(pop >= F.lit(params.min_pop_for_per10k),
               F.col("chargers_cnt_kring") * F.lit(10000.0) / pop).alias("chargers_per_10k_pop_kring"),
    )


RANKS = [("pr_pop", "pop_total_kring"), ("pr_emp", "emp_total_kring"), ("pr_bld_dens", "buildings_per_km2_kring"),
         ("pr_poi_dens", "poi_points_per_km2_kring"), ("pr_transit_pts", "transit_points_cnt_kring"),
         ("pr_transit_len", "transit_lines_len_m_sum_kring"), ("pr_roads", "roads_len_m_per_km2_kring"),
         ("pr_ch_km2", "chargers_per_km2_kring"), ("pr_ch_10k", "chargers_per_10k_pop_kring_gated")]


def site_scores(neighbourhoods: DataFrame, cells: DataFrame, params: ScoreParams = DEFAULT_PARAMS,
                res: int = 7) -> DataFrame:
    """Score cells by the gap between neighbourhood demand and supply percent ranks, with a coverage penalty."""
    keys = key_cols(res)
    df = neighbourhoods.join(cells, keys, "inner")
    k = F.col("k")
    expected = (F.lit(1) + F.lit(3) * k * (k + F.lit(1))).cast("int")
    ratio = F.try_divide(F.col("kring_area_m2"), F.col("cell_area_m2") * expected)
    penalty = F.when(ratio.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(params.coverage_floor), ratio)))
    gated = F.when(F.col("pop_total_kring") >= F.lit(params.pop_gate_min), F.col("chargers_per_10k_pop_kring"))
    df = (df.withColumn("expected_cells", expected).withColumn("kring_coverage_area_ratio", ratio)
          .withColumn("coverage_penalty", penalty).withColumn("chargers_per_10k_pop_kring_gated", gated))
    group = ["region_code", "region", "degurba", "k"]
    for name, col in RANKS:
        w = Window.partitionBy(*group).orderBy(F.coalesce(F.col(col), F.lit(0.0)))
        df = df.withColumn(name, F.percent_rank().over(w))
    demand = (F.lit(params.w_pop) * F.col("pr_pop") + F.lit(params.w_emp) * F.col("pr_emp")
              + F.lit(params.w_bld) * F.col("pr_bld_dens") + F.lit(params.w_poi) * F.col("pr_poi_dens")
              + F.lit(params.w_transit_pts) * F.col("pr_transit_pts")
              + F.lit(params.w_transit_len) * F.col("pr_transit_len") + F.lit(params.w_roads) * F.col("pr_roads"))
    supply = (F.lit(params.w_supply_km2) * F.col("pr_ch_km2")
              + F.when(F.col("chargers_per_10k_pop_kring_gated").isNotNull(),
                       F.lit(params.w_supply_10k) * F.col("pr_ch_10k")).otherwise(F.lit(0.0)))
    df = df.withColumn("demand_score", demand).withColumn("supply_score", supply)
    df = df.withColumn("gap_score_raw", F.col("demand_score") - F.col("supply_score"))
    df = df.withColumn("macro_score", F.col("gap_score_raw") * F.coalesce(F.col("coverage_penalty"), F.lit(1.0)))
    return df.select(
        *keys, "degurba", "k", *CELL_COLUMNS, "expected_cells", "kring_area_m2", "kring_coverage_area_ratio",
        "coverage_penalty", "pop_total_kring", "emp_total_kring", "chargers_cnt_kring", "chargers_per_km2_kring",
        "chargers_per_10k_pop_kring", "chargers_per_10k_pop_kring_gated", "poi_points_per_km2_kring",
        "buildings_per_km2_kring", "roads_len_m_per_km2_kring", "transit_points_cnt_kring",
        "transit_lines_len_m_sum_kring", *[n for n, _ in RANKS], "demand_score", "supply_score",
        "gap_score_raw", "macro_score")


def shortlist_cells(scores: DataFrame, n: int = 50, res: int = 7) -> DataFrame:
    """Up to ``n`` best-scoring cells, at most ceil(n/3) per urbanisation class, across all regions.

    Both steps are top-k: a ``row_number`` filter per class (a partial
    per-partition limit runs before the shuffle) and a global
    ``orderBy().limit()``; an unused quota is not passed on.
    """
    keys = key_cols(res)
    quota = math.ceil(n / 3)
    order = [F.col("macro_score").desc_nulls_last(), *[F.col(x).asc_nulls_last() for x in keys]]
    e = scores.filter(F.col("cell_center_wkt_4326").isNotNull() & F.col("degurba").isin(1, 2, 3))
    w = Window.partitionBy("degurba").orderBy(*order)
    top = e.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= quota).drop("_rn")
    return top.orderBy(*order).limit(n).select(*keys, "degurba", "macro_score", *CELL_COLUMNS)
