"""Area-weighted marts: POI polygon overlap, census population spread and charging supply.

Polygons are clipped against H3 cells exactly (geodesic edges, spherical
areas).  Population is spread by overlap share: a 1 km square is paired with
every cell it overlaps, its measures weighted by overlap / square area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsite.functions.cells import area_in_cell, cell_of, cover_polygon
from hexsite.operators.entities import CENSUS_MEASURES, POI_AREA_CLASSES
from hexsite.operators.grid import CELL_COLUMNS, cell_col, key_cols, per_km2, with_cell


def _overlap_aggregate(areas: DataFrame, cells: DataFrame, res: int) -> DataFrame:
    """Per-cell sums of polygon area clipped to the centroid's cell (only cells of the dimension)."""
    keys = key_cols(res)
    p = with_cell(areas.filter(F.col("feature_id").isNotNull() & F.col("poi_class").isNotNull()
                               & F.col("poi_type").isNotNull()), res)
    p = p.join(cells.select(*keys), keys, "inner")
    p = p.withColumn("_x", F.coalesce(area_in_cell(F.col("geom_wkt_4326"), F.col(cell_col(res)), res), F.lit(0.0)))
    # poi_areas has one row per (region_code, feature_id), so counting rows counts distinct features
    return p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_x").alias("x"),
        *[F.count_if(F.col("poi_class") == c).alias(f"n_{c}") for c in POI_AREA_CLASSES],
        *[F.sum(F.when(F.col("poi_class") == c, F.col("_x")).otherwise(F.lit(0.0))).alias(f"x_{c}")
          for c in POI_AREA_CLASSES],
        F.max("load_ts").alias("last_load_ts"),
    ).join(cells, keys, "inner")


def poi_area_overlap(areas: DataFrame, cells: DataFrame, res: int, presence_flag: bool | None = None) -> DataFrame:
    """Sparse POI polygon area inside each cell by class, each polygon clipped to its centroid's cell.

    The fine grid's table also carries ``has_poi_areas`` (always true in this sparse table).
    """
    a = _overlap_aggregate(areas, cells, res)
    share = F.try_divide(F.col("x"), F.when(F.col("cell_area_m2") != 0, F.col("cell_area_m2")))
    flag = [F.lit(True).alias("has_poi_areas")] if (res == 10 if presence_flag is None else presence_flag) else []
    return a.select(
        *key_cols(res), *CELL_COLUMNS, *flag,
        F.col("n").alias("poi_areas_cnt"), F.col("x").alias("poi_area_m2_sum"), share.alias("poi_area_share"),
        *[F.col(f"n_{c}").alias(f"{c}_areas_cnt") for c in POI_AREA_CLASSES],
        *[F.col(f"x_{c}").alias(f"{c}_area_m2_sum") for c in POI_AREA_CLASSES],
        per_km2(F.col("n")).alias("poi_areas_per_km2"),
        per_km2(F.col("x")).alias("poi_area_m2_per_km2"),
        "last_load_ts",
    )


def poi_class_buckets(areas: DataFrame, cells: DataFrame, res: int) -> DataFrame:
    """The overlap figures under class-bucket names, sparse."""
    a = _overlap_aggregate(areas, cells, res)
    share = F.try_divide(F.col("x"), F.when(F.col("cell_area_m2") != 0, F.col("cell_area_m2")))
    return a.select(
        *key_cols(res), *CELL_COLUMNS,
        F.lit(True).alias("has_poi_areas"),
        F.col("n").alias("poi_areas_cnt"), F.col("x").alias("poi_xarea_m2_sum"), share.alias("poi_xarea_share"),
        *[F.col(f"n_{c}").alias(f"poi_{c}_cnt") for c in POI_AREA_CLASSES],
        *[F.col(f"x_{c}").alias(f"poi_{c}_xarea_m2_sum") for c in POI_AREA_CLASSES],
        per_km2(F.col("n")).alias("poi_areas_per_km2"),
        per_km2(F.col("x")).alias("poi_xarea_m2_per_km2"),
        "last_load_ts",
    )


def poi_class_buckets_dense(buckets: DataFrame, cells: DataFrame, res: int,
                            class_shares: bool | None = None) -> DataFrame:
    """Class buckets for every dimension cell, zero-filled; coarse grids also get per-class shares."""
    keys = key_cols(res)
    if class_shares is None:
        class_shares = res == 7
    values = ["poi_areas_cnt", "poi_xarea_m2_sum", "poi_xarea_share",
              *[f"poi_{c}_cnt" for c in POI_AREA_CLASSES], *[f"poi_{c}_xarea_m2_sum" for c in POI_AREA_CLASSES],
              "poi_areas_per_km2", "poi_xarea_m2_per_km2"]
    b = buckets.select(*keys, "has_poi_areas", *values)
    out = cells.join(b, keys, "left")
    cols = [*keys, *CELL_COLUMNS, F.coalesce(F.col("has_poi_areas"), F.lit(False)).alias("has_poi_areas")]
    for v in values:
        cols.append(F.coalesce(F.col(v), F.lit(0).cast(b.schema[v].dataType)).alias(v))
    out = out.select(*cols)
    if class_shares:
        out = out.select("*", *[
            F.try_divide(F.col(f"poi_{c}_xarea_m2_sum"), F.when(F.col("cell_area_m2") != 0, F.col("cell_area_m2")))
            .alias(f"poi_{c}_xarea_share") for c in POI_AREA_CLASSES])
    return out


POP_METHOD = {7: "census_grid_1km_coverage_xarea_admin4_r7", 10: "census_grid_1km_polyfill_xarea_admin4"}


def population_features(census: DataFrame, cells: DataFrame, res: int) -> DataFrame:
    """Census population spread onto cells by overlap area, one row per (cell key, level-4 area).

    Squares join the dimension on country and cell (not region): population
    over cells absent from the dimension is lost, a cell listed in two
    regions gets it twice.
    """
    c = cell_col(res)
    measures = list(CENSUS_MEASURES.values())
    pairs = (census.withColumn("_cov", F.explode(cover_polygon(F.col("cell_wkt_4326"), res)))
             .select("grid_id", "admin4_osm_id", "admin4_name", "admin4_region_code", "load_ts", *measures,
                     F.col("_cov.cell").alias(c),
                     (F.col("_cov.overlap_m2") / F.col("_cov.polygon_m2")).alias("_w"))
             # A square meets many cells, so the pairs outgrow a broadcast long before Spark's estimate, the squares, does.
             .hint("merge"))
    dim = cells.withColumnRenamed("region_code", "admin4_region_code")
    j = pairs.join(dim, ["admin4_region_code", c], "inner")
    keys = ["admin4_region_code", "region", c, "admin4_osm_id", "admin4_name"]
    agg = j.groupBy(*keys).agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0)) * F.col("_w")).alias(m) for m in measures],
        F.count_distinct("grid_id").alias("grid_cells_cnt"),
        F.max("load_ts").alias("last_load_ts"),
    )
    out = agg.join(dim, ["admin4_region_code", "region", c], "inner").withColumnRenamed(
        "admin4_region_code", "region_code")
    pop = F.col("pop_total")

    def share(m):
        return F.when(pop > 0, F.col(m) / pop)

    n = F.col("grid_cells_cnt").cast("double")
    return out.select(
        "region_code", "region", c, "admin4_osm_id", "admin4_name", *CELL_COLUMNS,
        *[F.col(m).cast("double").alias(m) for m in measures],
        share("pop_age_ge65").alias("share_age_ge65"),
        share("pop_age_lt15").alias("share_age_lt15"),
        share("emp_total").alias("share_emp"),
        "grid_cells_cnt",
        (n * F.lit(1e6)).alias("support_area_m2"),
        F.try_divide(pop, F.when(n != 0, n)).alias("pop_per_km2_support"),
        F.try_divide(F.col("emp_total"), F.when(n != 0, n)).alias("emp_per_km2_support"),
        per_km2(pop).alias("pop_per_km2_hex"),
        per_km2(F.col("emp_total")).alias("emp_per_km2_hex"),
        F.lit(POP_METHOD.get(res, f"census_grid_1km_xarea_admin4_r{res}")).alias("pop_method"),
        "last_load_ts",
    )


def population_per_cell(population: DataFrame, res: int) -> DataFrame:
    """Population summed over level-4 slices to one row per cell key, cell columns kept."""
    keys = key_cols(res)
    return population.groupBy(*keys).agg(
        *[F.first(x).alias(x) for x in CELL_COLUMNS],
        F.sum("pop_total").alias("pop_total"), F.sum("emp_total").alias("emp_total"),
        F.max("last_load_ts").alias("last_load_ts"))


def charging_features(chargers: DataFrame, population: DataFrame, res: int) -> DataFrame:
    """Charger and socket supply per cell with population, per 10,000 people and per km2.

    Rows come from the population mart summed per cell, so chargers in cells
    without census overlap are not counted.
    """
    keys = key_cols(res)
    pop = population_per_cell(population, res).withColumnRenamed("last_load_ts", "_pop_ts")
    ch = with_cell(chargers, res).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("chargers_cnt"),
        F.sum("total_sockets_cnt").cast("bigint").alias("sockets_cnt_sum"),
        F.count_if(F.col("has_dc")).alias("chargers_dc_cnt"),
        F.count_if(F.col("has_ac")).alias("chargers_ac_cnt"),
        F.max("load_ts").alias("_ch_ts"))
    out = pop.join(ch, keys, "left")
    z = F.lit(0).cast("bigint")
    n, s = F.coalesce(F.col("chargers_cnt"), z), F.coalesce(F.col("sockets_cnt_sum"), z)
    p = F.col("pop_total")

    def per10k(x):
        return F.when(p > 0, x.cast("double") / p * F.lit(10000.0))

    return out.select(
        *keys, *CELL_COLUMNS,
        n.alias("chargers_cnt"), s.alias("sockets_cnt_sum"),
        F.coalesce(F.col("chargers_dc_cnt"), z).alias("chargers_dc_cnt"),
        F.coalesce(F.col("chargers_ac_cnt"), z).alias("chargers_ac_cnt"),
        p.alias("pop_total"),
        per10k(n).alias("chargers_per_10k_pop"), per10k(s).alias("sockets_per_10k_pop"),
        per_km2(n).alias("chargers_per_km2"), per_km2(s).alias("sockets_per_km2"),
        F.greatest(F.col("_ch_ts"), F.col("_pop_ts")).alias("last_load_ts"),
    )


__all__ = ["poi_area_overlap", "poi_class_buckets", "poi_class_buckets_dense", "population_features",
           "population_per_cell", "charging_features", "cell_of"]
