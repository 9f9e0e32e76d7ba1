"""Statistical regions, the yearly electric-vehicle stock series and regional stock per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexsite.functions.cells import cell_shape
from hexsite.functions.dedup import latest_load_order, latest_per_key
from hexsite.functions.geometry import ingest_geometry
from hexsite.operators.entities import level4_areas
from hexsite.operators.grid import CELL_COLUMNS, cell_col, key_cols
from hexsite.operators.spatial import point_in_polygon_join

def nuts_regions(nuts: DataFrame) -> DataFrame:
    """Statistical-region outlines: latest row per (level, country, id, year, scale, projection), then valid WKT.

    The latest version is chosen before the geometry is read, so an unreadable
    newest version removes the region rather than falling back.
    """
    raw_cols = nuts.columns
    df = nuts.filter(F.col("nuts_id").isNotNull() & F.col("cntr_code").isNotNull() & F.col("level").isNotNull()
                     & F.col("geom_wkt").isNotNull())
    df = latest_per_key(df, ["level", "cntr_code", "nuts_id", "year", "scale", "crs"], latest_load_order(),
                        tiebreak=raw_cols)
    df = df.withColumn("geom", ingest_geometry(F.col("geom_wkt"), validity=True)).filter(F.col("geom.kind").isNotNull())
    fid = F.concat(F.lit("NUTS:"), F.col("year"), F.lit(":"), F.col("scale"), F.lit(":"), F.col("crs"), F.lit(":"),
                   F.col("level").cast("string"), F.lit(":"), F.col("nuts_id"))
    return df.select(fid.alias("feature_id"), "nuts_id", "cntr_code", "name_latn", "levl_code", "level", "year",
                     "scale", "crs", F.col("geom_wkt").alias("geom_wkt_raw"), F.col("geom.wkt").alias("geom_wkt_4326"),
                     F.col("geom.is_valid").alias("is_valid"), F.col("geom.cen_lon").alias("centroid_lon"),
                     F.col("geom.cen_lat").alias("centroid_lat"), "source_file", "load_ts")


def vehicle_stock(stats: DataFrame, scale: int = 0) -> DataFrame:
    """Yearly vehicle stock: one latest row per (geo, year, vehicle, unit, freq), values rounded.

    Latest means greatest ``ingest_ts``, then ``load_ts``, ``snapshot`` and
    ``source_file``; ``record_id`` is the md5 of the five keys joined by ``|``
    with NULL as empty text.
    """
    keys = ["geo", "year", "vehicle", "unit", "freq"]
    df = stats.filter(F.col("geo").isNotNull() & F.col("year").isNotNull() & F.col("vehicle").isNotNull())
    order = [F.col(c).desc_nulls_last() for c in ["ingest_ts", "load_ts", "snapshot", "source_file"]]
    df = latest_per_key(df, keys, order, tiebreak=[c for c in stats.columns if c not in keys])
    rid = F.md5(F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]))
    return df.select(rid.alias("record_id"), "geo", "year", "vehicle", "unit", "freq",
                     F.round(F.col("value"), scale).alias("value"), "snapshot", "dataset", "ingest_ts",
                     "source_file", "load_ts")


# Vehicle and unit codes of the pivot, with their output name parts.
PIVOT_VEHICLES = {"CAR": "car", "VG_LE3P5": "vg_le3p5", "BUS_MCO_TRO": "bus"}
PIVOT_UNITS = {"NR": "nr", "PC": "pc"}
PIVOT_COLUMNS = [f"{v}_ev_{u}_latest" for v in PIVOT_VEHICLES.values() for u in PIVOT_UNITS.values()]


def latest_stock_pivot(stock: DataFrame) -> DataFrame:
    """Per region, the latest year's electric car, van and bus counts and shares in one row.

    The latest year is taken over all six series together; a series missing
    in that year stays NULL (no fallback to an older year).
    """
    s = stock.filter((F.col("freq") == "A") & F.col("vehicle").isin(*PIVOT_VEHICLES)
                     & F.col("unit").isin(*PIVOT_UNITS))
    latest = s.groupBy("geo").agg(F.max("year").alias("car_year_latest"))
    cur = s.join(latest, (s.geo == latest.geo) & (s.year == latest.car_year_latest), "inner").drop(latest.geo)
    aggs = [F.max(F.when((F.col("vehicle") == v) & (F.col("unit") == u), F.col("value"))).alias(f"{vn}_ev_{un}_latest")
            for v, vn in PIVOT_VEHICLES.items() for u, un in PIVOT_UNITS.items()]
    return cur.groupBy("geo", "car_year_latest").agg(*aggs)


def ev_stock_features(pivot: DataFrame, nuts: DataFrame, admin: DataFrame, cells: DataFrame, res: int,
                      year: str = "2024", scale: str = "01m", crs: str = "4326") -> DataFrame:
    """Copy each level-2 region's latest vehicle stock onto the cells whose centre lies in it.

    A region belongs to the level-4 area holding its centroid; only cells of
    that area's region are considered.  Values are copied, not shared out;
    rows missing any of the six values are dropped.
    """
    n2 = nuts.filter((F.col("level") == 2) & (F.col("year") == year) & (F.col("scale") == scale)
                     & (F.col("crs") == crs))
    areas = level4_areas(admin).select(F.col("geom_wkt_4326").alias("_a4"), F.col("region_code").alias("_rc"),
                                       F.col("region").alias("_rg"))
    region = ["cntr_code", "nuts_id"]
    placed = point_in_polygon_join(n2, areas, "centroid_lon", "centroid_lat", "_a4", point_key=region)
    keys = key_cols(res)
    centres = cells.withColumn("_s", cell_shape(F.col(cell_col(res)), res)).select(
        *keys, *CELL_COLUMNS, F.col("_s.center_lng").alias("_lon"), F.col("_s.center_lat").alias("_lat"))
    hit = point_in_polygon_join(centres, placed.select(*region, "_rc", "_rg", "geom_wkt_4326"), "_lon", "_lat", "geom_wkt_4326")
    hit = hit.filter((F.col("_rc") == F.col("region_code")) & (F.col("_rg") == F.col("region")))
    out = hit.join(pivot, hit.nuts_id == pivot.geo, "inner").dropna(subset=PIVOT_COLUMNS)
    w = Window.partitionBy(*keys).orderBy(F.col("nuts_id"))
    out = out.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    named = n2.select(*region, F.col("level").alias("nuts_level"), F.col("name_latn").alias("nuts_name"),
                      F.col("geom_wkt_4326").alias("nuts_wkt_4326"))
    return out.join(named, region).select(*keys, *CELL_COLUMNS, "cntr_code", "nuts_id", "nuts_level", "nuts_name", "nuts_wkt_4326",
                                          "car_year_latest", *PIVOT_COLUMNS)
