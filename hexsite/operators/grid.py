"""Cell keys of features and the cell dimension."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexsite.functions.cells import cell_of, cell_shape

CELL_COLUMNS = ["cell_area_m2", "cell_wkt_4326", "cell_center_wkt_4326"]


def cell_col(res: int) -> str:
    return f"h3_r{res}"


def key_cols(res: int) -> list[str]:
    return ["region_code", "region", cell_col(res)]


def with_cell(df: DataFrame, res: int, lat: str = "geom.cen_lat", lon: str = "geom.cen_lon") -> DataFrame:
    """Add the H3 cell of each feature's point or geodesic centroid (parsed ``geom`` struct).

    A frame that already carries the cell column is returned unchanged, and a
    ``geom`` that names its cell is not indexed again.
    """
    if cell_col(res) in df.columns:
        return df
    if (lat, lon) == ("geom.cen_lat", "geom.cen_lon") and cell_col(res) in df.schema["geom"].dataType.names:
        return df.withColumn(cell_col(res), F.col(f"geom.{cell_col(res)}"))
    return df.withColumn(cell_col(res), cell_of(F.col(lat), F.col(lon), res))


def cell_dimension(features: Iterable[DataFrame], res: int) -> DataFrame:
    """One row per distinct non-NULL (region_code, region, cell) over all features, with cell geometry.

    Cells come from features only, so this is no tiling.  Geometry is
    computed once per distinct cell, after the shuffle for ``distinct``.
    """
    keys = key_cols(res)
    union = None
    for f in features:
        part = with_cell(f, res).select(*keys)
        union = part if union is None else union.unionByName(part)
    cells = union.dropna(subset=keys).distinct()
    shape = cell_shape(F.col(cell_col(res)), res)
    return cells.withColumn("_s", shape).select(
        *keys, *[F.col(f"_s.{c}").alias(c) for c in CELL_COLUMNS])


def per_km2(x, area="cell_area_m2"):
    """``x`` per square kilometre of cell; NULL when the area is 0 or NULL."""
    return F.try_divide(x.cast("double"), F.when(F.col(area) != 0, F.col(area) / F.lit(1e6)))


def share_of(x, total):
    return F.try_divide(x.cast("double"), F.when(total != 0, total.cast("double")))


def expand_disk(df: DataFrame, res: int, k_col: str = "k", out: str = "disk_cell") -> DataFrame:
    """One row per cell within ``k`` grid steps of each row's cell (centre included; ``k`` may vary by row)."""
    from hexsite.functions.cells import grid_disk

    return df.withColumn(out, F.explode(grid_disk(F.col(cell_col(res)), F.col(k_col), res)))


def expected_cells(k):
    """Cells in a full disk of radius ``k``: 1 + 3k(k+1)."""
    return F.lit(1) + F.lit(3) * k * (k + F.lit(1))
