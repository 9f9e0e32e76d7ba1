"""Per-cell marts on the smallest folder against brute-force pandas versions."""

import numpy as np
import pandas as pd


def test_population_of_a_square_is_spread_without_sending_its_cells_to_every_task(spark):
    from hexsite.functions.cells import cover_cells
    from hexsite.functions.geometry import parse_wkt
    from hexsite.operators.entities import CENSUS_MEASURES
    from hexsite.operators.overlay import population_features

    square = "POLYGON ((9.1 48.2, 9.114 48.2, 9.114 48.209, 9.1 48.209, 9.1 48.2))"
    census = spark.range(1).selectExpr(
        "'g' AS grid_id", "'7' AS admin4_osm_id", "'Area' AS admin4_name", "'de' AS admin4_region_code", "timestamp_ntz'2026-01-01' AS load_ts",
        f"'{square}' AS cell_wkt_4326", *[f"300L AS {m}" for m in CENSUS_MEASURES.values()])
    ids = ", ".join(f"'{c}'" for c, _ in cover_cells(parse_wkt(square)[1], 10))
    cells = spark.range(1).selectExpr("'de' AS region_code", "'Area' AS region", f"explode(array({ids})) AS h3_r10",
                                      "15000D AS cell_area_m2", "'' AS cell_wkt_4326", "'' AS cell_center_wkt_4326")
    found = population_features(census, cells, 10)
    assert abs(sum(r.pop_total for r in found.collect()) - 300) < 1e-3
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()
