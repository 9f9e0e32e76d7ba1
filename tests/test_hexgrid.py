import numpy as np
import pandas as pd
from hexsite.functions.cells import  cover_cells
from hexsite.functions.geometry import parse_wkt, ring_area_m2


def test_cover_conserves_polygon_area():
    sq = parse_wkt("POLYGON ((6.0281202 47.2180000, 6.0421803 47.2180000, 6.0421803 47.2270000, "
                   "6.0281202 47.2270000, 6.0281202 47.2180000))")
    whole = ring_area_m2(sq[1][0][0])
    for res in (7, 10):
        parts = cover_cells(sq[1], res)
        assert abs(sum(a for _, a in parts) - whole) / whole < 1e-6
