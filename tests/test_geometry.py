import numpy as np
import pandas as pd
import pyarrow as pa
from hexsite.functions.geometry import geometry_struct, is_valid, measure, parse_wkt, parse_wkts, ring_area_m2


def test_unreadable_forms_give_none():
    for w in [None, "", "   ", "POINT EMPTY", "GEOMETRYCOLLECTION EMPTY", "POLYGON ((1 2, 3 4", "POINT (1)",
              "LINESTRING (1 2)", "POINT (200 1)", "CIRCLE (1 2)"]:
        assert parse_wkt(w) is None, w


def test_kinds_and_multipolygon_rings():
    k, parts = parse_wkt("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((2 2, 3 2, 3 3, 2 2), (2.1 2.1, 2.2 2.1, 2.2 2.2, 2.1 2.1)))")
    assert k == "MULTIPOLYGON" and len(parts) == 2 and len(parts[1]) == 2
    assert parse_wkt(" point(6 47) ")[0] == "POINT"
    assert parse_wkt("MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))")[0] == "MULTILINESTRING"


def test_polygon_area_with_hole_and_centroid():
    outer = parse_wkt("POLYGON ((6 47, 6.01 47, 6.01 47.01, 6 47.01, 6 47))")
    holed = parse_wkt("POLYGON ((6 47, 6.01 47, 6.01 47.01, 6 47.01, 6 47), "
                      "(6.002 47.002, 6.004 47.002, 6.004 47.004, 6.002 47.004, 6.002 47.002))")
    lon, lat, a, length = measure(outer)
    assert abs(lon - 6.005) < 1e-6 and abs(lat - 47.005) < 1e-6 and length == 0
    # 0.01 x 0.01 degree at 47 N: about 1113 m x 759 m
    assert abs(a - 1113.2 * 758.9) / a < 0.01
    assert measure(holed)[2] < a
    assert abs(ring_area_m2(outer[1][0][0]) - a) / a < 1e-9


def test_line_length_and_centroid():
    lon, lat, a, length = measure(parse_wkt("LINESTRING (6 47, 6 47.01, 6 47.03)"))
    assert abs(length - 3335.8) < 1.0
    assert abs(lat - 47.015) < 1e-4 and abs(lon - 6) < 1e-9 and a == 0


def test_validity_flags_self_crossing():
    assert is_valid(parse_wkt("POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))"))
    assert not is_valid(parse_wkt("POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))"))
    assert not is_valid(parse_wkt("POLYGON ((0 0, 1 0, 1 1, 0 1))"))
    assert np.isfinite(measure(parse_wkt("POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))"))[2])


def test_validity_of_touching_rings_and_holes():
    square = "(0 0, 8 0, 8 8, 0 8, 0 0)"
    valid = [f"POLYGON ({square}, (1 1, 2 1, 2 2, 1 1), (4 4, 5 4, 5 5, 4 4))",
             f"POLYGON ({square}, (0 4, 2 3, 2 5, 0 4))",  # The hole touches the shell at one point.
             "POLYGON ((0 0, 4 0, 4 0, 8 0, 8 8, 0 8, 0 0))",  # A point given twice in a row, on a straight side.
             f"MULTIPOLYGON (({square}), ((8 8, 9 8, 9 9, 8 8)))"]
    invalid = ["POLYGON ((0 0, 4 4, 8 0, 8 8, 4 4, 0 8, 0 0))",  # Meets itself at a corner.
               "POLYGON ((0 0, 8 0, 8 8, 4 0, 0 8, 0 0))",  # A corner lies on another side.
               "POLYGON ((0 0, 8 0, 8 8, 8 12, 8 8, 0 8, 0 0))",  # A spike.
               f"POLYGON ({square}, (10 1, 12 1, 12 2, 10 1))",  # A hole outside.
               f"POLYGON ({square}, (6 1, 12 1, 12 2, 6 2, 6 1))",  # A hole across the shell.
               f"MULTIPOLYGON (({square}), ((4 4, 12 4, 12 12, 4 12, 4 4)))"]
    assert [is_valid(parse_wkt(w)) for w in valid + invalid] == [True] * len(valid) + [False] * len(invalid)


def test_small_building_area_matches_local_plane():
    # a made-up 15 m2 footprint: the spherical area must not lose precision to cancellation
    w = ("POLYGON ((6.1027418 47.3337623, 6.1027843 47.3338001, 6.1027636 47.3338234, "
         "6.1027211 47.3337855, 6.1027418 47.3337623))")
    ring = parse_wkt(w)[1][0][0]
    r = 6371008.8
    lat0 = np.radians(ring[:, 1].mean())
    x = np.radians(ring[:, 0] - ring[0, 0]) * r * np.cos(lat0)
    y = np.radians(ring[:, 1] - ring[0, 1]) * r
    planar = abs(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1])) / 2
    assert abs(ring_area_m2(ring) - planar) / planar < 1e-6
    assert abs(measure(parse_wkt(w))[2] - planar) / planar < 1e-6


def test_long_outlines_are_tested_for_crossings():
    turn = np.linspace(0, 2 * np.pi, 1001)[:-1]
    ring = np.column_stack([10 + np.cos(turn), 50 + np.sin(turn)])
    crossing = ring.copy()
    crossing[[300, 320]] = crossing[[320, 300]]
    for points, valid in ((ring, True), (crossing, False)):
        closed = np.vstack([points, points[:1]])
        assert is_valid(("POLYGON", [[closed]])) is valid


def test_columns_of_texts_read_like_single_ones():
    texts = ["LINESTRING (1 2, 3 4.5)", "POLYGON ((0 0, 1 0, 1 1, 0 0))", None, "LINESTRING (1 2, 3 91)", "LINESTRING (1 2)",
             "POLYGON ((0 0, 1 0))", "POLYGON ((0 0, 200 0, 1 1))", " linestring(1 2,3 4) ", "POINT (-0.5 7)", "LINESTRING (1 2, 3 4",
             "POLYGON ((0 0, 9 0, 9 9, 0 0), (1 1, 2 1, 2 2, 1 1))", "LINESTRING (-7.25 -2, 3 4, 5 6)"]
    assert str(parse_wkts(texts)) == str([parse_wkt(w) for w in texts])
    assert parse_wkts([]) == []


def test_columns_of_texts_are_measured_like_single_ones():
    texts = ["POINT (6.25 -47.5)", "\t point(6 4.7e1)  ", "POINT (6 47 300)", "POINT (200 1)", "POINT (1 2", "LINESTRING (1 2, 3 4.5)", None,
             "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))", "MULTIPOLYGON (((0 0, 1 0, 1 1)))", "POLYGON ((0 0, 1 0, 1 1, 0 0))"]
    found = geometry_struct(pa.array(texts)).to_pylist()
    for w, g in zip(texts, found):
        p = parse_wkt(w)
        assert g["kind"] == (p and p[0]), w
        if p:
            assert (g["cen_lon"], g["cen_lat"], g["area_m2"], g["length_m"]) == measure(p), w
    assert [g["is_valid"] for g in found[:4]] == [True, True, None, None]
    assert found[1]["wkt"] == "\t point(6 4.7e1)"
