"""Readers see all tables of one finished build, never a mixture."""

import pytest

from hexsite.plans import jobs, site_ranking
from hexsite.sources.sinks import publish_build, read_published, write_clustered, write_version


def test_tables_change_together(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "a")
    for version, n in (("1", 10), ("2", 20)):
        for table in ("a", "b"):
            write_version(spark.range(n), f"{root}/{table}", version=version)
        assert version == "1" or read_published(spark, root, "a").count() == 10
        publish_build(spark, root, version)
    write_version(spark.range(30), f"{root}/a", version="3")
    assert [read_published(spark, root, table).count() for table in ("a", "b")] == [20, 20]


def test_a_table_without_rows_keeps_its_columns(spark, tmp_path):
    write_version(spark.range(0).selectExpr("id", "id % 2 as part"), f"{tmp_path}/t", ["part"], version="1")
    publish_build(spark, str(tmp_path), "1")
    found = read_published(spark, str(tmp_path), "t")
    assert found.columns == ["id", "part"] and found.count() == 0


def test_clustered_files_hold_neighbouring_keys(spark, tmp_path):
    write_clustered(spark.range(1000).orderBy("id", ascending=False), f"{tmp_path}/t", ["id"], files=4)
    parts = [sorted(r.id for r in spark.read.parquet(str(f)).collect()) for f in (tmp_path / "t").glob("*.parquet")]
    assert len(parts) == 4 and all(part[-1] - part[0] == len(part) - 1 for part in parts)


def test_a_failed_build_leaves_the_old_tables(spark, small, tmp_path, monkeypatch):
    out = str(tmp_path)
    built = site_ranking.build_site_ranking(spark, small, out)
    assert sorted(map(tuple, built.collect())) == sorted(map(tuple, jobs.candidate_roads_r7(spark, small).collect()))
    names = ["ev_chargers", "building_features_r7", "poi_area_overlap_r7", "site_scores_r7"]
    before = [read_published(spark, out, name).inputFiles() for name in names]

    def fail(model, res):
        raise RuntimeError("stopped midway")

    monkeypatch.setattr(jobs, "_population", fail)
    with pytest.raises(RuntimeError):
        site_ranking.build_site_ranking(spark, small, out)
    assert [read_published(spark, out, name).inputFiles() for name in names] == before


def test_fine_marts_hold_the_rows_of_their_jobs(spark, small, tmp_path):
    keys = ["region_code", "region", "h3_r10"]
    rows = {r.mart: r for r in site_ranking.build_fine_marts(spark, small, str(tmp_path)).collect()}
    assert len(rows) == 12
    fine = read_published(spark, str(tmp_path), "fine_cells_in_shortlist").select(*keys)
    for name in ("building_features_r10", "population_features_r10", "transit_network_features_r10"):
        expected = getattr(jobs, name)(spark, small).join(fine, keys, "left_semi")
        found = read_published(spark, str(tmp_path), name).select(expected.columns)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
        assert (rows[name].rows_cnt, rows[name].cells_cnt) == (found.count(), found.select(*keys).distinct().count())
