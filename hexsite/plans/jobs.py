"""Runnable jobs: each takes a Spark session and a folder of raw tables and returns its table.

These are the entry points a scheduler calls; each builds one lazy plan over
``SiteModel``.  Nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexsite.functions.geometry import ingest_geometry
from hexsite.functions.tags import parse_tags
from hexsite.operators import availability as AV
from hexsite.operators import candidates as C
from hexsite.operators import features as FT
from hexsite.operators import landing as LD
from hexsite.operators import overlay as OV
from hexsite.operators import quality as Q
from hexsite.operators import ranking_review as RR
from hexsite.operators import reach as RE
from hexsite.operators import scoring as SC
from hexsite.operators import statistics as ST
from hexsite.operators.quarantine import provider_quarantine as provider_rejects
from hexsite.operators.site_plan import site_plan
from hexsite.plans.model import SiteModel
from hexsite.sources.schemas import ENTITY_SOURCES
from hexsite.sources.sinks import write_version
from hexsite.streaming.refresh import run_folder


def _m(spark: SparkSession, root: str) -> SiteModel:
    return SiteModel(spark, root, persist=True)


def _cells_and(spark: SparkSession, root: str, *features: str) -> SiteModel:
    """The model for jobs that read only ``features`` for more than their cells."""
    return SiteModel(spark, root, persist=True, features=features)


def _written(spark: SparkSession, table: DataFrame, name: str, by=()) -> DataFrame:
    """``table`` written to a fresh folder under the session's ``spark.checkpoint.dir`` and read back."""
    path = write_version(table, run_folder(spark, name), by)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


# --- entities ---------------------------------------------------------------------

def admin_areas(spark, root):
    return _m(spark, root).entity("admin_areas")


def ev_chargers(spark, root):
    return _m(spark, root).entity("ev_chargers")


def poi_points(spark, root):
    return _m(spark, root).entity("poi_points")


def poi_areas(spark, root):
    return _m(spark, root).entity("poi_areas")


def transit_points(spark, root):
    return _m(spark, root).entity("transit_points")


def transit_lines(spark, root):
    return _m(spark, root).entity("transit_lines")


def activity_places(spark, root):
    return _m(spark, root).entity("activity_places")


def road_segments(spark, root):
    return _m(spark, root).entity("road_segments")


def lau_degurba(spark, root):
    return _m(spark, root).entity("lau_degurba")


def census_grid_admin4(spark, root):
    return _m(spark, root).entity("census_grid_admin4")


# --- cells and marts --------------------------------------------------------------

def cells(m: SiteModel, res: int) -> DataFrame:
    return m.cells(res)


def h3_r7_cells(spark, root):
    return _cells_and(spark, root).cells(7)


def h3_r10_cells(spark, root):
    return _cells_and(spark, root).cells(10)


def _building(m, res, approx=False):
    return m._memo(f"building_r{res}_{approx}", lambda: FT.building_features(
        m.entity_geo("activity_places"), m.cells(res), res, approx=approx))


def _road(m, res, approx=False):
    return m._memo(f"road_r{res}_{approx}", lambda: FT.road_features(
        m.entity_geo("road_segments"), m.cells(res), res, approx=approx, with_classes=not approx))


def _poi_points(m, res):
    return m._memo(f"poi_points_r{res}", lambda: FT.poi_point_features(m.entity_geo("poi_points"), m.cells(res), res))


def _transit_network(m, res):
    return m._memo(f"transit_network_r{res}", lambda: FT.transit_network_features(
        m.entity_geo("transit_points"), m.entity_geo("transit_lines"), m.cells(res), res))


def _urbanisation(m, res):
    return m._memo(f"urbanisation_r{res}", lambda: FT.urbanisation_features(m.entity("lau_degurba"), m.cells(res), res))


def _population(m, res):
    return m._memo(f"population_r{res}", lambda: OV.population_features(
        m.entity("census_grid_admin4"), m.cells(res), res), True)


def _charging(m, res):
    return m._memo(f"charging_r{res}", lambda: OV.charging_features(m.entity_geo("ev_chargers"), _population(m, res), res))


def _buckets(m, res):
    return m._memo(f"poi_buckets_r{res}", lambda: OV.poi_class_buckets(m.entity_geo("poi_areas"), m.cells(res), res))


def building_features_r7(spark, root):
    return _building(_cells_and(spark, root, "activity_places"), 7)


def building_features_r10(spark, root):
    return _building(_cells_and(spark, root, "activity_places"), 10)


def building_features_r7_approx(spark, root):
    return _building(_cells_and(spark, root, "activity_places"), 7, approx=True)


def road_features_r7(spark, root):
    return _road(_cells_and(spark, root, "road_segments"), 7)


def road_features_r10(spark, root):
    return _road(_cells_and(spark, root, "road_segments"), 10)


def road_features_r7_approx(spark, root):
    return _road(_cells_and(spark, root, "road_segments"), 7, approx=True)


def poi_point_features_r7(spark, root):
    return _poi_points(_cells_and(spark, root, "poi_points"), 7)


def poi_point_features_r10(spark, root):
    return _poi_points(_cells_and(spark, root, "poi_points"), 10)


def poi_area_counts_r7(spark, root):
    m = _cells_and(spark, root, "poi_areas")
    return FT.poi_area_counts(m.entity_geo("poi_areas"), m.cells(7), 7)


def poi_area_counts_r10(spark, root):
    m = _cells_and(spark, root, "poi_areas")
    return FT.poi_area_counts(m.entity_geo("poi_areas"), m.cells(10), 10)


def transit_point_features_r7(spark, root):
    m = _cells_and(spark, root, "transit_points")
    return FT.transit_point_features(m.entity_geo("transit_points"), m.cells(7), 7)


def transit_point_features_r10(spark, root):
    m = _cells_and(spark, root, "transit_points")
    return FT.transit_point_features(m.entity_geo("transit_points"), m.cells(10), 10)


def transit_network_features_r7(spark, root):
    return _transit_network(_cells_and(spark, root, "transit_points", "transit_lines"), 7)


def transit_network_features_r10(spark, root):
    return _transit_network(_cells_and(spark, root, "transit_points", "transit_lines"), 10)


def urbanisation_features_r7(spark, root):
    return _urbanisation(_cells_and(spark, root), 7)


def urbanisation_features_r10(spark, root):
    return _urbanisation(_cells_and(spark, root), 10)


def charger_supply_r7(spark, root):
    return FT.charger_supply(_m(spark, root).entity_geo("ev_chargers"), 7)


def poi_area_overlap_r7(spark, root):
    m = _cells_and(spark, root, "poi_areas")
    return OV.poi_area_overlap(m.entity_geo("poi_areas"), m.cells(7), 7)


def poi_area_overlap_r10(spark, root):
    m = _cells_and(spark, root, "poi_areas")
    return OV.poi_area_overlap(m.entity_geo("poi_areas"), m.cells(10), 10)


def poi_class_buckets_r7(spark, root):
    return _buckets(_cells_and(spark, root, "poi_areas"), 7)


def poi_class_buckets_r10(spark, root):
    return _buckets(_cells_and(spark, root, "poi_areas"), 10)


def poi_class_buckets_dense_r7(spark, root):
    m = _cells_and(spark, root, "poi_areas")
    return OV.poi_class_buckets_dense(_buckets(m, 7), m.cells(7), 7)


def poi_class_buckets_dense_r10(spark, root):
    m = _cells_and(spark, root, "poi_areas")
    return OV.poi_class_buckets_dense(_buckets(m, 10), m.cells(10), 10)


def population_features_r7(spark, root):
    return _population(_cells_and(spark, root), 7)


def population_features_r10(spark, root):
    return _population(_cells_and(spark, root), 10)


def charging_features_r7(spark, root):
    return _charging(_cells_and(spark, root, "ev_chargers"), 7)


def charging_features_r10(spark, root):
    return _charging(_cells_and(spark, root, "ev_chargers"), 10)


# --- neighbourhoods, scores, candidates --------------------------------------------

def _neighbourhoods(m: SiteModel, params=SC.DEFAULT_PARAMS):
    def build():
        meas = SC.cell_measures(
            m.cells(7), OV.population_per_cell(_population(m, 7), 7), _charging(m, 7), _poi_points(m, 7),
            _building(m, 7), _road(m, 7), _transit_network(m, 7))
        return SC.neighbourhood_features(m.cells(7), _urbanisation(m, 7), meas, params)
    return m._memo("neighbourhoods_r7", build, True)


def _scores(m: SiteModel, params=SC.DEFAULT_PARAMS):
    return m._memo("scores_r7", lambda: SC.site_scores(_neighbourhoods(m, params), m.cells(7), params), True,
                   eager=True)


def _shortlist(m: SiteModel, params=SC.DEFAULT_PARAMS):
    return m._memo("shortlist_r7", lambda: SC.shortlist_cells(_scores(m, params), params.top_candidates), True,
                   eager=True)


def _stations(m: SiteModel):
    return m._memo("stations", lambda: AV.land_stations(m.raw("ev_stations")), True)


def _stations_in_cells(m: SiteModel, params=SC.DEFAULT_PARAMS):
    return C.stations_in_cells(_shortlist(m, params), _stations(m), params)


def _area_roads(m: SiteModel, params=SC.DEFAULT_PARAMS):
    return C.roads_in_cells(_shortlist(m, params), m.entity_geo("road_segments"), params)


def _station_roads(m: SiteModel, params=SC.DEFAULT_PARAMS):
    return C.roads_near_stations(_stations_in_cells(m, params), m.entity_geo("road_segments"), params)


def neighbourhood_features_r7(spark, root):
    return _neighbourhoods(_m(spark, root))


def site_scores_r7(spark, root):
    return _scores(_m(spark, root))


def shortlist_cells_r7(spark, root):
    return _shortlist(_m(spark, root))


def roads_in_cells_r7(spark, root):
    return _area_roads(_m(spark, root))


def stations_in_cells_r7(spark, root):
    return _stations_in_cells(_m(spark, root))


def roads_near_stations_r7(spark, root):
    return _station_roads(_m(spark, root))


def candidate_roads_r7(spark, root):
    m = _m(spark, root)
    return C.candidate_roads(_area_roads(m), _station_roads(m))


def candidate_road_traffic_r7(spark, root):
    m = _m(spark, root)
    return C.candidate_road_traffic(C.candidate_roads(_area_roads(m), _station_roads(m)),
                                    LD.land_traffic(m.raw("traffic_snapshots")))


def shortlist_features_r10(spark, root):
    """Fine features of the shortlisted areas, written by region; the marts are built for those cells alone."""
    m = _m(spark, root)
    shortlist = _shortlist(m)
    fine = _written(spark, C.fine_cells_in_shortlist(m.cells(10), shortlist), "fine_cells_in_shortlist")
    m._tables["cells_r10"] = fine.drop("h3_r7")
    marts = [(OV.population_per_cell(_population(m, 10), 10), ["pop_total", "emp_total"]),
             (_charging(m, 10), ["chargers_cnt", "sockets_cnt_sum"]),
             (_poi_points(m, 10), ["poi_points_cnt", "parking_cnt"]),
             (_building(m, 10), ["buildings_cnt", "floor_area_m2_est_sum", "built_up_share"]),
             (_road(m, 10), ["roads_len_m_sum", "roads_major_len_m_sum"]),
             (_transit_network(m, 10), ["transit_points_cnt", "transit_lines_len_m_sum"])]
    return _written(spark, C.shortlist_features(fine, shortlist, _urbanisation(m, 10), marts),
                    "shortlist_features_r10", ["region_code", "region"])


def site_plan_r7(spark, root):
    """New charging areas in the order in which they reach the most unserved people."""
    m = _m(spark, root)
    return site_plan(_scores(m), FT.charger_supply(m.entity_geo("ev_chargers"), 7), OV.population_per_cell(_population(m, 7), 7))


def score_vs_occupancy(spark, root):
    """Whether the parts of the site score agree with how full stations are."""
    m = _m(spark, root)
    return RR.score_vs_occupancy(_scores(m), _occupancy_by_cell(m))


def site_ranking_changes(spark, root, as_of: str = "2026-01-01 00:00:00"):
    """Each coarse cell's score and place in the shortlist without the loads since ``as_of`` (UTC) and with them."""
    states = []
    for name, before in (("before", datetime.fromisoformat(as_of)), ("after", None)):
        m = SiteModel(spark, root, persist=True, loaded_before=before)
        states.append((_written(spark, _scores(m), f"scores-{name}"), _written(spark, _shortlist(m), f"shortlist-{name}")))
    return RR.ranking_changes(*states)


def fine_cells_in_shortlist(spark, root):
    m = _m(spark, root)
    return C.fine_cells_in_shortlist(m.cells(10), _shortlist(m))


# --- provider data ------------------------------------------------------------------

def land_stations(spark, root):
    """The station table after landing the delivery in a fresh folder."""
    folder = run_folder(spark, "stations")
    AV.store_stations(_m(spark, root).raw("ev_stations"), folder)
    return AV.read_stations(spark, folder)


def land_availability(spark, root):
    """The snapshot fact table after landing the delivery in a fresh folder."""
    folder = run_folder(spark, "availability")
    AV.store_availability(_m(spark, root).raw("ev_availability"), folder)
    return AV.read_snapshots(spark, folder)


def land_station_matches(spark, root):
    """Stations that the provider's searches around candidate areas found."""
    return LD.land_station_matches(LD.station_matches(_m(spark, root).raw("station_matches")))


def station_nearest_charger(spark, root):
    """For each provider station the nearest mapped charger, however far away."""
    m = _m(spark, root)
    return C.nearest_chargers(_stations(m), m.entity_geo("ev_chargers"))


def charging_sites(spark, root):
    """Mapped chargers and provider stations as one register of places."""
    m = _m(spark, root)
    return RE.charging_sites(m.entity_geo("ev_chargers"), _stations(m))


def charger_access_by_municipality(spark, root):
    """How far people live from the nearest mapped charger."""
    m = _m(spark, root)
    return RE.charger_access(m.entity("lau_degurba"), m.entity("census_grid_admin4"), m.entity_geo("ev_chargers"))


def station_search_gaps(spark, root):
    """Known stations that the provider's searches should have returned."""
    m = _m(spark, root)
    return RE.search_gaps(m.raw("station_matches"), _stations(m))


def full_station_spells(spark, root):
    """When and how long stations had no free connector."""
    return AV.full_spells(AV.distinct_snapshots(_m(spark, root).raw("ev_availability")))


def availability_hourly_occupancy(spark, root):
    return AV.hourly_occupancy(_m(spark, root).raw("ev_availability"))


def _occupancy_by_cell(m: SiteModel) -> DataFrame:
    return AV.station_availability_by_cell(_stations(m), AV.distinct_snapshots(m.raw("ev_availability")), 7)


def station_availability_by_cell_r7(spark, root):
    return _occupancy_by_cell(_m(spark, root))


def land_traffic(spark, root):
    return LD.land_traffic(_m(spark, root).raw("traffic_snapshots"))


def provider_quarantine(spark, root):
    """Every provider row that the landing jobs reject, written as the quarantine table."""
    m = _m(spark, root)
    return _written(spark, provider_rejects(m.raw("ev_stations"), m.raw("ev_availability"),
                                            m.raw("traffic_snapshots")), "provider_quarantine")


# --- statistics ---------------------------------------------------------------------

def nuts_regions(spark, root):
    return ST.nuts_regions(_m(spark, root).raw("stat_region_outlines"))


def vehicle_stock(spark, root):
    return ST.vehicle_stock(_m(spark, root).raw("vehicle_stock_series"))


def latest_stock_pivot(spark, root):
    return ST.latest_stock_pivot(vehicle_stock(spark, root))


def _ev_stock(m: SiteModel, res: int) -> DataFrame:
    return ST.ev_stock_features(ST.latest_stock_pivot(ST.vehicle_stock(m.raw("vehicle_stock_series"))),
                                ST.nuts_regions(m.raw("stat_region_outlines")), m.entity("admin_areas"),
                                m.cells(res), res)


def ev_stock_features_r7(spark, root):
    return _ev_stock(_cells_and(spark, root), 7)


def ev_stock_features_r10(spark, root):
    return _ev_stock(_cells_and(spark, root), 10)


# --- quality and audits ---------------------------------------------------------------

def quality_report_ev_chargers(spark, root):
    df = _m(spark, root).entity("ev_chargers")
    c = F.col
    allow = ["charging_station", "charging-station", "device_charging_station", "bicycle_parking", "parking",
             "construction", "proposed"]
    checks = [Q.RowCheck(f"{n}_not_null", c(col).isNull()) for n, col in
              [("feature_id", "feature_id"), ("osm_id", "osm_id"), ("region_code", "region_code"),
               ("source_file", "source_file"), ("geom_wkt", "geom_wkt_4326")]]
    checks += [Q.RowCheck("amenity_allowlist", Q.fails_values(c("amenity"), allow))]
    checks += [Q.RowCheck(f"{n}_non_negative", Q.fails_non_negative(c(col))) for n, col in
               [("capacity", "capacity"), ("socket_type2", "socket_type2_cnt"),
                ("socket_chademo", "socket_chademo_cnt"), ("socket_type2_combo", "socket_type2_combo_cnt"),
                ("total_sockets", "total_sockets_cnt")]]
    checks += [Q.RowCheck("geom_wkt_not_empty", Q.fails_blank(c("geom_wkt_4326"))),
               Q.RowCheck("geom_wkt_prefix_point", Q.fails_prefix(c("geom_wkt_4326"), ["POINT"]))]
    uniq = [Q.UniqueCheck("feature_id_unique", ("feature_id",), True),
            Q.UniqueCheck("osm_id_unique", ("osm_id",), True)]
    return Q.quality_report(df, "ev_chargers", checks, uniq)


def _cell_checks(cell: str):
    c = F.col
    return [Q.RowCheck(f"{cell}_is_hex", Q.fails_cell_id(c(cell))),
            Q.RowCheck("cell_area_non_negative", Q.fails_non_negative(c("cell_area_m2")))]


def quality_report_building_features_r7(spark, root):
    df = _building(_cells_and(spark, root, "activity_places"), 7)
    c = F.col
    checks = [Q.RowCheck(n, c(col).isNull()) for n, col in
              [("region_code_not_null", "region_code"), ("h3_r7_not_null", "h3_r7"),
               ("cell_area_not_null", "cell_area_m2"), ("cell_wkt_not_null", "cell_wkt_4326"),
               ("cell_center_not_null", "cell_center_wkt_4326"), ("buildings_cnt_not_null", "buildings_cnt")]]
    checks += _cell_checks("h3_r7")
    checks += [Q.RowCheck("cell_wkt_prefix_polygon", Q.fails_prefix(c("cell_wkt_4326"), ["POLYGON", "MULTIPOLYGON"])),
               Q.RowCheck("cell_center_prefix_point", Q.fails_prefix(c("cell_center_wkt_4326"), ["POINT"])),
               Q.RowCheck("built_up_share_le_5", F.coalesce(c("built_up_share") > 5, F.lit(False)),
                          error_from=1000)]
    return Q.quality_report(df, "building_features_r7", checks, [Q.UniqueCheck("uk_region_h3", ("region_code", "h3_r7"))])


def quality_report_site_scores_r7(spark, root):
    df = _scores(_m(spark, root))
    c = F.col
    checks = [Q.RowCheck("k_ge_0", c("k").isNull() | (c("k") < 0)),
              Q.RowCheck("expected_cells_ge_1", c("expected_cells").isNull() | (c("expected_cells") < 1)),
              Q.RowCheck("kring_area_non_negative", Q.fails_non_negative(c("kring_area_m2"))),
              Q.RowCheck("coverage_ratio_ge_0", Q.fails_non_negative(c("kring_coverage_area_ratio"))),
              Q.RowCheck("penalty_0_1", Q.fails_between(c("coverage_penalty"), 0, 1)),
              Q.RowCheck("demand_0_1", Q.fails_between(c("demand_score"), 0, 1)),
              Q.RowCheck("supply_0_1", Q.fails_between(c("supply_score"), 0, 1)),
              Q.RowCheck("ch10k_le_200", F.coalesce(c("chargers_per_10k_pop_kring") > 200, F.lit(False))),
              Q.RowCheck("chkm2_le_50", F.coalesce(c("chargers_per_km2_kring") > 50, F.lit(False))),
              *_cell_checks("h3_r7"),
              Q.RowCheck("cell_wkt_prefix_polygonal", Q.fails_prefix(c("cell_wkt_4326"), ["POLYGON", "MULTIPOLYGON"])),
              Q.RowCheck("cell_center_prefix_point", Q.fails_prefix(c("cell_center_wkt_4326"), ["POINT"])),
              Q.RowCheck("degurba_allowed", Q.fails_values(c("degurba"), [1, 2, 3]))]
    return Q.quality_report(df, "site_scores_r7", checks,
                            [Q.UniqueCheck("uk_region_h3", ("region_code", "region", "h3_r7"))])


def quality_report_population_r7(spark, root):
    df = _population(_cells_and(spark, root), 7)
    c = F.col
    checks = [Q.RowCheck("h3_r7_is_hex", Q.fails_cell_id(c("h3_r7"))),
              Q.RowCheck("pop_total_non_negative", Q.fails_non_negative(c("pop_total"))),
              Q.RowCheck("emp_total_non_negative", Q.fails_non_negative(c("emp_total"))),
              Q.RowCheck("grid_cells_cnt_non_negative", Q.fails_non_negative(c("grid_cells_cnt"))),
              *[Q.RowCheck(f"{s}_0_1", Q.fails_between(c(s), 0, 1), severity="warn")
                for s in ["share_age_ge65", "share_age_lt15", "share_emp"]]]
    return Q.quality_report(df, "population_features_r7", checks,
                            [Q.UniqueCheck("uk_cell_admin4", ("region_code", "region", "h3_r7", "admin4_osm_id"))])


def quality_report_road_features_r7(spark, root):
    df = _road(_cells_and(spark, root, "road_segments"), 7)
    c = F.col
    checks = [Q.RowCheck("h3_r7_is_hex", Q.fails_cell_id(c("h3_r7"))),
              Q.RowCheck("flag_matches_load_ts", ~F.coalesce(c("has_roads") == c("last_load_ts").isNotNull(),
                                                               F.lit(False))),
              *[Q.RowCheck(n, Q.fails_non_negative(c(col))) for n, col in
                [("road_segments_cnt_non_negative", "road_segments_cnt"), ("roads_len_non_negative", "roads_len_m_sum"),
                 ("bridge_cnt_non_negative", "bridge_cnt"), ("tunnel_cnt_non_negative", "tunnel_cnt")]],
              Q.RowCheck("oneway_share_0_1", Q.fails_between(c("oneway_share"), 0, 1)),
              Q.RowCheck("lit_share_0_1", Q.fails_between(c("lit_share"), 0, 1))]
    return Q.quality_report(df, "road_features_r7", checks,
                            [Q.UniqueCheck("uk_region_h3", ("region_code", "region", "h3_r7"))])


def quality_report_activity_places(spark, root):
    from hexsite.operators.entities import ACTIVITY_CLASSES

    df = _m(spark, root).entity("activity_places")
    c = F.col
    norm = F.upper(F.regexp_replace(c("geom_wkt_4326"), r"^\s*([A-Za-z]+)\s*\(", "$1("))
    prefix_ok = norm.startswith("POLYGON(") | norm.startswith("MULTIPOLYGON(") | norm.startswith("POINT(") \
        | norm.startswith("LINESTRING(")
    checks = [Q.RowCheck("osm_id_or_way_id_present", c("osm_id").isNull() & c("osm_way_id").isNull()),
              Q.RowCheck("region_code_not_empty", Q.fails_blank(c("region_code"))),
              Q.RowCheck("region_not_empty", Q.fails_blank(c("region"))),
              Q.RowCheck("wkt_has_geometry_prefix", c("geom_wkt_4326").isNotNull() & ~prefix_ok),
              *[Q.RowCheck(f"{n}_not_null", c(col).isNull()) for n, col in
                [("feature_id", "feature_id"), ("activity_class", "activity_class"),
                 ("activity_type_lc", "activity_type_lc"), ("building_levels", "building_levels"),
                 ("geom_wkt", "geom_wkt_4326"), ("source_file", "source_file"), ("load_ts", "load_ts")]],
              Q.RowCheck("activity_class_allowed", Q.fails_values(c("activity_class"), ACTIVITY_CLASSES)),
              Q.RowCheck("building_levels_non_negative", Q.fails_non_negative(c("building_levels"))),
              Q.RowCheck("wkt_not_empty", Q.fails_blank(c("geom_wkt_4326")))]
    return Q.quality_report(df, "activity_places", checks,
                            [Q.UniqueCheck("uk_region_region_feature", ("region_code", "region", "feature_id"))])


def audit_geo_samples(spark, root):
    return Q.audit_summary(_building(_cells_and(spark, root, "activity_places"), 10), "building_features_r10")


def audit_samples_building_features_r10(spark, root):
    return Q.audit_samples(_building(_cells_and(spark, root, "activity_places"), 10), "building_features_r10",
                           ["region_code", "region", "h3_r10"])


def audit_samples_road_features_r10(spark, root):
    return Q.audit_samples(_road(_cells_and(spark, root, "road_segments"), 10), "road_features_r10", ["region_code", "region", "h3_r10"])


def entity_load_audit(spark, root):
    """Per raw map table: rows kept, dropped and collapsed by its cleaning job.

    Raw rows and entity rows are stacked with a table label and counted in
    one aggregation per table.
    """
    m = _m(spark, root)
    parts = []
    for entity, raw_name in ENTITY_SOURCES.items():
        raw = m.raw(raw_name)
        tags_bad = F.col("other_tags").isNotNull() & (F.trim(F.col("other_tags")) != "") \
            & parse_tags(F.col("other_tags")).isNull()
        parts.append(raw.select(F.lit(raw_name).alias("raw_table"), F.lit(1).alias("_raw"), F.lit(0).alias("_ent"),
                                ingest_geometry(F.col("geom_wkt")).kind.isNull().alias("_bad_wkt"),
                                tags_bad.alias("_bad_tags"), "source_file", "load_ts"))
        parts.append(m.entity(entity).select(
            F.lit(raw_name).alias("raw_table"), F.lit(0).alias("_raw"), F.lit(1).alias("_ent"),
            F.lit(False).alias("_bad_wkt"), F.lit(False).alias("_bad_tags"),
            F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("load_ts")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("raw_table").agg(
        F.sum("_raw").cast("bigint").alias("raw_rows"),
        F.count_if(F.col("_bad_wkt")).alias("bad_wkt_rows"),
        F.count_if(F.col("_bad_tags")).alias("bad_tags_rows"),
        F.count_distinct("source_file").alias("distinct_loads"),
        F.sum("_ent").cast("bigint").alias("entity_rows"),
        F.max("load_ts").alias("latest_load_ts"))


# --- streams ---------------------------------------------------------------------------

def _refresh(spark, root, entity: str, keys):
    from hexsite.operators import entities as E
    from hexsite.sources.raw import raw_path, read_raw
    from hexsite.streaming.refresh import read_buckets, refresh_latest, run_folder

    raw_table = ENTITY_SOURCES[entity]
    run = run_folder(spark, f"refresh-{entity}")
    target = f"{run}/table"
    refresh_latest(spark, raw_path(root, raw_table), raw_table, getattr(E, entity), keys, target,
                   f"{run}/checkpoint")
    table = read_buckets(spark, target)
    if table is None:  # No raw row survived cleaning.
        return getattr(E, entity)(read_raw(spark, root, raw_table).limit(0))
    return table


def refresh_ev_chargers_stream(spark, root):
    return _refresh(spark, root, "ev_chargers", ["osm_id"])


def refresh_activity_places_stream(spark, root):
    return _refresh(spark, root, "activity_places", ["region_code", "region", "feature_id"])


def refresh_road_segments_stream(spark, root):
    return _refresh(spark, root, "road_segments", ["osm_id"])


def availability_latest_status_stream(spark, root):
    from hexsite.sources.raw import raw_path
    from hexsite.streaming.refresh import read_latest_status, refresh_availability, run_folder

    run = run_folder(spark, "availability")
    refresh_availability(spark, raw_path(root, "ev_availability"), f"{run}/state", f"{run}/checkpoint")
    return read_latest_status(spark, f"{run}/state")


def site_ranking_build(spark, root):
    """Rebuild every table of the ranking in one run; returns the candidate roads."""
    from hexsite.plans.site_ranking import site_ranking_build as build

    return build(spark, root)


def fine_marts_build(spark, root):
    """Rebuild the fine marts of the shortlisted areas in one run; returns one row per mart."""
    from hexsite.plans.site_ranking import fine_marts_build as build

    return build(spark, root)
