"""The site-ranking model: every entity, cell table and mart of one data folder, built on demand.

Each table is a DataFrame built on first use and reused by the tables that
depend on it.  With ``persist=True`` the shared intermediate tables
(entities with their parsed geometry, cell dimensions, population,
neighbourhoods, scores) are persisted in memory and on disk, so the many
plans that read them compute them once; a lost block is recomputed from its
lineage.  A job that reads most map entities for their cells alone names the
others, and Spark then cuts the rest down to their cells instead of keeping
them.  Tables that several branches of one plan read at the same time
(the scores and the shortlist) are materialised as soon as they are built,
so the branches do not race to fill the same cache.  Whole builds cut the
lineage by writing each table (``hexsite.plans.site_ranking``).
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexsite.operators import entities as E
from hexsite.operators.grid import cell_dimension
from hexsite.sources.raw import read_raw
from hexsite.sources.schemas import ENTITY_SOURCES

_CELL_SOURCES = ["ev_chargers", "poi_points", "poi_areas", "transit_points", "transit_lines",
                 "activity_places", "road_segments"]
_PLACE = ["region_code", "region", "load_ts", "geom"]
#: What cells and marts read of the map entities; chargers are few and kept whole.
_FEATURE_COLUMNS = {
    "ev_chargers": None,
    "poi_points": [*_PLACE, "poi_class", "poi_type"],
    "poi_areas": [*_PLACE, "feature_id", "poi_class", "poi_type", "geom_wkt_4326"],
    "transit_points": [*_PLACE, "poi_class", "poi_type"],
    "transit_lines": _PLACE,
    "activity_places": [*_PLACE, "activity_class", "activity_type_lc", "building_type", "building_levels"],
    "road_segments": [*_PLACE, "feature_id", "osm_id", "highway", "maxspeed_kph", "lanes", "oneway", "lit", "bridge", "tunnel"],
}

#: Tables that the latest model keeps.
_kept: list[DataFrame] = []


class SiteModel:
    """Lazy table graph over the raw tables under ``root``, of which ``loaded_before`` leaves out newer loads.

    ``features`` names the map entities that are read for more than their
    cells; only these are persisted.
    """

    def __init__(self, spark: SparkSession, root: str, persist: bool = False, loaded_before: datetime | None = None,
                 features: Collection[str] = tuple(_FEATURE_COLUMNS)):
        self.spark = spark
        self.root = root
        self.persist = persist
        self.loaded_before = loaded_before
        self.features = features
        self._tables: dict[str, DataFrame] = {}
        # Spark answers any equal plan from a kept table, so an earlier model's would hide files that came since.
        while _kept:
            _kept.pop().unpersist()

    def raw(self, table: str) -> DataFrame:
        rows = read_raw(self.spark, self.root, table)
        return rows if self.loaded_before is None else rows.where(F.col("load_ts") < F.lit(self.loaded_before).cast("timestamp_ntz"))

    def _memo(self, name, build, shared=False, eager=False):
        if name not in self._tables:
            df = build()
            if self.persist and shared:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
                _kept.append(df)
                if eager:
                    df.count()
            self._tables[name] = df
        return self._tables[name]

    def entity_geo(self, name: str) -> DataFrame:
        """What cells and marts read of a map entity, with its measured geometry ``geom``."""
        keep = _FEATURE_COLUMNS[name]
        only = {"keep": keep} if keep else {}
        return self._memo(f"{name}+geom", lambda: getattr(E, name)(self.raw(ENTITY_SOURCES[name]), keep_geometry=True, **only),
                          name in self.features)

    def entity(self, name: str) -> DataFrame:
        if name == "admin_areas":
            return self._memo(name, lambda: E.admin_areas(self.raw("osm_admin")), True)
        if name == "lau_degurba":
            return self._memo(name, lambda: E.lau_degurba(self.raw("lau_units"), self.entity("admin_areas")), True)
        if name == "census_grid_admin4":
            return self._memo(name, lambda: E.census_grid_admin4(self.raw("census_grid"),
                                                                 self.entity("admin_areas")), True)
        return self._memo(name, lambda: getattr(E, name)(self.raw(ENTITY_SOURCES[name])))

    def cells(self, res: int) -> DataFrame:
        return self._memo(f"cells_r{res}", lambda: cell_dimension(
            [self.entity_geo(n) for n in _CELL_SOURCES], res), True)
