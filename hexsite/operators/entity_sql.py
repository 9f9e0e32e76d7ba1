"""The cleaning rules of the point and line entities stated in SQL (DuckDB dialect).

They restate, independently of the Spark jobs in ``entities``, which raw rows
are kept, how tags and numbers are read and which load wins; tests run them
over the raw tables registered as views under their own names and compare.
A WKT text is readable when it follows the grammar of a point, line string,
polygon or their multi forms with coordinates in range; tag text is readable
when it is a list of ``"key"=>"value"`` pairs without a repeated key.
"""

from __future__ import annotations

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_C = rf"{_NUM}\s+{_NUM}(?:\s+{_NUM}){{0,2}}"
_L1 = rf"\(\s*{_C}\s*\)"
_L2 = rf"\(\s*{_C}(?:\s*,\s*{_C})+\s*\)"
_L3 = rf"\(\s*{_C}\s*,\s*{_C}(?:\s*,\s*{_C})+\s*\)"
# Grammar of a readable WKT text.
WKT_GRAMMAR = (
    rf"\s*(?i:POINT)\s*{_L1}\s*"
    rf"|\s*(?i:LINESTRING)\s*{_L2}\s*"
    rf"|\s*(?i:MULTILINESTRING)\s*\(\s*{_L2}(?:\s*,\s*{_L2})*\s*\)\s*"
    rf"|\s*(?i:POLYGON)\s*\(\s*{_L3}(?:\s*,\s*{_L3})*\s*\)\s*"
    rf"|\s*(?i:MULTIPOLYGON)\s*\(\s*\(\s*{_L3}(?:\s*,\s*{_L3})*\s*\)(?:\s*,\s*\(\s*{_L3}(?:\s*,\s*{_L3})*\s*\))*\s*\)\s*"
)
_ENTRY = rf"({_NUM})\s+({_NUM})(?:\s+{_NUM}){{0,2}}\s*[,)]"
_STR = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
# Grammar of readable tag text: "key"=>"value" pairs separated by commas.
TAG_GRAMMAR = rf"\s*{_STR}=>{_STR}(?:\s*,\s*{_STR}=>{_STR})*\s*"


def _readable(col: str) -> str:
    return (f"(regexp_full_match({col}, '{WKT_GRAMMAR}')"
            f" and list_aggregate(list_transform(regexp_extract_all({col}, '{_ENTRY}', 1), lambda x: abs(x::double) <= 180),"
            f" 'bool_and')"
            f" and list_aggregate(list_transform(regexp_extract_all({col}, '{_ENTRY}', 2), lambda x: abs(x::double) <= 90),"
            f" 'bool_and'))")


def _tags(col: str) -> str:
    js = f"('{{' || replace({col}, '\"=>\"', '\":\"') || '}}')"
    return (f"case when {col} is null or trim({col}) = '' then null "
            f"when regexp_full_match({col}, '{TAG_GRAMMAR}') and json_valid({js}) "
            f"and len(json_keys({js})) = len(list_distinct(json_keys({js}))) then {js}::json end")


def _tag(key: str) -> str:
    return f"json_extract_string(tj, '$.\"{key}\"')"


def _whole(expr: str, to: str = "integer") -> str:
    return f"try_cast(try_cast(trim({expr}) as decimal(38,0)) as {to})"


def _prepared(table: str) -> str:
    return (f"select *, {_tags('other_tags')} as tj, coalesce({_readable('geom_wkt')}, false) as readable, "
            f"regexp_replace(geom_wkt, '^\\s+|\\s+$', '', 'g') as wkt_trim, lower(country) as region_code_, "
            f"nullif(trim(region), '') as region_ from {table}")


def _latest(keys: str, content: str) -> str:
    return (f"row_number() over (partition by {keys} order by load_ts desc nulls last, "
            f"source_file desc nulls last, {content}) as rn")


# Charging stations: latest row per node, socket counts and AC/DC flags.
EV_CHARGERS_SQL = f"""
with src as ({_prepared('osm_charging')}),
kept as (
  select * from src
  where osm_id is not null and readable and lower({_tag('amenity')}) = 'charging_station'
),
ranked as (
  select *, {_latest('osm_id', 'name nulls first, other_tags nulls first, geom_wkt nulls first, '
                     'country nulls first, region nulls first')}
  from kept
),
t as (
  select *, {_whole(_tag('socket:type2'))} as t2, {_whole(_tag('socket:chademo'))} as ch,
         {_whole(_tag('socket:type2_combo'))} as cc
  from ranked where rn = 1
)
select 'N' || osm_id as feature_id, osm_id, nullif(name, '') as name, {_tag('name:en')} as name_en,
       {_tag('amenity')} as amenity, {_tag('operator')} as operator,
       case when lower({_tag('fee')}) in ('yes', 'true', '1') then true
            when lower({_tag('fee')}) in ('no', 'false', '0') then false end as fee_bool,
       {_whole(_tag('capacity'))} as capacity, t2 as socket_type2_cnt, ch as socket_chademo_cnt,
       cc as socket_type2_combo_cnt, coalesce(t2, 0) + coalesce(ch, 0) + coalesce(cc, 0) as total_sockets_cnt,
       case when coalesce(ch, 0) + coalesce(cc, 0) > 0 then true end as has_dc,
       case when coalesce(t2, 0) > 0 then true end as has_ac,
       {_tag('ref:EU:EVSE')} as ref_eu_evse, {_tag('ref:EU:EVSE:pool')} as ref_eu_evse_pool,
       wkt_trim as geom_wkt_4326, region_code_ as region_code, region_ as region, source_file, load_ts
from t
"""

# Drivable roads: drop non-motor and private ways, parse flags, lanes, layer and speed; latest per way.
ROAD_SEGMENTS_SQL = f"""
with src as ({_prepared('osm_roads')}),
a as (
  select *, coalesce({_tag('motorcar')}, {_tag('motor_vehicle')}, {_tag('vehicle')}, {_tag('access')}) as access_raw
  from src
),
kept as (
  select * from a
  where osm_id is not null and readable and highway is not null
    and lower(highway) not in ('footway', 'path', 'steps', 'corridor', 'bridleway', 'cycleway', 'pedestrian')
    and not coalesce(lower(highway) = 'service'
                     and lower({_tag('service')}) in ('driveway', 'parking_aisle', 'alley', 'emergency_access',
                                                      'private'), false)
    and not coalesce(lower(access_raw) in ('no', 'private'), false)
),
ranked as (
  select *, {_latest('osm_id', 'name nulls first, highway nulls first, other_tags nulls first, '
                     'geom_wkt nulls first, country nulls first, region nulls first')}
  from kept
),
t as (
  select *, {_tag('maxspeed')} as ms,
         try_cast(nullif(regexp_extract({_tag('maxspeed')}, '[0-9]+'), '') as decimal(20,0)) as digits
  from ranked where rn = 1
)
select 'W' || osm_id as feature_id, osm_id, nullif(name, '') as name, highway, {_tag('ref')} as ref,
       {_tag('service')} as service, access_raw,
       coalesce(lower({_tag('oneway')}) in ('yes', 'true', '1'), false) as oneway, {_tag('oneway')} as oneway_raw,
       {_whole(_tag('lanes'))} as lanes, {_tag('surface')} as surface,
       coalesce(lower({_tag('lit')}) in ('yes', 'true', '1'), false) as lit,
       coalesce(lower({_tag('bridge')}) in ('yes', 'true', '1'), false) as bridge,
       coalesce(lower({_tag('tunnel')}) in ('yes', 'true', '1'), false) as tunnel,
       coalesce({_whole(_tag('layer'))}, {_whole("nullif(regexp_extract(" + _tag('layer') + ", '^-?[0-9]+'), '')")}, 0)
         as layer,
       ms as maxspeed_raw,
       try_cast(case when lower(ms) like '%mph%' then digits * 1.60934::decimal(6,5) else digits end
                as decimal(10,2)) as maxspeed_kph,
       wkt_trim as geom_wkt_4326, region_code_ as region_code, region_ as region, source_file, load_ts
from t
"""

# Public-transport points: transport, amenity or emergency class; latest per node.
TRANSIT_POINTS_SQL = f"""
with src as ({_prepared('osm_pt_points')}),
c as (
  select *,
    case when {_tag('public_transport')} is not null or {_tag('railway')} is not null
              or lower({_tag('highway')}) in ('bus_stop', 'platform') then 'transport'
         when {_tag('amenity')} is not null then 'amenity'
         when {_tag('emergency')} is not null then 'emergency' end as poi_class,
    coalesce({_tag('public_transport')}, {_tag('railway')}, {_tag('highway')}, {_tag('amenity')},
             {_tag('emergency')}) as poi_type
  from src
),
ranked as (
  select *, {_latest('osm_id', 'name nulls first, other_tags nulls first, geom_wkt nulls first, '
                     'country nulls first, region nulls first')}
  from c where osm_id is not null and readable and poi_class is not null
)
select 'N' || osm_id as feature_id, osm_id, coalesce(nullif(name, ''), {_tag('name')}) as name, poi_class, poi_type,
       wkt_trim as geom_wkt_4326, region_code_ as region_code, region_ as region, source_file, load_ts
from ranked where rn = 1
"""

# Rail, water and aerial lines: class by the first of the three, column before tag; latest per way.
TRANSIT_LINES_SQL = f"""
with src as ({_prepared('osm_pt_lines')}),
c as (
  select *,
    case when coalesce(railway, {_tag('railway')}) is not null then 'railway'
         when coalesce(waterway, {_tag('waterway')}) is not null then 'waterway'
         when coalesce(aerialway, {_tag('aerialway')}) is not null then 'aerialway' end as line_class,
    coalesce(railway, {_tag('railway')}, waterway, {_tag('waterway')}, aerialway, {_tag('aerialway')}) as line_type
  from src
),
ranked as (
  select *, {_latest('osm_id', 'railway nulls first, waterway nulls first, aerialway nulls first, '
                     'other_tags nulls first, geom_wkt nulls first, country nulls first, region nulls first')}
  from c where osm_id is not null and readable and line_class is not null
)
select 'W' || osm_id as feature_id, osm_id, line_class, line_type, wkt_trim as geom_wkt_4326,
       region_code_ as region_code, region_ as region, source_file, load_ts
from ranked where rn = 1
"""


def _check(name: str, predicate: str) -> str:
    return (f"select '{name}' as check_name, cast(count(*) filter (where {predicate}) as bigint) as failures, "
            f"'error' as sev from c")


# The charger table's data tests: one row per check with its failure count and verdict.
QUALITY_REPORT_EV_CHARGERS_SQL = f"""
with c as ({EV_CHARGERS_SQL}),
rows_ as (
  select 'rowcount_gt_0' as check_name, cast(case when count(*) = 0 then 1 else 0 end as bigint) as failures,
         'error' as sev from c
  union all {_check('feature_id_not_null', 'feature_id is null')}
  union all {_check('osm_id_not_null', 'osm_id is null')}
  union all {_check('region_code_not_null', 'region_code is null')}
  union all {_check('source_file_not_null', 'source_file is null')}
  union all {_check('geom_wkt_not_null', 'geom_wkt_4326 is null')}
  union all select 'feature_id_unique', cast(count(*) as bigint), 'error' from
    (select feature_id from c where feature_id is not null group by feature_id having count(*) > 1)
  union all select 'osm_id_unique', cast(count(*) as bigint), 'error' from
    (select osm_id from c where osm_id is not null group by osm_id having count(*) > 1)
  union all {_check('amenity_allowlist', "amenity is not null and amenity not in ('charging_station', "
                    "'charging-station', 'device_charging_station', 'bicycle_parking', 'parking', 'construction', "
                    "'proposed')")}
  union all {_check('capacity_non_negative', 'capacity < 0')}
  union all {_check('socket_type2_non_negative', 'socket_type2_cnt < 0')}
  union all {_check('socket_chademo_non_negative', 'socket_chademo_cnt < 0')}
  union all {_check('socket_type2_combo_non_negative', 'socket_type2_combo_cnt < 0')}
  union all {_check('total_sockets_non_negative', 'total_sockets_cnt < 0')}
  union all {_check('geom_wkt_not_empty', "geom_wkt_4326 is null or trim(geom_wkt_4326) = ''")}
  union all {_check('geom_wkt_prefix_point', "geom_wkt_4326 is not null and not starts_with(upper(geom_wkt_4326), 'POINT')")}
)
select 'ev_chargers' as model_name, check_name, failures,
       case when failures = 0 then 'pass' else sev end as status
from rows_
"""


# Administrative areas (all columns but the parsed tag map): latest readable row per area.
ADMIN_AREAS_SQL = f"""
with src as ({_prepared('osm_admin')}),
ranked as (
  select *, {_latest('osm_id', 'name nulls first, admin_level nulls first, boundary nulls first, type nulls first, '
                     'other_tags nulls first, geom_wkt nulls first, country nulls first, region nulls first')}
  from src where osm_id is not null and readable
)
select 'A' || osm_id as feature_id, osm_id, nullif(name, '') as name, {_tag('name:en')} as name_en,
       try_cast(admin_level as integer) as admin_level, boundary, {_whole(_tag('population'), 'bigint')} as population,
       try_strptime({_tag('population:date')}, '%Y-%m-%d')::date as population_date, type,
       other_tags as other_tags_raw, wkt_trim as geom_wkt_4326, region_code_ as region_code, region_ as region,
       source_file, load_ts
from ranked where rn = 1
"""

_POI_CLASSES = ["amenity", "shop", "tourism", "leisure", "office", "craft", "man_made", "emergency",
                "public_transport", "railway", "highway", "place"]


def _first_tag(keys) -> tuple[str, str]:
    cls = "case " + " ".join(f"when {_tag(k)} is not null then '{k}'" for k in keys) + " end"
    val = "coalesce(" + ", ".join(_tag(k) for k in keys) + ")"
    return cls, val


def _first_column_or_tag(keys) -> tuple[str, str]:
    cls = "case " + " ".join(f"when coalesce({k}, {_tag(k)}) is not null then '{k}'" for k in keys) + " end"
    val = "coalesce(" + ", ".join(f"{k}, {_tag(k)}" for k in keys) + ")"
    return cls, val


_PC, _PV = _first_tag(_POI_CLASSES)
# Point POIs (all columns but the parsed tag map): class by tag priority; latest per region and node.
POI_POINTS_SQL = f"""
with src as ({_prepared('osm_poi_points')}),
c as (select *, {_PC} as poi_class, lower({_PV}) as poi_type from src),
ranked as (
  select *, {_latest('region_code_, region_, osm_id', 'name nulls first, other_tags nulls first, '
                     'geom_wkt nulls first, country nulls first, region nulls first')}
  from c where osm_id is not null and readable and poi_class is not null and region_ is not null
)
select 'N' || osm_id as feature_id, osm_id, nullif(name, '') as name, poi_class, poi_type,
       {_tag('addr:housenumber')} as addr_housenumber, {_tag('addr:street')} as addr_street,
       {_tag('addr:postcode')} as addr_postcode, coalesce({_tag('addr:city')}, {_tag('addr:place')}) as addr_city_or_place,
       other_tags as other_tags_raw, wkt_trim as geom_wkt_4326, region_code_ as region_code, region_ as region,
       source_file, load_ts
from ranked where rn = 1
"""

_AC, _AV = _first_column_or_tag(["amenity", "shop", "tourism", "office", "leisure", "sport", "building", "landuse"])
# POI polygons (all columns but the tag map and the area): class by priority; latest per country and feature.
POI_AREAS_SQL = f"""
with src as ({_prepared('osm_poi_polygons')}),
c as (
  select *, case when osm_id is not null and osm_id <> '' then osm_id else 'W' || osm_way_id end as feature_id,
         {_AC} as poi_class, {_AV} as poi_type
  from src
),
ranked as (
  select *, {_latest('region_code_, feature_id', 'osm_id nulls first, osm_way_id nulls first, name nulls first, '
                     'amenity nulls first, shop nulls first, tourism nulls first, office nulls first, '
                     'leisure nulls first, sport nulls first, building nulls first, landuse nulls first, '
                     'other_tags nulls first, geom_wkt nulls first, country nulls first, region nulls first')}
  from c where feature_id is not null and poi_class is not null and readable and trim(region_code_) <> ''
)
select feature_id, osm_id, osm_way_id, nullif(name, '') as name, poi_class, poi_type, other_tags as other_tags_raw,
       wkt_trim as geom_wkt_4326, region_code_ as region_code, region_ as region, source_file, load_ts
from ranked where rn = 1
"""

_BC, _BV = _first_column_or_tag(["amenity", "shop", "office", "tourism", "leisure", "sport", "craft", "building"])
# Buildings and activity places (all columns but the tag map): class by priority; latest per region and feature.
ACTIVITY_PLACES_SQL = f"""
with src as ({_prepared('osm_buildings')}),
ids as (
  select * replace (nullif(trim(osm_id), '') as osm_id, nullif(trim(osm_way_id), '') as osm_way_id) from src
),
c as (
  select *, coalesce('N' || osm_id, 'W' || osm_way_id) as feature_id, {_BC} as activity_class,
         lower({_BV}) as activity_type_lc
  from ids
),
ranked as (
  select *, {_latest('region_code_, region_, feature_id', 'osm_id nulls first, osm_way_id nulls first, '
                     'name nulls first, amenity nulls first, shop nulls first, office nulls first, '
                     'tourism nulls first, leisure nulls first, sport nulls first, craft nulls first, '
                     'building nulls first, other_tags nulls first, geom_wkt nulls first, country nulls first, '
                     'region nulls first')}
  from c where feature_id is not null and activity_class is not null and readable
    and trim(region_code_) <> '' and region_ is not null
)
select feature_id, osm_id, osm_way_id, nullif(name, '') as name, {_tag('name:en')} as name_en, activity_class,
       activity_type_lc, lower(coalesce(building, {_tag('building')})) as building_type,
       greatest(1, coalesce({_whole(_tag('building:levels'))}, 1)) as building_levels,
       coalesce({_tag('operator')}, {_tag('network')}, {_tag('brand')}) as operator_name,
       {_tag('opening_hours')} as opening_hours, other_tags as other_tags_raw, wkt_trim as geom_wkt_4326,
       region_code_ as region_code, region_ as region, source_file, load_ts
from ranked where rn = 1
"""

_RAW_ENTITY = [("osm_admin", ADMIN_AREAS_SQL), ("osm_charging", EV_CHARGERS_SQL), ("osm_poi_points", POI_POINTS_SQL),
               ("osm_poi_polygons", POI_AREAS_SQL), ("osm_pt_points", TRANSIT_POINTS_SQL),
               ("osm_pt_lines", TRANSIT_LINES_SQL), ("osm_roads", ROAD_SEGMENTS_SQL),
               ("osm_buildings", ACTIVITY_PLACES_SQL)]


def _audit_part(table: str, entity_sql: str) -> str:
    return f"""select '{table}' as raw_table, cast(count(*) as bigint) as raw_rows,
       cast(count(*) filter (where not readable) as bigint) as bad_wkt_rows,
       cast(count(*) filter (where other_tags is not null and trim(other_tags) <> '' and tj is null) as bigint)
         as bad_tags_rows,
       cast(count(distinct source_file) as bigint) as distinct_loads,
       (select cast(count(*) as bigint) from ({entity_sql})) as entity_rows,
       max(load_ts) as latest_load_ts
from ({_prepared(table)})"""


# Per raw map table: rows, unreadable geometry, unreadable tags, loads, entity rows and latest load.
ENTITY_LOAD_AUDIT_SQL = "\nunion all\n".join(_audit_part(t, q) for t, q in _RAW_ENTITY)


# The activity-place table's data tests: one row per check with its failure count and verdict.
QUALITY_REPORT_ACTIVITY_PLACES_SQL = f"""
with c as ({ACTIVITY_PLACES_SQL}),
rows_ as (
  select 'rowcount_gt_0' as check_name, cast(case when count(*) = 0 then 1 else 0 end as bigint) as failures,
         'error' as sev from c
  union all select 'uk_region_region_feature', cast(count(*) as bigint), 'error' from
    (select region_code, region, feature_id from c group by region_code, region, feature_id having count(*) > 1)
  union all {_check('osm_id_or_way_id_present', 'osm_id is null and osm_way_id is null')}
  union all {_check('region_code_not_empty', "region_code is null or trim(region_code) = ''")}
  union all {_check('region_not_empty', "region is null or trim(region) = ''")}
  union all {_check('wkt_has_geometry_prefix', "geom_wkt_4326 is not null and not regexp_matches("
                    "upper(regexp_replace(geom_wkt_4326, '^\\s*([A-Za-z]+)\\s*\\(', '\\1(')), "
                    "'^(POLYGON|MULTIPOLYGON|POINT|LINESTRING)\\(')")}
  union all {_check('feature_id_not_null', 'feature_id is null')}
  union all {_check('activity_class_not_null', 'activity_class is null')}
  union all {_check('activity_type_lc_not_null', 'activity_type_lc is null')}
  union all {_check('building_levels_not_null', 'building_levels is null')}
  union all {_check('geom_wkt_not_null', 'geom_wkt_4326 is null')}
  union all {_check('source_file_not_null', 'source_file is null')}
  union all {_check('load_ts_not_null', 'load_ts is null')}
  union all {_check('activity_class_allowed', "activity_class not in ('amenity', 'shop', 'office', 'tourism', "
                    "'leisure', 'sport', 'craft', 'building')")}
  union all {_check('building_levels_non_negative', 'building_levels < 0')}
  union all {_check('wkt_not_empty', "geom_wkt_4326 is null or trim(geom_wkt_4326) = ''")}
)
select 'activity_places' as model_name, check_name, failures,
       case when failures = 0 then 'pass' else sev end as status
from rows_
"""
