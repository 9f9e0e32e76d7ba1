"""Charging-station provider data: landing, quarantine, latest status and occupancy.

Availability is the largest table and one motorway hub holds a large share
of it, so every step keyed by station is an aggregation (partial aggregation
runs before the shuffle) rather than a window over the whole station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexsite.functions.cells import cell_of
from hexsite.functions.dedup import latest_per_key
from hexsite.sources.schemas import RAW_SCHEMAS
from hexsite.sources.sinks import merge_into

COUNT_COLUMNS = ["total", "available", "occupied", "reserved", "unknown", "out_of_service"]
AVAIL_KEY = ["charging_availability_id", "connector_type", "snapshot_ts"]
STATION_COLUMNS = ["provider_poi_id", "charging_availability_id", "name", "brand", "category", "country_code",
                   "country_subdivision", "municipality", "street", "street_number", "postal_code",
                   "freeform_address", "lat", "lon", "connectors_static_json", "raw_poi_json", "updated_at"]


def station_problem() -> Column:
    """Why a delivered station row is quarantined, NULL when it is fine."""
    return (F.when(F.col("provider_poi_id").isNull(), F.lit("provider_poi_id is null"))
            .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("coordinates missing"))
            .when(F.col("updated_at").isNull(), F.lit("updated_at is null")))


def station_quarantine(delivery: DataFrame) -> DataFrame:
    """Delivered station rows that cannot be landed, with the rule they break."""
    return delivery.withColumn("rule", station_problem()).filter(F.col("rule").isNotNull())


def latest_stations(rows: DataFrame) -> DataFrame:
    """One row per provider id: the greatest ``updated_at``, ties by smallest row content."""
    return latest_per_key(rows, ["provider_poi_id"], [F.col("updated_at").desc_nulls_last()],
                          tiebreak=[c for c in STATION_COLUMNS if c not in ("provider_poi_id",)])


def land_stations(delivery: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert a station delivery into the station table (raw JSON as variant).

    ``existing`` is the current table in delivery form (raw JSON as text);
    the result is the same for any order of deliveries and for replays.
    """
    valid = delivery.filter(station_problem().isNull()).select(*STATION_COLUMNS)
    rows = valid if existing is None else valid.unionByName(existing.select(*STATION_COLUMNS))
    latest = latest_stations(rows)
    return latest.withColumn("raw_poi_json", F.try_parse_json(F.col("raw_poi_json"))).select(*STATION_COLUMNS)


def availability_problem() -> Column:
    """Which validation rule an availability row breaks, NULL when it is valid."""
    rule = F.when(F.col("charging_availability_id").isNull(), F.lit("charging_availability_id is null")) \
        .when(F.col("snapshot_ts").isNull(), F.lit("snapshot_ts is null")) \
        .when(F.col("connector_type").isNull(), F.lit("connector_type is null")) \
        .when(F.col("power_kw") < 0, F.lit("power_kw < 0"))
    for c in COUNT_COLUMNS:
        rule = rule.when(F.col(c).isNull() | (F.col(c) < 0), F.lit(f"{c} < 0 or null"))
    return rule


def valid_availability(rows: DataFrame) -> DataFrame:
    return rows.filter(availability_problem().isNull())


def availability_quarantine(rows: DataFrame) -> DataFrame:
    """Availability rows failing a not-null or non-negative rule, with the rule."""
    return rows.withColumn("rule", availability_problem()).filter(F.col("rule").isNotNull())


def distinct_snapshots(rows: DataFrame) -> DataFrame:
    """Valid rows, one per (station feed, connector type, instant): the smallest raw JSON wins.

    Rows are dealt by key before they are grouped: a file of repeated texts is
    small but long once read, and would be sorted whole by the task that reads it.
    """
    v = valid_availability(rows).repartition(*AVAIL_KEY)
    rest = ["raw_avail_json", "power_kw", *COUNT_COLUMNS]
    m = v.groupBy(*AVAIL_KEY).agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_r"))
    return m.select(*AVAIL_KEY, *[F.col(f"_r.{c}").alias(c) for c in rest])


def land_availability(rows: DataFrame) -> DataFrame:
    """Snapshot fact rows: valid, one per key, raw JSON as variant, counts kept as delivered."""
    d = distinct_snapshots(rows)
    return d.select("charging_availability_id", "snapshot_ts", "connector_type", "power_kw", *COUNT_COLUMNS,
                    F.try_parse_json(F.col("raw_avail_json")).alias("raw_avail_json"))


#: A station lies in one of so many partitions of the station table.
STATION_BUCKETS = 32


def store_stations(delivery: DataFrame, folder: str) -> None:
    """Upsert a station delivery into the tables under ``folder``: ``stations``, and ``rejected`` with the rule broken.

    Deliveries give the same tables in any order and however often they come.
    """
    rows = delivery.select(*STATION_COLUMNS)
    merge_into(station_quarantine(rows), f"{folder}/rejected", "rule", DataFrame.distinct)
    bucket = F.pmod(F.xxhash64("provider_poi_id"), F.lit(STATION_BUCKETS)).cast("int")
    merge_into(rows.filter(station_problem().isNull()).withColumn("bucket", bucket), f"{folder}/stations", "bucket", latest_stations)


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The station table that ``store_stations`` keeps, raw JSON as variant."""
    rows = spark.read.schema(RAW_SCHEMAS["ev_stations"]).parquet(f"{folder}/stations")
    return rows.select(*STATION_COLUMNS).withColumn("raw_poi_json", F.try_parse_json("raw_poi_json"))


def store_availability(rows: DataFrame, folder: str) -> None:
    """Add availability rows to the tables under ``folder``: ``snapshots`` by date, and ``rejected`` with the rule broken.

    A late row goes to its own date, and rows that are there already add
    nothing.  Only the dates of a delivery are read.
    """
    merge_into(availability_quarantine(rows), f"{folder}/rejected", "rule", DataFrame.distinct)
    day = F.to_date("snapshot_ts")
    merge_into(valid_availability(rows).withColumn("snapshot_date", day), f"{folder}/snapshots", "snapshot_date",
               lambda both: distinct_snapshots(both).withColumn("snapshot_date", day))


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table that ``store_availability`` keeps, raw JSON as variant."""
    rows = spark.read.schema(RAW_SCHEMAS["ev_availability"]).parquet(f"{folder}/snapshots")
    return rows.select("charging_availability_id", "snapshot_ts", "connector_type", "power_kw", *COUNT_COLUMNS,
                       F.try_parse_json("raw_avail_json").alias("raw_avail_json"))


def latest_status(rows: DataFrame) -> DataFrame:
    """Latest valid status per (station feed, connector type) and the count of distinct snapshots."""
    d = distinct_snapshots(rows)
    rest = ["snapshot_ts", "power_kw", *COUNT_COLUMNS]
    g = d.groupBy("charging_availability_id", "connector_type").agg(
        F.max(F.struct(*[F.col(c) for c in rest])).alias("_r"), F.count(F.lit(1)).alias("snapshots_cnt"))
    return g.select("charging_availability_id", F.col("_r.snapshot_ts").alias("snapshot_ts"), "connector_type",
                    *[F.col(f"_r.{c}").alias(c) for c in ["power_kw", *COUNT_COLUMNS]], "snapshots_cnt")


def hourly_occupancy(rows: DataFrame) -> DataFrame:
    """Hourly occupancy per station feed and connector type (late rows count in their own hour)."""
    d = distinct_snapshots(rows).withColumn("hour_start", F.date_trunc("hour", F.col("snapshot_ts"))
                                            .cast("timestamp_ntz"))
    g = d.groupBy("charging_availability_id", "connector_type", "hour_start").agg(
        F.count(F.lit(1)).alias("snapshots_cnt"),
        F.sum("total").alias("total_sum"), F.sum("available").alias("available_sum"),
        F.sum("occupied").alias("occupied_sum"), F.sum("out_of_service").alias("out_of_service_sum"),
        F.max(F.col("available") > 0).alias("any_available"))
    return g.select("charging_availability_id", "connector_type", "hour_start", "snapshots_cnt", "total_sum",
                    "available_sum", "occupied_sum", "out_of_service_sum",
                    F.when(F.col("total_sum") != 0, F.col("occupied_sum") / F.col("total_sum")).alias("occupancy_ratio"),
                    "any_available")


# The hourly occupancy rule stated in SQL over the raw ``ev_availability`` table.
HOURLY_OCCUPANCY_SQL = """
with valid as (
  select * from ev_availability
  where charging_availability_id is not null and snapshot_ts is not null and connector_type is not null
    and (power_kw is null or power_kw >= 0)
    and total >= 0 and available >= 0 and occupied >= 0 and reserved >= 0 and unknown >= 0
    and out_of_service >= 0
),
ranked as (
  select *, row_number() over (partition by charging_availability_id, connector_type, snapshot_ts
                               order by raw_avail_json, power_kw, total, available, occupied, reserved,
                                        unknown, out_of_service) as rn
  from valid
)
select charging_availability_id, connector_type, date_trunc('hour', snapshot_ts) as hour_start,
       cast(count(*) as bigint) as snapshots_cnt, cast(sum(total) as bigint) as total_sum,
       cast(sum(available) as bigint) as available_sum, cast(sum(occupied) as bigint) as occupied_sum,
       cast(sum(out_of_service) as bigint) as out_of_service_sum,
       case when sum(total) <> 0 then sum(occupied) / sum(total) end as occupancy_ratio,
       bool_or(available > 0) as any_available
from ranked where rn = 1
group by charging_availability_id, connector_type, date_trunc('hour', snapshot_ts)
"""


# The latest valid status per station feed and connector type, with its count of distinct snapshots.
LATEST_STATUS_SQL = """
with valid as (
  select * from ev_availability
  where charging_availability_id is not null and snapshot_ts is not null and connector_type is not null
    and (power_kw is null or power_kw >= 0)
    and total >= 0 and available >= 0 and occupied >= 0 and reserved >= 0 and unknown >= 0
    and out_of_service >= 0
),
snap as (
  select *, row_number() over (partition by charging_availability_id, connector_type, snapshot_ts
                               order by raw_avail_json, power_kw, total, available, occupied, reserved,
                                        unknown, out_of_service) as rn
  from valid
),
ranked as (
  select *, count(*) over (partition by charging_availability_id, connector_type) as snapshots_cnt,
         row_number() over (partition by charging_availability_id, connector_type
                            order by snapshot_ts desc) as latest
  from snap where rn = 1
)
select charging_availability_id, snapshot_ts, connector_type, power_kw, total, available, occupied, reserved,
       unknown, out_of_service, cast(snapshots_cnt as bigint) as snapshots_cnt
from ranked where latest = 1
"""


def station_availability_by_cell(stations: DataFrame, snapshots: DataFrame, res: int = 7) -> DataFrame:
    """Stations per (country, cell) with connector supply and average occupancy from the snapshot history.

    Snapshots are summed per station feed first, so the join and the cell
    aggregation see one row per station whatever the feed's volume.
    """
    per_feed = snapshots.groupBy("charging_availability_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("occupied").alias("_occ"), F.sum("total").alias("_tot"),
        F.max("snapshot_ts").alias("_last"))
    c = f"h3_r{res}"
    st = stations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "country_code", "charging_availability_id", cell_of(F.col("lat"), F.col("lon"), res).alias(c))
    j = st.join(per_feed, "charging_availability_id", "left")
    g = j.groupBy("country_code", c).agg(
        F.count(F.lit(1)).alias("stations_cnt"),
        F.count_if(F.col("_n") > 0).alias("fed_stations_cnt"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("snapshots_cnt"),
        F.sum("_occ").alias("_occ"), F.sum("_tot").alias("_tot"), F.max("_last").alias("last_snapshot_ts"))
    return g.select("country_code", c, "stations_cnt", "fed_stations_cnt", "snapshots_cnt",
                    F.when(F.col("_tot") != 0, F.col("_occ") / F.col("_tot")).alias("occupancy_ratio"),
                    "last_snapshot_ts")


def full_spells(snapshots: DataFrame, longest_gap_min: int = 15) -> DataFrame:
    """Unbroken runs of snapshots without a free connector, per station feed and connector type.

    A snapshot is full when nothing is available and something is occupied.
    Runs are found day by day, each day seeing the snapshots just before and
    after it, so no task sorts the whole history of a busy station.  Only runs
    that reach over midnight, at most two a day, are then put together.
    """
    feed, gap = ["charging_availability_id", "connector_type"], F.make_dt_interval(mins=F.lit(longest_gap_min))
    ts, day = F.col("snapshot_ts"), F.col("_day")
    seen = snapshots.select(*feed, "snapshot_ts", "occupied", ((F.col("available") == 0) & (F.col("occupied") > 0)).alias("_full"))
    seen = seen.withColumn("_day", F.explode(F.array_distinct(F.array(F.to_date(ts - gap), F.to_date(ts), F.to_date(ts + gap)))))
    in_day = Window.partitionBy(*feed, "_day").orderBy("snapshot_ts")
    snapshot = F.struct("snapshot_ts", "_full")
    seen = seen.withColumns({"_last": F.lag(snapshot).over(in_day), "_next": F.lead(snapshot).over(in_day)})
    follows = F.coalesce(F.col("_last._full") & (F.col("_last.snapshot_ts") >= ts - gap), F.lit(False))
    in_time = F.coalesce(F.col("_next.snapshot_ts") <= ts + gap, F.lit(False))
    seen = seen.withColumns({"_follows": follows, "_run": F.count_if(F.col("_full") & ~follows).over(in_day)})
    runs = seen.where(F.col("_full") & (F.to_date(ts) == day)).groupBy(*feed, "_day", "_run").agg(
        F.min(ts).alias("spell_start"), F.max(ts).alias("spell_end"), F.count("*").alias("snapshots_cnt"),
        F.max("occupied").alias("occupied_max"),
        F.max(F.when(in_time & ~F.col("_next._full"), F.col("_next.snapshot_ts"))).alias("freed_ts"),
        F.bool_or(F.col("_follows") & (F.to_date("_last.snapshot_ts") < day)).alias("_from_before"),
        F.bool_or(in_time & F.col("_next._full") & (F.to_date("_next.snapshot_ts") > day)).alias("_goes_on"))
    runs = runs.withColumn("_day", F.when(~F.col("_from_before") & ~F.col("_goes_on"), day))
    order = Window.partitionBy(*feed, "_day").orderBy("spell_start")
    return (runs.withColumn("_spell", F.count_if(~F.col("_from_before")).over(order)).groupBy(*feed, "_day", "_spell")
            .agg(F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"),
                 F.sum("snapshots_cnt").alias("snapshots_cnt"), F.max("occupied_max").alias("occupied_max"),
                 F.max("freed_ts").alias("freed_ts")).drop("_day", "_spell"))


# The spells without a free connector stated in SQL over the raw ``ev_availability`` table.
FULL_STATION_SPELLS_SQL = """
with valid as (
  select * from ev_availability
  where charging_availability_id is not null and snapshot_ts is not null and connector_type is not null
    and (power_kw is null or power_kw >= 0)
    and total >= 0 and available >= 0 and occupied >= 0 and reserved >= 0 and unknown >= 0
    and out_of_service >= 0
),
snap as (
  select *, available = 0 and occupied > 0 as is_full
  from valid
  qualify row_number() over (partition by charging_availability_id, connector_type, snapshot_ts
                             order by raw_avail_json, power_kw, total, available, occupied, reserved,
                                      unknown, out_of_service) = 1
),
near as (
  select *, lag(snapshot_ts) over feed as last_ts, lag(is_full) over feed as last_full,
         lead(snapshot_ts) over feed as next_ts, lead(is_full) over feed as next_full
  from snap window feed as (partition by charging_availability_id, connector_type order by snapshot_ts)
),
numbered as (
  select *, sum(case when last_full and snapshot_ts - last_ts <= interval 15 minute then 0 else 1 end) over (
    partition by charging_availability_id, connector_type order by snapshot_ts) as spell
  from near where is_full
)
select charging_availability_id, connector_type, min(snapshot_ts) as spell_start, max(snapshot_ts) as spell_end,
       cast(count(*) as bigint) as snapshots_cnt, cast(max(occupied) as bigint) as occupied_max,
       max(case when not next_full and next_ts - snapshot_ts <= interval 15 minute then next_ts end) as freed_ts
from numbered group by charging_availability_id, connector_type, spell
"""
