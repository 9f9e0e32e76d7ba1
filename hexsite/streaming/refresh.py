"""Structured Streaming jobs that keep tables current as raw files arrive.

State lives in the target table itself, stored as one immutable version
folder per micro-batch (``v=<batch id>``) plus Spark's checkpoint.  A batch
reads the newest complete version before its own id, merges the new rows and
writes its version; a batch replayed after a failure rewrites the same
folder from the same inputs, so nothing is lost or doubled, and readers only
ever see complete versions.  No watermark is used: a late, older load simply
loses the latest-per-key comparison.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hexsite.functions.dedup import latest_load_order, latest_per_key
from hexsite.operators import availability as AV
from hexsite.sources.folders import complete_versions, list_names
from hexsite.sources.schemas import RAW_SCHEMAS


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _versions(spark: SparkSession, target: str) -> list[int]:
    """Complete version ids under ``target``."""
    return [int(name[2:]) for name in complete_versions(spark, target)]


def latest_version(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a versioned table (optionally older than ``before``)."""
    vs = [v for v in _versions(spark, target) if before is None or v < before]
    if not vs:
        return None
    return spark.read.parquet(os.path.join(target, f"v={vs[-1]:010d}"))


def stream_source(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None):
    """A file stream over ``source``: a folder of Parquet files, or ``folder/name*.parquet`` style globs.

    When ``source`` names a single file, the stream watches its folder for
    files whose names start with the same table name, so later deliveries
    (``<table>-<load>.parquet``) are picked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = _local(source)
    if os.path.isfile(local) or source.endswith(".parquet"):
        folder, name = os.path.split(source)
        stem = name[: -len(".parquet")] if name.endswith(".parquet") else name
        return reader.option("pathGlobFilter", f"{stem}*.parquet").parquet(folder)
    return reader.parquet(source)


def _write_version(df: DataFrame, target: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(os.path.join(target, f"v={batch_id:010d}"))


BUCKET = "_bucket"


def key_bucket(keys: Sequence[str], buckets: int):
    """Bucket of a row by a hash of its key columns (NULLs hash too)."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))


def _bucket_paths(spark: SparkSession, target: str, before: int | None = None, only=None) -> list[str]:
    """Newest complete version folder of every bucket (older than ``before``)."""
    chosen = {}
    for v in _versions(spark, target):
        if before is not None and v >= before:
            continue
        for name in list_names(spark, os.path.join(target, f"v={v:010d}")):
            if name.startswith(f"{BUCKET}="):
                chosen[name[len(BUCKET) + 1:]] = os.path.join(target, f"v={v:010d}", name)
    if only is not None:
        wanted = {str(b) for b in only}
        chosen = {b: p for b, p in chosen.items() if b in wanted}
    return list(chosen.values())


def read_buckets(spark: SparkSession, target: str, before: int | None = None, only=None) -> DataFrame | None:
    """Current rows of a bucketed table: per bucket, its newest complete version."""
    paths = _bucket_paths(spark, target, before, only)
    return spark.read.parquet(*paths) if paths else None


def _touched(df: DataFrame) -> list:
    """Bucket values present in a micro-batch (at most the number of buckets)."""
    return [r[0] for r in df.select(BUCKET).distinct().collect()]


def _orderable(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, (T.MapType, T.VariantType, T.ArrayType, T.StructType))]


def refresh_latest(spark: SparkSession, source: str, raw_table: str, clean: Callable[[DataFrame], DataFrame],
                   keys: Sequence[str], target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, buckets: int = 64):
    """Fold newly arriving raw files into an entity table with the entity's own latest-load rule.

    ``clean`` is the batch entity job; after every micro-batch the target
    equals ``clean`` over all raw rows seen so far.  The table is split into
    ``buckets`` by a hash of the key, and a micro-batch rewrites only the
    buckets its rows fall in, so its cost follows the batch, not the table.
    """
    stream = stream_source(spark, source, RAW_SCHEMAS[raw_table], max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        new = clean(batch).withColumn(BUCKET, key_bucket(keys, buckets)).cache()
        touched = _touched(new)
        if not touched:
            new.unpersist()
            return
        current = read_buckets(spark, target, before=batch_id, only=touched)
        rows = new.drop(BUCKET)
        if current is not None:
            rows = current.select(*rows.columns).unionByName(rows)
        merged = latest_per_key(rows, keys, latest_load_order(),
                                tiebreak=[c for c in _orderable(rows) if c not in keys])
        _write_version(merged.withColumn(BUCKET, key_bucket(keys, buckets)), target, batch_id, [BUCKET])
        new.unpersist()

    query = (stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _fact_increments(spark: SparkSession, facts: str, before: int, dates: Sequence[str]) -> DataFrame | None:
    """Stored snapshot facts of the given snapshot dates: every increment older than ``before``,
    smallest raw JSON per key."""
    paths = []
    wanted = {f"snapshot_date={d}" for d in dates}
    for v in _versions(spark, facts):
        if v >= before:
            continue
        folder = os.path.join(facts, f"v={v:010d}")
        paths += [os.path.join(folder, n) for n in list_names(spark, folder) if n in wanted]
    if not paths:
        return None
    parts = spark.read.parquet(*paths)
    rest = ["raw_avail_json", "power_kw", *AV.COUNT_COLUMNS]
    m = parts.groupBy(*AV.AVAIL_KEY).agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_r"))
    return m.select(*AV.AVAIL_KEY, *[F.col(f"_r.{c}").alias(c) for c in rest])


_STATUS_REST = ["snapshot_ts", "raw_avail_json", "power_kw", *AV.COUNT_COLUMNS]
_FEED = ["charging_availability_id", "connector_type"]
_HOUR = [*_FEED, "hour_start"]
_HOUR_SUMS = ["snapshots_cnt", "total_sum", "available_sum", "occupied_sum", "out_of_service_sum",
              "available_snapshots"]


def _status_rows(df: DataFrame, n: str | None) -> DataFrame:
    cnt = F.col(n) if n else F.lit(0).cast("bigint")
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', snapshot_ts)")
    return df.select(*_FEED, F.struct(*[F.col(c) for c in _STATUS_REST]).alias("_r"),
                     F.struct((-micros).alias("t"), F.col("raw_avail_json").alias("j")).alias("_o"),
                     cnt.alias("_n"))


def _hour_delta(df: DataFrame, sign: int, counted: bool) -> DataFrame:
    s = F.lit(sign)
    return df.select(*_FEED, F.date_trunc("hour", F.col("snapshot_ts")).cast("timestamp_ntz").alias("hour_start"),
                     F.lit(1 if counted else 0).cast("bigint").alias("snapshots_cnt"),
                     *[(s * F.col(c)).alias(f"{c}_sum") for c in ["total", "available", "occupied", "out_of_service"]],
                     (s * (F.col("available") > 0).cast("bigint")).alias("available_snapshots"))


def refresh_availability(spark: SparkSession, source: str, state: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, buckets: int = 64):
    """Keep snapshot facts, the latest status per feed and hourly occupancy current from the stream.

    Each micro-batch stores only its new facts (new keys, or a smaller raw
    JSON for a known key) as an increment partitioned by snapshot date, and
    reads back only the dates it touches.  The status table is bucketed by
    feed and the hourly table by day; a batch rewrites only the buckets and
    days it changes, merging signed deltas, so every table equals the batch
    jobs over all rows seen so far, whatever the arrival order, late rows
    and replays.
    """
    stream = stream_source(spark, source, RAW_SCHEMAS["ev_availability"], max_files_per_trigger)
    facts, status, hourly = (os.path.join(state, n) for n in ("facts", "latest_status", "hourly_occupancy"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        fresh = AV.distinct_snapshots(batch).withColumn("snapshot_date", F.to_date("snapshot_ts").cast("string"))
        fresh = fresh.cache()
        dates = [r[0] for r in fresh.select("snapshot_date").distinct().collect()]
        if not dates:
            fresh.unpersist()
            return
        old = _fact_increments(spark, facts, batch_id, dates)
        fcols = [c for c in fresh.columns if c != "snapshot_date"]
        if old is None:
            added, replaced_new, replaced_old = fresh.select(*fcols), None, None
        else:
            o = old.select(*AV.AVAIL_KEY, *[F.col(c).alias(f"_old_{c}") for c in
                                            ["raw_avail_json", "power_kw", *AV.COUNT_COLUMNS]])
            j = fresh.select(*fcols).join(o, AV.AVAIL_KEY, "left")
            added = j.filter(F.col("_old_total").isNull()).select(*fcols)
            rep = j.filter(F.col("_old_total").isNotNull() & (F.col("raw_avail_json") < F.col("_old_raw_avail_json")))
            replaced_new = rep.select(*fcols)
            replaced_old = rep.select(*AV.AVAIL_KEY, *[F.col(f"_old_{c}").alias(c) for c in
                                                       ["raw_avail_json", "power_kw", *AV.COUNT_COLUMNS]])
        changes = added if replaced_new is None else added.unionByName(replaced_new)
        changes = changes.cache()
        _write_version(changes.withColumn("snapshot_date", F.to_date("snapshot_ts").cast("string")), facts,
                       batch_id, ["snapshot_date"])

        # latest status: newest instant, then smallest raw JSON; counts grow by new keys only
        cand = _status_rows(added.groupBy(*_FEED, *_STATUS_REST).agg(F.count(F.lit(1)).alias("_c")), "_c")
        if replaced_new is not None:
            cand = cand.unionByName(_status_rows(replaced_new, None))
        cand = cand.withColumn(BUCKET, key_bucket(_FEED, buckets)).cache()
        touched = _touched(cand)
        prev = read_buckets(spark, status, before=batch_id, only=touched)
        if prev is not None:
            cand = cand.unionByName(_status_rows(prev, "snapshots_cnt").withColumn(BUCKET, key_bucket(_FEED, buckets)))
        st = cand.groupBy(*_FEED).agg(F.min_by("_r", "_o").alias("_r"), F.sum("_n").alias("_n"))
        st = st.select("charging_availability_id", F.col("_r.snapshot_ts").alias("snapshot_ts"), "connector_type",
                       *[F.col(f"_r.{c}").alias(c) for c in _STATUS_REST[1:]],
                       F.col("_n").cast("bigint").alias("snapshots_cnt"))
        _write_version(st.withColumn(BUCKET, key_bucket(_FEED, buckets)), status, batch_id, [BUCKET])

        # hourly occupancy: add new snapshots, swap replaced ones; rewrite only the days touched
        delta = _hour_delta(added, 1, True)
        if replaced_new is not None:
            delta = delta.unionByName(_hour_delta(replaced_new, 1, False)).unionByName(
                _hour_delta(replaced_old, -1, False))
        day = F.to_date("hour_start").cast("string")
        delta = delta.withColumn(BUCKET, day).cache()
        days = _touched(delta)
        prev_h = read_buckets(spark, hourly, before=batch_id, only=days)
        if prev_h is not None:
            delta = delta.unionByName(prev_h.select(*_HOUR, *_HOUR_SUMS).withColumn(BUCKET, day))
        h = delta.groupBy(*_HOUR).agg(*[F.sum(c).cast("bigint").alias(c) for c in _HOUR_SUMS])
        h = h.select(*_HOUR, *_HOUR_SUMS[:-1],
                     F.when(F.col("total_sum") != 0, F.col("occupied_sum") / F.col("total_sum")).alias("occupancy_ratio"),
                     (F.col("available_snapshots") > 0).alias("any_available"), "available_snapshots")
        _write_version(h.withColumn(BUCKET, day), hourly, batch_id, [BUCKET])
        for df in (fresh, changes, cand, delta):
            df.unpersist()

    query = (stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_latest_status(spark: SparkSession, state: str) -> DataFrame:
    """The latest-status table of an availability state folder (raw JSON dropped); empty before the first valid row."""
    found = read_buckets(spark, os.path.join(state, "latest_status"))
    if found is None:
        return AV.latest_status(spark.createDataFrame([], RAW_SCHEMAS["ev_availability"]))
    return found.drop("raw_avail_json")


def read_hourly_occupancy(spark: SparkSession, state: str) -> DataFrame:
    """The hourly-occupancy table of an availability state folder."""
    return read_buckets(spark, os.path.join(state, "hourly_occupancy")).drop("available_snapshots")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's ``spark.checkpoint.dir``."""
    from hexsite.session import checkpoint_root

    base = checkpoint_root(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
