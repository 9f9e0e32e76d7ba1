"""Streams fed with raw files out of order and replayed equal the batch job."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from hexsite.operators import entities as E
from hexsite.sources.raw import read_raw
from hexsite.streaming.refresh import read_buckets, refresh_latest


def _split(spark, small, table, folder, order):
    raw = read_raw(spark, small, table)
    days = sorted(r[0] for r in raw.select(F.to_date("load_ts").cast("string")).distinct().collect())
    for n, i in enumerate(order):
        day = days[i % len(days)]
        raw.filter(F.to_date("load_ts").cast("string") == day).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{n:03d}"))
    return days


def _as_sorted(df, key):
    pdf = df.drop("tags").toPandas()
    return pdf.sort_values(key).reset_index(drop=True)


def test_refresh_equals_batch_with_out_of_order_and_replayed_files(spark, small):
    work = tempfile.mkdtemp(prefix="hexsite-stream-")
    incoming = os.path.join(work, "incoming")
    days = len(read_raw(spark, small, "osm_charging").select(F.to_date("load_ts")).distinct().collect())
    order = list(range(days))[::-1] + [0]
    _split(spark, small, "osm_charging", os.path.join(work, "stage"), order)
    os.makedirs(incoming)
    for n in range(len(order)):
        src = os.path.join(work, "stage", f"part-{n:03d}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(incoming, f"{n:03d}-{f}"))
    target, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    refresh_latest(spark, incoming, "osm_charging", E.ev_chargers, ["osm_id"], target, ckpt, max_files_per_trigger=1)
    got = _as_sorted(read_buckets(spark, target), "osm_id")
    want = _as_sorted(E.ev_chargers(read_raw(spark, small, "osm_charging")), "osm_id")
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)
    # a restart with nothing new changes nothing
    refresh_latest(spark, incoming, "osm_charging", E.ev_chargers, ["osm_id"], target, ckpt, max_files_per_trigger=1)
    pd.testing.assert_frame_equal(_as_sorted(read_buckets(spark, target), "osm_id")[want.columns], want,
                                  check_dtype=False)


def test_availability_stream_equals_batch(spark, small):
    from hexsite.operators.availability import hourly_occupancy, latest_status
    from hexsite.streaming.refresh import read_hourly_occupancy, read_latest_status, refresh_availability

    work = tempfile.mkdtemp(prefix="hexsite-avail-")
    raw = read_raw(spark, small, "ev_availability")
    # made-up re-delivery: the same snapshots again, some with a smaller raw JSON text
    redelivered = raw.limit(40).withColumn("raw_avail_json", F.concat(F.lit(" "), F.col("raw_avail_json")))
    incoming = os.path.join(work, "incoming")
    parts = raw.randomSplit([0.5, 0.3, 0.2], seed=3)
    for n, p in enumerate(parts + [parts[0], redelivered]):
        p.coalesce(1).write.parquet(os.path.join(work, f"stage{n}"))
    os.makedirs(incoming)
    for n in range(5):
        src = os.path.join(work, f"stage{n}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(incoming, f"{n:03d}-{f}"))
    state = os.path.join(work, "state")
    refresh_availability(spark, incoming, state, os.path.join(work, "ckpt"), max_files_per_trigger=1)
    everything = raw.unionByName(redelivered)
    key = ["charging_availability_id", "connector_type"]
    got = read_latest_status(spark, state).toPandas().sort_values(key).reset_index(drop=True)
    want = latest_status(everything).toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)
    hk = key + ["hour_start"]
    got_h = read_hourly_occupancy(spark, state).toPandas().sort_values(hk).reset_index(drop=True)
    want_h = hourly_occupancy(everything).toPandas().sort_values(hk).reset_index(drop=True)
    pd.testing.assert_frame_equal(got_h[want_h.columns], want_h, check_dtype=False)
