"""Shuffle a corpus too large for memory into shards with row counts at most one apart.

The first pass scatters rows by a seeded hash into buckets that fit in memory.
The second shuffles each bucket on its own.  The buckets one after another are
then a random order of all rows, which the shards cut into equal stretches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, MapType, StringType, StructType

BUCKET_BYTES = 24 << 20
#: What a row takes besides its values of varying length.
ROW_BYTES = 128


def _shuffle_bucket(seed: int):
    def shuffle(table: pa.Table) -> pa.Table:
        # Rows arrive in any order, so a fixed order comes before the Fisher-Yates shuffle.
        order = np.argsort(table["tie"].to_numpy(), kind="stable")
        np.random.default_rng([seed, table["bucket"][0].as_py()]).shuffle(order)
        return pa.table({"bucket": table["bucket"], "place": pa.array(np.arange(len(order)), type=pa.int64()),
                         "row": table["row"].take(pa.array(order))})

    return shuffle


def row_bytes(row: StructType) -> Column:
    """About how many bytes the column ``row`` of this type takes."""
    size = F.lit(ROW_BYTES).cast("long")
    for field in row:
        value = F.col("row").getField(field.name)
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = value.cast("string")
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size += F.coalesce(F.octet_length(value), F.lit(0))
    return size


def deal_positions(rows: DataFrame, n_rows: int, shards: int) -> DataFrame:
    """``rows`` with the ``shard`` and ``slot`` of their ``position`` among ``n_rows``."""
    return (rows.withColumn("shard", F.expr(f"cast(((position + 1) * {shards} - 1) div {max(n_rows, 1)} as int)"))
            .withColumn("slot", F.expr(f"position - cast(shard as long) * {n_rows} div {shards}")).drop("position"))


def write_shards(docs: DataFrame, folder: str, shards: int = 16, seed: int = 0) -> None:
    """Write every row of ``docs (doc_id, text)`` to ``folder`` as ``row, slot``, partitioned by ``shard``.

    ``slot`` counts the rows of a shard from 0 without gaps.  The same rows and
    seed give the same shards.  Rows are scattered by ``doc_id`` and text, so
    neither copies of one text nor rows without an id meet in one bucket;
    only rows equal in both do.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("tie"))
    n_rows, n_bytes = rows.agg(F.count("*"), F.sum(row_bytes(rows.schema["row"].dataType))).first()
    n_buckets = 1 + int((n_bytes or 0) / BUCKET_BYTES)
    rows = rows.withColumn("bucket", F.pmod("tie", F.lit(n_buckets)).cast("int"))
    # One row for each bucket, of BUCKET_BYTES each.
    counts = rows.groupBy("bucket").agg(F.count("*").alias("n"))
    before = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))
    shape = f"bucket int, place long, row {rows.schema['row'].dataType.simpleString()}"
    placed = (rows.groupBy("bucket").applyInArrow(_shuffle_bucket(seed), shape).join(F.broadcast(before), "bucket")
              .select("row", (F.col("before") + F.col("place")).alias("position")))
    deal_positions(placed, n_rows, shards).write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """``row, slot, shard`` of all rows in ``folder``, given their schema: shards of an empty table have no file to tell it."""
    return spark.read.schema(StructType().add("row", schema).add("slot", LongType()).add("shard", IntegerType())).parquet(folder)
