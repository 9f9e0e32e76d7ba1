"""Table writers: clustered cell tables, versions that a whole build publishes at once, and tables that deliveries are merged into."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexsite.session import scratch_folder
from hexsite.sources.folders import complete_versions, list_names


def write_clustered(df: DataFrame, path: str, by: Sequence[str], files: int | None = None) -> None:
    """Store rows with near keys together: range-partition and sort by ``by`` so Parquet min/max skip files."""
    out = df.repartitionByRange(files, *by) if files else df.repartitionByRange(*by)
    out.sortWithinPartitions(*by).write.mode("overwrite").parquet(path)


def write_version(df: DataFrame, table_root: str, partition_by: Sequence[str] = (),
                  version: str | None = None) -> str:
    """Write a new complete version folder of a table; earlier versions stay readable.

    A failed run leaves only an incomplete folder without ``_SUCCESS``, which
    ``read_current`` ignores, so readers keep the previous table.
    """
    version = version or time.strftime("%Y%m%dT%H%M%S") + f"{time.time_ns() % 1_000_000:06d}"
    path = os.path.join(table_root, f"v={version}")
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    if partition_by and set(list_names(df.sparkSession, path)) <= {"_SUCCESS"}:
        # Without rows there is no partition, and so no file that tells readers the columns.
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
    return path


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest complete version of a table written with ``write_version``."""
    done = complete_versions(spark, table_root)
    if not done:
        raise FileNotFoundError(f"no complete version under {table_root}")
    return spark.read.parquet(os.path.join(table_root, done[-1]))


BUILDS = "_builds"


def publish_build(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one of all tables under ``root`` at once, by one row in the list of finished builds."""
    spark.range(1).select(F.lit(version).alias("version")).coalesce(1).write.mode("append").parquet(f"{root}/{BUILDS}")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table under ``root`` as the latest finished build left it, whatever later builds have written so far."""
    if not list_names(spark, f"{root}/{BUILDS}"):
        raise FileNotFoundError(f"no finished build under {root}")
    version = spark.read.schema("version string").parquet(f"{root}/{BUILDS}").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{root}/{table}/v={version}")


def merge_into(rows: DataFrame, folder: str, by: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Fold ``rows`` into the table in ``folder``, which is partitioned by the column ``by``.

    Only partitions that ``rows`` fall in are read and rewritten; ``merge``
    makes their new content of old and new rows together.  It must give the
    same for rows that are there already, so that a delivery can be merged
    again after a failure.  The new content is complete before any of the old
    is replaced.
    """
    spark = rows.sparkSession
    names = rows.columns
    # One value for each partition that the delivery touches.
    touched = [r[0] for r in rows.select(by).distinct().collect()]
    if not touched:
        return
    if list_names(spark, folder):
        old = spark.read.schema(rows.schema).parquet(folder).where(F.col(by).isin(touched))
        rows = old.select(names).unionByName(rows)
    merged = merge(rows).select(names)
    staged = scratch_folder(spark, "merge")
    merged.hint("rebalance", by).write.partitionBy(by).parquet(staged)
    # Files of repeated texts are small but long once read, and each task sorts its rows by partition.
    (spark.read.schema(merged.schema).parquet(staged).select(names).hint("rebalance", by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(folder))
