"""Typed scans of the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hexsite.sources.schemas import RAW_SCHEMAS


def raw_path(root: str, table: str) -> str:
    """Location of a raw table under ``root``: ``<root>/<table>.parquet`` or a folder ``<root>/<table>``."""
    single = os.path.join(root, f"{table}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, table)


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema (column pruning and filter pushdown stay on)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(root, table))


class RawTables:
    """Lazy accessor for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.root, table)
