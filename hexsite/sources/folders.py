"""Folder listings through Hadoop's file system layer, for any store that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries in ``folder``, sorted; none when it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in store.listStatus(path)) if store.exists(path) else []


def complete_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Names of the ``v=`` folders of a table whose write has finished, oldest first."""
    return [name for name in list_names(spark, table_root)
            if name.startswith("v=") and "_SUCCESS" in list_names(spark, f"{table_root}/{name}")]
