"""Spark session settings for running the jobs on one machine."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "hexsite") -> SparkSession:
    """A local session with adaptive execution and Arrow on and the web UI off.

    A checkpoint folder is only set when the session does not name one; on a
    cluster ``spark.checkpoint.dir`` should point at shared storage.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", os.environ.get("HEXSITE_DRIVER_MEMORY", "8g")))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


_LOCAL_ROOTS: dict = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state: the session's ``spark.checkpoint.dir``.

    Only a session on one machine that names none (a local run or a test)
    gets a fresh local folder, registered as the context's checkpoint folder.
    On a cluster the setting is required, as executors share no local folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = _LOCAL_ROOTS.get(sc.applicationId)
        if folder is None:
            folder = tempfile.mkdtemp(prefix="hexsite-ckpt-")
            _LOCAL_ROOTS[sc.applicationId] = folder
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder of this run alone in shared storage, for tables that a result is still read from.

    It is deleted when the application ends.
    """
    folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4()}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{folder}/tables"


def release_shuffles(spark: SparkSession) -> None:
    """Let the shuffles of finished steps leave the disks now: Spark removes them once the JVM has collected their owners."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
