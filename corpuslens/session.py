"""Session settings and scratch locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "corpuslens") -> SparkSession:
    """A local session with the settings the jobs are written for: adaptive
    execution (runtime broadcast and skew handling), UTC timestamps, no UI."""
    parts = shuffle_partitions or cores
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(parts))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "16g"))
    if SparkSession.getActiveSession() is None:
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="corpuslens-"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs: ``spark.checkpoint.dir``.

    A local session without one uses a new folder of this machine.  On a cluster each
    machine would have its own, so the setting must be there.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="corpuslens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as a table under the shared folder and read back.

    This cuts the lineage.  Joined to a larger table, it also lets adaptive execution
    split a frequent key over several tasks, which it only does when both sides of a join
    come straight from a table or a shuffle."""
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
