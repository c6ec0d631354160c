"""Session settings the export depends on, and the shared work folder.

Every timestamp the export writes is a wall-clock value with no zone. Spark
renders timestamps in the session time zone, so an export pins that zone to
UTC; otherwise a naive 02:30 in a daylight-saving gap would come out as 03:30.

Intermediate output (staged bundles, a materialised cohort, scratch folders of
the ready-made jobs) goes under the folder the cluster names in
``spark.checkpoint.dir``: a location every executor can reach. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Render and parse timestamps as UTC wall-clock values in this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh temporary folder, which is
    then registered as its checkpoint folder; a cluster session without one is
    an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that every "
            "executor can reach (HDFS, an object store or a shared mount)"
        )
    folder = tempfile.mkdtemp(prefix="cdmbundle-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
