"""Session settings and shared scratch locations.

All timestamps in the log tables are zoneless and mean UTC, so every job
pins the session time zone to UTC before it builds a plan.  Intermediate
tables and streaming checkpoints live below the cluster's shared
``spark.checkpoint.dir``; a private temporary folder is used only when that
setting is missing and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Interpret zoneless timestamps as UTC in this session."""
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the master is local, a fresh temporary folder is taken and registered as
    the checkpoint directory; on a cluster an unset value is an error,
    because executors cannot share a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="accesslens-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/accesslens/{name}-{uuid.uuid4().hex}"
