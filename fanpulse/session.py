"""Session settings and the shared work folder.

Jobs that write files (extracts, landed captures, stream checkpoints) put them under the folder
that the cluster names in ``spark.checkpoint.dir``, so that every executor and a restarted driver
see the same files. Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def builder(app_name: str = "fanpulse", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are written for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )


def use_utc(spark: SparkSession) -> None:
    """All dates, months and minutes are computed in UTC, whatever the machine's zone."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged files.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Where neither is set,
    a local session gets a fresh temporary folder; a cluster session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors before running jobs"
            )
        root = tempfile.mkdtemp(prefix="fanpulse-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fanpulse/{name}-{uuid.uuid4().hex[:12]}"
