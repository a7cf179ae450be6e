"""Spark session set-up and the shared folder that jobs store tables in."""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "fleetcube",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on.

    Report times are wall-clock seconds read in UTC, so the session zone is
    pinned to UTC. Adaptive execution re-plans joins and coalesces shuffle
    partitions at run time; it also turns a join into a broadcast only when
    the measured size of one side is under the threshold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Read and write report times in UTC, as the fleet's clocks are."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    It is read from the session: ``spark.checkpoint.dir``, or the context's
    checkpoint directory. Only a session on one machine gets a fresh local folder
    where neither is set; on a cluster that would scatter tables over its disks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetcube-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


# Layout version of the tables and stream checkpoints jobs keep. A change in what a
# stored state means gets a new number, so a restarted job never resumes from state
# written under other rules.
STATE_VERSION = 12


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder for the tables and checkpoints one job keeps for one input folder.

    Different inputs get different folders, so jobs over several inputs never
    overwrite each other's stored tables, and a rerun over the same input
    resumes from what the last run committed.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_folder(spark)}/fleetcube/state-v{STATE_VERSION}/{job}/{tag}"
