"""Session settings and shared folders.

All timestamps are UTC instants.  Calendar parts (hour, weekday, date) are
computed in the session time zone, so every plan pins it to UTC first.

Jobs that write tables or checkpoints need a folder every executor can
reach.  It comes from the session's ``spark.checkpoint.dir``; only a local
session (tests, a laptop) without that setting gets a private temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from the session's ``spark.checkpoint.dir``.  When it is unset and
    the session runs in local mode, a temporary folder is created and
    registered as the checkpoint folder.  A cluster session without the
    setting is an error: a machine-local folder would not survive the loss
    of that machine.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that write"
        )
    folder = tempfile.mkdtemp(prefix="pedalcast-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where a small derived table (moments, summaries) is read more than
    once: later stages read the checkpoint instead of recomputing the scan
    and shuffle behind it, and a lost executor does not lose it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and free the shuffle files behind it, which nothing reads again.

    Otherwise Spark keeps them until the driver collects garbage, and a job of many steps fills the disks.
    """
    conf = df.sparkSession.conf
    before = conf.get(_FREE, "false")
    conf.set(_FREE, "true")
    try:
        return materialize(df.select("*"))  # Spark reads the setting when a DataFrame is made
    finally:
        conf.set(_FREE, before)
