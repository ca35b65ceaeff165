"""Session settings every job relies on, and the shared work location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Candle bounds, days and ISO timestamps are all defined in UTC, and the
    session may come from elsewhere, so every job calls this first.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Looks at ``spark.checkpoint.dir`` and at the context's checkpoint
    directory. Jobs that write intermediate tables, stream checkpoints or
    outputs without an explicit location put them under this folder, which
    on a cluster is shared storage that survives executor loss.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No checkpoint folder is set: configure spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a shared location."
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/candleflow/{name}/{uuid.uuid4().hex}"


def checkpoint_and_tidy(frame: DataFrame) -> DataFrame:
    """Checkpoint a frame and let Spark delete the shuffle files behind it.

    Nothing reads them again, but else they would fill the disks until the
    session's next clean-up.
    """
    spark = frame.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return frame.select("*").checkpoint()  # the setting holds for frames made under it
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
