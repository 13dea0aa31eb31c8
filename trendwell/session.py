"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "trendwell", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    Timestamps are handled in UTC and partition overwrites are dynamic, so that
    rewriting one batch of a partitioned table replaces only that batch.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it, so that work
    survives the loss of an executor.  The setting must come from the
    session; nothing here falls back to a machine-local folder.
    """
    value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        try:
            value = spark.conf.get(CHECKPOINT_DIR_KEY)
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every "
            "executor can reach")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if nothing else is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/trendwell/checkpoints")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/trendwell/{label}-{uuid.uuid4().hex}"
