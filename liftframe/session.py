"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the engine is tuned for.  Adaptive execution re-plans joins at run
# time: a side whose materialised shuffle output is below the adaptive broadcast
# threshold is broadcast, a larger one stays a sort-merge join, and skewed
# partitions (the busiest market, a very long upload) are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    app_name: str = "liftframe",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Return the session's checkpoint folder, setting ``default`` only where none is configured."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", default)
    spark.sparkContext.setCheckpointDir(default)
    return default


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; jobs that keep state or cut lineage need one."""
    value = checkpoint_dir(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful and lineage-cutting jobs need a shared folder"
        )
    spark.sparkContext.setCheckpointDir(value)
    return value


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder for a job's own state."""
    return os.path.join(require_checkpoint_dir(spark), *parts)
