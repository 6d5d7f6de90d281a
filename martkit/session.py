"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder: snapshots go under the output folder
(``spark.martkit.output.dir``, else the session's warehouse folder) and lineage cuts
and stream checkpoints go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.martkit.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are designed for: adaptive execution re-plans joins and
# splits skewed partitions at run time; broadcast joins happen only under
# Spark's size threshold, with a sort-merge join beyond it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def output_dir(spark: SparkSession) -> str:
    """Root folder for snapshots and tables that jobs write."""
    value = _conf(spark, OUTPUT_DIR_KEY)
    if value:
        return value.rstrip("/")
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/martkit"


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the output root is used.
    Either way it is registered so that ``DataFrame.checkpoint`` works.
    """
    value = _conf(spark, CHECKPOINT_DIR_KEY) or output_dir(spark) + "/_checkpoints"
    value = value.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def fresh_path(base: str, name: str) -> str:
    """A new, unique folder under ``base`` for one run's output."""
    return f"{base}/{name}/{uuid.uuid4().hex}"
