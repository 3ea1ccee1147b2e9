"""Spark session settings and shared working folders.

Jobs that write intermediate tables (stream checkpoints, staged results)
put them under the cluster's shared checkpoint folder, taken from the
session: ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
setting. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day and minute boundaries, adaptive
# execution (partition coalescing, skew-join splitting, runtime broadcast).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "mallpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that stage data")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/mallpulse/{name}-{uuid.uuid4().hex[:12]}"


def results_dir(spark: SparkSession) -> str:
    """Where result tables are kept: ``spark.mallpulse.results.dir``, or a folder beside the checkpoints."""
    return spark.conf.get("spark.mallpulse.results.dir", None) or f"{shared_dir(spark)}/mallpulse/results"


def scale_conf(input_bytes: int, executor_cores_total: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` on ``executor_cores_total`` cores.

    The initial shuffle partition count gives about ``target_partition_bytes``
    per partition (never fewer than two waves of cores); adaptive execution
    then coalesces small partitions and splits skewed ones at runtime. Scan
    splits stay at 256 MB so that a task's input fits in executor memory.
    """
    partitions = max(2 * executor_cores_total, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
