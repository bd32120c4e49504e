"""Session settings the jobs are designed for, and the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings for large runs.  Adaptive execution re-plans joins with measured
# shuffle sizes (broadcasting only a side that is really small), coalesces
# small shuffle partitions and splits skewed join partitions, such as the one
# holding a retry storm of a single order.  Parquet timestamps are written as
# INT64 microseconds so that later scans can skip row groups on time ranges.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Settings that only take effect when the application starts (spark-submit
# --conf or the session builder).  Checkpoints written by the numbering, the
# quarantines and the batch job are removed once their DataFrames are
# garbage-collected, instead of piling up in the shared checkpoint folder.
STARTUP_CONF: dict[str, str] = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set ``RECOMMENDED_CONF`` on a running session (runtime SQL settings only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a session setting inside the block only."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def prunable_timestamps(spark: SparkSession):
    """Write Parquet timestamps as INT64 microseconds inside the block, whatever the session's setting.

    Spark's default layout keeps no ranges, so later scans could not skip by time.
    """
    name = "spark.sql.parquet.outputTimestampType"
    return setting(spark, name, RECOMMENDED_CONF[name])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress put their files below it.
    Raises if the session has none: a machine-local temporary folder would be
    lost with its executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("the session has no checkpoint folder; set spark.checkpoint.dir")
    return path
