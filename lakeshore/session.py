"""Session settings the library relies on, and where jobs keep their output.

All jobs interpret timestamps in UTC. Jobs that write files put them under the
shared checkpoint folder the cluster names in ``spark.checkpoint.dir``; each run
takes a fresh sub-folder so nothing written by another run is ever touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are planned for on a large cluster. Adaptive execution
# re-plans shuffles at run time: it coalesces small partitions, splits skewed
# join partitions and turns joins whose measured side is small into broadcasts.
SCALE_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(builder: SparkSession.Builder, settings: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply ``SCALE_SETTINGS`` (overridden by ``settings``) to a session builder."""
    for key, value in {**SCALE_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for a block of code; those of before come back after it."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone every table is stored in."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the directory set through
    ``SparkContext.setCheckpointDir``). There is no fallback to a local temporary
    folder: on a cluster that would scatter output over executor disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            # Sessions without a SparkContext (Spark Connect) only have the setting.
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs that write"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table name unique to this run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
