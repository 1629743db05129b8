"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of the library expects. ANSI stays on; the time zone is
# pinned so dates derived from timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "delayscope", **conf: str) -> SparkSession:
    """A session with the library's recommended settings; extra settings win."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Runtime SQL settings the parsing and write jobs need."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Read from the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); when neither is set, a folder under the
    warehouse directory is taken and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("/", "file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = warehouse.rstrip("/") + "/_delayscope_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


_own_dirs: set[str] = set()


def own_dir(parent: str, name: str) -> str:
    """A new, unique folder name under ``parent``; this process is the only one to write there."""
    path = f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _own_dirs.add(path.rsplit("/", 1)[1])
    return path


def is_own(path: str) -> bool:
    """Whether a file lies in a folder that this process made. Only such files may be deleted."""
    return not _own_dirs.isdisjoint(path.split("/")[:-1])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return own_dir(shared_root(spark), name)


def fresh_name(prefix: str) -> str:
    """A unique catalog identifier for one run of a job."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
