"""Session settings and the shared folder that jobs keep their state in."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans shuffles from
# measured sizes: it coalesces small partitions, splits skewed join partitions
# and turns a join into a broadcast only when the measured side is small.
# Streaming state lives in RocksDB on executor disks rather than in the JVM
# heap, and its checkpoints upload only the changes of each batch.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "webreach", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs keep state and outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own; a cluster
    session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="webreach-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job's outputs under the shared folder.

    With ``fresh`` every call gets a new folder, for runs that must not resume
    from an earlier one.
    """
    parts = [shared_dir(spark), "webreach", job]
    if fresh:
        parts.append(uuid.uuid4().hex)
    return "/".join(parts)


def tables_dir(spark: SparkSession, job: str, tables: str) -> str:
    """A job's lasting folder for one folder of tables, so that outputs of different origin never mix."""
    return f"{job_dir(spark, job)}/{hashlib.sha256(tables.rstrip('/').encode()).hexdigest()[:16]}"


def table_path(tables: str, name: str) -> str:
    """Path of a named Parquet table in a folder of tables."""
    return os.path.join(tables, f"{name}.parquet") if "://" not in tables else f"{tables.rstrip('/')}/{name}.parquet"
