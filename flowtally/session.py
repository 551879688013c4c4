"""Session settings the operators rely on, and where jobs keep their files."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every query needs: event times are UTC wall clock, and a JSON body with a
# repeated field decodes with the last value winning instead of being rejected.
QUERY_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`QUERY_SETTINGS` to a session and return it.

    Every plan in :mod:`flowtally.plans` calls this first, because callers may pass in
    a session built elsewhere.  Time zone and JSON settings are read when a plan is
    analysed, so they must be set before the DataFrame is built.
    """
    for key, value in QUERY_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    # DataFrame.checkpoint() writes below the context's folder; take it from the
    # session's spark.checkpoint.dir when the context has none yet.
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def build_session(app_name: str = "flowtally", master: str | None = None, **conf) -> SparkSession:
    """Create (or get) a session with adaptive execution and the query settings.

    ``conf`` entries use underscores for dots, e.g. ``spark_sql_shuffle_partitions=8``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Let Spark delete the checkpoint files of frames that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (ids seen, per-user marks) can outgrow executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        **QUERY_SETTINGS,
    }
    defaults.update({k.replace("_", "."): str(v) for k, v in conf.items()})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep streaming checkpoints, snapshots and sink output below it, so that a
    lost executor or a restarted driver finds them again.  The setting belongs to the
    cluster; this library never invents one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`checkpoint_root`."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_job_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below :func:`checkpoint_root` for one run of ``name``."""
    return job_path(spark, "flowtally", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_local_dir(path: str) -> str:
    """Create ``path`` when it is a local folder; remote file systems create on write."""
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
