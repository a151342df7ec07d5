"""Spark session settings for the jobs.

On a cluster the session comes from the platform; ``build_session`` is for
local runs and tests.  ``checkpoint_dir`` reads the shared checkpoint folder
the cluster names in ``spark.checkpoint.dir`` and only falls back to a
caller-supplied folder where that setting is unset.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and skew handling splits
# oversized join partitions (one league can hold a large share of rows).
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Landed bodies are large (whole documents); small Arrow batches keep the
    # per-file validation's Python memory bounded.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "touchline", extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` if set, else ``fallback``.

    The fallback is only for tests and local runs; on a cluster the setting
    names shared storage every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(os.path.join(configured, "checkpoints"))
        return configured
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is unset and no fallback folder was given")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder ``<checkpoint dir>/<name>-<n>`` for a job's own tables.

    Jobs that write (ingest, fact append, merges, histories, exports) keep
    their tables beside the checkpoints in the shared folder the cluster
    names.  Where that setting is unset, a local run gets a fresh temporary
    folder, made once per session and named in the setting; on a cluster
    executors could not reach one, so that is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.match(r"local(\[[^,\]]*(,\s*\d+)?\])?$", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="touchline-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
