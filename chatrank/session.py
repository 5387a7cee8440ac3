"""Session settings and the shared working folder.

All timestamps are UTC instants, so every session must run with a UTC session
time zone. Jobs that keep state (stream checkpoints, snapshots, cut lineage)
write below the folder the cluster names in ``spark.checkpoint.dir``; a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chatrank") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_session_settings(spark)
    return spark


def ensure_session_settings(spark: SparkSession) -> None:
    """Force the UTC session time zone that every period computation relies on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local one when unset.

    The setting is read from the session. Only a local-mode session without
    the setting gets a new folder, which is then recorded in the session.
    """
    value = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    value = tempfile.mkdtemp(prefix="chatrank-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the shared folder, unique to one run of one job."""
    return os.path.join(shared_dir(spark), "chatrank", job, uuid.uuid4().hex)
