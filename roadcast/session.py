"""Session helpers: UTC time, a shared working folder, and a local session builder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """All times of the domain are UTC; date and hour arithmetic must not follow the host zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_settings(spark: SparkSession) -> None:
    """UTC, and JSON objects that repeat a key are read, with the last value of the key."""
    ensure_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, streaming checkpoints and job stores live under it, so they
    survive the loss of an executor. A local session without the setting gets a
    fresh temporary folder (local mode has one machine, so it is shared); a
    cluster session without it is an error rather than a silent machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    path = tempfile.mkdtemp(prefix="roadcast-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder for one run of one job."""
    return f"{work_dir(spark)}/roadcast/{name}/{uuid.uuid4().hex}"


def local_session(app: str = "roadcast", cores: str | int = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("ROADCAST_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def new_id() -> str:
    return uuid.uuid4().hex
