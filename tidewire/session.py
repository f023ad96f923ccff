"""Session helpers shared by jobs, tests and command-line entry points."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar fields and adaptive execution,
# which re-plans joins and coalesces shuffle partitions from runtime sizes.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tidewire") -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs compute calendar fields in UTC whatever the cluster default is."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` as configured by the
    operator.  Only in local mode (development and tests) it may be unset; a
    fresh folder under the system temporary directory is then taken and
    registered.  On a cluster, other machines would not see such a folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    # The setting itself cannot be changed once a session runs.
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewire-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_subdir(root: str, name: str) -> str:
    """A new, unique sub-folder path of ``root`` for one run of one job."""
    import uuid

    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return a
    DataFrame reading it back.

    Used where a stage's result is read by more than one branch: it runs
    once, later plans start from a small leaf instead of repeating the whole
    lineage, and the files survive the loss of the executors that made them.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    # Writing a reliable checkpoint runs a second job over the data; caching
    # first lets that job read the cache instead of recomputing the stage.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
