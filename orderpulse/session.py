"""Session helpers: a UTC session for local runs and the shared work folder.

Jobs that persist intermediate tables or streaming checkpoints write them
under the folder the cluster names in ``spark.checkpoint.dir``.  A local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_run_dirs: set[str] = set()


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("orderpulse")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; only a local session without the
    setting gets a fresh folder, which is then recorded in the session.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        folder = str(configured).rstrip("/")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder + "/rdd")
        return folder
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="orderpulse-")
    try:
        spark.conf.set(_CHECKPOINT_KEY, folder)
    except Exception:  # static in some deployments; the RDD setting below still records it
        pass
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    folder = f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"
    _run_dirs.add(folder)
    return folder


def made_here(path: str) -> bool:
    """Whether a path is or lies in a folder that this process started itself."""
    return any(path == d or path.startswith(f"{d}/") for d in _run_dirs)
