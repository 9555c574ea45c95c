"""Spark session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC dates, adaptive execution with skew
# handling, and ANSI arithmetic (guarded with try_* where division can fail).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce small shuffle outputs to the advisory partition size instead of
    # keeping one partition per core: fewer, fuller tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tunetally") -> SparkSession:
    """Session for local runs and tests; a cluster passes its own settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; it is only filled in here
    when unset on a local master, which is the case for local runs and tests.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    local = tempfile.mkdtemp(prefix="tunetally-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one job's output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


_SHIPPED: set[tuple[int, str]] = set()
_SHIP_LOCK = threading.Lock()


def ship_packages(spark: SparkSession, *package_dirs: str) -> None:
    """Make local package folders importable in Python workers (once per context).

    Clusters normally ship code with ``--py-files``; this covers sessions
    started without it, such as local runs from a source checkout.
    """
    import shutil

    context_id = id(spark.sparkContext)
    with _SHIP_LOCK:
        for package_dir in package_dirs:
            key = (context_id, os.path.abspath(package_dir))
            if key in _SHIPPED:
                continue
            name = os.path.basename(os.path.abspath(package_dir))
            staging = tempfile.mkdtemp(prefix=f"{name}-code-")
            archive = shutil.make_archive(
                os.path.join(staging, name),
                "zip",
                root_dir=os.path.dirname(os.path.abspath(package_dir)),
                base_dir=name,
            )
            spark.sparkContext.addPyFile(archive)
            _SHIPPED.add(key)
