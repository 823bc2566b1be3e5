"""Spark session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every session of the library relies on: ANSI casts (bad values raise),
# UTC timestamps, adaptive execution for runtime join choice, skew splitting and
# partition coalescing.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "grantlens",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage and is only read. A local
    session without the setting gets a fresh folder under the system temp dir, set as
    its checkpoint dir, so checkpoints and written tables work in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running grantlens jobs")
    folder = tempfile.mkdtemp(prefix="grantlens-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return sc.getCheckpointDir() or folder


def warehouse_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables written from one input folder, inside the checkpoint dir.

    The name is derived from the input folder, so reruns over the same inputs write
    (and overwrite) the same tables.
    """
    # The configured root, not the per-application folder Spark creates under it, so
    # later sessions find the tables earlier ones wrote.
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = (configured or checkpoint_dir(spark)).rstrip("/")
    checkpoint_dir(spark)
    tag = hashlib.sha1((data_dir if "://" in data_dir else os.path.abspath(data_dir)).encode()).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    return f"{root}/warehouse/{base}-{tag}"
