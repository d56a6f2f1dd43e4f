"""Session settings and the shared workspace that jobs write their layers to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and partition
# counts from runtime sizes, splits skewed join partitions (one reader may hold a
# large share of all ratings) and only broadcasts a side whose measured size is
# below the threshold.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Let Spark remove checkpoint files of intermediate tables once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "shelfwise", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the engine's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SCALE_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, taking it from the session.

    A cluster names a shared folder in ``spark.checkpoint.dir``; jobs use it for
    checkpoints and written intermediate tables. Only when the session names
    none (a local run) is a private folder created.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_checkpoint(spark, current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return configured


def _parent_of_checkpoint(spark: SparkSession, current: str) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    # setCheckpointDir appends a random child folder; its parent is the shared dir.
    return current.rstrip("/").rsplit("/", 1)[0]


def workspace(spark: SparkSession, dataset_dir: str) -> str:
    """Folder for the layers built from one dataset folder.

    It lies under the shared checkpoint folder, so every executor sees it, and
    its name is derived from the dataset path so that two datasets never share
    layers.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    norm = os.path.normpath(dataset_dir)
    tag = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]
    leaf = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(norm)) or "data"
    return f"{base}/shelfwise-layers/{leaf}-{tag}"
