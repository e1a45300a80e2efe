"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "shopledger", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the context's)."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared location")
    return d


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder name for one run under the shared checkpoint folder.

    Only a local session without a checkpoint folder gets a temporary one.
    """
    sc = spark.sparkContext
    unset = not (sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))
    if unset and sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopledger-"))
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
