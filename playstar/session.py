"""Session helpers: the shared folder for written intermediates and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage, and every executor can read what
    another wrote there. When the session leaves it unset (a local session, as in tests), a
    fresh local folder is created and set as the checkpoint directory.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="playstar-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A path, unique to this call, under the shared folder; nothing is created yet."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, as Spark reaches it, and its class for paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make
