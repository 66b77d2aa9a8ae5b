"""Session-level helpers: where jobs write their tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_fallback: str | None = None


def use_shared_dir(path: str) -> None:
    """Name the shared folder for sessions started without ``spark.checkpoint.dir``
    (the setting cannot be changed once a session runs).  The session setting, when
    present, always wins."""
    global _fallback
    _fallback = path


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor and the driver must be able to reach it (HDFS, object store or a
    shared mount), so written snapshots and streaming checkpoints survive the loss of
    any single machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or _fallback
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/tallyboard/{name}-{uuid.uuid4().hex}"
