"""Session helpers: where jobs may put the files they create."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Jobs that must write intermediate tables, or need a place for outputs
    when the caller gives none, put them here so that every executor can
    reach them.  A machine-local temporary folder would break on a cluster,
    so there is no fallback: set ``spark.checkpoint.dir`` (or call
    ``sparkContext.setCheckpointDir``) first.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder, for one run's output."""
    return f"{checkpoint_root(spark)}/tidyflow-{label}-{uuid.uuid4().hex}"
