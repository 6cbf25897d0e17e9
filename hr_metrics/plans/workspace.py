"""Where jobs write: a shared folder named by the cluster, never a machine-local temp folder.

The root is the session's `spark.checkpoint.dir` (the shared folder the cluster names for
checkpoints and written intermediate tables) or its context's checkpoint folder. Each run gets
its own new sub-folder, so concurrent or repeated runs never overwrite each other's output and
nothing has to be deleted.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written intermediates."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("jobs that write need a shared folder: set spark.checkpoint.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return join(work_root(spark), "hr_metrics", job, f"{stamp}-{uuid.uuid4().hex[:12]}")


def join(base: str, *parts: str) -> str:
    """Join path parts; works for local paths and URIs alike."""
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(base, *parts)
