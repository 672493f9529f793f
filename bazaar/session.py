"""Session settings and the shared work folder.

Jobs that persist intermediate or final tables write them below the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared
storage; it is read from the session and only set here when it is missing
(local runs and tests).
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the models rely on.

    Timestamps are wall-clock values without zone (``TIMESTAMP_NTZ``) and all
    load times are UTC, so the session zone is fixed to UTC. Adaptive execution
    re-plans joins at run time (broadcast of small sides, skew splitting).
    Many landed files are listed in at most 1,000 tasks, not in up to 10,000, most
    of whose time is scheduling. A file counts as 512 KB more than it holds, not 4 MB, when
    files are dealt to tasks: a task reads up to 256 small ones instead of 32.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "512KB")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Uses the session's checkpoint directory. Only a local-mode session without
    one gets a fresh temporary folder; on a cluster a missing setting is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="bazaar-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables a job writes."""
    return "/".join([shared_dir(spark), "bazaar", *parts])


def dataset_tag(source_dir: str) -> str:
    """A short stable name for an input folder, used to keep outputs apart."""
    norm = os.path.abspath(source_dir.replace("file:", "")) if "://" not in source_dir else source_dir
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    return f"{os.path.basename(norm.rstrip('/')) or 'data'}-{digest}"


def local_path(uri: str) -> str:
    """Turn a ``file:`` URI into a plain local path (for driver-side file work)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
