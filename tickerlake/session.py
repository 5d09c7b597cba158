"""Session helpers: a shared work folder and recommended settings."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; applied by ``configure``.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED.items():
        spark.conf.set(k, v)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` of the session.

    Jobs write stores, stream checkpoints and catalog snapshots under it, so
    on a cluster it must be a shared file system, and a session that names none
    is an error there.  A session within one process gets a new local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext._jsc.sc().isLocal():
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the work root for one run of a job."""
    return posixpath.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
