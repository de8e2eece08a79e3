"""Session settings the jobs rely on, and where they keep their tables.

Every job calls :func:`prepare` first. Day counts are calendar dates crossed
in UTC, so the session time zone must be UTC whoever built the session.
Stored tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can read and write.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings applied to any session a job receives.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` and make sure a checkpoint folder is known."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. Only a single-process local
    session without it gets a fresh folder of its own, which is then
    registered as the session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="issuelens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A folder of its own under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/issuelens/{label}-{uuid.uuid4().hex[:12]}"
