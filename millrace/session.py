"""Session settings the jobs are written for, and the shared checkpoint folder.

The jobs rely on adaptive query execution to size shuffle partitions, split skewed
partitions and coalesce small ones, so these settings are part of the design rather than
tuning afterthoughts.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings applied by ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Settings fixed when the application starts; pass them to the session builder or to
# spark-submit. Shuffle data is compressed, as the log search requires.
STARTUP_CONF = {
    "spark.shuffle.compress": "true",
    "spark.io.compression.codec": "lz4",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` (and ``overrides``) to a running session."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when it is unset: lineage is cut only in a folder every executor can reach.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        # In local mode this machine is the whole cluster, so a local folder is shared.
        path = tempfile.mkdtemp(prefix="millrace-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this call."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def staged(rows: DataFrame, name: str) -> DataFrame:
    """The rows, computed once and kept in a fresh folder under the shared checkpoint folder."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
