"""Session-level helpers: checkpoint folder, output folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by the helpers below.
DEFAULT_BROADCAST_ROWS = 2_000_000

OUTPUT_DIR_CONF = "lexicor.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder comes from the SparkContext or the ``spark.checkpoint.dir``
    setting.  Only a local-mode session without either gets a fresh folder of
    its own; on a cluster the setting is required, because a folder on one
    machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexicor-checkpoint-"))
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for this run's table ``name``, so that no run changes what another returned.

    ``lexicor.output.dir`` names the root; without it, tables go next to the
    checkpoints, which is a shared folder on a cluster.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/lexicor-tables"
    return f"{root.rstrip('/')}/{name}/{uuid4().hex}"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Larger sides are returned unchanged and joined by shuffle, where adaptive
    execution may still pick a broadcast from runtime statistics.
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def reuse(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory, spilling to disk) when a job reads it more than once.

    Lost blocks are recomputed from lineage, so the loss of an executor only
    costs time.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)


# Session settings the jobs are designed for: adaptive execution re-plans
# joins from runtime sizes, splits partitions of very common keys (such as a
# term found in most documents) and merges small shuffle partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
