"""Session construction and the shared folders a job writes to.

Jobs never pick a machine-local scratch folder. Stored tables go under the session's
warehouse location (``spark.sql.warehouse.dir``) and lineage cuts go to the checkpoint
folder the cluster names in ``spark.checkpoint.dir``; a folder is only chosen here when the
session leaves that setting empty (as in local tests).
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoint files go when the DataFrame that reads them does.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 8) -> int:
    """Shuffle partitions so that one partition of the largest shuffle holds about
    ``target_bytes`` (e.g. 100 TB of input gives about 400,000 partitions of 256 MB).
    Adaptive execution coalesces partitions that turn out smaller."""
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def build_session(
    master: str | None = None,
    app_name: str = "martkit",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds roughly
    128-256 MB at the target scale; adaptive execution coalesces small ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    root = root.rstrip("/")
    return posixpath.join(root, *parts) if parts else root


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A location under the session's warehouse folder, where stored tables live."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return _join(root, "martkit", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new location under the warehouse folder for the tables of one run.

    A result read from an earlier run keeps its files when the job runs again.
    """
    return warehouse_path(spark, *parts, f"run-{uuid.uuid4().hex}")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_path(spark, "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan reading it.

    Used before overwriting a table the plan reads from, and before numbering rows, so a
    lost executor recomputes from the checkpoint rather than from a moving source.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
