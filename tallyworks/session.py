"""Session-level helpers: where jobs may write their intermediate and output files.

Jobs that write files (round trips, snapshots, staged tables) put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by
all executors, unlike a machine-local temporary folder, so the files survive
the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """Return the shared folder for the job's files and checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only when
    the session names none, a folder inside the session's warehouse directory
    (which every executor can reach) is used and registered as the checkpoint
    folder, so that ``DataFrame.checkpoint`` works too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    fallback = f"{warehouse}/_tallyworks_work"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique table or view name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ship_code_by_value() -> None:
    """Send this library's functions to Python workers inside the task, by value.

    Workers then need no installed copy of the package, whatever their working
    directory; pandas, numpy and pyarrow are still imported on the workers.
    """
    from pyspark import cloudpickle

    import tallyworks

    cloudpickle.register_pickle_by_value(tallyworks)


# Session settings for large inputs. Adaptive execution re-plans every stage from
# measured sizes: it merges small shuffle partitions up to the advisory size,
# splits skewed join partitions, and turns a join into a broadcast only when the
# measured side is small. The generous initial shuffle partition count is merged
# down at run time, so it costs little on small stages and leaves room on large
# ones. Scan partitions are sized to about one HDFS/object-store block.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def with_scale_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`SCALE_SETTINGS` to a session builder (before the session starts)."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_ready(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes to a shared folder; returns that folder."""
    return shared_work_dir(spark)
