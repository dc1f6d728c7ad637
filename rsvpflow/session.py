"""Session construction and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock (report hours are UTC hours),
# adaptive execution for runtime re-planning and skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# State store that keeps streaming state in RocksDB on local disk, checkpointed
# to the checkpoint folder: for aggregations over many keys.
ROCKSDB_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "rsvpflow", master: str | None = None,
                  conf: dict[str, str] | None = None, *, rocksdb_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``rocksdb_state`` keeps streaming state in RocksDB instead of executor
    memory, for streaming aggregations over many keys.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(ROCKSDB_STATE_STORE if rocksdb_state else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, written intermediate tables and job outputs that
    have no explicit location go below it.  On a cluster this must be shared
    storage (HDFS, S3, ...), never a machine-local folder.  When a local session
    names none, a folder below the SQL warehouse is used and registered as
    the checkpoint folder; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    if not root:
        try:
            context = spark.sparkContext
            root = context.getCheckpointDir()
        except (PySparkNotImplementedError, AttributeError):
            context = None
    if not root:
        if context is not None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_rsvpflow_checkpoints"
        if context is not None:
            context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def scan_parallelism(df: DataFrame) -> tuple[int, int] | None:
    """``(partitions of the plan, cores of the session)``, or None where unknown.

    Sessions without access to the underlying RDDs (a remote client, say)
    give None, and callers keep the plan as it is.
    """
    try:
        return df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    except (PySparkNotImplementedError, AttributeError):
        return None
