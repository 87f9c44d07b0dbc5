"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("zonemart")

# Streaming state kept in RocksDB on local disk rather than on the JVM heap, so
# state that grows with keys (every request number ever seen) does not exhaust memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

# Settings the jobs are designed for; call configure_session on a session you
# own. Batch jobs never change a running session; streaming jobs only switch a
# session still on the default state store to RocksDB.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    # Large scans: 256 MB input splits; AQE merges small shuffle partitions up to
    # 256 MB, so spark.sql.shuffle.partitions can be sized for the largest stage.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
}


def configure_session(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    A query records its provider in its checkpoint on first start, so this
    must run before a new streaming query starts.
    """
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", DEFAULT_STATE_STORE)
    if current == DEFAULT_STATE_STORE:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Intermediate tables and job outputs of the named jobs live below it, so
    that every executor can read them and a lost executor loses nothing.
    Only where no checkpoint folder is set (a local session) a fresh folder is
    made and registered with SparkContext.setCheckpointDir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        local = tempfile.mkdtemp(prefix="zonemart-")
        log.warning("no checkpoint folder is set; using %s", local)
        spark.sparkContext.setCheckpointDir(local)
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, below the shared work root."""
    return f"{work_root(spark)}/zonemart/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder (reliable checkpoint)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
