"""A keyed Parquet table that takes upserts, kept as an append-only log of row versions.

Each write adds one numbered batch (`batch=<n>` folder) holding the new
version of every changed key. Reading resolves, per key, the row of the
highest batch. A batch number given by the caller (a streaming micro-batch
id) is written with dynamic partition overwrite, so replaying it after a
failure replaces it instead of adding to it. compact() writes the resolved
table as a snapshot for readers that want a plain scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.sources import sinks


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def batch_numbers(spark: SparkSession, path: str) -> list[int]:
    """Batch numbers present in the table at path (its batch=<n> folders)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class KeyedTable:
    """Upsert log keyed by `keys`; `read()` gives the current row of every key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def exists(self) -> bool:
        return bool(batch_numbers(self.spark, self.path))

    def log(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def read(self, before: int | None = None) -> DataFrame:
        """Current table: per key, the row of the highest batch (a grouped max, no global sort).

        With `before`, only batches numbered below it count, which is the table
        as it was before that batch was written.
        """
        log = self.log()
        if before is not None:
            log = log.where(F.col("batch") < before)
        cols = [c for c in log.columns if c != "batch"]
        latest = log.groupBy(*[F.col(k) for k in self.keys]).agg(
            F.max_by(F.struct(*[F.col(c) for c in cols if c not in self.keys]), F.col("batch")).alias("r")
        )
        return latest.select(*self.keys, *[F.col(f"r.{c}").alias(c) for c in cols if c not in self.keys]).select(
            *cols
        )

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        """Write rows as batch number `batch`, replacing an earlier write of the same batch."""
        sinks.replace_partitions(rows.withColumn("batch", F.lit(int(batch))), self.path, ["batch"])

    def upsert(self, rows: DataFrame, only_changed: bool = True) -> int:
        """Add the rows as the next batch; with only_changed, rows equal to the current ones are
        skipped, so upserting the same input twice changes nothing. Returns the batch number,
        or -1 when nothing was written."""
        done = batch_numbers(self.spark, self.path)
        if done and only_changed:
            current = self.read()
            rows = rows.exceptAll(current.select(*rows.columns)).distinct()
            if rows.isEmpty():
                return -1
        batch = (done[-1] + 1) if done else 0
        self.write_batch(rows, batch)
        return batch

    def compact(self, dest: str) -> DataFrame:
        """Write the resolved table to dest and return a scan of it."""
        return sinks.materialize_table(self.read(), dest)
