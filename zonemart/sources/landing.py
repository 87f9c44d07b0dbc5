"""Landing of monthly trip files into the raw trip store.

A month's file is the set of trip records whose source_month is that month.
Landed months are recorded in a log beside the store, after their rows are
written, so a rerun skips recorded months and a run stopped between the two
steps rewrites the same month partition (dynamic overwrite) before recording it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart.sources import sinks
from zonemart.sources.tables import path_exists

def landed_log_path(dest: str) -> str:
    return f"{dest.rstrip('/')}/_landing_log"


def already_landed(spark: SparkSession, dest: str, landed_months: DataFrame | None) -> DataFrame:
    """Months recorded with status 'ok' in the given landed-months table or in the store's own log."""
    frames = []
    if landed_months is not None:
        frames.append(landed_months.select("source_month", "status"))
    log = landed_log_path(dest)
    if path_exists(spark, log):
        frames.append(spark.read.parquet(log).select("source_month", "status"))
    if not frames:
        return spark.createDataFrame([], "source_month string")
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.where(F.col("status") == "ok").select("source_month").distinct()


def land_trip_months(
    spark: SparkSession,
    trips: DataFrame,
    dest: str,
    months: Sequence[str],
    landed_months: DataFrame | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Land the requested months and return (source_month, status, rows_landed) per month.

    status is 'skipped' for a month already landed (unless overwrite),
    'landed' when its file has rows, 'failed' when it has none; one failed
    month does not stop the others. Rows are written unchanged, partitioned
    by source_month.
    """
    requested = spark.createDataFrame([(m,) for m in months], "source_month string")
    if overwrite:
        to_land = list(months)
    else:
        skip = {r["source_month"] for r in already_landed(spark, dest, landed_months).collect()}
        to_land = [m for m in months if m not in skip]
    if to_land:
        rows = trips.where(F.col("source_month").isin(to_land))
        data_path = f"{dest.rstrip('/')}/trips"
        sinks.replace_partitions(rows, data_path, ["source_month"])
        counts = rows.groupBy("source_month").agg(F.count(F.lit(1)).alias("n"))
    else:
        counts = spark.createDataFrame([], "source_month string, n bigint")
    attempted = F.col("source_month").isin(to_land) if to_land else F.lit(False)
    status = (
        F.when(~attempted, F.lit("skipped"))
        .when(F.coalesce(F.col("n"), F.lit(0)) > 0, F.lit("landed"))
        .otherwise(F.lit("failed"))
    )
    result = requested.join(counts, "source_month", "left").select(
        "source_month",
        status.alias("status"),
        F.when(attempted, F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_landed"),
    )
    record = result.where(F.col("status") == "landed").select(
        "source_month",
        F.localtimestamp().alias("landed_at"),
        F.concat(F.lit("trips/source_month="), F.col("source_month")).alias("file_name"),
        F.lit("ok").alias("status"),
    )
    sinks.append_table(record, landed_log_path(dest))
    return result


def land_period(df: DataFrame, dest: str, start: str, end: str) -> bool:
    """Land one pulled date range [start, end) as Parquet under period=<start>_to_<end>.

    Re-running the same range replaces that period only; an empty batch writes
    nothing. Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    sinks.replace_partitions(df.withColumn("period", F.lit(f"{start}_to_{end}")), dest, ["period"])
    return True
