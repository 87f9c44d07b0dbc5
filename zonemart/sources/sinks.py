"""Writers: whole-table replacement, dynamic partition replacement and CSV export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def materialize_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at path in full and return a scan of what was written.

    Static overwrite is pinned, so a session set to dynamic partition overwrite
    cannot leave stale partitions behind.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write df partitioned by the given columns, replacing only the partitions it holds.

    Rerunning the same input replaces the same partitions, so a rerun neither
    duplicates nor loses rows; partitions not in df stay as they are.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_folder(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace everything below path by df, also when df is empty."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path, partitionBy=list(partition_by) or None)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line and no index: timestamps as 'yyyy-MM-dd HH:mm:ss', NULL as an
    empty field, fields with commas or quotes quoted with doubled quotes.

    Each task writes its own part file with its own header, so the export
    runs in parallel; readers take the folder as one table.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


CSV_READ_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"} | {"multiLine": "true"}


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with the given schema. Empty fields read as NULL; Spark's CSV
    reader cannot tell a quoted empty string from a missing value, so an empty string
    does not round-trip (the marts hold none)."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
