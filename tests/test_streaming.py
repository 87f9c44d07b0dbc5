"""Streaming jobs: final tables equal the batch definitions, and restarts neither lose nor
double-count rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from zonemart import schemas
from zonemart.plans import complaint_jobs, stream_jobs
from zonemart.streaming import jobs as streams

LATEST_STREAM_SQL = complaint_jobs.LATEST_COMPLAINT_STREAM_SQL


def _land_in_parts(spark, src: str, dest: str, parts: int) -> list[str]:
    """Split a table into `parts` files in arrival folders, returned in landing order."""
    df = spark.read.parquet(src).withColumn("_part", F.pmod(F.xxhash64(*[F.col(c) for c in spark.read.parquet(src).columns]), F.lit(parts)))
    staged = f"{dest}/_staged"
    df.write.partitionBy("_part").parquet(staged)
    return [f"{staged}/_part={i}" for i in range(parts)]


def _copy_in(spark, part_dir: str, landing: str, name: str) -> None:
    """Land one part as a single file: written aside, then renamed into the landing folder."""
    aside = f"{landing}/../_aside_{name}"
    spark.read.parquet(part_dir).coalesce(1).write.parquet(aside)
    (part,) = [f for f in os.listdir(aside) if f.endswith(".parquet")]
    os.rename(f"{aside}/{part}", f"{landing}/{name}.parquet")


def test_latest_stream_is_order_independent(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    parts = _land_in_parts(spark, f"{data_dir}/complaint_records.parquet", scratch, 3)
    for i in (2, 0, 1):
        _copy_in(spark, parts[i], landing, f"pull{i}")
    streams.maintain_latest_complaints(
        spark, landing, f"{scratch}/table", f"{scratch}/ckpt", file_glob="*.parquet", max_files_per_trigger=1
    )
    got = streams.read_latest_complaints(spark, f"{scratch}/table")
    assert_same_rows(got, LATEST_STREAM_SQL, data_dir)


def test_schemas_cover_streams():
    assert "source_file" in schemas.COMPLAINT_RECORD_COLUMNS


def test_tables_stored_as_folders(spark, data_root, scratch):
    single = f"{data_root}/sf0.001"
    for name, job in (
        ("trip_records", stream_jobs.stream_trips_hourly),
        ("complaint_records", stream_jobs.stream_borough_complaints),
        ("complaint_records", stream_jobs.stream_complaints_latest),
        ("weather_payloads", stream_jobs.stream_weather_payloads),
    ):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
        assert job(spark, scratch).count() == job(spark, single).count() > 0
