"""Named streaming jobs over a data folder: each treats the table, one
file or a folder of part files, as the files landed so far, consumes everything available, and returns the maintained table.

Progress (offsets and state) lives in a checkpoint below the shared work
folder, so running the same job again with the same folders resumes where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonemart.session import new_run_dir
from zonemart.streaming import jobs as streams


def _landed(data_dir: str, table: str) -> str:
    """A glob for the table, which the stream source takes for a single file and for a folder alike."""
    return f"{data_dir}/{{{table}}}.parquet"


def stream_trips_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly zone trip table maintained from the trip-record stream."""
    run = out_dir or new_run_dir(spark, "stream_trips_hourly")
    streams.maintain_trips_hourly(
        spark, _landed(data_dir, "trip_records"), f"{run}/table", f"{run}/checkpoint"
    )
    return streams.read_trips_hourly(spark, f"{run}/table")


def stream_borough_complaints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Themed complaint totals per hour and borough maintained from the complaint stream."""
    run = out_dir or new_run_dir(spark, "stream_borough_complaints")
    streams.maintain_borough_complaints(
        spark, _landed(data_dir, "complaint_records"), f"{run}/table", f"{run}/checkpoint"
    )
    return streams.read_borough_complaints(spark, f"{run}/table")


def stream_complaints_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current version of every complaint, upserted by request number as versions stream in."""
    run = out_dir or new_run_dir(spark, "stream_complaints_latest")
    streams.maintain_latest_complaints(
        spark, _landed(data_dir, "complaint_records"), f"{run}/table", f"{run}/checkpoint"
    )
    return streams.read_latest_complaints(spark, f"{run}/table")


def stream_weather_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly observations of accepted weather payloads, flattened as payloads stream in."""
    run = out_dir or new_run_dir(spark, "stream_weather_payloads")
    streams.maintain_weather_payloads(
        spark, _landed(data_dir, "weather_payloads"), f"{run}/observations", f"{run}/quarantine", f"{run}/checkpoint"
    )
    return streams.read_observations(spark, f"{run}/observations")
