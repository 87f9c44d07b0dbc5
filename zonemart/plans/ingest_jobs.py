"""Named landing and ingestion jobs: monthly trip files and weather payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonemart import schemas
from zonemart.session import new_run_dir
from zonemart.sources import landing, scans
from zonemart.sources import weather_payloads as wp

# Months requested by the landing job.
LANDING_MONTHS = ("2023-10", "2023-11", "2023-12", "2024-03")


def land_trip_months(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the requested trip months into a fresh store, skipping months already landed."""
    trips = scans.read_table(spark, scans.table_path(data_dir, "trip_records"), schemas.TRIP_RECORD_SCHEMA)
    landed = scans.read_table(spark, scans.table_path(data_dir, "landed_months"), schemas.LANDED_MONTHS_SCHEMA)
    dest = out_dir or new_run_dir(spark, "trip_store")
    return landing.land_trip_months(spark, trips, dest, LANDING_MONTHS, landed, overwrite=False)


LAND_TRIP_MONTHS_SQL = """WITH req(source_month) AS (VALUES ('2023-10'), ('2023-11'), ('2023-12'), ('2024-03')),
ok AS (SELECT DISTINCT source_month FROM landed_months WHERE status = 'ok'),
n AS (SELECT source_month, count(*) AS n FROM trip_records GROUP BY 1)
SELECT req.source_month,
  CASE WHEN ok.source_month IS NOT NULL THEN 'skipped' WHEN COALESCE(n.n, 0) > 0 THEN 'landed' ELSE 'failed' END
    AS status,
  CAST(CASE WHEN ok.source_month IS NOT NULL THEN 0 ELSE COALESCE(n.n, 0) END AS BIGINT) AS rows_landed
FROM req LEFT JOIN ok ON req.source_month = ok.source_month LEFT JOIN n ON req.source_month = n.source_month"""


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.read_table(spark, scans.table_path(data_dir, "weather_payloads"), schemas.WEATHER_PAYLOAD_SCHEMA)


CHECK_WEATHER_PAYLOADS_SQL = """WITH l AS (
  SELECT payload_id, hourly IS NULL AS no_hourly,
    COALESCE(len(hourly.time), 0) AS nt, COALESCE(len(hourly.temperature_2m), 0) AS n1,
    COALESCE(len(hourly.precipitation), 0) AS n2, COALESCE(len(hourly.snowfall), 0) AS n3,
    COALESCE(len(hourly.weathercode), 0) AS n4
  FROM weather_payloads
)
SELECT payload_id,
  NOT (no_hourly OR nt = 0 OR n1 <> nt OR n2 <> nt OR n3 <> nt OR n4 <> nt) AS accepted,
  CASE WHEN no_hourly OR nt = 0 THEN 'no times'
       WHEN n1 <> nt OR n2 <> nt OR n3 <> nt OR n4 <> nt THEN 'length mismatch' END AS reason,
  CAST(CASE WHEN no_hourly THEN 0 ELSE nt END AS INTEGER) AS n_hours
FROM l"""


def check_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every weather payload, with the reason and the number of hours."""
    return wp.check_payloads(_payloads(spark, data_dir))


INGEST_WEATHER_PAYLOADS_SQL = """WITH ok AS (
  SELECT * FROM weather_payloads
  WHERE hourly IS NOT NULL AND COALESCE(len(hourly.time), 0) > 0
    AND COALESCE(len(hourly.temperature_2m), 0) = len(hourly.time)
    AND COALESCE(len(hourly.precipitation), 0) = len(hourly.time)
    AND COALESCE(len(hourly.snowfall), 0) = len(hourly.time)
    AND COALESCE(len(hourly.weathercode), 0) = len(hourly.time)
), pos AS (
  SELECT payload_id, hourly, unnest(range(1, len(hourly.time) + 1)) AS i FROM ok
)
SELECT payload_id, CAST(i AS INTEGER) AS position,
  TRY_CAST(replace(hourly.time[i], 'T', ' ') AS TIMESTAMP) AS time,
  hourly.temperature_2m[i] AS temperature_2m, hourly.precipitation[i] AS precipitation,
  hourly.snowfall[i] AS snowfall, hourly.weathercode[i] AS weathercode
FROM pos"""


def ingest_weather_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten accepted weather payloads into hourly rows and land them per requested range."""
    out = out_dir or new_run_dir(spark, "ingest_weather_payloads")
    return wp.ingest_payloads(_payloads(spark, data_dir), f"{out}/weather", f"{out}/quarantine")
