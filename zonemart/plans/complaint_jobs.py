"""Named jobs over landed complaint records and pages, with DuckDB SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import parse_wallclock
from zonemart.operators import complaints as ops
from zonemart.schemas import COMPLAINT_PAGE_SCHEMA
from zonemart.session import new_run_dir
from zonemart.sources import complaint_pages, scans
from zonemart.sources.tables import KeyedTable

PAGE_STRUCTURE = (
    '[{"unique_key":"VARCHAR","created_date":"VARCHAR","closed_date":"VARCHAR",'
    '"complaint_type":"VARCHAR","descriptor":"VARCHAR","agency":"VARCHAR","borough":"VARCHAR",'
    '"incident_zip":"VARCHAR","latitude":"VARCHAR","longitude":"VARCHAR","location_type":"VARCHAR"}]'
)

PAGE_RECORDS_CTE = f"""page_rows AS (
  SELECT page_id, source_file, unnest(from_json(body, '{PAGE_STRUCTURE}')) AS r
  FROM complaint_pages WHERE json_valid(body) AND json_type(body) = 'ARRAY'
)"""

RECORD_FIELDS_SQL = """r.unique_key, r.created_date, r.closed_date, r.complaint_type, r.descriptor,
  r.agency, r.borough, r.incident_zip, r.latitude, r.longitude, r.location_type"""


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.read_complaint_records(spark, scans.table_path(data_dir, "complaint_records"))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.read_table(spark, scans.table_path(data_dir, "complaint_pages"), COMPLAINT_PAGE_SCHEMA)


DEDUPE_COMPLAINTS_SQL = "SELECT DISTINCT * FROM complaint_records"


def dedupe_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint records without exact repeats (all twelve columns compared)."""
    return ops.dedupe_complaints(_records(spark, data_dir))


LATEST_COMPLAINT_BY_KEY_SQL = """WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY unique_key) AS n_versions,
    row_number() OVER (PARTITION BY unique_key ORDER BY
      TRY_CAST(closed_date AS TIMESTAMP) DESC NULLS LAST, source_file DESC NULLS LAST,
      created_date DESC NULLS LAST, closed_date DESC NULLS LAST, complaint_type DESC NULLS LAST,
      descriptor DESC NULLS LAST, agency DESC NULLS LAST, borough DESC NULLS LAST,
      incident_zip DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
      location_type DESC NULLS LAST) AS rn
  FROM complaint_records
)
SELECT unique_key, created_date, closed_date, complaint_type, descriptor, agency, borough,
  incident_zip, latitude, longitude, location_type, source_file, n_versions
FROM ranked WHERE rn = 1"""

LATEST_COMPLAINT_STREAM_SQL = f"""SELECT unique_key, created_date, closed_date, complaint_type, borough,
  source_file, n_versions FROM ({LATEST_COMPLAINT_BY_KEY_SQL})"""


def upsert_latest_complaints(records: DataFrame, table_path: str) -> DataFrame:
    """Upsert the current version of every complaint into the keyed table at table_path.

    Rows equal to the table's current rows are skipped, so a rerun on the
    same input writes nothing. Returns the current table.
    """
    table = KeyedTable(records.sparkSession, table_path, ["unique_key"])
    table.upsert(ops.latest_by_key(records))
    return table.read()


def latest_complaint_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current version of every complaint, the most recently closed version winning."""
    return upsert_latest_complaints(_records(spark, data_dir), out_dir or new_run_dir(spark, "latest_complaints"))


EARLIEST_COMPLAINTS_SQL = """WITH c AS (
  SELECT *, TRY_CAST(created_date AS TIMESTAMP) AS ts FROM complaint_records
  WHERE (contains(upper(complaint_type), 'NOISE') OR contains(upper(complaint_type), 'DISORDERLY')
     OR contains(upper(complaint_type), 'ASSAULT') OR contains(upper(complaint_type), 'LOUD MUSIC'))
    AND TRY_CAST(created_date AS TIMESTAMP) >= TIMESTAMP '2023-10-01'
    AND TRY_CAST(created_date AS TIMESTAMP) < TIMESTAMP '2024-01-01'
), r AS (
  SELECT row_number() OVER (ORDER BY ts, unique_key NULLS FIRST, closed_date NULLS FIRST,
    source_file NULLS FIRST, created_date NULLS FIRST, complaint_type NULLS FIRST, descriptor NULLS FIRST,
    agency NULLS FIRST, borough NULLS FIRST, incident_zip NULLS FIRST, latitude NULLS FIRST,
    longitude NULLS FIRST, location_type NULLS FIRST) AS rank, * FROM c
)
SELECT rank, unique_key, created_date, closed_date, complaint_type, borough, incident_zip, source_file
FROM r WHERE rank <= 300000"""


def earliest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest themed complaints of late 2023 in creation order, up to the pull cap."""
    return ops.earliest_complaints(_records(spark, data_dir))


UNION_COMPLAINT_SOURCES_SQL = f"""WITH {PAGE_RECORDS_CTE}
SELECT unique_key, created_date, closed_date, complaint_type, descriptor, agency, borough, incident_zip,
  latitude, longitude, location_type, source_file, 'file' AS origin FROM complaint_records
UNION ALL
SELECT {RECORD_FIELDS_SQL}, source_file, 'page' AS origin FROM page_rows"""


def union_complaint_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint records landed as files and as JSON pages, in one table, duplicates kept."""
    return complaint_pages.union_complaint_sources(_records(spark, data_dir), _pages(spark, data_dir))


INGEST_COMPLAINT_PAGES_SQL = f"""WITH {PAGE_RECORDS_CTE}
SELECT page_id, {RECORD_FIELDS_SQL} FROM page_rows
WHERE (contains(upper(r.complaint_type), 'NOISE') OR contains(upper(r.complaint_type), 'DISORDERLY')
    OR contains(upper(r.complaint_type), 'ASSAULT') OR contains(upper(r.complaint_type), 'LOUD MUSIC'))
  AND TRY_CAST(r.created_date AS TIMESTAMP) >= TIMESTAMP '2023-10-01'
  AND TRY_CAST(r.created_date AS TIMESTAMP) < TIMESTAMP '2024-01-01'"""


def ingest_complaint_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Themed complaint records of late 2023 from landed JSON pages; unreadable pages quarantined."""
    out = out_dir or new_run_dir(spark, "ingest_complaint_pages")
    kept = complaint_pages.ingest_pages(
        _pages(spark, data_dir), f"{out}/complaints", f"{out}/quarantine", config.MART_START, config.MART_END
    )
    return kept


COMPLAINT_PAGE_QUARANTINE_SQL = """SELECT page_id, source_file, page_offset, fetched_at, 'unparseable body' AS reason
FROM complaint_pages WHERE NOT (json_valid(body) AND json_type(body) = 'ARRAY')"""


def complaint_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed complaint pages whose body is not a JSON array of objects, for landing monitoring."""
    return complaint_pages.quarantined_pages(_pages(spark, data_dir))


# Ranges of the backfill, end exclusive: two overlap a third, and the first is requested twice.
BACKFILL_RANGES = (
    ("2023-10-01", "2023-10-15"),
    ("2023-10-15", "2023-11-01"),
    ("2023-10-08", "2023-10-22"),
    ("2023-12-01", "2024-01-01"),
    ("2023-10-01", "2023-10-15"),
)

BACKFILL_COMPLAINT_RANGES_SQL = f"""WITH {PAGE_RECORDS_CTE}, ranges(first_day, end_day) AS (
  VALUES (DATE '2023-10-01', DATE '2023-10-15'), (DATE '2023-10-15', DATE '2023-11-01'),
    (DATE '2023-10-08', DATE '2023-10-22'), (DATE '2023-12-01', DATE '2024-01-01')
), themed AS (
  SELECT TRY_CAST(r.created_date AS TIMESTAMP) AS ts FROM page_rows
  WHERE regexp_matches(upper(r.complaint_type), 'NOISE|DISORDERLY|ASSAULT|LOUD MUSIC')
)
SELECT '311_night_' || first_day || '_to_' || end_day AS source_file, CAST(ts AS DATE) AS created_day, count(*) AS complaints
FROM themed JOIN ranges ON ts >= first_day AND ts < end_day GROUP BY ALL"""


def backfill_complaint_ranges(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Backfill overlapping date ranges from the landed pages and count the store per range and day.

    The store lies below store_dir, where later requests add to it, or in a new folder.
    """
    out = store_dir or new_run_dir(spark, "backfill_complaint_ranges")
    store = complaint_pages.backfill_ranges(_pages(spark, data_dir), BACKFILL_RANGES, f"{out}/complaints", f"{out}/quarantine")
    day = F.to_date(parse_wallclock("created_date")).alias("created_day")
    return store.groupBy("source_file", day).agg(F.count("*").alias("complaints"))
