"""Operational steps: reruns change nothing, reruns skip landed months, reruns replace a range."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from zonemart import schemas
from zonemart.operators.complaints import latest_by_key
from zonemart.sources import complaint_pages, landing, scans
from zonemart.sources import weather_payloads as wp
from zonemart.sources.tables import KeyedTable, batch_numbers


def _parquet_files(root: str) -> set[str]:
    return {os.path.join(d, n) for d, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


def test_upsert_rerun_changes_nothing(spark, data_root, scratch):
    records = scans.read_complaint_records(spark, f"{data_root}/odd/complaint_records.parquet")
    table = KeyedTable(spark, f"{scratch}/latest", ["unique_key"])
    assert table.upsert(latest_by_key(records)) == 0
    before = _parquet_files(table.path)
    assert table.upsert(latest_by_key(records)) == -1
    assert _parquet_files(table.path) == before
    assert table.read().count() == records.select("unique_key").distinct().count()


def test_upsert_writes_only_changed_keys(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    table.upsert(spark.createDataFrame([(1, "a"), (2, "c"), (3, "d")], "k int, v string"))
    assert batch_numbers(spark, table.path) == [0, 1]
    assert table.log().where("batch = 1").count() == 2
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_landing_rerun_skips_recorded_months(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    trips = scans.read_table(spark, f"{data_dir}/trip_records.parquet", schemas.TRIP_RECORD_SCHEMA)
    landed = scans.read_table(spark, f"{data_dir}/landed_months.parquet", schemas.LANDED_MONTHS_SCHEMA)
    months = ["2023-11", "2023-12"]
    first = {r["source_month"]: r["status"] for r in landing.land_trip_months(spark, trips, scratch, months, landed).collect()}
    assert first == {"2023-11": "landed", "2023-12": "landed"}
    again = {r["source_month"]: r["status"] for r in landing.land_trip_months(spark, trips, scratch, months, landed).collect()}
    assert again == {"2023-11": "skipped", "2023-12": "skipped"}
    stored = spark.read.parquet(f"{scratch}/trips").groupBy("source_month").count()
    expect = trips.where(F.col("source_month").isin(months)).groupBy("source_month").count()
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in expect.collect())


def test_page_ingestion_rerun_replaces_the_range(spark, data_root, scratch):
    pages = scans.read_table(spark, f"{data_root}/sf0.01/complaint_pages.parquet", schemas.COMPLAINT_PAGE_SCHEMA)
    dest, quarantine = f"{scratch}/complaints", f"{scratch}/quarantine"
    kept = complaint_pages.ingest_pages(pages, dest, quarantine).count()
    complaint_pages.ingest_pages(pages, dest, quarantine)
    assert spark.read.parquet(dest).count() == kept
    (of_range,) = glob.glob(f"{dest}/range_start=*/range_end=*")
    months = {n for n in os.listdir(of_range) if n.startswith("created_month=")}
    assert months <= {"created_month=2023-10", "created_month=2023-11", "created_month=2023-12"}


def test_weather_ingestion_quarantines_rejects(spark, data_root, scratch):
    payloads = scans.read_table(spark, f"{data_root}/sf0.1/weather_payloads.parquet", schemas.WEATHER_PAYLOAD_SCHEMA)
    landed = wp.ingest_payloads(payloads, f"{scratch}/weather", f"{scratch}/quarantine")
    rejected = wp.check_payloads(payloads).where(~F.col("accepted"))
    n_rejected = rejected.count()
    if n_rejected:
        q = spark.read.parquet(f"{scratch}/quarantine")
        assert sorted(tuple(r) for r in q.select("payload_id", "reason").collect()) == sorted(
            tuple(r) for r in rejected.select("payload_id", "reason").collect()
        )
    accepted_ids = {r[0] for r in wp.check_payloads(payloads).where("accepted").select("payload_id").collect()}
    assert {r[0] for r in landed.select("payload_id").distinct().collect()} == accepted_ids


def test_weather_rerun_follows_a_payload_that_changes(spark, scratch):
    # Payloads made up for the test; the second run has a time too many in the first one.
    def payloads(times):
        hourly = (times, [1.0], [0.0], [0.0], [3])
        other = (["2023-10-02T00:00"], [2.0], [0.0], [0.0], [1])
        rows = [(1, None, "2023-10-01", "2023-10-02", 0.0, 0.0, "UTC", hourly), (2, None, "2023-10-02", "2023-10-03", 0.0, 0.0, "UTC", other)]
        return spark.createDataFrame(rows, schemas.WEATHER_PAYLOAD_SCHEMA)

    sound, broken = payloads(["2023-10-01T00:00"]), payloads(["2023-10-01T00:00", "2023-10-01T01:00"])
    dest, quarantine = f"{scratch}/weather", f"{scratch}/quarantine"
    for run, observed, rejected in [(sound, {1, 2}, None), (broken, {2}, {1}), (broken, {2}, {1}), (sound, {1, 2}, set())]:
        wp.ingest_payloads(run, dest, quarantine)
        assert {r.payload_id for r in spark.read.parquet(dest).collect()} == observed
        if rejected is not None:
            assert {r.payload_id for r in spark.read.parquet(quarantine).collect()} == rejected


def test_keyed_table_compact_writes_current_rows(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"])
    table.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    table.write_batch(spark.createDataFrame([(2, "c")], "k int, v string"), 1)
    table.write_batch(spark.createDataFrame([(2, "c")], "k int, v string"), 1)  # a replayed batch
    snapshot = table.compact(f"{scratch}/snapshot")
    assert sorted(tuple(r) for r in snapshot.collect()) == [(1, "a"), (2, "c")]


def test_ranges_of_one_month_do_not_replace_each_other(spark, data_root, scratch):
    pages = scans.read_table(spark, f"{data_root}/sf0.01/complaint_pages.parquet", schemas.COMPLAINT_PAGE_SCHEMA)
    dest, quarantine = f"{scratch}/complaints", f"{scratch}/quarantine"
    for start, end in [("2023-10-01", "2023-10-15"), ("2023-10-15", "2023-11-01"), ("2023-10-15", "2023-11-01")]:
        complaint_pages.ingest_pages(pages, dest, quarantine, start, end)
    whole = complaint_pages.themed_page_records(pages, "2023-10-01", "2023-11-01").count()
    assert spark.read.parquet(dest).count() == whole
    assert spark.read.parquet(quarantine).count() == 2 * complaint_pages.quarantined_pages(pages).count()


def test_strict_page_bodies(spark):
    """Made-up page bodies; only whole arrays of objects count."""
    bodies = ['[{"unique_key":"1"}]', "[]", '[{"unique_key":"1"}] junk', "[null]", '{"unique_key":"1"}', "[{"]
    pages = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r.valid for r in complaint_pages.parse_pages(pages).collect()] == [True, True, False, False, False, False]


def test_a_lone_absent_month_fails(spark, data_root, scratch):
    trips = scans.read_table(spark, f"{data_root}/sf0.001/trip_records.parquet", schemas.TRIP_RECORD_SCHEMA)
    row = landing.land_trip_months(spark, trips, scratch, ["2031-03"]).first()
    assert (row.status, row.rows_landed) == ("failed", 0)
