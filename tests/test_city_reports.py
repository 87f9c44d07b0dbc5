"""Planning and monitoring reports against SQL and plain recomputations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from zonemart.plans import city_reports, complaint_jobs, marts, score_jobs
from zonemart.schemas import COMPLAINT_PAGE_SCHEMA
from zonemart.sources import complaint_pages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (city_reports.zone_supply_balance, city_reports.ZONE_SUPPLY_BALANCE_SQL),
    (city_reports.input_coverage_by_day, city_reports.INPUT_COVERAGE_BY_DAY_SQL),
    (complaint_jobs.backfill_complaint_ranges, complaint_jobs.BACKFILL_COMPLAINT_RANGES_SQL),
    (city_reports.zone_pair_rides, city_reports.ZONE_PAIR_RIDES_SQL),
    (city_reports.demand_spikes, city_reports.DEMAND_SPIKES_SQL),
], ids=["supply", "coverage", "backfill", "rides", "spikes"])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    assert assert_same_rows(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}") > 0


def test_coverage_of_empty_inputs(spark, data_root):
    inputs = marts.load_inputs(spark, f"{data_root}/odd")
    empty = marts.MartInputs(inputs.trips.limit(0), inputs.complaints.limit(0), inputs.zones, inputs.weather.limit(0))
    rows = city_reports.input_coverage(empty).collect()
    assert len(rows) == 92
    assert all(tuple(row)[1:] == (0, 0, 0, 0, 0, False) for row in rows)


def test_shift_ranking(spark, data_root):
    scored = score_jobs.scored_stand_in(spark, f"{data_root}/odd", "test").where("risk_adjusted_revenue is not null")
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for row in scored.select("hour", "zone_id", "trips", "revenue", "risk_adjusted_revenue").collect():
        total = sums[row.hour.weekday(), row.hour.hour, row.zone_id]
        for i in range(3):
            total[i] += row[i + 2]
    result = city_reports.zone_shift_ranking(spark, f"{data_root}/odd").collect()
    assert {(row.day_of_week, row.hour_of_day, row.zone_id) for row in result} == sums.keys()
    slots = defaultdict(list)
    for row in result:
        assert row.n_dates == (14 if row.day_of_week == 6 else 13)
        assert [row.trips_per_hour, row.revenue_per_hour, row.adjusted_revenue_per_hour] == pytest.approx(
            [value / row.n_dates for value in sums[row.day_of_week, row.hour_of_day, row.zone_id]]
        )
        slots[row.day_of_week, row.hour_of_day].append((row.adjusted_revenue_per_hour, row.slot_rank))
    for zones in slots.values():
        assert all(rank == 1 + sum(other > value for other, _ in zones) for value, rank in zones)


def _page(page_id: int, body: str) -> tuple:
    return page_id, "f", 0, dt.datetime(2024, 1, 1), body


def test_only_whole_arrays_of_objects_are_pages(spark):
    """Page bodies made up for the test."""
    good = ["[]", " [ ] ", '[{"unique_key":"1"}]', '[{"unique_key":"1"},{}]']
    bad = ['[{"unique_key":"1"}] junk]', '[{"unique_key":"1"}][]', "[],[]", "[1]", "[null]", "null", "", "{}", "[[{}]]", '[{"unique_key":"1"}', "[{'a':1}]"]
    pages = spark.createDataFrame([_page(i, body) for i, body in enumerate(good + bad)], COMPLAINT_PAGE_SCHEMA)
    rejected = {row.page_id for row in complaint_pages.quarantined_pages(pages).collect()}
    assert rejected == set(range(len(good), len(good + bad)))
    assert complaint_pages.page_records(pages).count() == 3


def test_each_range_replaces_only_itself(spark, scratch):
    """Complaints made up for the test."""
    record = '{{"unique_key":"{0}","created_date":"2023-10-{0}T01:00:00","complaint_type":"noise"}}'
    bodies = [f"[{','.join(map(record.format, days))}]" for days in (["05", "09", "12"], ["12", "20"])]
    pages = spark.createDataFrame([*(_page(i, body) for i, body in enumerate(bodies)), _page(9, "[{")], COMPLAINT_PAGE_SCHEMA)
    first, second, third = ("2023-10-01", "2023-10-10"), ("2023-10-08", "2023-10-21"), ("2023-10-15", "2023-10-31")

    def request(pages, ranges, folder):
        store = complaint_pages.backfill_ranges(pages, ranges, f"{scratch}/{folder}", f"{scratch}/{folder}_rejects")
        return sorted((row.source_file[-10:], row.unique_key) for row in store.collect())

    whole = request(pages, [first, second, third, first], "at_once")
    assert [key for _, key in whole] == ["05", "09", "09", "12", "12", "20", "20"]
    for ranges in ([third], [first, second], [first]):
        last = request(pages, ranges, "in_turn")
    assert last == whole
    assert spark.read.parquet(f"{scratch}/in_turn_rejects").count() == 1
    assert request(pages.where("page_id = 0"), [third], "in_turn") == [row for row in whole if row[0] != third[1]]


def test_no_spikes_in_weeks_that_repeat(spark, data_root):
    """Trips made up for the test: the same every week, but for one long night."""
    hours = city_reports.features.hour_spine(spark, "2023-10-01", "2023-12-03")
    panel = hours.select(F.lit(7).alias("zone_id"), "hour", (F.hour("hour") * F.weekday("hour")).alias("trips"))
    zones = marts.load_inputs(spark, f"{data_root}/odd").zones
    assert city_reports.spikes(panel, zones).count() == 0
    night = F.col("hour").between("2023-11-04 22:00:00", "2023-11-05 01:00:00")
    (row,) = city_reports.spikes(panel.withColumn("trips", F.col("trips") + F.when(night, 6).otherwise(0)), zones).collect()
    assert (row.start_hour, row.hours) == (dt.datetime(2023, 11, 4, 22), 4)
