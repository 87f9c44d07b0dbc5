"""Complaint, ingestion, scoring, approximate and quality jobs against their DuckDB SQL."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from zonemart.plans import complaint_jobs as cj
from zonemart.plans import ingest_jobs as ij
from zonemart.plans import quality_jobs as qj
from zonemart.plans import score_jobs as sj

CASES = [
    ("dedupe_complaints", cj.dedupe_complaints, cj.DEDUPE_COMPLAINTS_SQL),
    ("complaint_page_quarantine", cj.complaint_page_quarantine, cj.COMPLAINT_PAGE_QUARANTINE_SQL),
    ("latest_complaint_by_key", cj.latest_complaint_by_key, cj.LATEST_COMPLAINT_BY_KEY_SQL),
    ("earliest_complaints", cj.earliest_complaints, cj.EARLIEST_COMPLAINTS_SQL),
    ("union_complaint_sources", cj.union_complaint_sources, cj.UNION_COMPLAINT_SOURCES_SQL),
    ("ingest_complaint_pages", cj.ingest_complaint_pages, cj.INGEST_COMPLAINT_PAGES_SQL),
    ("land_trip_months", ij.land_trip_months, ij.LAND_TRIP_MONTHS_SQL),
    ("check_weather_payloads", ij.check_weather_payloads, ij.CHECK_WEATHER_PAYLOADS_SQL),
    ("ingest_weather_payloads", ij.ingest_weather_payloads, ij.INGEST_WEATHER_PAYLOADS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    # Averages summed in a different order can differ in the last bit, which
    # can split a tie of predicted trips; allow one tied rank in a group.
    tolerances = {"demand_score": 0.01} if name == "demand_score" else None
    n = assert_same_rows(job(spark, data_dir), sql, data_dir, tolerances=tolerances)
    # Small folders may hold no broken page at all.
    assert n > 0 or name == "complaint_page_quarantine"


def test_page_parsing_on_made_up_bodies(spark):
    from zonemart.schemas import COMPLAINT_PAGE_SCHEMA
    from zonemart.sources import complaint_pages

    # Page bodies made up for the test: one good page, one cut off, one empty,
    # one with an extra key and a missing key.
    bodies = [
        (1, '[{"unique_key":"1","created_date":"2023-10-05T01:00:00.000","complaint_type":"Noise"}]'),
        (2, '[{"unique_key":"2","created_date":"2023-10-0'),
        (3, "[]"),
        (4, '[{"unique_key":"4","created_date":"2023-10-05T02:00:00","complaint_type":"LOUD MUSIC",'
            '"resolution_description":"done"}]'),
    ]
    pages = spark.createDataFrame(
        [(i, "f", 0, None, b) for i, b in bodies], COMPLAINT_PAGE_SCHEMA
    )
    bad = [r["page_id"] for r in complaint_pages.quarantined_pages(pages).collect()]
    assert bad == [2]
    recs = {r["unique_key"]: r for r in complaint_pages.page_records(pages).collect()}
    assert set(recs) == {"1", "4"}
    assert recs["4"]["borough"] is None and recs["1"]["complaint_type"] == "Noise"


def test_land_trip_months_statuses(spark, data_root):
    rows = {r["source_month"]: (r["status"], r["rows_landed"]) for r in ij.land_trip_months(spark, f"{data_root}/sf0.01").collect()}
    assert rows["2023-10"] == ("skipped", 0)
    assert rows["2023-11"][0] == "landed" and rows["2023-12"][0] == "landed"
    assert rows["2024-03"] == ("failed", 0)


def test_quality_gate_fails_naming_columns(spark, data_root):
    from zonemart.operators.quality import QualityGateError

    report = {r["column_name"]: r for r in qj.quality_gate_report(spark, f"{data_root}/sf0.01").collect()}
    if all(r["passed"] for r in report.values()):
        qj.quality_gate_gold(spark, f"{data_root}/sf0.01")
    else:
        with pytest.raises(QualityGateError) as e:
            qj.quality_gate_gold(spark, f"{data_root}/sf0.01")
        for name, r in report.items():
            if not r["passed"]:
                assert name in str(e.value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_risk_quantiles_within_rank_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sj.approx_risk_quantiles(spark, data_dir).first()
    exact = sj.risk_quantiles(spark, data_dir).first()
    assert got["n_values"] == exact["n_values"]
    rates = sj.mart_jobs.gold_extended(spark, data_dir).select("complaints_per_100_trips").dropna()
    vals = sorted(row[0] for row in rates.collect())
    n = len(vals)
    tol = 0.01 * n + 1
    cap_pos = 0.99 * (n - 1)
    assert any(abs(i - cap_pos) <= tol for i, v in enumerate(vals) if v == got["cap"])
    capped = sorted(min(v, exact["cap"]) for v in vals)
    for q, key in ((0.5, "median"), (0.66, "risk_threshold")):
        pos = q * (n - 1)
        assert any(abs(i - pos) <= tol for i, v in enumerate(capped) if math.isclose(v, got[key]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_complaints(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sj.approx_distinct_complaints(spark, data_dir).toPandas()
    exact = duckdb_rows(
        """SELECT CAST(CAST(created_date AS TIMESTAMP) AS DATE) AS created_day, borough,
             count(*) AS complaint_rows, count(DISTINCT unique_key) AS distinct_keys
           FROM complaint_records
           WHERE contains(upper(complaint_type), 'NOISE') OR contains(upper(complaint_type), 'DISORDERLY')
              OR contains(upper(complaint_type), 'ASSAULT') OR contains(upper(complaint_type), 'LOUD MUSIC')
           GROUP BY 1, 2""",
        data_dir,
    )
    assert len(got) == len(exact)
    e = {(str(r.created_day)[:10], r.borough): (r.complaint_rows, r.distinct_keys) for r in exact.itertuples()}
    within = 0
    for r in got.itertuples():
        rows, keys = e[(str(r.created_day)[:10], r.borough)]
        assert r.complaint_rows == rows
        if keys < 100:
            assert r.distinct_keys == keys
        within += abs(r.distinct_keys - keys) <= 0.05 * keys
    assert within >= 0.95 * len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_zone_amount_quantiles(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sj.approx_zone_amount_quantiles(spark, data_dir).toPandas()
    amounts = duckdb_rows(
        """SELECT PULocationID AS zone_id, total_amount FROM trip_records
           WHERE trip_distance > 0 AND NOT isnan(trip_distance) AND total_amount > 0 AND NOT isnan(total_amount)""",
        data_dir,
    )
    groups = {
        (None if pd.isna(z) else int(z)): sorted(g["total_amount"].tolist())
        for z, g in amounts.groupby("zone_id", dropna=False)
    }
    assert len(got) == len(groups)
    for r in got.itertuples():
        z = None if pd.isna(r.zone_id) else int(r.zone_id)
        vals = groups[z]
        n = len(vals)
        assert r.n_trips == n
        tol = math.ceil(0.01 * n) + 1
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount)):
            pos = q * (n - 1)
            assert any(abs(i - pos) <= tol for i, x in enumerate(vals) if x == v)
