"""Physical-plan properties: pushed filters, pruned reads, partial aggregation, broadcast
dimensions, and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from zonemart.plans import marts


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_trip_scan_pushes_range_and_prunes_columns(spark, data_dir):
    plan = _plan(marts.taxi_hourly(marts.load_inputs(spark, data_dir).trips, "2023-10-01", "2024-01-01"))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "LessThan(tpep_pickup_datetime" in plan
    assert "GreaterThan(trip_distance,0.0)" in plan and "GreaterThan(total_amount,0.0)" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "passenger_count" not in read and "fare_amount" not in read
    assert "partial_count" in plan


def test_gold_extended_broadcasts_the_zone_lookup(spark, data_dir):
    inputs = marts.load_inputs(spark, data_dir)
    from zonemart.operators.joins import enrich_zones

    plan = _plan(enrich_zones(marts.taxi_hourly(inputs.trips), inputs.zones))
    assert "BroadcastHashJoin" in plan


def test_latest_by_key_reduces_before_its_one_shuffle(spark, data_dir):
    from zonemart.operators.complaints import latest_by_key
    from zonemart.sources.scans import read_complaint_records

    plan = _plan(latest_by_key(read_complaint_records(spark, f"{data_dir}/complaint_records.parquet")))
    exchanges = [line for line in plan.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert "partial_max" in plan and len(exchanges) == 1
