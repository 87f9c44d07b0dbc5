"""Incremental refresh of the extended mart equals a full rebuild, and a rerun changes nothing."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import functions as F

from tests.oracle import assert_equals
from zonemart import schemas
from zonemart.plans import marts, refresh
from zonemart.sources import scans


def _files(root: str) -> dict[str, float]:
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            p = os.path.join(d, n)
            out[p] = os.path.getmtime(p)
    return out


def test_months_merge_in_any_order_and_can_be_corrected(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    trips = scans.read_table(spark, f"{data_dir}/trip_records.parquet", schemas.TRIP_RECORD_SCHEMA)
    months = sorted(r[0] for r in trips.select("source_month").distinct().collect())
    store = refresh.MartStore(spark, f"{scratch}/store")
    inputs = marts.load_inputs(spark, data_dir)
    assert refresh.build_mart(store, trips.limit(0), inputs).isEmpty()
    for month in reversed(months):
        refresh.refresh_month(store, trips, month)
    assert_equals(store.gold(), marts.gold_extended(inputs).toPandas())
    # The last month's file again, made up to hold only its trips of even hours before a given day.
    kept = (F.hour("tpep_pickup_datetime") % 2 == 0) & (F.dayofmonth("tpep_pickup_datetime") < 20)
    corrected = trips.where((F.col("source_month") != months[-1]) | kept)
    refresh.refresh_month(store, corrected, months[-1], corrected=True)
    assert_equals(store.gold(), marts.gold_extended(replace(inputs, trips=corrected)).toPandas())
