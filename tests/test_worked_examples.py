"""Small hand-built inputs with expected outputs worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zonemart import schemas
from zonemart.functions.time import calendar_columns
from zonemart.operators.quality import QualityGateError, check_keys_not_null, enforce, gate_report
from zonemart.plans import marts

T = dt.datetime.fromisoformat


@pytest.fixture()
def mart_inputs(spark):
    # Trips, complaints, zones and weather made up for the test.
    trips = [
        (T("2023-09-30 23:50:00"), 1, 1.0, 10.0),   # before the range; must not feed the lag
        (T("2023-10-31 22:05:00"), 1, 2.0, 10.0),
        (T("2023-10-31 22:59:59"), 1, 4.0, 30.0),   # same hour bucket
        (T("2023-10-31 22:10:00"), 2, 1.0, 8.0),
        (T("2023-10-31 22:15:00"), 2, 0.0, 9.0),    # zero distance: dropped
        (T("2023-10-31 22:20:00"), 3, 5.0, -5.0),   # refund: dropped
        (T("2023-10-31 22:30:00"), 99, 3.0, 12.0),  # zone missing from the lookup
        (T("2023-11-01 01:00:00"), 1, 1.0, 6.0),
        (T("2023-11-01 01:30:00"), 2, 2.0, 14.0),
        (T("2024-01-01 00:00:00"), 3, 1.0, 7.0),    # on the exclusive end
        (T("2023-10-31 22:40:00"), 2, float("nan"), 8.0),  # NaN distance: dropped
        (T("2023-10-31 22:41:00"), None, 1.0, None),       # NULL zone and amount: dropped
    ]
    trip_df = spark.createDataFrame(
        [(p, p, z, z, 1.0, d, a, a) for p, z, d, a in trips], schemas.TRIP_SCHEMA
    )
    complaint_rows = (
        [("1", "2023-10-31T22:01:00.000", "MANHATTAN", "10001", "Noise - Residential")] * 2
        + [
            ("2", "2023-10-31T22:02:00", "MANHATTAN", None, "Disorderly Youth"),
            ("3", "2023-10-31T22:03:00.000", "QUEENS", "11101", "Noise - Street"),
            ("4", "2023-10-31T22:04:00.000", "MANHATTAN", "10001", "Illegal Parking"),
            ("5", "2023-10-31T22:05:00.000", None, None, "LOUD MUSIC/PARTY"),
        ]
    )
    complaints = spark.createDataFrame(
        [(k, c, None, t, None, None, b, z, None, None, None, "f") for k, c, b, z, t in complaint_rows],
        schemas.COMPLAINT_RECORD_SCHEMA,
    )
    zones = spark.createDataFrame(
        [(1, "Manhattan", "A", "core"), (2, "Manhattan", "B", None), (3, "Queens", "C", "outer")],
        "zone_id int, borough string, zone_name string, service_zone string",
    )
    weather = spark.createDataFrame(
        [(T("2023-10-31 22:00:00"), 10.0, 0.0, 0.0, 1), (T("2023-10-31 22:00:00"), 12.0, 0.2, 0.0, 2),
         (T("2023-10-31 22:30:00"), None, None, None, 3)],
        "weather_hour timestamp_ntz, temp_c double, precip_mm double, snow_mm double, weather_code int",
    )
    return marts.MartInputs(trip_df, complaints, zones, weather)


def test_gold_extended_example(spark, mart_inputs):
    rows = marts.gold_extended(mart_inputs).orderBy("hour", F.col("zone_id").asc_nulls_first()).collect()
    got = [
        (r["hour"], r["zone_id"], r["trips"], r["avg_trip_distance"], r["revenue"], r["borough_complaints_total"],
         r["borough_trips_total"], r["complaints_per_100_trips"], r["temp_c"], r["is_rain"], r["lag1_trips"],
         r["lag1_borough_complaints_total"])
        for r in rows
    ]
    h1, h2 = T("2023-10-31 22:00:00"), T("2023-11-01 01:00:00")
    assert got == [
        (h1, 1, 2, 3.0, 40.0, 3, 3, 100.0, 11.0, 1, None, None),
        (h1, 2, 1, 1.0, 8.0, 3, 3, 100.0, 11.0, 1, None, 3),
        (h1, 99, 1, 3.0, 12.0, 0, 0, None, 11.0, 1, None, None),
        (h2, 1, 1, 1.0, 6.0, 0, 2, 0.0, 0.0, 0, 2, 3),
        (h2, 2, 1, 2.0, 14.0, 0, 2, 0.0, 0.0, 0, 1, 0),
    ]


def test_borough_lag_by_hour_example(spark, mart_inputs):
    gold = marts.gold_extended(mart_inputs, borough_lag_mode="hour")
    got = [r["lag1_borough_complaints_total"] for r in gold.orderBy("hour", "zone_id").collect()]
    assert got == [None, None, None, 3, 3]


def test_gold_basic_example(spark, mart_inputs):
    rows = marts.gold_basic_from_inputs(mart_inputs).orderBy("hour", "zone_id").collect()
    assert len(rows) == 7
    by_hour = {(r["hour"], r["zone_id"]): r["complaints_total"] for r in rows}
    # Three (borough, ZIP, type) groups of themed complaints at 22:00 plus the NULL-borough group.
    assert by_hour[(T("2023-10-31 22:00:00"), 1)] == 4
    assert by_hour[(T("2023-11-01 01:00:00"), 1)] == 0


def test_calendar_example(spark):
    cases = {
        "2023-10-06 17:00:00": (4, set()),
        "2023-10-06 18:00:00": (4, {"is_friday_night"}),
        "2023-10-07 03:00:00": (5, {"is_weekend", "is_night", "is_friday_night"}),
        "2023-10-07 04:00:00": (5, {"is_weekend", "is_night"}),
        "2023-10-09 06:00:00": (0, {"is_holiday"}),
        "2023-10-31 20:00:00": (1, {"is_night", "is_halloween"}),
        "2023-11-01 03:00:00": (2, {"is_night", "is_halloween", "is_payday_window"}),
        "2023-12-31 18:00:00": (6, {"is_weekend", "is_nye"}),
        "2024-01-01 03:00:00": (0, {"is_night", "is_nye", "is_payday_window"}),
    }
    df = spark.createDataFrame([(k,) for k in cases], "h string").select(F.col("h").cast("timestamp_ntz").alias("hour"))
    flags = ["is_weekend", "is_night", "is_friday_night", "is_holiday", "is_nye", "is_halloween", "is_payday_window"]
    for r in df.select("hour", *calendar_columns("hour")).collect():
        dow, on = cases[r["hour"].strftime("%Y-%m-%d %H:%M:%S")]
        assert r["day_of_week"] == dow
        assert {f for f in flags if r[f] == 1} == on
        assert r["holiday_name"] == ("Columbus Day / Indigenous Peoples Day" if "is_holiday" in on else "")


def test_quality_gate_failures(spark):
    empty = spark.createDataFrame([], "hour timestamp_ntz, zone_id int, trips bigint, revenue double, complaints_total bigint")
    report = {r["column_name"]: r for r in gate_report(empty, ["trips", "revenue", "complaints_total"], ["hour", "zone_id"]).collect()}
    assert not report["trips"]["passed"] and report["hour"]["passed"]
    bad = spark.createDataFrame(
        [(T("2023-10-01 00:00:00"), None, 1, -2.0, 0)],
        "hour timestamp_ntz, zone_id int, trips bigint, revenue double, complaints_total bigint",
    )
    with pytest.raises(QualityGateError, match="revenue.*zone_id|zone_id.*revenue"):
        enforce(gate_report(bad, ["trips", "revenue", "complaints_total"], ["hour", "zone_id"]))
    keys = {r["column_name"]: r["null_rows"] for r in check_keys_not_null(bad, ["hour", "zone_id"]).collect()}
    assert keys == {"hour": 0, "zone_id": 1}


def test_unparseable_created_date_fails(spark):
    # A corrupted timestamp, made up for the test.
    bad = spark.createDataFrame(
        [("1", "not a time", None, "Noise", None, None, "QUEENS", None, None, None, None, "f")],
        schemas.COMPLAINT_RECORD_SCHEMA,
    )
    from zonemart.sources.scans import type_complaints

    with pytest.raises(Exception, match="unparseable created_date"):
        type_complaints(bad).collect()


def test_missing_input_fails(spark, scratch):
    from zonemart.sources.scans import scan_trips

    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        scan_trips(spark, f"{scratch}/no_such_table.parquet").collect()
