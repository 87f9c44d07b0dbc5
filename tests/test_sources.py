"""Source helpers: JSON page files, period landing, unions of differently typed periods."""

from __future__ import annotations

import json
import os

from pyspark.sql import types as T

from zonemart.sources import complaint_pages, landing, scans


def test_read_complaint_json_files(spark, scratch):
    # Request objects made up for the test; one lacks keys, one has an extra key.
    pull = [
        {"unique_key": "1", "created_date": "2023-10-01T22:00:00.000", "complaint_type": "Noise"},
        {"unique_key": "2", "borough": "QUEENS", "resolution_description": "closed"},
    ]
    os.makedirs(f"{scratch}/pulls")
    with open(f"{scratch}/pulls/311_night_2023-10-01_to_2023-11-01.json", "w") as f:
        json.dump(pull, f)
    rows = {r["unique_key"]: r for r in complaint_pages.read_complaint_json_files(spark, f"{scratch}/pulls").collect()}
    assert rows["1"]["complaint_type"] == "Noise" and rows["1"]["borough"] is None
    assert rows["2"]["borough"] == "QUEENS" and "resolution_description" not in rows["2"].asDict()


def test_land_period_replaces_a_rerun_and_skips_empty(spark, scratch):
    dest = f"{scratch}/landed"
    a = spark.createDataFrame([(1,), (2,)], "x int")
    assert landing.land_period(a, dest, "2023-10-01", "2023-11-01")
    assert landing.land_period(a, dest, "2023-10-01", "2023-11-01")
    assert spark.read.parquet(dest).count() == 2
    assert not landing.land_period(a.limit(0), dest, "2023-11-01", "2023-12-01")
    assert sorted(n for n in os.listdir(dest) if n.startswith("period=")) == ["period=2023-10-01_to_2023-11-01"]


def test_union_periods_widens_and_fills(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.DoubleType()),
                           T.StructField("note", T.StringType())])
    a = spark.createDataFrame([(1, 1.5)], "id int, v double")
    b = spark.createDataFrame([(2, 2.5, "x"), (2, 2.5, "x")], "id long, v double, note string")
    out = scans.union_periods([a, b], schema)
    assert out.schema == schema
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1.5, None), (2, 2.5, "x"), (2, 2.5, "x")]


def test_scan_weather_reads_nanosecond_files(spark, scratch):
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Hourly weather made up for the test, written with nanosecond timestamps as pandas does.
    pdf = pd.DataFrame({
        "time": pd.to_datetime(["2023-10-01T00:00", "2023-10-01T01:00", "1969-12-31T23:30"]),
        "temperature_2m": [10.5, None, 1.0],
        "precipitation": [0.0, 0.2, None],
        "snowfall": [0.0, 0.0, 0.0],
        "weathercode": pd.array([1, 2, 3], dtype="int32"),
    })
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    assert table.schema.field("time").type == pa.timestamp("ns")
    pq.write_table(table, f"{scratch}/weather_2023-10-01_2023-10-02.parquet", coerce_timestamps=None, version="2.6")
    got = scans.scan_weather(spark, f"{scratch}/weather_2023-10-01_2023-10-02.parquet", nanos=True)
    rows = sorted(got.collect(), key=lambda r: r["weather_hour"])
    import datetime as dt

    assert [r["weather_hour"] for r in rows] == [
        dt.datetime(1969, 12, 31, 23, 30), dt.datetime(2023, 10, 1, 0, 0), dt.datetime(2023, 10, 1, 1, 0)
    ]
    assert rows[2]["temp_c"] is None and rows[2]["precip_mm"] == 0.2 and rows[1]["weather_code"] == 1


def test_export_csv_text_format(spark, scratch):
    import datetime as dt
    import glob

    from zonemart.sources import sinks

    # Values made up for the test: a comma, a quote, an empty string and a NULL.
    df = spark.createDataFrame(
        [(dt.datetime(2023, 10, 1, 22, 0), 'Zone, "North"', None, 1.5, "")],
        "hour timestamp_ntz, zone_name string, borough string, revenue double, note string",
    )
    sinks.export_csv(df, f"{scratch}/out")
    data = []
    for f in sorted(glob.glob(f"{scratch}/out/part-*.csv")):
        lines = open(f).read().splitlines()
        assert lines[0] == "hour,zone_name,borough,revenue,note"
        data += lines[1:]
    assert data == ['2023-10-01 22:00:00,"Zone, ""North""",,1.5,""']
    back = sinks.read_csv(spark, f"{scratch}/out", df.schema).first()
    assert back["zone_name"] == 'Zone, "North"' and back["borough"] is None
    assert back["hour"] == dt.datetime(2023, 10, 1, 22, 0) and back["revenue"] == 1.5


def test_scan_zone_lookup_csv(spark, scratch):
    # A zone lookup made up for the test.
    with open(f"{scratch}/zones.csv", "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n1,"Northgate","Quarry Wharf",\n265,,"Outside",\n')
    rows = sorted(tuple(r) for r in scans.scan_zone_lookup_csv(spark, f"{scratch}/zones.csv").collect())
    assert rows == [(1, "Northgate", "Quarry Wharf", None), (265, None, "Outside", None)]
