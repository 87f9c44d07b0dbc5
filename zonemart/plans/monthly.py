"""The monthly production run: land a month of trips, then rebuild every table under its name."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart import config, schemas
from zonemart.functions.time import in_range
from zonemart.operators import aggregates as agg
from zonemart.operators.joins import enrich_zones
from zonemart.plans import marts
from zonemart.session import new_run_dir
from zonemart.sources import landing, scans, sinks
from zonemart.sources.store import TableStore

RUN_MONTHS = ("2023-10", "2023-11", "2023-12")
GOLD = "gold_hourly_features"
TABLES = (
    "silver_taxi_hourly", "silver_311_hourly", "silver_311_borough_hourly", "silver_zone_lookup",
    "silver_taxi_hourly_enriched", "silver_weather_hourly", GOLD,
)


class MissingMonthError(RuntimeError):
    """The trip file of a requested month has no rows."""


def replace_silver(tables: TableStore, inputs: marts.MartInputs) -> None:
    """Replace the six silver tables; later ones are computed from the earlier ones as written."""
    trips = tables.replace("silver_taxi_hourly", marts.taxi_hourly(inputs.trips))
    complaints = tables.replace("silver_311_hourly", agg.complaints_hourly(marts.themed_complaints(inputs.complaints)))
    tables.replace("silver_311_borough_hourly", agg.complaints_borough_hourly(complaints))
    zones = tables.replace("silver_zone_lookup", inputs.zones)
    tables.replace("silver_taxi_hourly_enriched", enrich_zones(trips, zones))
    tables.replace("silver_weather_hourly", inputs.weather)


def replace_gold(tables: TableStore, start: str = config.MART_START, end: str = config.MART_END) -> DataFrame:
    """Replace the extended mart, computed from the silver tables of the store alone."""
    trips = tables.read("silver_taxi_hourly_enriched").where(in_range("pickup_hour", start, end))
    boroughs = tables.read("silver_311_borough_hourly").where(in_range("complaint_hour", start, end))
    by_borough = (
        boroughs.where("borough is not null")
        .groupBy(F.col("complaint_hour").alias("hour"), F.upper("borough").alias("borough_key"))
        .agg(F.sum("borough_complaints_total").alias("complaints"))
    )
    weather = agg.weather_hourly(tables.read("silver_weather_hourly"))
    gold = marts.add_lags(marts.gold_extended_base(trips, by_borough, weather))
    return tables.replace(GOLD, gold.select(*marts.GOLD_EXTENDED_COLUMNS))


def run_month(tables: TableStore, trips: DataFrame, inputs: marts.MartInputs, month: str) -> DataFrame:
    """Land one month's file of trips (raw rows with source_month), rebuild all tables and report them.

    The raw store keeps each month once: a month that is already there is not landed again. The
    seven tables are computed from the whole store and replace the earlier ones, so running a
    month again leaves them as they were. The mart is also exported as CSV with a header. Fails
    if the month's file has no rows or another input is missing.

    Returns (run_month, table_name, row_count, trips): trips adds up that column of the table, 0
    without rows, and is NULL for a table without it.
    """
    spark = tables.spark
    raw = f"{tables.root}/raw"
    (landed,) = landing.land_trip_months(spark, trips, raw, [month]).collect()
    if landed["status"] == "failed":
        raise MissingMonthError(f"the trip file of {month} has no rows")
    stored = spark.read.schema(schemas.TRIP_RECORD_SCHEMA).parquet(f"{raw}/trips")
    replace_silver(tables, replace(inputs, trips=stored.select(*schemas.TRIP_COLUMNS)))
    sinks.export_csv(replace_gold(tables), f"{tables.root}/{GOLD}_csv")

    reports = []
    for name in TABLES:
        table = tables.read(name)
        total = F.coalesce(F.sum("trips"), F.lit(0)) if "trips" in table.columns else F.lit(None)
        counted = table.agg(F.count("*").alias("row_count"), total.cast("long").alias("trips"))
        reports.append(counted.select(F.lit(month).alias("run_month"), F.lit(name).alias("table_name"), "row_count", "trips"))
    return spark.createDataFrame(reduce(DataFrame.unionByName, reports).collect(), "run_month string, table_name string, row_count long, trips long")


def monthly_mart_run(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run the last three months of 2023 one after the other and report the tables after each.

    The tables are kept below store_dir, where a later run continues; without it, in a new folder.
    """
    tables = TableStore(spark, store_dir or new_run_dir(spark, "monthly_mart_run"))
    trips = scans.read_table(spark, scans.table_path(data_dir, "trip_records"), schemas.TRIP_RECORD_SCHEMA)
    inputs = marts.load_inputs(spark, data_dir)
    return reduce(DataFrame.unionByName, [run_month(tables, trips, inputs, month) for month in RUN_MONTHS])
