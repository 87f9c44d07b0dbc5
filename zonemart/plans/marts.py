"""Silver and gold marts composed from the operators.

The basic mart joins hourly zone trips to a citywide complaint measure. The
extended mart restricts to a date range and adds zone names, borough complaint
and trip totals, the complaint rate, weather and lag features.

Every fact input is reduced to zone-hour or borough-hour grain before any
join, so the joins and windows see rows that grow with zones and hours, not
with trips or complaints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import in_range
from zonemart.functions.values import per_100
from zonemart.operators import aggregates as agg
from zonemart.operators.filters import filter_complaint_keywords, filter_valid_trips
from zonemart.operators.joins import (
    enrich_zones,
    join_borough_complaints,
    join_city_complaints,
    join_weather,
)
from zonemart.operators.windows import borough_trips_total, lag_borough_complaints, lag_zone_trips
from zonemart.session import cut_lineage
from zonemart.sources import scans

GOLD_BASIC_COLUMNS = (
    "hour", "zone_id", "trips", "avg_trip_distance", "avg_total_amount", "revenue", "complaints_total",
)
GOLD_EXTENDED_SCHEMA = (
    "hour timestamp_ntz, zone_id int, borough string, zone_name string, service_zone string, trips bigint, "
    "avg_trip_distance double, avg_total_amount double, revenue double, borough_complaints_total bigint, "
    "borough_trips_total bigint, complaints_per_100_trips double, temp_c double, precip_mm double, snow_mm double, "
    "is_rain int, is_snow int, lag1_trips bigint, lag1_borough_complaints_total bigint"
)
GOLD_EXTENDED_COLUMNS = tuple(column.split()[0] for column in GOLD_EXTENDED_SCHEMA.split(", "))
WEATHER_COLUMNS = ("temp_c", "precip_mm", "snow_mm", "is_rain", "is_snow")


@dataclass
class MartInputs:
    """Raw inputs of the marts as lazy scans."""

    trips: DataFrame        # eight trip columns as stored (read_trips)
    complaints: DataFrame   # twelve complaint text columns
    zones: DataFrame | None = None    # scan_zone_lookup
    weather: DataFrame | None = None  # scan_weather


def load_inputs(spark: SparkSession, data_dir: str, extended: bool = True) -> MartInputs:
    return MartInputs(
        trips=scans.read_trips(spark, scans.table_path(data_dir, "trip_records")),
        complaints=scans.read_complaint_records(spark, scans.table_path(data_dir, "complaint_records")),
        zones=scans.scan_zone_lookup(spark, scans.table_path(data_dir, "zone_lookup")) if extended else None,
        weather=scans.scan_weather(spark, scans.table_path(data_dir, "weather_obs")) if extended else None,
    )


def themed_complaints(records: DataFrame) -> DataFrame:
    """Keyword-matching complaints with created_date typed strictly."""
    return scans.type_complaints(filter_complaint_keywords(records))


def taxi_hourly(trips: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Hourly zone trips from raw trips, optionally for a date range.

    The range is applied to the pickup timestamp itself, where the Parquet
    reader can skip row groups; with whole-day bounds that selects exactly the
    pickup hours in range.
    """
    if start is not None:
        trips = trips.where(in_range("tpep_pickup_datetime", start, end))
    return agg.trips_hourly(filter_valid_trips(trips))


def gold_basic(taxi_hourly_df: DataFrame, complaints_hourly_df: DataFrame) -> DataFrame:
    """Basic mart: every zone-hour with the number of complaint groups of its hour, or 0."""
    city = agg.complaints_city_hourly(complaints_hourly_df, measure="groups")
    return join_city_complaints(taxi_hourly_df, city).select(*GOLD_BASIC_COLUMNS)


def gold_basic_from_inputs(inputs: MartInputs) -> DataFrame:
    return gold_basic(
        taxi_hourly(inputs.trips), agg.complaints_hourly(themed_complaints(inputs.complaints))
    )


def gold_extended_base(
    enriched: DataFrame,
    complaints_by_key: DataFrame,
    weather_by_hour: DataFrame,
    threshold: float = config.WEATHER_THRESHOLD,
) -> DataFrame:
    """Extended mart columns before the lags, from in-range enriched zone-hours."""
    base = enriched.withColumnRenamed("pickup_hour", "hour")
    g = join_borough_complaints(base, complaints_by_key)
    g = borough_trips_total(g)
    g = g.withColumn(
        "complaints_per_100_trips", per_100("borough_complaints_total", "borough_trips_total")
    )
    return join_weather(g, weather_by_hour, threshold)


def add_lags(g: DataFrame, borough_lag_mode: str = "row", materialize: bool = True) -> DataFrame:
    """Add lag1_trips and lag1_borough_complaints_total.

    The borough lag joins a borough-hour summary back to the rows; the rows
    are checkpointed first so that the trip and complaint scans run once.
    """
    g = lag_zone_trips(g)
    if materialize:
        g = cut_lineage(g)
    return lag_borough_complaints(g, mode=borough_lag_mode)


def gold_extended(
    inputs: MartInputs,
    start: str = config.MART_START,
    end: str = config.MART_END,
    borough_lag_mode: str = "row",
) -> DataFrame:
    """Extended hour-by-zone mart for [start, end)."""
    enriched = enrich_zones(taxi_hourly(inputs.trips, start, end), inputs.zones)
    themed = themed_complaints(inputs.complaints).where(in_range("created_date", start, end))
    by_key = agg.complaints_by_hour_and_borough_key(themed)
    base = gold_extended_base(enriched, by_key, agg.weather_hourly(inputs.weather))
    return add_lags(base, borough_lag_mode).select(*GOLD_EXTENDED_COLUMNS)


def complaint_rate_borough_hourly(
    inputs: MartInputs, start: str = config.MART_START, end: str = config.MART_END
) -> DataFrame:
    """Themed complaints per 100 valid trips for each (hour, upper-cased borough) in range."""
    enriched = enrich_zones(taxi_hourly(inputs.trips, start, end), inputs.zones)
    trips = agg.trips_borough_hourly(enriched).where(F.col("borough").isNotNull())
    themed = themed_complaints(inputs.complaints).where(in_range("created_date", start, end))
    c = agg.complaints_by_hour_and_borough_key(themed)
    joined = trips.join(
        c, (trips["pickup_hour"] == c["hour"]) & (trips["borough"] == c["borough_key"]), "left"
    )
    complaints = F.coalesce(c["complaints"], F.lit(0)).cast("bigint")
    return joined.select(
        trips["pickup_hour"].alias("hour"),
        trips["borough"],
        trips["borough_trips_total"].alias("trips"),
        complaints.alias("complaints"),
        per_100(complaints, trips["borough_trips_total"]).alias("complaints_per_100_trips"),
    )
