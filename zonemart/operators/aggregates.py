"""Hourly aggregates of trips, complaints and weather.

Every aggregate is a hash aggregation with a partial (map-side) step, so a hot
zone or borough is reduced inside each input task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart.functions.time import hour_bucket


def trips_hourly(valid_trips: DataFrame) -> DataFrame:
    """Trips, mean distance, mean amount and revenue per (pickup hour, pickup zone)."""
    return (
        valid_trips.groupBy(
            hour_bucket("tpep_pickup_datetime").alias("pickup_hour"),
            F.col("PULocationID").alias("zone_id"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.avg("total_amount").alias("avg_total_amount"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def trips_hourly_partials(valid_trips: DataFrame, *also_by: str) -> DataFrame:
    """Additive zone-hour sums (count, distance sum, amount sum) that can be merged later."""
    return valid_trips.groupBy(
        *also_by,
        hour_bucket("tpep_pickup_datetime").alias("pickup_hour"),
        F.col("PULocationID").alias("zone_id"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("sum_trip_distance"),
        F.sum("total_amount").alias("revenue"),
    )


def merge_trips_partials(partials: DataFrame) -> DataFrame:
    """Add up zone-hour sums that were kept apart."""
    sums = [F.sum(c).alias(c) for c in ("trips", "sum_trip_distance", "revenue")]
    return partials.groupBy("pickup_hour", "zone_id").agg(*sums)


def finish_trips_partials(partials: DataFrame) -> DataFrame:
    """Turn merged zone-hour sums into the hourly trip table."""
    return partials.select(
        "pickup_hour",
        "zone_id",
        F.col("trips"),
        (F.col("sum_trip_distance") / F.col("trips")).alias("avg_trip_distance"),
        (F.col("revenue") / F.col("trips")).alias("avg_total_amount"),
        F.col("revenue"),
    )


def complaints_hourly(themed: DataFrame) -> DataFrame:
    """Complaints per (hour, borough, ZIP, type) as spelled; created_date must be a timestamp."""
    return themed.groupBy(
        hour_bucket("created_date").alias("complaint_hour"),
        "borough",
        "incident_zip",
        "complaint_type",
    ).agg(F.count(F.lit(1)).alias("complaints"))


def complaints_borough_hourly(hourly: DataFrame) -> DataFrame:
    """Sum of the hourly complaint groups per (hour, borough as spelled)."""
    return hourly.groupBy("complaint_hour", "borough").agg(
        F.sum("complaints").cast("bigint").alias("borough_complaints_total")
    )


def complaints_by_hour_and_borough_key(themed: DataFrame) -> DataFrame:
    """Themed complaints per (hour, upper-cased borough), counted straight from the records.

    Spellings of one borough that differ only in case add up, so that a later
    case-insensitive join finds a single row. NULL boroughs are dropped: they
    never match a zone-hour.
    """
    return (
        themed.where(F.col("borough").isNotNull())
        .groupBy(
            hour_bucket("created_date").alias("hour"),
            F.upper("borough").alias("borough_key"),
        )
        .agg(F.count(F.lit(1)).alias("complaints"))
    )


def complaints_city_hourly(hourly: DataFrame, measure: str = "groups") -> DataFrame:
    """Citywide complaint measure per hour.

    measure='groups' counts the (borough, ZIP, type) groups of the hour, the
    measure of the basic mart; measure='complaints' sums the complaints.
    """
    if measure == "groups":
        value = F.count(F.lit(1))
    elif measure == "complaints":
        value = F.sum("complaints")
    else:
        raise ValueError(f"unknown measure {measure!r}")
    return hourly.groupBy(F.col("complaint_hour").alias("hour")).agg(
        value.cast("bigint").alias("complaints_total")
    )


def trips_borough_hourly(enriched: DataFrame) -> DataFrame:
    """Sum of trips per (pickup hour, upper-cased borough); NULL boroughs form one group."""
    return enriched.groupBy("pickup_hour", F.upper("borough").alias("borough")).agg(
        F.sum("trips").cast("bigint").alias("borough_trips_total")
    )


def weather_hourly(weather: DataFrame) -> DataFrame:
    """One row per exact observation time, averaging repeated observations."""
    return weather.groupBy(F.col("weather_hour").alias("hour")).agg(
        F.avg("temp_c").alias("temp_c"),
        F.avg("precip_mm").alias("precip_mm"),
        F.avg("snow_mm").alias("snow_mm"),
    )


def unknown_zone_trips(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips whose pickup zone is absent from the lookup, per zone id.

    Trips are reduced to one row per pickup zone id before the anti join, so
    the join only sees a few hundred rows whatever the trip volume.
    """
    per_zone = valid_trips.groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )
    known = zones.select(F.col("zone_id").alias("known_zone_id"))
    return per_zone.join(known, per_zone["zone_id"] == known["known_zone_id"], "left_anti")
