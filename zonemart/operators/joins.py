"""Left outer equi-joins that keep every zone-hour of the trip side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart.functions.values import flag_at_least


def enrich_zones(trips_hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Add borough, zone name and service zone by zone_id; unknown and NULL zones stay with NULLs."""
    z = zones.select(F.col("zone_id").alias("lookup_zone_id"), "borough", "zone_name", "service_zone")
    joined = trips_hourly.join(z, trips_hourly["zone_id"] == z["lookup_zone_id"], "left")
    return joined.select(
        "pickup_hour", "zone_id", "borough", "zone_name", "service_zone",
        "trips", "avg_trip_distance", "avg_total_amount", "revenue",
    )


def join_city_complaints(trips_hourly: DataFrame, city: DataFrame) -> DataFrame:
    """Give every zone-hour the citywide complaint figure of its hour, or 0."""
    c = city.select(F.col("hour").alias("city_hour"), "complaints_total")
    joined = trips_hourly.join(c, trips_hourly["pickup_hour"] == c["city_hour"], "left")
    return joined.select(
        F.col("pickup_hour").alias("hour"),
        "zone_id", "trips", "avg_trip_distance", "avg_total_amount", "revenue",
        F.coalesce("complaints_total", F.lit(0)).cast("bigint").alias("complaints_total"),
    )


def join_borough_complaints(df: DataFrame, by_borough_key: DataFrame) -> DataFrame:
    """Add borough_complaints_total by hour and case-insensitive borough; no match or NULL gives 0.

    by_borough_key holds (hour, borough_key, complaints) with one row per key,
    as built by complaints_by_hour_and_borough_key.
    """
    c = by_borough_key.select(
        F.col("hour").alias("c_hour"), F.col("borough_key").alias("c_key"), "complaints"
    )
    cond = (df["hour"] == c["c_hour"]) & (F.upper(df["borough"]) == c["c_key"])
    joined = df.join(c, cond, "left")
    return joined.select(
        *[df[col] for col in df.columns],
        F.coalesce(c["complaints"], F.lit(0)).cast("bigint").alias("borough_complaints_total"),
    )


def join_weather(df: DataFrame, weather_by_hour: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Add the citywide weather of the exact hour; missing weather reads as 0.0 and dry."""
    w = weather_by_hour.select(
        F.col("hour").alias("w_hour"),
        F.col("temp_c").alias("w_temp_c"),
        F.col("precip_mm").alias("w_precip_mm"),
        F.col("snow_mm").alias("w_snow_mm"),
    )
    joined = df.join(w, df["hour"] == w["w_hour"], "left")
    return joined.select(
        *[joined[c] for c in df.columns],
        F.coalesce("w_temp_c", F.lit(0.0)).alias("temp_c"),
        F.coalesce("w_precip_mm", F.lit(0.0)).alias("precip_mm"),
        F.coalesce("w_snow_mm", F.lit(0.0)).alias("snow_mm"),
        flag_at_least("w_precip_mm", threshold).alias("is_rain"),
        flag_at_least("w_snow_mm", threshold).alias("is_snow"),
    )
