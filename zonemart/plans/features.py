"""Feature tables derived from the marts: calendar flags, dense panels and weather per hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import calendar_columns, flag, ntz
from zonemart.functions.values import flag_at_least


def _hours_between(start: str, end: str) -> int:
    s = dt.datetime.fromisoformat(start)
    e = dt.datetime.fromisoformat(end)
    return int((e - s).total_seconds() // 3600)


def hour_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every wall-clock hour in [start, end), generated in parallel from a range."""
    n = _hours_between(start, end)
    return spark.range(n).select(F.timestamp_add("HOUR", F.col("id"), ntz(start)).alias("hour"))


def calendar_features(hours: DataFrame, column: str = "hour") -> DataFrame:
    """Time-of-day, weekday and event flags for each row's hour."""
    return hours.select(F.col(column).alias("hour"), *calendar_columns(F.col(column)))


def model_inputs_extended(gold: DataFrame) -> DataFrame:
    """Extended mart without its weather columns, plus the calendar features of the hour."""
    return time_parts(select_model_inputs(gold, "extended"), "extended")


def add_basic_time_features(gold: DataFrame) -> DataFrame:
    """hour_of_day, day_of_week (Monday 0) and is_weekend of the basic models."""
    dow = F.weekday("hour")
    return gold.select(
        "*",
        F.hour("hour").alias("hour_of_day"),
        dow.alias("day_of_week"),
        flag(dow >= 5).alias("is_weekend"),
    )


BASIC_MODEL_COLUMNS = (
    "hour", "zone_id", "trips", "avg_trip_distance", "avg_total_amount", "revenue", "complaints_total",
)
EXTENDED_MODEL_COLUMNS = (
    "hour", "zone_id", "borough", "zone_name", "service_zone", "trips", "avg_trip_distance",
    "avg_total_amount", "revenue", "borough_complaints_total", "borough_trips_total",
    "complaints_per_100_trips", "lag1_trips", "lag1_borough_complaints_total",
)


def select_model_inputs(gold: DataFrame, variant: str) -> DataFrame:
    """The mart columns the models read: 7 for the basic mart, 14 for the extended one
    (the extended models never see the weather columns)."""
    cols = {"basic": BASIC_MODEL_COLUMNS, "extended": EXTENDED_MODEL_COLUMNS}[variant]
    return gold.select(*cols)


def time_parts(df: DataFrame, variant: str) -> DataFrame:
    """Time features of the models: three for the basic variant, all calendar flags for the extended one."""
    if variant == "basic":
        return add_basic_time_features(df)
    if variant == "extended":
        return df.select("*", *calendar_columns(F.col("hour")))
    raise ValueError(f"unknown variant {variant!r}")


def weather_features(
    spark: SparkSession,
    weather_by_hour: DataFrame,
    start: str = config.MART_START,
    end: str = config.MART_END,
    threshold: float = config.WEATHER_THRESHOLD,
) -> DataFrame:
    """One row per hour of [start, end) with averaged weather, 0.0 and dry when absent."""
    spine = hour_spine(spark, start, end)
    w = weather_by_hour.select(
        F.col("hour").alias("w_hour"),
        F.col("temp_c").alias("w_temp"),
        F.col("precip_mm").alias("w_precip"),
        F.col("snow_mm").alias("w_snow"),
    )
    j = spine.join(w, spine["hour"] == w["w_hour"], "left")
    return j.select(
        "hour",
        flag(F.col("w_hour").isNotNull()).alias("has_weather"),
        F.coalesce("w_temp", F.lit(0.0)).alias("temp_c"),
        F.coalesce("w_precip", F.lit(0.0)).alias("precip_mm"),
        F.coalesce("w_snow", F.lit(0.0)).alias("snow_mm"),
        flag_at_least("w_precip", threshold).alias("is_rain"),
        flag_at_least("w_snow", threshold).alias("is_snow"),
    )


def gap_filled_zone_panel(
    gold: DataFrame, start: str = config.MART_START, end: str = config.MART_END
) -> DataFrame:
    """Dense zone-by-hour panel with zero-filled trips and calendar-hour lags (1 and 24 hours).

    Each zone's hours come from a generated sequence, so no cross join is
    built; the observed rows are unioned in and one window per zone keeps the
    observed row of an hour and computes the lags, with a single shuffle.
    """
    last = ntz(start)
    n = _hours_between(start, end)
    zones = gold.where(F.col("zone_id").isNotNull()).select("zone_id").distinct()
    spine = zones.select(
        "zone_id",
        F.explode(
            F.sequence(F.lit(0), F.lit(n - 1))
        ).alias("offset"),
    ).select(
        "zone_id",
        F.timestamp_add("HOUR", F.col("offset"), last).alias("hour"),
        F.lit(0).cast("bigint").alias("trips"),
        F.lit(0.0).alias("revenue"),
        F.lit(1).alias("filled"),
    )
    observed = gold.where(F.col("zone_id").isNotNull()).select(
        "zone_id", "hour", F.col("trips").cast("bigint").alias("trips"), "revenue", F.lit(0).alias("filled")
    )
    both = spine.unionByName(observed)
    w = Window.partitionBy("zone_id").orderBy("hour", "filled")
    first_of_hour = F.coalesce(F.lag("hour").over(w) != F.col("hour"), F.lit(True))
    dense = both.where(F.col("hour") < ntz(end)).withColumn("keep", first_of_hour).where("keep")
    wl = Window.partitionBy("zone_id").orderBy("hour")
    return dense.select(
        "zone_id",
        "hour",
        "trips",
        "revenue",
        F.lag("trips", 1).over(wl).alias("lag1_trips"),
        F.lag("trips", 24).over(wl).alias("lag24_trips"),
    )


__all__ = [
    "hour_spine", "calendar_features", "model_inputs_extended",
    "add_basic_time_features", "weather_features", "gap_filled_zone_panel", "select_model_inputs", "time_parts",
]
