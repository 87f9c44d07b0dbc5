"""Forecast each zone's trips in the next hour from what is known when the current hour ends."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import calendar_columns, ntz
from zonemart.ml import models
from zonemart.operators import aggregates as agg
from zonemart.plans import features, mart_jobs, marts
from zonemart.session import new_run_dir
from zonemart.sources import sinks

log = logging.getLogger("zonemart")

# The last fifth of the hours from config.MART_START to config.MART_END begins here.
FORECAST_START = "2023-12-13 14:00:00"
# Mondays that begin the weeks of the backtest.
BACKTEST_WEEKS = ("2023-12-04 00:00:00", "2023-12-11 00:00:00", "2023-12-18 00:00:00", "2023-12-25 00:00:00")
WEEK_HOURS = 168
TRIP_LAGS = (1, 2, 3, 24, 168)
MEAN_HOURS = (24, 168)
WEATHER = ("temp_c", "precip_mm", "snow_mm")
CALENDAR_FEATURES = (
    "hour_of_day", "day_of_week", "is_weekend", "is_night", "is_friday_night", "is_holiday",
    "is_nye", "is_halloween", "is_payday_window",
)
FORECAST_FEATURES = (
    "zone_id", *CALENDAR_FEATURES, *[f"lag{n}_trips" for n in TRIP_LAGS], *[f"mean{n}_trips" for n in MEAN_HOURS],
    "lag1_complaints", "mean24_complaints", *[f"lag1_{name}" for name in WEATHER],
)


def forecast_inputs(panel: DataFrame, inputs: marts.MartInputs, end: str = config.MART_END) -> DataFrame:
    """A row for each zone and hour of the panel, and one more per zone for the hour `end`.

    panel has (zone_id, hour, trips) without gaps. The calendar columns describe the row's own
    hour; every other feature comes from earlier hours of the same zone, borough complaints and
    weather included. A lag that reaches back before the panel is NULL; hours without complaints
    or weather count as 0. Each window holds one row per hour of a zone.
    """
    next_hour = panel.select("zone_id").distinct().select("zone_id", ntz(end).alias("hour"), F.lit(None).cast("bigint").alias("trips"))
    rows = panel.select("zone_id", "hour", "trips").unionByName(next_hour)
    zones = inputs.zones.select(F.col("zone_id").alias("lookup_id"), F.upper("borough").alias("borough_key"))
    themed = agg.complaints_by_hour_and_borough_key(marts.themed_complaints(inputs.complaints))
    complaints = themed.withColumnsRenamed({"hour": "complaint_hour", "borough_key": "complaint_key"})
    weather = agg.weather_hourly(inputs.weather).withColumnRenamed("hour", "weather_hour")
    known = (
        rows.join(zones, F.col("zone_id") == F.col("lookup_id"), "left")
        .join(complaints, (F.col("hour") == F.col("complaint_hour")) & (F.col("borough_key") == F.col("complaint_key")), "left")
        .join(weather, F.col("hour") == F.col("weather_hour"), "left")
        .fillna(0, ["complaints", *WEATHER])
    )
    past = Window.partitionBy("zone_id").orderBy("hour")
    last = lambda n: past.rowsBetween(-n, -1)
    return known.select(
        "zone_id", "hour", "trips", *calendar_columns("hour"),
        *[F.lag("trips", n).over(past).alias(f"lag{n}_trips") for n in TRIP_LAGS],
        *[F.avg("trips").over(last(n)).alias(f"mean{n}_trips") for n in MEAN_HOURS],
        F.lag("complaints").over(past).alias("lag1_complaints"), F.avg("complaints").over(last(24)).alias("mean24_complaints"),
        *[F.lag(name).over(past).alias(f"lag1_{name}") for name in WEATHER],
    )


def fit_forecast(rows: DataFrame, before: str, params: dict | None = None) -> models.FittedModel:
    """Fit the forecast on hours before a time; hours without a full week behind them are left out."""
    train = rows.where((F.col("hour") < ntz(before)) & F.col(f"lag{max(TRIP_LAGS)}_trips").isNotNull())
    return models.fit(train, "next_hour_trips", FORECAST_FEATURES, "trips", "pred_trips", clip=True, params=params)


def forecast_rows(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """forecast_inputs of a data folder, written once below out_dir."""
    inputs = marts.load_inputs(spark, data_dir)
    gold = sinks.materialize_table(mart_jobs.gold_extended_table(spark, data_dir), f"{out_dir}/gold")
    return sinks.materialize_table(forecast_inputs(features.gap_filled_zone_panel(gold), inputs), f"{out_dir}/forecast_inputs")


def zone_trips_next_hour_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, params: dict | None = None
) -> DataFrame:
    """Hourly trip forecasts per zone for the last fifth of late 2023 and the first hour of 2024.

    The model is fitted on the hours before, saved below model_dir (or in a new folder), and its
    mean absolute error over the forecast hours is logged.
    """
    out = new_run_dir(spark, "zone_trips_next_hour_forecast")
    rows = forecast_rows(spark, data_dir, out)
    if rows.isEmpty():
        return spark.createDataFrame([], "hour timestamp_ntz, zone_id int, trips bigint, pred_trips double")
    model = fit_forecast(rows, FORECAST_START, params)
    models.save_model(spark, model, model_dir or f"{out}/models")
    scored = model.transform(rows.where(F.col("hour") >= ntz(FORECAST_START)), fill_zero=True)
    forecast = sinks.materialize_table(scored.select("hour", "zone_id", "trips", "pred_trips"), f"{out}/forecast")
    error = models.holdout_mae(forecast.where("trips is not null"), "trips", "pred_trips", model.train_mean).first()
    log.info("next-hour forecast: mean absolute error %.4f over %d rows (mean predictor %.4f)", error.mae or 0, error.n_test, error.baseline_mae or 0)
    return forecast


def backtest(rows: DataFrame, weeks: tuple[str, ...] = BACKTEST_WEEKS, params: dict | None = None) -> DataFrame:
    """Errors of the next-hour forecast in each week, from a model fitted on the hours before it.

    rows are forecast_inputs. Beside the model's errors stand those of repeating the trips of a
    week earlier and of the mean trips of all hours before the week. The fits run side by side.
    """

    def errors(week: str) -> DataFrame:
        model = fit_forecast(rows, week, params)
        mean = rows.where(F.col("hour") < ntz(week)).agg(F.avg("trips")).first()[0]
        inside = (F.col("hour") >= ntz(week)) & (F.col("hour") < F.timestamp_add("HOUR", F.lit(WEEK_HOURS), ntz(week)))
        scored = model.transform(rows.where(inside), fill_zero=True)
        miss = lambda forecast: F.col("trips") - forecast
        rmse = lambda forecast: F.sqrt(F.avg(miss(forecast) ** 2))
        repeated = F.col(f"lag{WEEK_HOURS}_trips")
        return scored.agg(
            F.count("*").alias("panel_rows"),
            F.avg(F.abs(miss(F.col("pred_trips")))).alias("mae"), rmse(F.col("pred_trips")).alias("rmse"),
            F.avg(F.abs(miss(repeated))).alias("last_week_mae"), rmse(repeated).alias("last_week_rmse"),
            rmse(F.lit(mean)).alias("mean_rmse"),
        ).select(ntz(week).alias("week_start"), "*")

    with ThreadPoolExecutor(len(weeks)) as pool:
        return reduce(DataFrame.unionByName, pool.map(errors, weeks))


def weekly_forecast_backtest(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Whether the next-hour forecast beats repeating last week's trips, over the last four weeks of 2023."""
    rows = forecast_rows(spark, data_dir, new_run_dir(spark, "weekly_forecast_backtest"))
    if rows.isEmpty():
        numbers = ", ".join(f"{name} double" for name in ("mae", "rmse", "last_week_mae", "last_week_rmse", "mean_rmse"))
        return spark.createDataFrame([], f"week_start timestamp_ntz, panel_rows bigint, {numbers}")
    return backtest(rows, params=params)
