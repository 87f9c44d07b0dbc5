"""Plan each coming day at midnight: trips per zone and complaints per borough for all 24 hours."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import calendar_columns, in_range, ntz
from zonemart.ml import models
from zonemart.operators import aggregates as agg
from zonemart.operators.windows import percentile_rank
from zonemart.plans import features, mart_jobs, marts
from zonemart.plans.forecast import CALENDAR_FEATURES
from zonemart.session import new_run_dir
from zonemart.sources import sinks

PLAN_START = "2023-12-25 00:00:00"
DAY_LAGS = (1, 2, 7)
PAST_FEATURES = (*[f"days{n}_ago" for n in DAY_LAGS], "same_hour_mean", "yesterday_mean", "week_mean")


def known_at_midnight(panel: DataFrame, key: str, value: str) -> DataFrame:
    """Add calendar columns and what is known of `value` when each row's day begins.

    panel has one row per key and hour, whole days without gaps. days1_ago is the value of the
    same hour yesterday, same_hour_mean its mean over the last seven days, yesterday_mean and
    week_mean are means over all hours of yesterday and of the last seven days. Windows hold one
    row per day of a key.
    """
    same_hour = Window.partitionBy(key, F.hour("hour")).orderBy("hour")
    days = Window.partitionBy("day_key").orderBy("day_date")
    daily = panel.groupBy(F.col(key).alias("day_key"), F.to_date("hour").alias("day_date")).agg(F.avg(value).alias("day_mean"))
    daily = daily.select(
        "day_key", "day_date", F.lag("day_mean").over(days).alias("yesterday_mean"), F.avg("day_mean").over(days.rowsBetween(-7, -1)).alias("week_mean")
    )
    return (
        panel.select(
            key, "hour", value, *calendar_columns("hour"),
            *[F.lag(value, n).over(same_hour).alias(f"days{n}_ago") for n in DAY_LAGS],
            F.avg(value).over(same_hour.rowsBetween(-7, -1)).alias("same_hour_mean"),
        )
        .join(daily, (F.col(key) == F.col("day_key")) & (F.to_date("hour") == F.col("day_date")))
        .drop("day_key", "day_date")
    )


def borough_complaint_hours(zones: DataFrame, complaints: DataFrame, start: str, end: str) -> DataFrame:
    """(borough_key, hour, complaints) for every hour of [start, end) in each borough of zones, in upper case."""
    spark = zones.sparkSession
    themed = marts.themed_complaints(complaints).where(in_range("created_date", start, end))
    counted = agg.complaints_by_hour_and_borough_key(themed).withColumnsRenamed({"hour": "complaint_hour", "borough_key": "complaint_key"})
    n_hours = features.hour_spine(spark, start, end).count()
    return (
        zones.where("borough is not null")
        .select(F.upper("borough").alias("borough_key"))
        .distinct()
        .select("borough_key", F.explode(F.sequence(F.lit(0), F.lit(n_hours - 1))).alias("i"))
        .select("borough_key", F.timestamp_add("HOUR", F.col("i"), ntz(start)).alias("hour"))
        .join(counted, (F.col("borough_key") == F.col("complaint_key")) & (F.col("hour") == F.col("complaint_hour")), "left")
        .select("borough_key", "hour", F.coalesce("complaints", F.lit(0)).alias("complaints"))
    )


def day_ahead_plan(
    panel: DataFrame, inputs: marts.MartInputs, out_dir: str, model_dir: str, since: str = PLAN_START, params: dict | None = None
) -> DataFrame:
    """Forecasts for every panel hour from `since` on, each from data before its day alone.

    Both models are fitted on the hours before `since` that have a full week behind them, and
    saved below model_dir. Zones are ranked within their borough and hour by forecast trips; a
    zone without a borough has neither a complaint forecast nor a score.
    """
    spark = panel.sparkSession
    complaints = borough_complaint_hours(inputs.zones, inputs.complaints, config.MART_START, config.MART_END)
    by_zone = sinks.materialize_table(known_at_midnight(panel, "zone_id", "trips"), f"{out_dir}/zone_hours")
    by_borough = sinks.materialize_table(known_at_midnight(complaints, "borough_key", "complaints"), f"{out_dir}/borough_hours")

    def planned(rows: DataFrame, names: tuple[str, ...], label: str) -> DataFrame:
        train = rows.where((F.col("hour") < ntz(since)) & F.col(f"days{max(DAY_LAGS)}_ago").isNotNull())
        model = models.fit(train, f"day_ahead_{label}", names, label, f"pred_{label}", clip=True, params=params)
        models.save_model(spark, model, model_dir)
        return model.transform(rows.where(F.col("hour") >= ntz(since)), fill_zero=True)

    known = (*CALENDAR_FEATURES, *PAST_FEATURES)
    with ThreadPoolExecutor(2) as pool:
        trips = pool.submit(planned, by_zone, ("zone_id", *known), "trips")
        complaints = pool.submit(planned, by_borough, known, "complaints")
    per_borough = complaints.result().select("borough_key", F.col("hour").alias("borough_hour"), "pred_complaints")
    zones = inputs.zones.select(F.col("zone_id").alias("lookup_id"), "borough")
    plan = (
        trips.result().select("hour", "zone_id", "trips", "pred_trips")
        .join(zones, F.col("zone_id") == F.col("lookup_id"), "left")
        .join(per_borough, (F.upper("borough") == F.col("borough_key")) & (F.col("hour") == F.col("borough_hour")), "left")
    )
    # Ranks are taken from stored forecasts, so that ties stay ties.
    plan = sinks.materialize_table(plan.select("hour", "zone_id", "borough", "trips", "pred_trips", "pred_complaints"), f"{out_dir}/plan")
    return plan.withColumn("demand_score", percentile_rank("pred_trips", ["hour", "borough"]))


def day_ahead_zone_plan(spark: SparkSession, data_dir: str, model_dir: str | None = None, params: dict | None = None) -> DataFrame:
    """The plans of the last seven days of 2023, each as it stood at the day's midnight."""
    out = new_run_dir(spark, "day_ahead_zone_plan")
    gold = sinks.materialize_table(mart_jobs.gold_extended_table(spark, data_dir), f"{out}/gold")
    panel = features.gap_filled_zone_panel(gold).select("zone_id", "hour", "trips")
    if panel.isEmpty():
        numbers = "trips bigint, pred_trips double, pred_complaints double, demand_score double"
        return spark.createDataFrame([], f"hour timestamp_ntz, zone_id int, borough string, {numbers}")
    return day_ahead_plan(panel, marts.load_inputs(spark, data_dir), out, model_dir or f"{out}/models", params=params)
