"""Train once and save, score later months from the saved models alone, and watch when to retrain."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import ntz
from zonemart.ml import models
from zonemart.operators.filters import drop_incomplete_rows
from zonemart.plans import mart_jobs
from zonemart.plans.model_jobs import EXTENDED_COMPLETE
from zonemart.session import new_run_dir

NEW_MONTH = "2023-12-01"
MODELS = {
    "trips_extended": (config.EXTENDED_TRIPS_FEATURES, "trips", "pred_trips"),
    "complaints_extended": (config.EXTENDED_COMPLAINTS_FEATURES, "borough_complaints_total", "pred_complaints"),
}

# Inputs of either model whose distribution can move; the others follow from the calendar.
DRIFT_FEATURES = (
    "trips", "revenue", "avg_trip_distance", "avg_total_amount", "borough_complaints_total", "lag1_trips",
    "lag1_borough_complaints_total",
)
# Sums of the same amounts in another order differ in the last digits; this many count.
DIGITS = 11


def train_and_save(inputs: DataFrame, before: str, model_dir: str, params: dict | None = None) -> None:
    """Fit both extended models on the complete rows of inputs from before a date and save them."""
    spark = inputs.sparkSession
    train = drop_incomplete_rows(inputs.where(F.col("hour") < ntz(before)), EXTENDED_COMPLETE)
    with ThreadPoolExecutor(len(MODELS)) as pool:
        fits = [pool.submit(models.fit, train, name, *spec, clip=True, params=params) for name, spec in MODELS.items()]
        for fitted in fits:
            models.save_model(spark, fitted.result(), model_dir)


def score_with_saved(inputs: DataFrame, model_dir: str) -> DataFrame:
    """Every row of inputs with the predictions of both saved models.

    Nothing is fitted, and a row's predictions depend on that row alone. A null feature is read
    as 0. Fails if a model has not been saved.
    """
    scored = inputs
    for name in MODELS:
        scored = models.load_model(inputs.sparkSession, model_dir, name).transform(scored, fill_zero=True)
    return scored


def score_month_with_saved_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the months before December 2023, save the models, and score December from the files.

    The models are kept below model_dir, or in a new folder without it.
    """
    out = new_run_dir(spark, "score_month_with_saved_models")
    model_dir = model_dir or f"{out}/models"
    inputs = mart_jobs.model_inputs_table(spark, data_dir, out)
    train_and_save(inputs, NEW_MONTH, model_dir)
    scored = score_with_saved(inputs.where(F.col("hour") >= ntz(NEW_MONTH)), model_dir)
    return scored.select("hour", "zone_id", "trips", "borough_complaints_total", "pred_trips", "pred_complaints")


def input_drift(inputs: DataFrame, since: str, names: tuple[str, ...] = DRIFT_FEATURES) -> DataFrame:
    """How far each feature's values from `since` on have moved from those before, one row per feature.

    drift is the largest difference between the shares of both sides that lie at or below any
    number (the Kolmogorov-Smirnov distance). Equal values are counted before they are sorted, so
    a feature's window holds one row per different value. A side without values has a null mean
    and leaves drift null.
    """
    is_new = F.col("hour") >= ntz(since)
    dealt = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in names]))
    values = inputs.select(is_new.alias("is_new"), dealt.alias("v")).select("is_new", "v.*")
    scale = F.pow(F.lit(10.0), DIGITS - F.ceil(F.log10(F.abs("value"))))
    value = F.when(F.col("value") == 0, 0.0).otherwise(F.round(F.col("value") * scale) / scale)
    counted = values.groupBy("feature", value.alias("value")).agg(
        F.count_if(~F.col("is_new")).alias("training"), F.count_if("is_new").alias("new")
    )
    every = Window.partitionBy("feature")
    upto = every.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = lambda side: F.when(F.col("value").isNotNull(), F.col(side)).otherwise(0)
    share = lambda side: F.try_divide(F.sum(known(side)).over(upto), F.sum(known(side)).over(every))
    sides = ("training", "new")
    measured = (
        counted.withColumn("gap", F.abs(share("training") - share("new")))
        .groupBy(F.col("feature").alias("of"))
        .agg(
            *[F.sum(known(side)).alias(f"{side}_values") for side in sides],
            *[F.sum(F.col(side) - known(side)).alias(f"{side}_nulls") for side in sides],
            *[F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(known(side))).alias(f"{side}_mean") for side in sides],
            F.max("gap").alias("drift"),
        )
    )
    features = inputs.sparkSession.createDataFrame([(name,) for name in names], "feature string")
    counts = [f"{side}_{what}" for what in ("values", "nulls") for side in sides]
    return features.join(measured, F.col("feature") == F.col("of"), "left").drop("of").fillna(0, counts)


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the extended models' inputs in December 2023 against the months they were trained on."""
    return input_drift(mart_jobs.model_inputs_table(spark, data_dir, new_run_dir(spark, "model_input_drift")), NEW_MONTH)
