"""Named model jobs: fitting, evaluation, importances, batch scoring, persistence and the
scored zone-hour tables of both marts.

Each variant's two regressors are fitted once per Spark application and data
folder and then reused by every job that needs them, as a data team would
train once and score many times.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import CALENDAR_COLUMNS
from zonemart.ml import models
from zonemart.ml.models import FittedModel
from zonemart.operators import scoring
from zonemart.operators.filters import drop_incomplete_rows
from zonemart.plans import features, mart_jobs, marts
from zonemart.session import new_run_dir
from zonemart.sources import sinks

log = logging.getLogger("zonemart")

BASIC_KEEP = (
    "hour", "zone_id", "trips", "avg_trip_distance", "avg_total_amount", "revenue", "complaints_total",
    "hour_of_day", "day_of_week", "is_weekend",
)
BASIC_COMPLETE = ("zone_id", "trips", "avg_trip_distance", "avg_total_amount", "revenue", "complaints_total")
EXTENDED_COMPLETE = tuple(
    dict.fromkeys(
        ("trips", "borough_complaints_total")
        + config.EXTENDED_TRIPS_FEATURES
        + config.EXTENDED_COMPLAINTS_FEATURES
    )
)


@dataclass
class ModelSet:
    """A variant's model rows (with split) and its two fitted regressors."""

    variant: str
    rows: DataFrame
    trips: FittedModel
    complaints: FittedModel
    run_dir: str


_FITTED: dict[tuple, ModelSet] = {}

MODEL_TABLES = ("trip_records", "complaint_records", "zone_lookup", "weather_obs")


def _input_state(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Changes whenever a file of the models' input tables is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    listed = files.load([f"{data_dir}/{name}.parquet" for name in MODEL_TABLES])
    return tuple(listed.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def basic_model_rows(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Complete basic-mart rows with time features and the random split, written once."""
    gold = drop_incomplete_rows(mart_jobs.gold_basic_table(spark, data_dir), BASIC_COMPLETE)
    rows = models.split_random(features.add_basic_time_features(gold))
    return sinks.materialize_table(rows, f"{out_dir}/basic_model_rows")


def extended_model_inputs(
    spark: SparkSession, data_dir: str, out_dir: str, borough_lag_mode: str = "row"
) -> DataFrame:
    """Extended model inputs, written once below out_dir.

    borough_lag_mode='hour' takes lag1_borough_complaints_total from the
    borough's previous observed hour, so the complaints model never sees its
    own target through the lag.
    """
    if borough_lag_mode == "row":
        return mart_jobs.model_inputs_table(spark, data_dir, out_dir)
    gold = marts.gold_extended(marts.load_inputs(spark, data_dir), borough_lag_mode=borough_lag_mode)
    return sinks.materialize_table(features.model_inputs_extended(gold), f"{out_dir}/model_inputs_extended")


def extended_model_rows(inputs: DataFrame, out_dir: str) -> DataFrame:
    """Complete extended model rows with the chronological split, written once."""
    complete = drop_incomplete_rows(inputs, EXTENDED_COMPLETE)
    return sinks.materialize_table(models.split_chronological(complete), f"{out_dir}/extended_model_rows")


def model_set(spark: SparkSession, data_dir: str, variant: str) -> ModelSet:
    """The variant's split rows and fitted models, fitted on first use."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), variant, _input_state(spark, data_dir))
    if key in _FITTED:
        return _FITTED[key]
    out = new_run_dir(spark, f"models_{variant}")
    if variant == "basic":
        rows = basic_model_rows(spark, data_dir, out)
        specs = [
            ("trips_basic", config.BASIC_TRIPS_FEATURES, "trips", "pred_trips", False),
            ("complaints_basic", config.BASIC_COMPLAINTS_FEATURES, "complaints_total", "pred_complaints", False),
        ]
    elif variant in ("extended", "extended_leak_free"):
        mode = "hour" if variant == "extended_leak_free" else "row"
        rows = extended_model_rows(extended_model_inputs(spark, data_dir, out, mode), out)
        suffix = "" if mode == "row" else "_leak_free"
        specs = [
            (f"trips_extended{suffix}", config.EXTENDED_TRIPS_FEATURES, "trips", "pred_trips", True),
            (f"complaints_extended{suffix}", config.EXTENDED_COMPLAINTS_FEATURES, "borough_complaints_total",
             "pred_complaints", True),
        ]
    else:
        raise ValueError(f"unknown variant {variant!r}")
    train = rows.where(F.col("split") == "train")
    # The two regressors are independent: fit them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        futures = [pool.submit(models.fit, train, *spec) for spec in specs]
        trips, complaints = (f.result() for f in futures)
    ms = ModelSet(variant, rows, trips, complaints, out)
    _FITTED[key] = ms
    return ms


def _test_predictions(ms: ModelSet, model: FittedModel) -> DataFrame:
    test = ms.rows.where(F.col("split") == "test")
    return model.transform(test).select("hour", "zone_id", model.label, model.prediction)


def fit_trips_model_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic trip-count regressor: held-out rows with label and unclipped prediction."""
    ms = model_set(spark, data_dir, "basic")
    return _test_predictions(ms, ms.trips)


def fit_complaints_model_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic citywide complaint regressor: held-out rows with label and unclipped prediction."""
    ms = model_set(spark, data_dir, "basic")
    return _test_predictions(ms, ms.complaints)


def fit_trips_model_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended trip-count regressor on the chronological split: later rows, prediction floored at 0."""
    ms = model_set(spark, data_dir, "extended")
    return _test_predictions(ms, ms.trips)


def fit_complaints_model_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended borough-complaint regressor: held-out rows, prediction floored at 0."""
    ms = model_set(spark, data_dir, "extended")
    return _test_predictions(ms, ms.complaints)


def holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MAE of the four regressors next to the MAE of predicting the training mean."""
    variants = ("basic", "extended")
    # The variants share nothing, so their models are prepared concurrently.
    with ThreadPoolExecutor(max_workers=len(variants)) as pool:
        sets = list(pool.map(lambda v: model_set(spark, data_dir, v), variants))
    frames = []
    for ms in sets:
        for m in (ms.trips, ms.complaints):
            scored = _test_predictions(ms, m)
            stats = models.holdout_mae(scored, m.label, m.prediction, m.train_mean)
            frames.append(stats.select(F.lit(m.name).alias("model"), "n_test", "mae", "baseline_mae"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    rows = out.collect()
    for r in rows:
        log.info("holdout MAE %s: %.4f (mean predictor %.4f, %d rows)", r["model"], r["mae"] or 0,
                 r["baseline_mae"] or 0, r["n_test"])
    return spark.createDataFrame(rows, "model string, n_test bigint, mae double, baseline_mae double")


def _importance_frame(spark: SparkSession, ms: ModelSet) -> DataFrame:
    rows = [("trips", f, v) for f, v in ms.trips.importances()]
    rows += [("complaints", f, v) for f, v in ms.complaints.importances()]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the two extended regressors; one CSV per model, sorted by importance."""
    ms = model_set(spark, data_dir, "extended")
    imp = _importance_frame(spark, ms)
    for name in ("trips", "complaints"):
        sinks.export_csv(
            imp.where(F.col("model") == name).orderBy(F.desc("importance"), "feature").select("feature", "importance"),
            f"{ms.run_dir}/feature_importances_{name}",
        )
    return imp.orderBy("model", F.desc("importance"), "feature")


def top_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most important features of each extended regressor, ties broken by name."""
    imp = _importance_frame(spark, model_set(spark, data_dir, "extended"))
    w = Window.partitionBy("model").orderBy(F.desc("importance"), F.asc("feature"))
    ranked = imp.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("model", "rank", "feature", "importance")


def score_batch(ms: ModelSet, rows: DataFrame) -> DataFrame:
    """Both predictions for every row; extended models read NULL features as 0 and floor at 0."""
    fill = ms.variant.startswith("extended")
    return ms.complaints.transform(ms.trips.transform(rows, fill_zero=fill), fill_zero=fill)


def score_batch_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extended zone-hour scored by both models, training and incomplete rows included."""
    ms = model_set(spark, data_dir, "extended")
    inputs = spark.read.parquet(f"{ms.run_dir}/model_inputs_extended")
    return score_batch(ms, inputs).select("hour", "zone_id", "pred_trips", "pred_complaints")


def persist_and_reload_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both extended models, load them back, and score the test rows with both copies."""
    ms = model_set(spark, data_dir, "extended")
    out = new_run_dir(spark, "persisted_models")
    test = ms.rows.where(F.col("split") == "test")
    saved = score_batch(ms, test).select(
        "hour", "zone_id", F.col("pred_trips").alias("pred_trips_saved"),
        F.col("pred_complaints").alias("pred_complaints_saved"),
    )
    loaded_models = [models.persist_model(m, f"{out}/{m.name}") for m in (ms.trips, ms.complaints)]
    reloaded = ModelSet(ms.variant, ms.rows, loaded_models[0], loaded_models[1], out)
    loaded = score_batch(reloaded, test).select(
        F.col("hour").alias("l_hour"), F.col("zone_id").alias("l_zone"),
        F.col("pred_trips").alias("pred_trips_loaded"), F.col("pred_complaints").alias("pred_complaints_loaded"),
    )
    joined = saved.join(loaded, (saved["hour"] == loaded["l_hour"]) & (saved["zone_id"] == loaded["l_zone"]))
    return joined.select(
        "hour", "zone_id", "pred_trips_saved", "pred_trips_loaded", "pred_complaints_saved", "pred_complaints_loaded"
    )


def predictions_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic train, evaluate and score: every complete zone-hour with both unclipped predictions.

    Logs the holdout MAE, saves both models and writes the scored table as CSV.
    """
    ms = model_set(spark, data_dir, "basic")
    for m in (ms.trips, ms.complaints):
        stats = models.holdout_mae(_test_predictions(ms, m), m.label, m.prediction, m.train_mean).first()
        log.info("holdout MAE %s: %.4f", m.name, stats["mae"] or 0)
        m.model.write().overwrite().save(f"{ms.run_dir}/saved_{m.name}")
    scored = score_batch(ms, ms.rows).select(*BASIC_KEEP, "pred_trips", "pred_complaints")
    written = sinks.materialize_table(scored, f"{ms.run_dir}/gold_hourly_with_predictions")
    sinks.export_csv(written, f"{ms.run_dir}/gold_hourly_with_predictions_csv")
    return written


EXTENDED_SCORED_COLUMNS = (
    "hour", "zone_id", "borough", "zone_name", "service_zone", "trips", "avg_trip_distance",
    "avg_total_amount", "revenue", "borough_complaints_total", "borough_trips_total",
    "complaints_per_100_trips", "lag1_trips", "lag1_borough_complaints_total",
) + CALENDAR_COLUMNS + (
    "pred_trips", "pred_complaints", "demand_score", "safety_score", "risk_adjusted_revenue", "zone_cluster",
)


def scored_zone_hours(spark: SparkSession, data_dir: str, variant: str) -> DataFrame:
    """Train, evaluate, score, rank and label every extended zone-hour with the variant's models.

    Logs holdout MAE, saves the models, then scores every zone-hour (NULL
    features read as 0, predictions floored at 0) and adds demand and safety
    scores, risk-adjusted revenue and the cluster label.
    """
    ms = model_set(spark, data_dir, variant)
    for m in (ms.trips, ms.complaints):
        stats = models.holdout_mae(_test_predictions(ms, m), m.label, m.prediction, m.train_mean).first()
        log.info("holdout MAE %s: %.4f", m.name, stats["mae"] or 0)
        m.model.write().overwrite().save(f"{ms.run_dir}/saved_{m.name}")
    inputs = spark.read.parquet(f"{ms.run_dir}/model_inputs_extended")
    predicted = score_batch(ms, inputs)
    stats = scoring.risk_quantiles(inputs)
    scored = scoring.score_zone_hours(predicted, stats).select(*EXTENDED_SCORED_COLUMNS)
    written = sinks.materialize_table(scored, f"{ms.run_dir}/gold_hourly_with_predictions")
    sinks.export_csv(written, f"{ms.run_dir}/gold_hourly_with_predictions_csv")
    return written


def predictions_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended train, evaluate, score, rank and label: the 33-column scored zone-hour table."""
    return scored_zone_hours(spark, data_dir, "extended")


def zone_hour_scores_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 33-column scored zone-hour table from models whose borough-complaint lag is the
    borough's previous observed hour, so no feature carries the current hour's complaints."""
    return scored_zone_hours(spark, data_dir, "extended_leak_free")


def leak_free_holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MAE of the two leak-free regressors next to the mean predictor's."""
    ms = model_set(spark, data_dir, "extended_leak_free")
    rows = []
    for m in (ms.trips, ms.complaints):
        r = models.holdout_mae(_test_predictions(ms, m), m.label, m.prediction, m.train_mean).first()
        rows.append((m.name, r["n_test"], r["mae"], r["baseline_mae"]))
    return spark.createDataFrame(rows, "model string, n_test bigint, mae double, baseline_mae double")


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 80/20 split of complete extended model rows."""
    out = new_run_dir(spark, "split_chronological")
    inputs = extended_model_inputs(spark, data_dir, out)
    complete = drop_incomplete_rows(inputs, EXTENDED_COMPLETE)
    return models.split_chronological(complete).select("hour", "zone_id", "split")


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 split of complete basic model rows."""
    gold = drop_incomplete_rows(mart_jobs.gold_basic_table(spark, data_dir), BASIC_COMPLETE)
    return models.split_random(gold).select("hour", "zone_id", "split")
