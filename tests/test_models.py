"""Model jobs: split semantics, quality laws, importances, batch scoring and persistence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from zonemart import config
from zonemart.ml import models
from zonemart.plans import model_jobs as mj


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_split_chronological_puts_the_first_four_fifths_into_training(spark, sf):
    rows = mj.split_chronological(spark, sf).toPandas().sort_values(["hour", "zone_id"])
    n_train = (rows["split"] == "train").sum()
    assert abs(n_train - 0.8 * len(rows)) < 1
    assert (rows["split"].iloc[:n_train] == "train").all()


def test_split_chronological_seven_rows(spark):
    rows = [(f"2023-10-0{d} 0{h}:00:00", z) for d, h, z in
            [(1, 0, 3), (1, 0, 1), (1, 1, 2), (2, 0, 1), (2, 0, 2), (3, 5, 9), (3, 5, 1)]]
    df = spark.createDataFrame(rows, "h string, zone_id int").select(
        F.col("h").cast("timestamp_ntz").alias("hour"), "zone_id"
    )
    got = models.split_chronological(df).orderBy("hour", "zone_id").collect()
    assert [r["split"] for r in got] == ["train"] * 5 + ["test"] * 2
    assert [r["zone_id"] for r in got][-2:] == [1, 9]


def test_split_random_is_stable_and_sized(spark, sf):
    a = {(r["hour"], r["zone_id"]): r["split"] for r in mj.split_random(spark, sf).collect()}
    b_df = mj.split_random(spark, sf)
    b = {(r["hour"], r["zone_id"]): r["split"] for r in b_df.repartition(5).collect()}
    assert a == b
    n = len(a)
    n_test = sum(v == "test" for v in a.values())
    assert abs(n_test - 0.2 * n) <= 3 * math.sqrt(0.16 * n)


def test_models_beat_the_mean_predictor(spark, sf):
    rows = {r["model"]: r for r in mj.holdout_mae(spark, sf).collect()}
    assert set(rows) == {"trips_basic", "complaints_basic", "trips_extended", "complaints_extended"}
    for name, r in rows.items():
        assert r["n_test"] > 0
        assert r["mae"] <= r["baseline_mae"], name
    assert rows["trips_extended"]["mae"] < rows["trips_extended"]["baseline_mae"]


def test_extended_test_count_follows_the_split(spark, sf):
    n_split_test = mj.split_chronological(spark, sf).where("split = 'test'").count()
    assert mj.fit_trips_model_extended(spark, sf).count() == n_split_test
    assert mj.fit_complaints_model_extended(spark, sf).count() == n_split_test


def test_importances_sum_to_one(spark, sf):
    imp = mj.feature_importances(spark, sf).toPandas()
    for model, n in (("trips", 15), ("complaints", 16)):
        part = imp[imp["model"] == model]
        assert len(part) == n
        assert (part["importance"] >= 0).all()
        assert abs(part["importance"].sum() - 1.0) < 1e-6
        assert part["importance"].is_monotonic_decreasing
    assert set(imp[imp["model"] == "trips"]["feature"]) == set(config.EXTENDED_TRIPS_FEATURES)


def test_top_features_consistent(spark, sf):
    imp = mj.feature_importances(spark, sf).toPandas()
    top = mj.top_features(spark, sf).toPandas()
    for model in ("trips", "complaints"):
        expect = imp[imp["model"] == model].sort_values(["importance", "feature"], ascending=[False, True]).head(5)
        got = top[top["model"] == model].sort_values("rank")
        assert list(got["feature"]) == list(expect["feature"])
        assert list(got["rank"]) == [1, 2, 3, 4, 5]


def test_score_batch_extended(spark, sf):
    scored = mj.score_batch_extended(spark, sf)
    inputs = mj.model_set(spark, sf, "extended")
    n_inputs = spark.read.parquet(f"{inputs.run_dir}/model_inputs_extended").count()
    pdf = scored.toPandas()
    assert len(pdf) == n_inputs
    for c in ("pred_trips", "pred_complaints"):
        assert pdf[c].notna().all() and (pdf[c] >= 0).all()
    fit = mj.fit_trips_model_extended(spark, sf).toPandas().merge(pdf, on=["hour", "zone_id"])
    assert (abs(fit["pred_trips_x"] - fit["pred_trips_y"]) < 1e-9).all()


def test_persist_and_reload(spark, sf):
    pdf = mj.persist_and_reload_models(spark, sf).toPandas()
    assert len(pdf) > 0
    assert (pdf["pred_trips_saved"] == pdf["pred_trips_loaded"]).all()
    assert (pdf["pred_complaints_saved"] == pdf["pred_complaints_loaded"]).all()


def test_predictions_tables(spark, sf):
    basic = mj.predictions_basic(spark, sf)
    assert len(basic.columns) == 12
    assert basic.where(F.col("pred_trips").isNull()).count() == 0
    ext = mj.predictions_extended(spark, sf)
    assert ext.columns == list(mj.EXTENDED_SCORED_COLUMNS) and len(ext.columns) == 33
    pdf = ext.toPandas()
    assert (pdf["pred_trips"] >= 0).all()
    null_borough = pdf[pdf["borough"].isna()]
    assert null_borough["demand_score"].isna().all() and null_borough["safety_score"].isna().all()
    assert set(null_borough["zone_cluster"]) <= {"Low Demand, High Risk", "Low Demand, Low Risk"}
    known = pdf[pdf["borough"].notna()]
    assert ((known["demand_score"] > 0) & (known["demand_score"] <= 1)).all()
    assert ((known["safety_score"] >= 0) & (known["safety_score"] < 1)).all()


def test_planted_signal_is_learned(spark):
    # Rows made up for the test: the label is a known function of zone and hour.
    rows = [(z, h, float(3 * (z // 10) + (h >= 18) * 5)) for z in range(40) for h in range(24) for _ in range(2)]
    df = spark.createDataFrame(rows, "zone_id int, hour_of_day int, y double")
    df = df.withColumn("hour", F.lit("2023-10-01 00:00:00").cast("timestamp_ntz"))
    split = df.withColumn("split", F.when(F.rand(7) < 0.2, "test").otherwise("train"))
    m = models.fit(split.where("split = 'train'"), "planted", ("zone_id", "hour_of_day"), "y", "pred", clip=False,
                   params={"maxIter": 20})
    test = m.transform(split.where("split = 'test'"))
    stats = models.holdout_mae(test, "y", "pred", m.train_mean).first()
    assert stats["mae"] < 0.2 * stats["baseline_mae"]


def test_leak_free_scores(spark, sf):
    table = mj.zone_hour_scores_leak_free(spark, sf)
    assert table.columns == list(mj.EXTENDED_SCORED_COLUMNS)
    lagged = {(r["hour"], r["zone_id"]): r["lag1_borough_complaints_hour"]
              for r in mj.mart_jobs.lag_borough_complaints_by_hour(spark, sf).collect()}
    rows = table.select("hour", "zone_id", "lag1_borough_complaints_total").collect()
    assert len(rows) == len(lagged)
    assert all(lagged[(r["hour"], r["zone_id"])] == r["lag1_borough_complaints_total"] for r in rows)
    for r in mj.leak_free_holdout_mae(spark, sf).collect():
        assert r["n_test"] > 0 and r["mae"] <= r["baseline_mae"], r["model"]
