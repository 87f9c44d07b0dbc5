"""Earnings per starting zone, drift of model inputs, the weekly backtest and the day-ahead plan."""

from __future__ import annotations

import numpy as np
import pytest
from zonemart.ml import models
from zonemart.plans import day_plan, features, forecast, saved_models

# Few trees keep the tests quick.
QUICK = {"maxIter": 10}


def test_drift_without_values(spark):
    columns = ", ".join(f"{name} double" for name in saved_models.DRIFT_FEATURES)
    empty = spark.createDataFrame([], f"hour timestamp_ntz, {columns}")
    rows = saved_models.input_drift(empty, "2023-12-01").collect()
    assert len(rows) == 7
    assert all(tuple(row)[1:] == (0, 0, 0, 0, None, None, None) for row in rows)


def test_backtest(spark, data_root, scratch):
    rows = forecast.forecast_rows(spark, f"{data_root}/sf0.01", scratch)
    result = forecast.backtest(rows, forecast.BACKTEST_WEEKS[1:3], QUICK).toPandas()
    table = rows.select("zone_id", "hour", "trips").toPandas()
    trips = table.pivot(index="hour", columns="zone_id", values="trips").astype(float)
    for week in result.itertuples():
        at = trips.index.get_loc(week.week_start)
        now, before = trips.iloc[at : at + 168].to_numpy(), trips.iloc[at - 168 : at].to_numpy()
        assert week.panel_rows == now.size
        assert week.last_week_mae == pytest.approx(np.abs(now - before).mean())
        assert week.last_week_rmse == pytest.approx(np.sqrt(((now - before) ** 2).mean()))
        assert week.mean_rmse == pytest.approx(np.sqrt(((now - trips.iloc[:at].to_numpy().mean()) ** 2).mean()))
        assert week.mae <= week.rmse <= week.mean_rmse


def test_day_ahead_plan(spark, data_root, scratch):
    plan = day_plan.day_ahead_zone_plan(spark, f"{data_root}/sf0.01", scratch, QUICK).toPandas()
    assert len(plan) == 168 * plan.zone_id.nunique()
    assert (plan.pred_trips >= 0).all()
    assert (plan.borough.isna() == plan.pred_complaints.isna()).all()
    assert (plan.borough.isna() == plan.demand_score.isna()).all()
    assert plan.groupby(["hour", "borough"]).pred_complaints.nunique().max() == 1
    ranks = plan.groupby(["hour", "borough"]).pred_trips.rank(method="average", pct=True)
    assert plan.demand_score.to_numpy() == pytest.approx(ranks.to_numpy(), nan_ok=True)
    trips = models.load_model(spark, scratch, "day_ahead_trips")
    assert ((plan.trips - plan.pred_trips) ** 2).mean() <= ((plan.trips - trips.train_mean) ** 2).mean()
    assert models.load_model(spark, scratch, "day_ahead_complaints").label == "complaints"
