"""The next-hour forecast: no look ahead, and better than the mean."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F
from zonemart.plans import features, forecast

# Few trees keep the test quick.
QUICK = {"maxIter": 10}


def test_forecast(spark, data_root, scratch):
    rows = forecast.zone_trips_next_hour_forecast(spark, f"{data_root}/sf0.01", scratch, QUICK).cache()
    zones = rows.select("zone_id").distinct().count()
    assert rows.count() == zones * (18 * 24 + 10 + 1)
    assert rows.where("trips is null").select("hour").distinct().count() == 1
    assert rows.where("pred_trips is null or pred_trips < 0").count() == 0
    loaded = forecast.models.load_model(spark, scratch, "next_hour_trips")
    errors = rows.agg(F.avg((F.col("trips") - F.col("pred_trips")) ** 2), F.avg((F.col("trips") - F.lit(loaded.train_mean)) ** 2)).first()
    assert errors[0] <= errors[1]
