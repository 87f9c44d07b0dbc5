"""Property tests: percentile ranks and quantiles against pandas, split order, unique mart keys."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonemart.ml import models
from zonemart.operators.windows import percentile_rank

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.integers(min_value=-5, max_value=5).map(float))
rows = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 2), values), min_size=1, max_size=30)


@SETTINGS
@given(rows)
def test_percentile_rank_equals_pandas_average_rank(spark, data):
    df = spark.createDataFrame(
        [(i, g, h, v) for i, (g, h, v) in enumerate(data)], "id int, g string, h int, v double"
    )
    got = {r["id"]: r["p"] for r in df.select("id", percentile_rank("v", ["g", "h"]).alias("p")).collect()}
    pdf = pd.DataFrame(data, columns=["g", "h", "v"])
    expect = pdf.groupby(["g", "h"])["v"].rank(pct=True)
    for i in range(len(data)):
        e = expect.get(i)
        if e is None or (isinstance(e, float) and math.isnan(e)):
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(e)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 9)), min_size=1, max_size=40, unique=True))
def test_no_training_row_after_a_test_row(spark, keys):
    df = spark.createDataFrame(keys, "h int, zone_id int").select(
        F.timestamp_add("HOUR", F.col("h"), F.lit("2023-10-01 00:00:00").cast("timestamp_ntz")).alias("hour"),
        "zone_id",
    )
    out = sorted((r["hour"], r["zone_id"], r["split"]) for r in models.split_chronological(df).collect())
    splits = [s for _, _, s in out]
    n_train = int(0.8 * len(keys))
    assert splits == ["train"] * n_train + ["test"] * (len(keys) - n_train)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))
