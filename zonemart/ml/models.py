"""Gradient-boosted regressors of trips and complaints, trained and applied with MLlib.

Feature matrices come from the zone-hour marts, so the training set grows
with zones and hours, not with raw trips. Training runs on Spark executors
(MLlib's distributed tree learner); only fitted models and scalars reach the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.values import clip_nonnegative
from zonemart.sources.store import current_place, spare_place

FEATURE_PREFIX = "f__"

# Bins per continuous feature; zone ids have a few hundred values, so more bins
# than MLlib's default of 32 let splits separate zones more finely.
MAX_BINS = 128


def _feature_cols(features: Sequence[str]) -> list[str]:
    return [FEATURE_PREFIX + f for f in features]


def with_features(df: DataFrame, features: Sequence[str], fill_zero: bool = False) -> DataFrame:
    """Add double-typed copies of the features (prefixed), optionally with NULL read as 0.

    The original columns are left unchanged, so scored output keeps its NULLs.
    """
    cols = []
    for f in features:
        c = F.col(f).cast("double")
        if fill_zero:
            c = F.coalesce(c, F.lit(0.0))
        cols.append(c.alias(FEATURE_PREFIX + f))
    return df.select("*", *cols)


def gbt_pipeline(
    features: Sequence[str], label: str, prediction: str, params: dict | None = None
) -> Pipeline:
    """VectorAssembler + GBTRegressor with the marts' settings (100 trees of depth 3, rate 0.1, seed 42)."""
    p = dict(config.GBT_PARAMS)
    if params:
        p.update(params)
    vec = f"vec__{prediction}"
    assembler = VectorAssembler(inputCols=_feature_cols(features), outputCol=vec)
    gbt = GBTRegressor(
        featuresCol=vec,
        labelCol=f"label__{prediction}",
        predictionCol=prediction,
        maxBins=MAX_BINS,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        **p,
    )
    return Pipeline(stages=[assembler, gbt])


@dataclass
class FittedModel:
    name: str
    features: tuple[str, ...]
    label: str
    prediction: str
    model: PipelineModel
    train_mean: float
    clip: bool

    def transform(self, df: DataFrame, fill_zero: bool = False) -> DataFrame:
        """Add the prediction column (floored at 0 when the model clips); drops helper columns."""
        scored = self.model.transform(with_features(df, self.features, fill_zero))
        keep = [c for c in df.columns]
        pred = F.col(self.prediction)
        pred = clip_nonnegative(pred) if self.clip else pred
        return scored.select(*keep, pred.alias(self.prediction))

    def importances(self) -> list[tuple[str, float]]:
        gbt = self.model.stages[-1]
        imp = gbt.featureImportances.toArray()
        return [(f, float(v)) for f, v in zip(self.features, imp)]


def fit(
    train: DataFrame,
    name: str,
    features: Sequence[str],
    label: str,
    prediction: str,
    clip: bool,
    params: dict | None = None,
) -> FittedModel:
    """Fit one regressor on the training rows (which must have no NULL feature or label).

    The boosting loop caches its own binned copy of the rows, so the input is
    read once; train should be a materialised table rather than a long plan.
    """
    data = with_features(train, features).withColumn(f"label__{prediction}", F.col(label).cast("double"))
    data = data.select(*_feature_cols(features), f"label__{prediction}")
    mean = data.agg(F.avg(f"label__{prediction}")).first()[0]
    model = gbt_pipeline(features, label, prediction, params).fit(data)
    return FittedModel(name, tuple(features), label, prediction, model, float(mean or 0.0), clip)


class MissingModelError(RuntimeError):
    """A model was loaded before any training run saved it."""


ABOUT = "features array<string>, label string, prediction string, train_mean double, clip boolean"


def save_model(spark: SparkSession, model: FittedModel, root: str) -> None:
    """Save a fitted model under its name below root, replacing the one saved before.

    The earlier model stays in use until the new one is complete.
    """
    place = spare_place(spark, f"{root}/{model.name}", "about/_SUCCESS")
    model.model.write().overwrite().save(f"{place}/pipeline")
    about = [(list(model.features), model.label, model.prediction, model.train_mean, model.clip)]
    spark.createDataFrame(about, ABOUT).coalesce(1).write.mode("overwrite").json(f"{place}/about")


def load_model(spark: SparkSession, root: str, name: str) -> FittedModel:
    """The model last saved under this name; fails if there is none."""
    place = current_place(spark, f"{root}/{name}", "about/_SUCCESS")
    if place is None:
        raise MissingModelError(f"there is no saved model {name} in {root}")
    about = spark.read.schema(ABOUT).json(f"{place}/about").first()
    pipeline = PipelineModel.load(f"{place}/pipeline")
    return FittedModel(name, tuple(about.features), about.label, about.prediction, pipeline, about.train_mean, about.clip)


def persist_model(model: FittedModel, path: str) -> FittedModel:
    """Save the fitted pipeline to path (replacing an earlier save) and return it loaded back."""
    model.model.write().overwrite().save(path)
    return FittedModel(
        model.name, model.features, model.label, model.prediction, PipelineModel.load(path),
        model.train_mean, model.clip,
    )


def split_random(
    df: DataFrame, test_fraction: float = config.TEST_FRACTION, seed: int = config.SPLIT_SEED
) -> DataFrame:
    """Add split = 'test' / 'train' from a seeded hash of (hour, zone_id).

    Membership depends only on the seed and the row's key, so reruns and any
    partitioning give the same split and no shuffle is needed.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("hour"), F.col("zone_id")), F.lit(buckets))
    return df.withColumn(
        "split", F.when(h < int(test_fraction * buckets), F.lit("test")).otherwise(F.lit("train"))
    )


def split_chronological(df: DataFrame, train_fraction: float = 1 - config.TEST_FRACTION) -> DataFrame:
    """Add split: ordered by (hour, zone_id), the first floor(train_fraction * n) rows train.

    Row positions come from per-hour counts: a running sum over the hour
    table (one row per hour) gives each hour's offset, and row_number within
    the hour, partitioned by hour, places each row. No window ever sorts all
    rows in one partition.
    """
    per_hour = df.groupBy("hour").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select(
        F.col("hour").alias("_h"), F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    total = per_hour.agg(F.sum("_n")).first()[0] or 0
    cut = int(train_fraction * total)
    joined = df.join(offsets, df["hour"] == offsets["_h"])
    pos = F.col("_offset") + F.row_number().over(Window.partitionBy("hour").orderBy("zone_id"))
    return joined.withColumn(
        "split", F.when(pos <= cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_h", "_offset")


def holdout_mae(scored_test: DataFrame, label: str, prediction: str, baseline: float) -> DataFrame:
    """n_test, mae and the MAE of always predicting `baseline`, in one aggregation."""
    y = F.col(label).cast("double")
    return scored_test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(y - F.col(prediction))).alias("mae"),
        F.avg(F.abs(y - F.lit(baseline))).alias("baseline_mae"),
    )
