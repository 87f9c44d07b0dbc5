"""Incremental refresh of the extended mart when a new monthly trip file lands.

The mart store keeps, beside the gold table, the additive zone-hour sums of
valid trips (count, distance sum, amount sum) of each monthly file in a
partition of its own, the borough-hour complaint counts and the hourly
weather. A new month is reduced to its sums once; reading adds the months up,
so they may arrive in any order, late rows for earlier hours count, and a
corrected month replaces its own partition. Old raw months are never read
again. Only the hours that a month has trips in are recomputed, with the lags
that follow them, and only the day partitions whose rows changed are rewritten.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import in_range
from zonemart.operators import aggregates as agg
from zonemart.operators.filters import filter_valid_trips
from zonemart.operators.joins import enrich_zones
from zonemart.plans import marts
from zonemart.session import cut_lineage
from zonemart.sources import sinks
from zonemart.sources.tables import path_exists

TRIP_SUMS = "pickup_hour timestamp_ntz, zone_id int, trips bigint, sum_trip_distance double, revenue double, source_month string"


class MartStore:
    """Folders of one extended mart and its inputs below root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sums_path = f"{self.root}/trip_sums"
        self.gold_path = f"{self.root}/gold_hourly_features"
        self.complaints_path = f"{self.root}/complaints_by_borough_hour"
        self.weather_path = f"{self.root}/weather_by_hour"
        self.zones_path = f"{self.root}/zones"
        self.months_path = f"{self.root}/merged_months"

    def gold(self) -> DataFrame:
        return self.gold_by_day().drop("hour_date")

    def gold_by_day(self) -> DataFrame:
        return self.spark.read.schema(f"{marts.GOLD_EXTENDED_SCHEMA}, hour_date date").parquet(self.gold_path)

    def monthly_sums(self) -> DataFrame:
        """Zone-hour sums of each merged month."""
        return self.spark.read.schema(TRIP_SUMS).parquet(self.sums_path)

    def merged_months(self) -> set[str]:
        if not path_exists(self.spark, self.months_path):
            return set()
        return {r["source_month"] for r in self.spark.read.parquet(self.months_path).collect()}


def _month_sums(trips: DataFrame) -> DataFrame:
    return agg.trips_hourly_partials(filter_valid_trips(trips), "source_month")


def _by_day(gold: DataFrame) -> DataFrame:
    """Cluster rows by day so that each day partition is written as one file.

    A day holds at most zones x 24 rows, so no task receives an unbounded group.
    """
    return gold.repartition("hour_date")


def _base_from_store(store: MartStore, start: str, end: str, hours: DataFrame | None = None) -> DataFrame:
    """The mart without its lags, computed from the stored sums; only for the given hours, if any."""
    sums = store.monthly_sums().where(in_range("pickup_hour", start, end))
    if hours is not None:
        sums = sums.join(hours, sums["pickup_hour"] == hours["hour"], "left_semi")
    hourly = agg.finish_trips_partials(agg.merge_trips_partials(sums))
    enriched = enrich_zones(hourly, store.spark.read.parquet(store.zones_path))
    complaints, weather = (store.spark.read.parquet(path) for path in (store.complaints_path, store.weather_path))
    return marts.gold_extended_base(enriched, complaints, weather)


def _with_day(gold: DataFrame) -> DataFrame:
    return gold.select(*marts.GOLD_EXTENDED_COLUMNS, F.to_date("hour").alias("hour_date"))


def build_mart(
    store: MartStore,
    trips: DataFrame,
    inputs: marts.MartInputs,
    months: list[str] | None = None,
    start: str = config.MART_START,
    end: str = config.MART_END,
) -> DataFrame:
    """Build the store and the mart from the given trips (raw, with source_month), which may be none yet."""
    sinks.replace_folder(_month_sums(trips), store.sums_path, ["source_month"])
    themed = marts.themed_complaints(inputs.complaints).where(in_range("created_date", start, end))
    sinks.materialize_table(agg.complaints_by_hour_and_borough_key(themed), store.complaints_path)
    sinks.materialize_table(agg.weather_hourly(inputs.weather), store.weather_path)
    sinks.materialize_table(inputs.zones, store.zones_path)
    gold = marts.add_lags(_base_from_store(store, start, end))
    sinks.replace_folder(_by_day(_with_day(gold)), store.gold_path, ["hour_date"])
    if months:
        sinks.append_table(store.spark.createDataFrame([(m,) for m in months], "source_month string"), store.months_path)
    return store.gold()


def refresh_month(
    store: MartStore,
    trips: DataFrame,
    month: str,
    start: str = config.MART_START,
    end: str = config.MART_END,
    corrected: bool = False,
) -> DataFrame:
    """Merge the month's trips into the mart, rewriting only the days whose rows change.

    Only hours in which the month has trips are computed anew. The other rows are taken from the
    mart as they are, and their lags are checked, since a late trip can change those of the next
    rows. A month already merged changes nothing, unless it is corrected: then its sums replace
    the earlier ones. A rerun after a failure rewrites the same partition instead of adding the
    month twice.
    """
    merged = month in store.merged_months()
    if merged and not corrected:
        return store.gold()
    sums = cut_lineage(_month_sums(trips.where(F.col("source_month") == month)).drop("source_month"))
    earlier = store.monthly_sums().where(F.col("source_month") == month)
    touched = sums.select("pickup_hour").union(earlier.select("pickup_hour")).where(in_range("pickup_hour", start, end))
    hours = cut_lineage(touched.select(F.col("pickup_hour").alias("hour")).distinct())
    sinks.replace_folder(sums, f"{store.sums_path}/source_month={month}")

    lags = {name: f"old_{name}" for name in ("lag1_trips", "lag1_borough_complaints_total")}
    kept = store.gold().join(hours, "hour", "left_anti").withColumnsRenamed(lags)
    fresh = _base_from_store(store, start, end, hours)
    gold = cut_lineage(marts.add_lags(kept.unionByName(fresh, allowMissingColumns=True)))
    moved = gold.where(reduce(or_, [~F.col(new).eqNullSafe(F.col(old)) for new, old in lags.items()]))
    days = {row[0] for row in hours.union(moved.select("hour")).select(F.to_date("hour")).distinct().collect()}
    changed = _with_day(gold).where(F.col("hour_date").isin(*days))
    left = {row[0] for row in changed.select("hour_date").distinct().collect()}
    for day in days - left:
        sinks.replace_folder(changed.drop("hour_date").limit(0), f"{store.gold_path}/hour_date={day}")
    if left:
        sinks.replace_partitions(_by_day(changed), store.gold_path, ["hour_date"])
    if not merged:
        sinks.append_table(store.spark.createDataFrame([(month,)], "source_month string"), store.months_path)
    return store.gold()
