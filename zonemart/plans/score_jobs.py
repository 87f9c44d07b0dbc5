"""Named scoring jobs on the extended mart, with a fixed stand-in prediction where a model's
output would otherwise be needed, so that ranks and labels can be stated exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonemart.operators import scoring
from zonemart.operators.approx import approx_zone_amount_quantiles as _approx_zone_quantiles
from zonemart.operators.approx import distinct_complaints_per_day
from zonemart.plans import mart_jobs
from zonemart.session import new_run_dir
from zonemart.sources import scans, sinks


def _gold(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The extended mart, written once below the job's run folder and scanned back."""
    out = new_run_dir(spark, job)
    return sinks.materialize_table(mart_jobs.gold_extended_table(spark, data_dir), f"{out}/gold")


def risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cap, median and risk threshold of the complaint rate across the extended mart."""
    return scoring.risk_quantiles_frame(_gold(spark, data_dir, "risk_quantiles"))


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics from mergeable quantile sketches, for very large marts."""
    return scoring.risk_quantiles_frame(_gold(spark, data_dir, "approx_risk_quantiles"), approximate=True)


def scored_stand_in(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Every extended zone-hour scored on the stand-in prediction."""
    gold = _gold(spark, data_dir, job)
    stats = scoring.risk_quantiles(gold)
    return scoring.score_zone_hours(scoring.stand_in_pred_trips(gold), stats)


def safety_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety score per zone-hour: 1 minus the percentile of the capped, imputed complaint rate."""
    s = scored_stand_in(spark, data_dir, "safety_score")
    return s.select("hour", "zone_id", "borough", "hour_of_day", "rate_for_rank", "safety_score")


def demand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand score per zone-hour: percentile of the stand-in predicted trips in borough and hour of day."""
    s = scored_stand_in(spark, data_dir, "demand_score")
    return s.select("hour", "zone_id", "pred_trips", "demand_score")


def risk_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue floored at zero times the safety score, per zone-hour."""
    s = scored_stand_in(spark, data_dir, "risk_adjusted_revenue")
    return s.select("hour", "zone_id", "risk_adjusted_revenue")


def zone_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based demand and risk label per zone-hour on the stand-in prediction."""
    s = scored_stand_in(spark, data_dir, "zone_cluster")
    return s.select("hour", "zone_id", "zone_cluster")


def approx_distinct_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themed complaint rows and approximately distinct request numbers per day and borough."""
    records = scans.read_complaint_records(spark, scans.table_path(data_dir, "complaint_records"))
    return distinct_complaints_per_day(records)


def approx_zone_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of valid trip amounts per pickup zone."""
    trips = scans.read_trips(spark, scans.table_path(data_dir, "trip_records"))
    return _approx_zone_quantiles(trips)
