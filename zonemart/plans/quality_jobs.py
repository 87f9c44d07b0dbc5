"""Named quality jobs over the marts: full-table checks and the basic mart's gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonemart.operators import quality
from zonemart.plans import mart_jobs
from zonemart.session import new_run_dir
from zonemart.sources import sinks

GATE_NONNEGATIVE = ("trips", "revenue", "complaints_total")
GATE_KEYS = ("hour", "zone_id")
EXTENDED_MEASURES = ("trips", "revenue", "borough_complaints_total", "borough_trips_total")
EXTENDED_KEYS = ("hour", "zone_id")

def quality_gate_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report of the basic mart's quality gate over all rows, written before any failure is raised."""
    out = out_dir or new_run_dir(spark, "quality_gate_gold")
    report = quality.gate_report(mart_jobs.gold_basic_table(spark, data_dir), GATE_NONNEGATIVE, GATE_KEYS)
    return sinks.materialize_table(report, f"{out}/report")


def quality_gate_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate itself: writes the report, then fails the run naming every failed column."""
    report = quality_gate_report(spark, data_dir)
    quality.enforce(report)
    return report


def check_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negativity of the extended mart's measures, one row per column."""
    return quality.check_nonnegative(mart_jobs.gold_extended_table(spark, data_dir), EXTENDED_MEASURES)


def check_keys_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key completeness of the extended mart, one row per key column."""
    return quality.check_keys_not_null(mart_jobs.gold_extended_table(spark, data_dir), EXTENDED_KEYS)
