"""Approximate aggregates for very large inputs: quantile sketches and distinct-count sketches.

Both sketches are mergeable partial aggregates, so a hot zone or borough is
summarised inside each task and only fixed-size sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import parse_wallclock_strict
from zonemart.functions.values import matches_keywords
from zonemart.operators.filters import filter_valid_trips

# A theta sketch keeps up to 2 ** this many hashes: counts below that are exact, larger
# ones within about 1%.
SKETCH_BITS = 14


def approx_zone_amount_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup zone: exact n_trips and approximate 0.5 and 0.9 quantiles of valid trip amounts.

    percentile_approx returns input values whose rank is within about
    n / accuracy of the exact position.
    """
    valid = filter_valid_trips(trips)
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return valid.groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("n_trips"), q.alias("q")
    ).select("zone_id", "n_trips", F.col("q")[0].alias("p50_amount"), F.col("q")[1].alias("p90_amount"))


def distinct_complaints_per_day(
    records: DataFrame, sketch_bits: int = SKETCH_BITS, keywords=config.COMPLAINT_KEYWORDS
) -> DataFrame:
    """Themed complaint rows per (created day, borough as spelled) with distinct request numbers.

    distinct_keys comes from one theta sketch per group, which is exact while
    the group has fewer than 2 ** sketch_bits request numbers.
    """
    themed = records.where(matches_keywords("complaint_type", keywords)).select(
        F.to_date(parse_wallclock_strict("created_date", "created_date")).alias("created_day"),
        "borough",
        "unique_key",
    )
    return themed.groupBy("created_day", "borough").agg(
        F.count(F.lit(1)).cast("bigint").alias("complaint_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("unique_key", sketch_bits)).cast("bigint").alias("distinct_keys"),
    )
