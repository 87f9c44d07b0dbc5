"""What a driver can expect to earn from each starting zone, counting where each trip leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import in_range
from zonemart.operators.filters import filter_valid_trips
from zonemart.plans import marts
from zonemart.session import new_run_dir
from zonemart.sources import sinks

TRIPS_AHEAD = 10


def zone_moves(trips: DataFrame, start: str = config.MART_START, end: str = config.MART_END) -> DataFrame:
    """Number, amount and hours of the valid trips of [start, end) between every two zones.

    A trip that ends before it starts takes no time. Trips without a pickup zone are left out;
    those without a drop-off zone count towards a null next_zone_id.
    """
    hours = F.timestamp_diff("MICROSECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime") / 3.6e9
    return (
        filter_valid_trips(trips)
        .where(in_range("tpep_pickup_datetime", start, end) & F.col("PULocationID").isNotNull())
        .groupBy(F.col("PULocationID").alias("zone_id"), F.col("DOLocationID").alias("next_zone_id"))
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("amount"), F.sum(F.greatest(hours, F.lit(0.0))).alias("hours"))
    )


def expected_earnings(moves: DataFrame, n_trips: int) -> DataFrame:
    """(zone_id, trips, amount, hours): what the next n_trips trips from a zone bring and take on average.

    The next trip is any of the zone's with equal chance, and the one after it starts where it
    ended; a zone without trips ends the chain. Each further trip adds a join of the moves with
    the expectations so far, both bounded by the pairs of zones.
    """
    one = [F.sum("trips").alias("trips"), *[(F.sum(name) / F.sum("trips")).alias(name) for name in ("amount", "hours")]]
    expected = moves.groupBy("zone_id").agg(*one)
    for _ in range(n_trips - 1):
        ahead = expected.select(F.col("zone_id").alias("from_id"), F.col("amount").alias("next_amount"), F.col("hours").alias("next_hours"))
        onward = lambda name: F.col(name) + F.col("trips") * F.coalesce(f"next_{name}", F.lit(0.0))
        reached = moves.join(ahead, F.col("next_zone_id") == F.col("from_id"), "left")
        expected = reached.select("zone_id", "trips", onward("amount").alias("amount"), onward("hours").alias("hours")).groupBy("zone_id").agg(*one)
    return expected


def earnings_by_start_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected earnings of the next trip and the next ten from every zone, and per hour of driving."""
    inputs = marts.load_inputs(spark, data_dir)
    zones = inputs.zones.select(F.col("zone_id").alias("lookup_id"), "borough", "zone_name")
    moves = sinks.materialize_table(zone_moves(inputs.trips), f"{new_run_dir(spark, 'earnings_by_start_zone')}/moves")
    first = expected_earnings(moves, 1).select("zone_id", "trips", F.col("amount").alias("next_trip_amount"))
    ahead = expected_earnings(moves, TRIPS_AHEAD).select("zone_id", F.col("amount").alias("ten_trips_amount"), F.col("hours").alias("ten_trips_hours"))
    return (
        first.join(ahead, "zone_id")
        .join(zones, F.col("zone_id") == F.col("lookup_id"), "left")
        .select(
            "zone_id", "borough", "zone_name", "trips", "next_trip_amount", "ten_trips_amount", "ten_trips_hours",
            F.when(F.col("ten_trips_hours") > 0, F.col("ten_trips_amount") / F.col("ten_trips_hours")).alias("amount_per_hour"),
        )
    )
