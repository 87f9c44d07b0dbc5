"""Window operators over zone-hour rows: lags, borough totals and percentile ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lag_zone_trips(df: DataFrame, column: str = "trips", out: str = "lag1_trips") -> DataFrame:
    """Value of the zone's previous observed hour (no gap filling); NULL zone is one partition.

    Partitions are zones, so each holds at most one row per hour however many
    trips a busy zone has.
    """
    w = Window.partitionBy("zone_id").orderBy("hour")
    return df.withColumn(out, F.lag(column).over(w))


def borough_trips_total(df: DataFrame) -> DataFrame:
    """Sum of trips over the rows of the same hour and case-insensitive borough; NULL borough gives 0."""
    w = Window.partitionBy("hour", F.upper("borough"))
    total = F.sum("trips").over(w)
    return df.withColumn(
        "borough_trips_total",
        F.when(F.col("borough").isNull(), F.lit(0)).otherwise(total).cast("bigint"),
    )


def _borough_hours(df: DataFrame, value: str) -> DataFrame:
    """One row per (borough as spelled, hour) with the shared value and the previous hour's value.

    The window runs at borough-hour grain, so its partitions hold at most one
    row per hour.
    """
    bh = df.groupBy(F.col("borough").alias("bh_borough"), F.col("hour").alias("bh_hour")).agg(
        F.max(value).alias("bh_value"),
        F.min("zone_id").alias("bh_min_zone"),
        F.max(F.col("zone_id").isNull()).alias("bh_has_null_zone"),
    )
    w = Window.partitionBy("bh_borough").orderBy("bh_hour")
    return bh.withColumn("bh_prev", F.lag("bh_value").over(w))


def lag_borough_complaints(
    df: DataFrame,
    mode: str = "row",
    value: str = "borough_complaints_total",
    out: str = "lag1_borough_complaints_total",
) -> DataFrame:
    """Lag of a borough-hour value along the rows of each borough as spelled (NULL is one group).

    mode='row': the value of the previous zone-level row ordered by (hour,
    zone_id), NULL zone first. Within one borough-hour every row shares the
    value, so only the first row of the hour sees the previous hour; the others
    see the current hour's value.
    mode='hour': the value of the borough's previous observed hour for every
    row of the hour, which does not leak the current hour.

    Computed on the borough-hour table and joined back, instead of a window
    whose partitions would each hold a whole borough.
    """
    if mode not in ("row", "hour"):
        raise ValueError(f"unknown mode {mode!r}")
    bh = _borough_hours(df, value)
    joined = df.join(
        bh,
        df["borough"].eqNullSafe(bh["bh_borough"]) & (df["hour"] == bh["bh_hour"]),
        "left",
    )
    if mode == "hour":
        lagged = joined["bh_prev"]
    else:
        first_in_hour = joined["zone_id"].isNull() | (
            ~joined["bh_has_null_zone"] & (joined["zone_id"] == joined["bh_min_zone"])
        )
        lagged = F.when(first_in_hour, joined["bh_prev"]).otherwise(joined["bh_value"])
    return joined.select(*[joined[c] for c in df.columns], lagged.cast("bigint").alias(out))


def percentile_rank(x: Column | str, keys: Sequence[Column | str]) -> Column:
    """Average-tie percentile of x within its group: (count below + (count equal + 1) / 2) / n.

    NULL when x or any key is NULL; such rows belong to no group.
    """
    x = F.col(x) if isinstance(x, str) else x
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    part = Window.partitionBy(*key_cols)
    ordered = part.orderBy(x.asc_nulls_last())
    upto = ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    avg_rank = (F.rank().over(ordered) + F.count(x).over(upto)) / 2.0
    pct = avg_rank / F.count(x).over(part)
    valid = x.isNotNull()
    for k in key_cols:
        valid = valid & k.isNotNull()
    return F.when(valid, pct)
