"""Operators on landed complaint records: exact de-duplication, latest version per key, ordered pulls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemart import config, schemas
from zonemart.functions.time import in_range, parse_wallclock
from zonemart.functions.values import matches_keywords


def dedupe_complaints(records: DataFrame) -> DataFrame:
    """Distinct rows over all columns; NULL equals NULL and strings compare exactly.

    A hash aggregation with a partial step, so a record repeated many times
    collapses inside each task before the shuffle.
    """
    return records.distinct()


def version_order(columns: Iterable[str] = schemas.COMPLAINT_RECORD_COLUMNS):
    """The struct a winning version maximises: closed time (NULL lowest), source file, then the
    remaining columns in table order (NULL lowest, strings by code point). It holds every column,
    so the winning row is read from it."""
    rest = [c for c in columns if c not in ("source_file",)]
    return F.struct(
        parse_wallclock("closed_date").alias("closed_at"),
        F.col("source_file"),
        *[F.col(c) for c in rest],
    )


def latest_by_key(records: DataFrame, key: str = "unique_key") -> DataFrame:
    """One row per key: the version with the greatest version_order, plus n_versions.

    max() over a struct is a partial aggregate, so a key with a third of all
    rows is reduced in every task before the shuffle; no group is ever held
    whole in memory.
    """
    cols = schemas.COMPLAINT_RECORD_COLUMNS
    packed = records.select(F.col(key).alias("_key"), version_order(cols).alias("v"))
    best = packed.groupBy("_key").agg(F.max("v").alias("v"), F.count(F.lit(1)).alias("n_versions"))
    return best.select(*[F.col(f"v.{c}") for c in cols], "n_versions")


def earliest_complaints(
    records: DataFrame,
    start: str = config.MART_START,
    end: str = config.MART_END,
    limit: int = config.COMPLAINT_PULL_CAP,
    offset: int = 0,
    keywords=config.COMPLAINT_KEYWORDS,
) -> DataFrame:
    """Themed complaints created in [start, end), in creation order, rows offset+1 .. offset+limit.

    Order: created time, unique_key, closed_date (NULL first), source_file,
    then the remaining columns, so that ties get a reproducible rank.

    Rows are counted per created second. A running sum over the per-minute
    totals (one row per minute of the range, the only single-partition step)
    plus a running sum over the at most 60 seconds of each minute gives every
    second its first position; only seconds that reach into the slice are
    kept, and each row's rank is its second's offset plus its row_number
    within the second. No task ranks more than one second of rows.
    """
    ts = parse_wallclock("created_date")
    cand = records.where(matches_keywords("complaint_type", keywords) & in_range(ts, start, end))
    cand = (
        cand.withColumn("_ts", ts)
        .withColumn("_minute", F.substring(F.col("_ts").cast("string"), 1, 16))
        .withColumn("_second", F.substring(F.col("_ts").cast("string"), 1, 19))
    )
    tie_break = [c for c in schemas.COMPLAINT_RECORD_COLUMNS if c not in ("unique_key", "closed_date", "source_file")]
    keys = ["_ts", "unique_key", "closed_date", "source_file"] + tie_break
    order = [F.col(c).asc_nulls_first() for c in keys]
    stop = offset + limit

    per_second = cand.groupBy("_minute", "_second").agg(F.count(F.lit(1)).alias("_n"))
    within_minute = Window.partitionBy("_minute").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = per_second.select(
        "_minute", "_second", F.coalesce(F.sum("_n").over(within_minute), F.lit(0)).alias("_in_minute")
    )
    per_minute = per_second.groupBy("_minute").agg(F.sum("_n").alias("_mn"))
    before_minute = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = per_minute.select(
        F.col("_minute").alias("_m"), F.coalesce(F.sum("_mn").over(before_minute), F.lit(0)).alias("_before_minute")
    ).where(F.col("_before_minute") < stop)
    offsets = (
        seconds.join(minutes, seconds["_minute"] == minutes["_m"])
        .select(F.col("_second").alias("_s"), (F.col("_before_minute") + F.col("_in_minute")).alias("_before"))
        .where(F.col("_before") < stop)
    )
    kept = cand.join(offsets, cand["_second"] == offsets["_s"])
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_second").orderBy(*order))
    ranked = kept.withColumn("rank", rank.cast("bigint"))
    return ranked.where((F.col("rank") > offset) & (F.col("rank") <= stop)).select(
        "rank", "unique_key", "created_date", "closed_date", "complaint_type", "borough",
        "incident_zip", "source_file",
    )
