"""Row filters and cleaning steps."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart import config
from zonemart.functions.time import in_range, parse_wallclock
from zonemart.functions.values import is_positive, matches_keywords


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with trip_distance > 0 and total_amount > 0; NULL or NaN drops the row.

    Works on raw or cleaned trips. On the raw scan the comparisons reach the
    Parquet reader as pushed filters.
    """
    return trips.where(is_positive("trip_distance") & is_positive("total_amount"))


def trip_reject_reason(trips: DataFrame) -> DataFrame:
    """Add `reason`: the first rule a trip breaks, or NULL for a valid trip."""
    d, a = F.col("trip_distance"), F.col("total_amount")
    reason = (
        F.when(d.isNull() | F.isnan(d), F.lit("missing_distance"))
        .when(d <= 0, F.lit("nonpositive_distance"))
        .when(a.isNull() | F.isnan(a), F.lit("missing_amount"))
        .when(a <= 0, F.lit("nonpositive_amount"))
    )
    return trips.withColumn("reason", reason)


TRIP_REJECT_REASONS = ("missing_distance", "nonpositive_distance", "missing_amount", "nonpositive_amount")


def filter_complaint_keywords(
    df: DataFrame, keywords: Iterable[str] = config.COMPLAINT_KEYWORDS, column: str = "complaint_type"
) -> DataFrame:
    """Keep complaints whose upper-cased type contains a keyword of the theme."""
    return df.where(matches_keywords(column, keywords))


def filter_time_range(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Half-open [start, end) on a timestamp column; bounds are 'YYYY-MM-DD' text."""
    return df.where(in_range(column, start, end))


def filter_created_range(df: DataFrame, start: str, end: str, column: str = "created_date") -> DataFrame:
    """Half-open range on a created_date kept as text, read as a wall-clock timestamp."""
    return df.where(in_range(parse_wallclock(column), start, end))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of the columns."""
    return df.dropna(how="any", subset=list(columns))


def fill_features_zero(df: DataFrame, features: Sequence[str], suffix: str = "__filled") -> DataFrame:
    """Add `<feature><suffix>` columns with NULL replaced by 0, leaving the originals unchanged."""
    return df.select(
        "*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c + suffix) for c in features]
    )
