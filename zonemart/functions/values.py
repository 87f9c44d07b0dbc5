"""Value expressions: NaN handling, flooring, keyword matching and rates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonemart import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that comparisons treat it as missing (NaN > 0 is true in Spark)."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_positive(c: Column | str) -> Column:
    """c > 0 with NULL and NaN false; written on the raw column so that Parquet can use it."""
    c = _col(c)
    return (c > 0) & ~F.isnan(c)


def clip_nonnegative(c: Column | str) -> Column:
    """Floor at 0 and keep NULL (greatest() would turn NULL into 0)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double"))


def matches_keywords(c: Column | str, keywords: Iterable[str] = config.COMPLAINT_KEYWORDS) -> Column:
    """Upper-cased text (Unicode rules, untrimmed) contains any keyword; NULL is no match."""
    up = F.upper(_col(c))
    cond = None
    for k in keywords:
        term = up.contains(k.upper())
        cond = term if cond is None else cond | term
    return F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(False)


def flag_at_least(c: Column | str, threshold: float) -> Column:
    """1 when c >= threshold, else 0 (also for NULL)."""
    return F.when(_col(c) >= threshold, F.lit(1)).otherwise(F.lit(0))


def per_100(numerator: Column | str, denominator: Column | str) -> Column:
    """100 * numerator / denominator when the denominator is positive, else NULL."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, F.lit(100.0) * n / d)
