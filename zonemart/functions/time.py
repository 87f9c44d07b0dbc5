"""Wall-clock time expressions: hour buckets, strict text parsing and calendar flags.

All timestamps are zone-less (TIMESTAMP_NTZ). Nothing here depends on the
session time zone, so a repeated autumn hour stays one bucket.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonemart import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(c: Column | str) -> Column:
    """Truncate a wall-clock timestamp to its hour, keeping TIMESTAMP_NTZ.

    date_trunc would return a zoned timestamp; building the value from its
    parts keeps the result independent of the session time zone.
    """
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' text."""
    if len(text) == 10:
        text = text + " 00:00:00"
    dt.datetime.fromisoformat(text)
    return F.lit(text).cast("timestamp_ntz")


def parse_wallclock(c: Column | str) -> Column:
    """Text such as '2023-10-01T22:05:00.000' read as a wall-clock timestamp, NULL if unreadable."""
    return _col(c).try_cast("timestamp_ntz")


def parse_wallclock_strict(c: Column | str, what: str = "timestamp") -> Column:
    """As parse_wallclock, but a non-NULL text that does not parse fails the job.

    Strictness does not rely on the session's ANSI setting.
    """
    c = _col(c)
    parsed = c.try_cast("timestamp_ntz")
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), c)),
    ).otherwise(parsed)


def in_range(c: Column | str, start: str, end: str) -> Column:
    """Half-open [start, end) on a wall-clock timestamp; NULL is outside."""
    c = _col(c)
    return (c >= ntz(start)) & (c < ntz(end))


def hour_of_day(c: Column | str) -> Column:
    return F.hour(_col(c))


def day_of_week(c: Column | str) -> Column:
    """Monday = 0 to Sunday = 6."""
    return F.weekday(_col(c))


def flag(cond: Column) -> Column:
    """A 0/1 integer flag; a NULL condition counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def overnight_window(c: Column | str, month: int, day: int, next_month: int, next_day: int) -> Column:
    """From 18:00 on month/day until 04:00 on the next day, in any year."""
    c = _col(c)
    h = F.hour(c)
    return ((F.month(c) == month) & (F.dayofmonth(c) == day) & (h >= 18)) | (
        (F.month(c) == next_month) & (F.dayofmonth(c) == next_day) & (h < 4)
    )


def holiday_name(c: Column | str, holidays: Mapping[dt.date, str] | None = None) -> Column:
    """Holiday name of the timestamp's date, or the empty string."""
    holidays = config.HOLIDAYS if holidays is None else holidays
    if not holidays:
        return F.lit("")
    pairs = []
    for day, name in holidays.items():
        pairs += [F.lit(day), F.lit(name)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.to_date(_col(c))), F.lit(""))


def calendar_columns(
    c: Column | str,
    holidays: Mapping[dt.date, str] | None = None,
    payday_days: Iterable[int] = config.PAYDAY_DAYS,
) -> list[Column]:
    """Time-of-day, weekday and event flags of an hour, in output order."""
    c = _col(c)
    h = F.hour(c)
    dow = F.weekday(c)
    name = holiday_name(c, holidays)
    return [
        h.alias("hour_of_day"),
        dow.alias("day_of_week"),
        flag(dow >= 5).alias("is_weekend"),
        flag((h >= 20) | (h < 6)).alias("is_night"),
        F.to_date(c).alias("date"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        flag(((dow == 4) & (h >= 18)) | ((dow == 5) & (h < 4))).alias("is_friday_night"),
        name.alias("holiday_name"),
        flag(name != "").alias("is_holiday"),
        flag(overnight_window(c, 12, 31, 1, 1)).alias("is_nye"),
        flag(overnight_window(c, 10, 31, 11, 1)).alias("is_halloween"),
        flag(F.dayofmonth(c).isin(list(payday_days))).alias("is_payday_window"),
    ]


CALENDAR_COLUMNS = (
    "hour_of_day", "day_of_week", "is_weekend", "is_night", "date", "month", "day",
    "is_friday_night", "holiday_name", "is_holiday", "is_nye", "is_halloween", "is_payday_window",
)
