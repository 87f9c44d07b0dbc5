"""Raw weather API payloads (parallel hourly arrays) validated and flattened to hourly rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemart.functions.time import parse_wallclock
from zonemart.sources import sinks
from zonemart.sources.tables import path_exists

RANGE = ["start_date", "end_date"]
ARRAYS = ("temperature_2m", "precipitation", "snowfall", "weathercode")


def _len(c: Column) -> Column:
    return F.coalesce(F.array_size(c), F.lit(0))


def check_columns() -> list[Column]:
    """accepted and reason of a payload; a NULL array counts as empty.

    The explicit length test is needed because arrays_zip would silently pad
    shorter arrays with NULL.
    """
    n = _len(F.col("hourly.time"))
    mismatch = None
    for a in ARRAYS:
        term = _len(F.col(f"hourly.{a}")) != n
        mismatch = term if mismatch is None else mismatch | term
    no_times = F.col("hourly").isNull() | (n == 0)
    reason = F.when(no_times, F.lit("no times")).when(mismatch, F.lit("length mismatch"))
    return [reason.isNull().alias("accepted"), reason.alias("reason")]


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Per payload: accepted, reason ('no times' or 'length mismatch', else NULL) and n_hours."""
    n = F.when(F.col("hourly").isNull(), F.lit(0)).otherwise(_len(F.col("hourly.time")))
    return payloads.select("payload_id", *check_columns(), n.cast("int").alias("n_hours"))


def flatten_payloads(checked: DataFrame) -> DataFrame:
    """One row per accepted payload and 1-based array position, time read as a wall-clock timestamp."""
    acc = checked.where("accepted")
    zipped = F.arrays_zip(*[F.col(f"hourly.{c}").alias(c) for c in ("time",) + ARRAYS])
    exploded = acc.select("payload_id", "start_date", "end_date", F.posexplode(zipped).alias("pos", "z"))
    return exploded.select(
        "payload_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        parse_wallclock(F.col("z.time")).alias("time"),
        F.col("z.temperature_2m").alias("temperature_2m"),
        F.col("z.precipitation").alias("precipitation"),
        F.col("z.snowfall").alias("snowfall"),
        F.col("z.weathercode").alias("weathercode"),
        "start_date",
        "end_date",
    )


def flatten_accepted(payloads: DataFrame) -> DataFrame:
    """Validate, then flatten only the accepted payloads."""
    return flatten_payloads(payloads.select("*", *check_columns())).drop("start_date", "end_date")


def _replace_ranges(rows: DataFrame, payloads: DataFrame, dest: str) -> None:
    """Replace what dest holds of the payloads' ranges by rows, also where a range has none now."""
    if path_exists(rows.sparkSession, dest):
        held = rows.sparkSession.read.parquet(dest).select(*[F.col(c).cast("string").alias(c) for c in RANGE]).distinct()
        emptied = payloads.select(*RANGE).distinct().join(held, RANGE, "left_semi").join(rows, RANGE, "left_anti")
        for start, end in emptied.collect():
            sinks.replace_folder(rows.drop(*RANGE).limit(0), f"{dest}/start_date={start}/end_date={end}")
    if not rows.isEmpty():
        sinks.replace_partitions(rows, dest, RANGE)


def ingest_payloads(payloads: DataFrame, dest: str, quarantine: str) -> DataFrame:
    """Reject invalid payloads with their reason, land the hourly rows per requested range.

    Observations and rejects are partitioned by the request's range. Rerunning a range
    replaces both, so a payload that turned bad leaves no observations and one that was
    mended leaves no reject. Returns the landed observations.
    """
    checked = payloads.select("*", *check_columns())
    _replace_ranges(checked.where(~F.col("accepted")).select("payload_id", *RANGE, "reason"), payloads, quarantine)
    rows = flatten_payloads(checked)
    _replace_ranges(rows, payloads, dest)
    return rows.drop(*RANGE)
