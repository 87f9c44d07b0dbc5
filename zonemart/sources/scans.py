"""Scans of the raw inputs, each with an explicit schema and column pruning.

A scan fails when its path matches no file (Spark raises PATH_NOT_FOUND), so a
job never silently builds a mart from missing input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemart import schemas
from zonemart.functions.time import parse_wallclock_strict
from zonemart.functions.values import nan_to_null

TABLES = (
    "trip_records", "complaint_records", "complaint_pages", "zone_lookup",
    "weather_obs", "weather_payloads", "landed_months",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The eight mart columns of the raw trips, values as stored (NaN not yet normalised).

    Filters on this frame reach the Parquet reader; see scan_trips for the
    cleaned view.
    """
    return read_table(spark, path, schemas.TRIP_SCHEMA)


def normalize_trips(raw: DataFrame) -> DataFrame:
    """NaN in the double columns becomes NULL."""
    return raw.select(
        *[
            nan_to_null(c).alias(c) if c in schemas.TRIP_DOUBLE_COLUMNS else F.col(c)
            for c in schemas.TRIP_COLUMNS
        ]
    )


def scan_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip records, eight columns, NaN read as NULL, no filter."""
    return normalize_trips(read_trips(spark, path))


def read_complaint_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed complaint records, all twelve text columns."""
    return read_table(spark, path, schemas.COMPLAINT_RECORD_SCHEMA)


def scan_complaints(spark: SparkSession, path: str) -> DataFrame:
    """Seven complaint columns with created_date typed strictly as a wall-clock timestamp."""
    raw = read_table(
        spark, path,
        schemas.COMPLAINT_RECORD_SCHEMA,
    )
    return type_complaints(raw)


def type_complaints(raw: DataFrame) -> DataFrame:
    return raw.select(
        parse_wallclock_strict("created_date", "created_date").alias("created_date"),
        "complaint_type", "descriptor", "borough", "incident_zip", "latitude", "longitude",
    )


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.ZONE_LOOKUP_SCHEMA)


def scan_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup renamed for the marts, values unchanged."""
    z = read_zone_lookup(spark, path)
    return z.select(
        F.col("LocationID").cast("int").alias("zone_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
    )


def scan_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The same lookup from a CSV file with a header, as zone lookups are often published."""
    z = spark.read.csv(path, header=True, schema=schemas.ZONE_LOOKUP_SCHEMA)
    return z.select(
        F.col("LocationID").alias("zone_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
    )


def nanos_to_wallclock(c: str) -> Column:
    """Nanoseconds since 1970-01-01 00:00 (wall clock) as a TIMESTAMP_NTZ, floored to the microsecond."""
    micros = F.expr(f"({c} div 1000) - CASE WHEN {c} % 1000 < 0 THEN 1 ELSE 0 END")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def scan_weather(spark: SparkSession, path: str, nanos: bool = False) -> DataFrame:
    """Landed hourly weather renamed, with no unit change and no hour truncation.

    nanos=True reads files whose time column was stored with nanosecond
    precision (as pandas writes them). Spark's Parquet reader rejects such
    columns unless the session reads them as longs, so this turns on
    spark.sql.legacy.parquet.nanosAsLong and converts the longs back to
    wall-clock timestamps.
    """
    if nanos:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
        raw = spark.read.parquet(path)
        w = raw.select(
            nanos_to_wallclock("time").alias("time"),
            *[F.col(f.name).cast(f.dataType) for f in schemas.WEATHER_OBS_SCHEMA.fields if f.name != "time"],
        )
    else:
        w = read_table(spark, path, schemas.WEATHER_OBS_SCHEMA)
    return w.select(
        F.col("time").alias("weather_hour"),
        F.col("temperature_2m").alias("temp_c"),
        F.col("precipitation").alias("precip_mm"),
        F.col("snowfall").alias("snow_mm"),
        F.col("weathercode").alias("weather_code"),
    )


def union_periods(frames, schema) -> DataFrame:
    """Concatenate period files or pages read separately (for example when their stored types
    differ), keeping duplicates: each frame is cast to the target schema, and columns a
    frame lacks are NULL."""
    out = None
    for df in frames:
        cols = []
        for field in schema.fields:
            if field.name in df.columns:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        typed = df.select(*cols)
        out = typed if out is None else out.unionByName(typed)
    if out is None:
        raise ValueError("no frames to union")
    return out
