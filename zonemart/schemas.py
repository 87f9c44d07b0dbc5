"""Explicit schemas of the raw inputs, so that no job depends on schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_COLUMNS = (
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "fare_amount", "total_amount",
)
TRIP_DOUBLE_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")

# The eight trip columns the marts read.
TRIP_SCHEMA = T.StructType([
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

# A full raw trip record as landed from a monthly file.
TRIP_RECORD_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("source_month", T.StringType()),
])

# The eleven fields of a service request, all text as the source API gives them.
COMPLAINT_FIELDS = (
    "unique_key", "created_date", "closed_date", "complaint_type", "descriptor",
    "agency", "borough", "incident_zip", "latitude", "longitude", "location_type",
)
COMPLAINT_FIELDS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in COMPLAINT_FIELDS])

# A landed complaint record: the eleven fields plus the file it came in.
COMPLAINT_RECORD_COLUMNS = COMPLAINT_FIELDS + ("source_file",)
COMPLAINT_RECORD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in COMPLAINT_RECORD_COLUMNS]
)

COMPLAINT_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

WEATHER_OBS_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("temperature_2m", T.DoubleType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("snowfall", T.DoubleType()),
    T.StructField("weathercode", T.IntegerType()),
])

HOURLY_WEATHER_SCHEMA = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
    T.StructField("precipitation", T.ArrayType(T.DoubleType())),
    T.StructField("snowfall", T.ArrayType(T.DoubleType())),
    T.StructField("weathercode", T.ArrayType(T.IntegerType())),
])

WEATHER_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("hourly", HOURLY_WEATHER_SCHEMA),
])

LANDED_MONTHS_SCHEMA = T.StructType([
    T.StructField("source_month", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("status", T.StringType()),
])
