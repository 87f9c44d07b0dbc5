"""Structured Streaming versions of the maintained tables.

Each job reads landed files as a stream, keeps running aggregates in the
streaming state store (no watermark: a row for any old hour still updates
that hour), and in foreachBatch writes the keys a micro-batch changed as one
numbered batch of a keyed upsert log (sources.tables.KeyedTable). The batch
number is the micro-batch id and is written with dynamic partition
overwrite, so a micro-batch replayed after a failure replaces its own output:
together with the checkpointed offsets and state, a restart neither loses nor
double-counts a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonemart import schemas
from zonemart.functions.time import hour_bucket, parse_wallclock_strict
from zonemart.functions.values import matches_keywords
from zonemart.operators.complaints import version_order
from zonemart.operators.filters import filter_valid_trips
from zonemart.session import use_rocksdb_state_store
from zonemart.sources import sinks
from zonemart.sources import weather_payloads as wp
from zonemart.sources.tables import KeyedTable


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in source_dir (optionally only names matching file_glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _upsert_writer(table: KeyedTable):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)

    return write


def _run(
    query_df: DataFrame, write_fn, checkpoint: str, output_mode: str, once: bool, interval: str = "1 minute"
) -> StreamingQuery:
    """Start the query: with once, consume what has landed and stop; otherwise run one
    micro-batch per interval until stopped."""
    use_rocksdb_state_store(query_df.sparkSession)
    writer = (
        query_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_fn)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    q = writer.start()
    if once:
        try:
            q.awaitTermination()
        finally:
            q.stop()
    return q


TRIP_KEYS = ("pickup_hour", "zone_id")


def trips_hourly_stream(stream: DataFrame) -> DataFrame:
    """Running zone-hour sums of valid trips; averages are finished when the table is read."""
    valid = filter_valid_trips(stream)
    return valid.groupBy(
        hour_bucket("tpep_pickup_datetime").alias("pickup_hour"), F.col("PULocationID").alias("zone_id")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("sum_trip_distance"),
        F.sum("total_amount").alias("revenue"),
    )


def maintain_trips_hourly(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the hourly zone trip table up to date as trip files land."""
    stream = file_stream(spark, source_dir, schemas.TRIP_SCHEMA, file_glob, max_files_per_trigger)
    table = KeyedTable(spark, table_path, TRIP_KEYS)
    return _run(trips_hourly_stream(stream), _upsert_writer(table), checkpoint, "update", once, interval)


def read_trips_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    t = KeyedTable(spark, table_path, TRIP_KEYS).read()
    return t.select(
        "pickup_hour", "zone_id", F.col("trips"),
        (F.col("sum_trip_distance") / F.col("trips")).alias("avg_trip_distance"),
        (F.col("revenue") / F.col("trips")).alias("avg_total_amount"),
        "revenue",
    )


BOROUGH_KEYS = ("complaint_hour", "borough")


def borough_complaints_stream(stream: DataFrame) -> DataFrame:
    themed = stream.where(matches_keywords("complaint_type"))
    return themed.groupBy(
        hour_bucket(parse_wallclock_strict("created_date", "created_date")).alias("complaint_hour"), "borough"
    ).agg(F.count(F.lit(1)).alias("borough_complaints_total"))


def maintain_borough_complaints(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep themed complaint totals per (hour, borough as spelled) as complaint records land."""
    stream = file_stream(spark, source_dir, schemas.COMPLAINT_RECORD_SCHEMA, file_glob, max_files_per_trigger)
    table = KeyedTable(spark, table_path, BOROUGH_KEYS)
    return _run(borough_complaints_stream(stream), _upsert_writer(table), checkpoint, "update", once, interval)


def read_borough_complaints(spark: SparkSession, table_path: str) -> DataFrame:
    return KeyedTable(spark, table_path, BOROUGH_KEYS).read().select(
        "complaint_hour", "borough", F.col("borough_complaints_total").cast("bigint")
    )


LATEST_COLUMNS = ("unique_key", "created_date", "closed_date", "complaint_type", "borough", "source_file")


def latest_complaints_stream(stream: DataFrame, columns: Sequence[str] = LATEST_COLUMNS) -> DataFrame:
    """Per request number, the winning version so far (independent of arrival order) and its version count."""
    packed = stream.select("unique_key", version_order().alias("v"))
    best = packed.groupBy("unique_key").agg(F.max("v").alias("v"), F.count(F.lit(1)).alias("n_versions"))
    return best.select(*[F.col(f"v.{c}").alias(c) for c in columns], "n_versions")


def maintain_latest_complaints(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Merge each micro-batch's changed request numbers into the table keyed by unique_key."""
    stream = file_stream(spark, source_dir, schemas.COMPLAINT_RECORD_SCHEMA, file_glob, max_files_per_trigger)
    table = KeyedTable(spark, table_path, ("unique_key",))
    return _run(latest_complaints_stream(stream), _upsert_writer(table), checkpoint, "update", once, interval)


def read_latest_complaints(spark: SparkSession, table_path: str) -> DataFrame:
    return KeyedTable(spark, table_path, ("unique_key",)).read().select(*LATEST_COLUMNS, "n_versions")


def _payload_writer(observations: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.select("*", *wp.check_columns())
        bad = checked.where(~F.col("accepted")).select("payload_id", "start_date", "end_date", "reason")
        sinks.replace_partitions(bad.withColumn("batch", F.lit(batch_id)), quarantine, ["batch"])
        rows = wp.flatten_payloads(checked).drop("start_date", "end_date")
        sinks.replace_partitions(rows.withColumn("batch", F.lit(batch_id)), observations, ["batch"])

    return write


def maintain_weather_payloads(
    spark: SparkSession,
    source_dir: str,
    observations: str,
    quarantine: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Validate and flatten weather payloads as they land; rejected payloads go to the quarantine."""
    stream = file_stream(spark, source_dir, schemas.WEATHER_PAYLOAD_SCHEMA, file_glob, max_files_per_trigger)
    return _run(stream, _payload_writer(observations, quarantine), checkpoint, "append", once, interval)


def read_observations(spark: SparkSession, observations: str) -> DataFrame:
    return spark.read.parquet(observations).drop("batch")
