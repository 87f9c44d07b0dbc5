"""Landed complaint API pages (JSON arrays of request objects) turned into complaint rows.

Each page is parsed inside the task that reads it with from_json; a page is
a bounded list of objects, so exploding it never gathers more than one page.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonemart import config, schemas
from zonemart.functions.time import in_range, parse_wallclock
from zonemart.functions.values import matches_keywords
from zonemart.sources import sinks

# The body followed by an empty array, so that a body with anything after its own array shows.
PAGE_AND_END_SCHEMA = T.ArrayType(T.ArrayType(schemas.COMPLAINT_FIELDS_SCHEMA))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add `records` (array of the eleven fields, absent keys NULL, unknown keys ignored) and `valid`.

    A body is valid when it is one JSON array whose elements are all objects and nothing else;
    any other body, cut off or followed by more text, gives valid = false and records NULL.
    """
    both = F.from_json(F.concat(F.lit("["), "body", F.lit(",[]]")), PAGE_AND_END_SCHEMA, {"allowSingleQuotes": "false"})
    parsed = pages.withColumn("both", both)
    records = F.get("both", F.lit(0))
    valid = (F.size("both") == 2) & records.isNotNull() & ~F.exists(records, lambda record: record.isNull())
    return (
        parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
        .withColumn("records", F.when(F.col("valid"), F.get("both", F.lit(0))))
        .drop("both")
    )


def page_records(pages: DataFrame) -> DataFrame:
    """One row per object of every valid page: page_id, source_file and the eleven fields."""
    parsed = parse_pages(pages).where("valid")
    exploded = parsed.select("page_id", "source_file", F.explode("records").alias("r"))
    return exploded.select(
        "page_id", *[F.col(f"r.{c}").alias(c) for c in schemas.COMPLAINT_FIELDS], "source_file"
    )


def read_complaint_json_files(spark, path: str) -> DataFrame:
    """Landed complaint pulls stored as JSON files (each an array of request objects).

    Absent keys become NULL and unknown keys are ignored; each file is parsed
    by the task that reads it.
    """
    return spark.read.schema(schemas.COMPLAINT_FIELDS_SCHEMA).option("multiLine", "true").json(path)


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a valid JSON array of objects."""
    return (
        parse_pages(pages)
        .where(~F.col("valid"))
        .select("page_id", "source_file", "page_offset", "fetched_at", F.lit("unparseable body").alias("reason"))
    )


def themed_page_records(
    pages: DataFrame,
    start: str = config.MART_START,
    end: str = config.MART_END,
    keywords=config.COMPLAINT_KEYWORDS,
) -> DataFrame:
    """Page records of the night-noise theme created in [start, end), with page_id first."""
    recs = page_records(pages)
    kept = recs.where(
        matches_keywords("complaint_type", keywords) & in_range(parse_wallclock("created_date"), start, end)
    )
    return kept.select("page_id", *schemas.COMPLAINT_FIELDS)


def ingest_pages(
    pages: DataFrame,
    dest: str,
    quarantine: str,
    start: str = config.MART_START,
    end: str = config.MART_END,
) -> DataFrame:
    """Land the themed records of a date range and quarantine unreadable pages.

    Every range has a folder of its own in dest and in quarantine, so a rerun
    replaces exactly its own output and no other range's. Records are
    partitioned by created month inside it. Returns the landed records.
    """
    part = f"range_start={start}/range_end={end}"
    kept = themed_page_records(pages, start, end)
    with_month = kept.withColumn("created_month", F.substring("created_date", 1, 7))
    sinks.replace_folder(quarantined_pages(pages), f"{quarantine}/{part}")
    sinks.replace_folder(with_month, f"{dest}/{part}", ["created_month"])
    return pages.sparkSession.read.schema(with_month.schema).parquet(f"{dest}/{part}").select(*kept.columns)


def range_name(start: str, end: str) -> str:
    """The name of a pulled date range, from start up to but not including end."""
    return f"311_night_{start}_to_{end}"


def backfill_ranges(pages: DataFrame, ranges: Iterable[tuple[str, str]], dest: str, quarantine: str) -> DataFrame:
    """Store the themed complaints of each date range below dest and return the whole store.

    Each range replaces only its own earlier rows, also when it now has none, so ranges may
    overlap, come in any order and be repeated. A complaint in several ranges is stored once for
    each. All ranges are served by one scan of the pages. The unreadable pages replace those
    quarantined before.
    """
    spark = pages.sparkSession
    names = {range_name(start, end): (start, end) for start, end in ranges}
    created = parse_wallclock("created_date")
    within = [F.when(in_range(created, start, end), F.lit(name)) for name, (start, end) in names.items()]
    themed = page_records(pages).where(matches_keywords("complaint_type")).drop("source_file")
    dealt = themed.withColumn("source_file", F.explode(F.array_compact(F.array(*within))))
    seen = Observation()
    counts = [F.count_if(F.col("source_file") == name).alias(name) for name in names]
    sinks.replace_partitions(dealt.observe(seen, *counts), dest, ["source_file"])
    for name in names:
        if not seen.get[name]:
            sinks.replace_folder(themed.limit(0), f"{dest}/source_file={name}")
    sinks.replace_folder(quarantined_pages(pages), quarantine)
    return spark.read.schema(dealt.schema).parquet(dest)


def union_complaint_sources(records: DataFrame, pages: DataFrame) -> DataFrame:
    """All landed records (origin 'file') plus every object of the valid pages (origin 'page')."""
    from_files = records.select(*schemas.COMPLAINT_RECORD_COLUMNS, F.lit("file").alias("origin"))
    from_pages = page_records(pages).select(*schemas.COMPLAINT_RECORD_COLUMNS, F.lit("page").alias("origin"))
    return from_files.unionByName(from_pages)
