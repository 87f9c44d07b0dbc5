"""Reading input tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import zonemart
from zonemart.session import new_run_dir

# A word in contracts that count or compare words: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Applications whose executors have this package.
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, so that their Python workers can import it."""
    package = Path(zonemart.__file__).parent
    context = spark.sparkContext
    if package.is_dir() and context.applicationId not in _shipped:
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='zonemart-')}/zonemart", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet below the shared work folder and return a scan of it.

    The scan starts from durable files, so a lost executor costs no
    recomputation of what led to df. Shuffle files of the write are deleted
    at its end, not at some later garbage collection.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{name}")
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def text_key() -> F.Column:
    """Tells apart rows that share a doc_id but not a text."""
    return F.xxhash64("text")


def bounded_sample(rows: DataFrame, by: str, most: int) -> DataFrame:
    """At most `most` rows of each value of `by`, those whose doc_id has the smallest hash.

    Every value of `by` keeps rows. A threshold from the group's count thins every group first, so that only about twice
    the rows that stay are sorted.
    """
    order = F.xxhash64("doc_id")
    counts = rows.groupBy(F.col(by).alias("group")).agg(F.count("*").alias("group_rows"))
    thinned = (
        rows.join(F.broadcast(counts), F.col(by) == F.col("group"))
        .where((order / 2.0**64 + 0.5) * F.col("group_rows") < 2 * most + 50)
        .drop("group", "group_rows")
    )
    rank = F.row_number().over(Window.partitionBy(by).orderBy(order, "doc_id"))
    return thinned.withColumn("sample_rank", rank).where(F.col("sample_rank") <= most).drop("sample_rank")


def map_texts(
    docs: DataFrame,
    schema: str,
    score: Callable[[pa.Array], list[list]],
    keep: Sequence[str] = ("doc_id",),
    at_once: int = 10_000,
) -> DataFrame:
    """Apply score to the texts of each Arrow batch and return `keep` plus its columns.

    schema is the DDL of the new columns; score takes the string array of a batch and
    returns one list of values per new column. It gets at_once texts at most, which bounds the
    memory for columns larger than the texts. No shuffle takes place.
    """
    ship_package(docs.sparkSession)
    kept = docs.select(*keep, F.col("text").cast("string").alias("text"))
    added = StructType.fromDDL(schema)
    types = [field.type for field in to_arrow_schema(added)]
    names = [*keep, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                some = batch.slice(at, at_once)
                columns = score(some.column(len(keep)))
                arrays = [pa.array(values, type=kind) for values, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*some.columns[: len(keep)], *arrays], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields[: len(keep)], *added.fields]))
