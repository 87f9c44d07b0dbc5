"""Tables under fixed names that a rerun replaces in full.

Each name has two places. A new version is written to the one that readers don't use, and
counts from the moment Spark marks it as complete. So a reader gets the whole old table or the
whole new one, a failed write changes nothing, and a table can be computed from its own last
version. The version before the current one stays until the next replacement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonemart.sources import sinks
from zonemart.sources.tables import _fs

PLACES = ("a", "b")


def current_place(spark: SparkSession, path: str, mark: str = "_SUCCESS") -> str | None:
    """The place below path that was completed last, or None if none is complete."""
    written = {}
    for place in PLACES:
        files, marked = _fs(spark, f"{path}/{place}/{mark}")
        if files.exists(marked):
            written[place] = files.getFileStatus(marked).getModificationTime()
    return f"{path}/{max(written, key=written.__getitem__)}" if written else None


def spare_place(spark: SparkSession, path: str, mark: str = "_SUCCESS") -> str:
    """The place below path that the next version goes to."""
    taken = current_place(spark, path, mark)
    return next(f"{path}/{place}" for place in PLACES if f"{path}/{place}" != taken)


class MissingTableError(RuntimeError):
    """A table was read before any run wrote it."""


class TableStore:
    """The named tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        place = current_place(self.spark, f"{self.root}/{name}")
        if place is None:
            raise MissingTableError(f"there is no table {name} in {self.root}")
        return self.spark.read.parquet(place)

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table by the rows of df, also when there are none, and return it."""
        return sinks.materialize_table(df, spare_place(self.spark, f"{self.root}/{name}"), partition_by)
