"""Removing passages of three or more lines that an earlier document already has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemart.llm.tables import text_key

WINDOW_LINES = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per WINDOW_LINES consecutive lines: (doc_id, text_key, start, hash, check).

    hash and check are two independent hashes of the window's lines. Windows of blank
    lines only are left out.
    """

    def window(start):
        lines = [F.get("lines", start + i) for i in range(WINDOW_LINES)]
        return F.struct(
            start.alias("start"),
            F.xxhash64(*lines).alias("hash"),
            F.hash(*lines).alias("check"),
            (F.trim(F.concat(*lines)) != "").alias("filled"),
        )

    last = F.size("lines") - WINDOW_LINES
    return (
        docs.select("doc_id", text_key().alias("text_key"), F.split("text", "\n", -1).alias("lines"))
        .where(last >= 0)
        .select("doc_id", "text_key", F.explode(F.transform(F.sequence(F.lit(0), last), window)).alias("w"))
        .where("w.filled")
        .select("doc_id", "text_key", "w.start", "w.hash", "w.check")
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Lines to remove: (doc_id, text_key, spans) with sorted, disjoint spans [from, to).

    Of equal windows the one with the smallest (doc_id, text_key, start) stays; every other
    one is removed. Overlapping and touching windows merge into one span.
    """
    windows = line_windows(docs)
    place = F.struct("doc_id", "text_key", "start")
    first = (
        windows.groupBy("hash", "check")
        .agg(F.count("*").alias("n"), F.min(place).alias("first"))
        .where("n > 1")
        .drop("n")
    )
    in_document = Window.partitionBy("doc_id", "text_key").orderBy("start")
    return (
        windows.join(first, ["hash", "check"])
        .where(place != F.col("first"))
        .select("doc_id", "text_key", "start")
        .withColumn("gap", F.col("start") > F.lag("start").over(in_document) + WINDOW_LINES)
        .withColumn("span", F.sum(F.coalesce(F.col("gap"), F.lit(False)).cast("int")).over(in_document))
        .groupBy("doc_id", "text_key", "span")
        .agg(F.min("start").alias("from"), (F.max("start") + WINDOW_LINES).alias("to"))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("spans"))
    )


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """Documents without the line passages that an earlier document has.

    Returns (doc_id, text, n_lines, n_removed), one row per input row; text is what stays,
    lines joined again by line feeds. Earlier means a smaller doc_id (null first), in one
    document an earlier line. Only doc_id and text are read; other columns may have any
    name. A null text stays null and has no lines; an empty text has one. Texts of fewer
    than three lines are never changed. Rows equal in doc_id and text count as one document
    and get the same result. An empty table gives an empty result.
    """
    spans = repeated_spans(docs).select(
        F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"), "spans"
    )
    lines = F.split("text", "\n", -1)
    ends = F.concat(F.array(F.lit(0)), F.col("spans.to"))
    starts = F.concat(F.col("spans.from"), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(ends, starts, lambda a, b: F.slice("lines", a + 1, b - a)))
    n_removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["to"] - s["from"])
    return (
        docs.select("doc_id", "text", text_key().alias("text_key"))
        .join(
            spans,
            F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key")),
            "left",
        )
        .withColumn("lines", F.when(F.col("spans").isNotNull(), lines))
        .select(
            "doc_id",
            F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
            F.coalesce(n_removed, F.lit(0)).alias("n_removed"),
        )
    )
