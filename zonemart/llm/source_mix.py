"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed position in [0, 2**36), a hash of its id and text. A source
contributes all documents whose position lies below the source's threshold, so a smaller
budget always takes a subset of what a larger one takes, and choosing documents is a
filter, not a sort. The threshold comes from a histogram of words by source and position
bucket; only the bucket in which the budget runs out is split further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemart.llm.tables import WORD, stored

LEVEL_BITS = 12
LEVELS = 3
POSITION_BITS = LEVEL_BITS * LEVELS


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def position() -> Column:
    """The fixed place of a document in its source's order, from doc_id and text."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POSITION_BITS)


def source_targets(
    sized: DataFrame, weights: Sequence[float], share: float, max_repeats: int
) -> DataFrame:
    """Target words of each source: (source, source_size, target).

    Sources in code-point order, null last, take the weights in turn. Together they get
    share times all words; a source stops at max_repeats times its own words and its
    excess goes to the others by weight. That is the level at which
    sum(min(level * weight, cap)) meets the total: with sources sorted by cap / weight,
    the first one that the level of the remaining sources does not fill ends the search.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((rank - 1) % len(weights) + 1).cast("int")
    )
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped_before = F.coalesce(
        F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.least(F.lit(float(share)), F.lit(float(max_repeats))) * F.sum("source_size").over(everything)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(max_repeats))
        .withColumn("level", (total - capped_before) / weight_left)
        .withColumn("step", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.row_number().over(by_fill)))
        .withColumn("level", F.min_by("level", "step").over(everything))
        .select(
            "source",
            "source_size",
            F.least(
                F.coalesce(F.col("level") * F.col("weight"), F.col("cap").cast("double")),
                F.col("cap").cast("double"),
            ).alias("target"),
        )
    )


def source_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source the copies that all its documents get and the threshold for one more.

    sized holds (source, position, size). Each of the LEVELS steps sums words by source and
    bucket, finds the bucket in which the source's budget runs out, and carries on inside
    that bucket alone. The last bucket is taken when that comes nearer to the target.
    """
    state = targets.withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
    state = state.withColumn("partial", F.col("need") > 0).withColumn("prefix", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        shift = POSITION_BITS - level * LEVEL_BITS
        at = state.select(F.col("source").alias("at_source"), "need", "prefix")
        bucket = F.shiftright("position", shift)
        histogram = (
            sized.join(
                at,
                F.col("source").eqNullSafe(F.col("at_source"))
                & (F.shiftright("position", shift + LEVEL_BITS) == F.col("prefix")),
            )
            .groupBy("source", "need", bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        running = Window.partitionBy("source").orderBy("bucket")
        boundary = (
            histogram.withColumn("after", F.sum("words").over(running))
            .where(F.col("after") > F.col("need"))
            .groupBy(F.col("source").alias("at_source"))
            .agg(F.min(F.struct("bucket", "words", "after")).alias("cut"))
        )
        state = (
            state.join(boundary, F.col("source").eqNullSafe(F.col("at_source")), "left")
            .withColumn("need", F.col("need") - F.coalesce(F.col("cut.after") - F.col("cut.words"), F.lit(0)))
            .withColumn("prefix", F.coalesce(F.col("cut.bucket"), F.col("prefix") * 2**LEVEL_BITS))
            .withColumn("words", F.col("cut.words"))
            .drop("at_source", "cut")
        )
    nearer = (F.col("words") - F.col("need") < F.col("need")).cast("long")
    return state.select(
        "source",
        "source_size",
        "target",
        F.col("whole").cast("int").alias("whole"),
        F.when(F.col("partial"), F.col("prefix") + F.coalesce(nearer, F.lit(0))).otherwise(0).alias("threshold"),
    )


def source_cuts(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """The measured documents and, for each source, how far the mix reaches into it.

    Returns (sized, cuts): sized holds (doc_id, source, position, size) and cuts one row
    per source (source, source_size, target, whole, threshold). A document gets whole
    copies, and one more when its position lies below threshold.
    """
    sized = stored(
        docs.select("doc_id", "source", position().alias("position"), word_count(F.col("text")).alias("size")),
        "source_mix",
    )
    targets = stored(source_targets(sized, weights, share, max_repeats), "source_mix")
    return sized, stored(source_thresholds(sized, targets), "source_mix")


def with_copies(measured: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target and copies to rows that hold source and position."""
    by_source = cuts.withColumnRenamed("source", "of_source")
    return measured.join(by_source, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "copies", F.col("whole") + (F.col("position") < F.col("threshold")).cast("int")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How often a weighted mix takes each document; options as for source_cuts.

    Returns (doc_id, source, size, source_size, target, copies, taken), one row per input
    row: size is the document's words, copies how often the mix takes it and taken their
    product. Only doc_id, text and source are read; other columns may have any name. A null
    text has no words, a null source is a source of its own, a null doc_id is an id like
    any other. Rows equal in doc_id and text share one decision. A source without words has
    the target 0. An empty table gives an empty result. The mix is a function of the rows
    alone: reruns and other partitionings agree.
    """
    sized, cuts = source_cuts(docs, **options)
    return with_copies(sized, cuts).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix takes them: absent, once, or as several equal rows.

    Every column of docs is kept. Null and odd values are treated as in mix_sources.
    """
    _, cuts = source_cuts(docs, **options)
    placed = docs.select(F.struct(*docs.columns).alias("doc"), "source", position().alias("position"))
    return (
        with_copies(placed, cuts)
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc.*")
    )
