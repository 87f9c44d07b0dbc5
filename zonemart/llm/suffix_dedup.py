"""Removing long byte strings that an earlier text already has.

A bucket holds the positions whose next bytes are equal and is named by a number that depends
on those bytes alone. The bucket of a position for 2h bytes follows from its bucket for h bytes
and that of the position h further on, so each level reuses the one before. Every task names
all its positions this way, without sorting them.

Most positions need no row of their own. Of every string of LENGTH bytes, the GRAM-byte
string with the smallest bucket number inside it is its anchor. Equal strings have equal
anchors at equal places, so

1. anchors alone are shuffled; strings around an anchor whose bucket has one member are new;
2. neighbouring strings with the same anchor form a run. A run equal to an earlier run is
   removed whole;
3. the runs that are left in buckets with several different runs are refined to single
   strings of LENGTH bytes, and all but the first of equal ones are removed.

Equal rows within a task's batch are folded before every shuffle, so a passage that a third
of all documents share reaches the next task once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonemart.llm.hashing import BASE, BYTE_VALUES, mixed, text_bytes
from zonemart.llm.tables import ship_package, stored, text_key

LENGTH = 100
GRAM = 32
WIDE = 64
# With more different runs than this in one batch, an anchor's runs are known to need
# refinement; only two of them are still sent, to tell other batches.
FEW_RUNS = 8

REMOVED, OPEN, WITNESS, PROBE = 0, 1, 2, 3
RUNS = "bucket bigint, content bigint, doc bigint, place bigint, n bigint, state int"


def refined(buckets: np.ndarray, length: int, reach: int) -> np.ndarray:
    """Buckets for `reach` more bytes, from those for `length` bytes at i and at i + reach."""
    return buckets[:-reach] * np.uint64(pow(BASE, length, 2**64)) + buckets[reach:]


def buckets(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all positions for GRAM bytes, and for LENGTH bytes."""
    level, length = BYTE_VALUES[text], 1
    while length < WIDE:
        if length == GRAM:
            grams = mixed(level)
        level, length = refined(level, length, length), 2 * length
    return grams, mixed(refined(mixed(level), WIDE, LENGTH - WIDE))


def runs(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of string starts with a common anchor: (anchor bucket, content, first start, number of starts)."""
    grams, strings = buckets(text)
    position_bits = max(1, int(len(grams)).bit_length())
    mask = np.uint64((1 << position_bits) - 1)
    least, width, wanted = (grams & ~mask) | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    anchor = (least & mask).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    last = np.concatenate((first[1:], [len(anchor)])) - 1
    content = mixed(strings[first] + mixed(strings[last] + (last - first).astype(np.uint64)))
    content = mixed(content + (anchor[first] - first).astype(np.uint64))
    return grams[anchor[first]], content, first, last - first + 1


def _repeats(*keys: np.ndarray) -> np.ndarray:
    """Marks rows whose keys equal those of a row further up."""
    key = keys[0]
    for more in keys[1:]:
        key = mixed(key + mixed(more))
    order = np.argsort(key, kind="stable")
    repeat = np.zeros(len(key), bool)
    repeat[order[1:]] = key[order[1:]] == key[order[:-1]]
    return repeat


def _joined(doc: np.ndarray, place: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Adjacent ranges of starts as one; rows are in order."""
    if not len(doc):
        return doc, place, n
    first = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + n[:-1]))))
    return doc[first], place[first], np.add.reduceat(n, first)


def _rows(*parts: tuple) -> pa.RecordBatch:
    """One batch of RUNS; each part is (bucket, content, doc, place, n, state), numbers standing for columns."""
    columns = []
    for position, kind in enumerate([np.int64] * 5 + [np.int32]):
        values = [
            np.asarray(part[position]).astype(np.uint64).view(np.int64)
            if np.asarray(part[position]).dtype == np.uint64
            else np.broadcast_to(np.asarray(part[position], kind), np.shape(part[2]))
            for part in parts
        ]
        columns.append(pa.array(np.concatenate(values).astype(kind)))
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "content", "doc", "place", "n", "state"])


def _anchored_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc = batch.column("doc").to_numpy()
        texts, found = text_bytes(batch.column("text")), []
        for row in np.argsort(doc):
            if len(texts[row]) >= LENGTH:
                bucket, content, start, n = runs(texts[row])
                found.append((bucket, content, np.full(len(n), doc[row]), start, n))
        if not found:
            continue
        bucket, content, doc, place, n = (np.concatenate(column) for column in zip(*found, strict=True))
        repeat = _repeats(bucket, content)
        removed = _joined(doc[repeat], place[repeat], n[repeat])
        bucket, content, doc, place, n = (column[~repeat] for column in (bucket, content, doc, place, n))
        _, which, count = np.unique(bucket, return_inverse=True, return_counts=True)
        state = np.full(len(bucket), PROBE)
        many = np.flatnonzero(count[which] > FEW_RUNS)
        many = many[np.argsort(which[many], kind="stable")]
        state[many] = OPEN
        leads = np.flatnonzero(np.concatenate(([True], np.diff(which[many]) > 0))) if len(many) else many
        state[many[leads]] = state[many[leads + 1]] = WITNESS
        yield _rows((bucket, content, doc, place, n, state), (0, 0, *removed, REMOVED))


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc = batch.column("doc").to_numpy()
        texts, ranges, found = text_bytes(batch.column("text")), batch.column("ranges"), []
        for row in np.argsort(doc):
            starts = _starts(ranges[row])
            found.append((buckets(texts[row])[1][starts], np.full(len(starts), doc[row]), starts))
        if not found:
            continue
        string, doc, place = (np.concatenate(column) for column in zip(*found, strict=True))
        repeat = _repeats(string)
        removed = _joined(doc[repeat], place[repeat], np.ones(repeat.sum(), np.int64))
        new = ~repeat
        yield _rows((string[new], 0, doc[new], place[new], 1, PROBE), (0, 0, *removed, REMOVED))


def _starts(ranges: pa.ListScalar) -> np.ndarray:
    """Sorted starts from a flat list of (first, number) pairs."""
    first, n = ranges.values.to_numpy().reshape(-1, 2).T
    order = np.argsort(first)
    first, n = first[order], n[order]
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, ranges in zip(text_bytes(batch.column("text")), batch.column("ranges"), strict=True):
            cut = []
            if ranges.is_valid:
                first, n = ranges.values.to_numpy().reshape(-1, 2).T
                order = np.argsort(first)
                low, high = first[order], np.maximum.accumulate((first + n - 1 + LENGTH)[order])
                opens = np.concatenate(([True], low[1:] > high[:-1]))
                cut = list(zip(low[opens].tolist(), high[np.concatenate((opens[1:], [True]))].tolist(), strict=True))
            edges = [0, *(edge for span in cut for edge in span), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"from": a, "to": b} for a, b in cut])
        span = pa.struct([("from", pa.int64()), ("to", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
            names=["doc_id", "spans", "kept"],
        )


def _ranges(rows: DataFrame) -> DataFrame:
    """(of_doc, ranges): a flat list of (first start, number of starts) for each text."""
    pairs = F.flatten(F.collect_list(F.array("place", "n")))
    return rows.groupBy(F.col("doc").alias("of_doc")).agg(pairs.alias("ranges"))


def _numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, text, doc): a number for each document in the order of doc_id, null first.

    The number is the doc_id itself unless an id is null or repeated. Then texts with equal ids
    are told apart by a 64-bit hash and lie in its order.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if texts.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return texts.withColumn("doc", F.col("doc_id"))
    order = F.asc_nulls_first("of_id"), F.asc("of_key")
    keys = texts.select(F.col("doc_id").alias("of_id"), text_key().alias("of_key")).distinct()
    in_order = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    numbers = stored(in_order.withColumn("doc", F.monotonically_increasing_id()), "numbers")
    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (text_key() == F.col("of_key"))
    return texts.join(numbers, same).select("doc_id", "text", "doc")


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Every text without the bytes of LENGTH-byte strings that also start earlier.

    Returns (doc_id, spans, kept), one row per input row: spans are the removed byte ranges
    [from, to) of the UTF-8 text, maximal and in order, and kept the other bytes. Earlier
    means a smaller doc_id (null first), in one document an earlier start; strings are judged
    on the input, overlaps count, and none reaches across documents. Null is an empty text.
    Texts below LENGTH bytes stay whole. Rows equal in doc_id and text are one document.
    Only doc_id and text are read.
    """
    ship_package(docs.sparkSession)
    texts = _numbered(docs)
    long_texts = texts.select("doc", "text").where(F.octet_length("text") >= LENGTH)

    found = long_texts.mapInArrow(_anchored_runs, RUNS)
    shared = F.col("state") >= WITNESS
    bucket = F.when(shared, F.col("bucket")).otherwise(F.xxhash64("doc", "place"))
    in_bucket = Window.partitionBy("shared", "bucket").orderBy("content", "doc", "place")
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("doc", "place")
    judged = (
        found.withColumn("shared", shared)
        .withColumn("bucket", bucket)
        .withColumn("before", F.lag("content").over(in_bucket))
        .withColumn("place_before", F.lag(place).over(in_bucket))
        .withColumn("several", F.first("content").over(whole) != F.last("content").over(whole))
    )
    repeated = F.col("shared") & F.coalesce(
        (F.col("before") == F.col("content")) & (F.col("place_before") != place), F.lit(False)
    )
    marks = stored(
        judged.select("doc", "place", "n", F.when(repeated, REMOVED).when(F.col("shared") & F.col("several"), OPEN).otherwise(F.col("state")).alias("state")).where(
            F.col("state") <= WITNESS
        ),
        "marks",
    )

    strings = (
        long_texts.join(_ranges(marks.where(F.col("state") != REMOVED)), F.col("doc") == F.col("of_doc"))
        .select("doc", "text", "ranges")
        .mapInArrow(_single_strings, RUNS)
    )
    new = F.col("state") == PROBE
    equal = Window.partitionBy("new", "bucket").orderBy("doc", "place")
    repeats = stored(
        strings.withColumn("new", new)
        .withColumn("bucket", F.when(new, F.col("bucket")).otherwise(F.xxhash64("doc", "place")))
        .withColumn("first", F.first(place).over(equal))
        .where(~F.col("new") | (F.col("first") != place))
        .select("doc", "place", "n"),
        "repeats",
    )

    removed = marks.where(F.col("state") == REMOVED).select("doc", "place", "n").unionByName(repeats)
    return (
        texts.join(_ranges(removed), F.col("doc") == F.col("of_doc"), "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(_without, "doc_id bigint, spans array<struct<from:bigint,to:bigint>>, kept binary")
    )
