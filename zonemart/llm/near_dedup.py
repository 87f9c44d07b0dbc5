"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

Documents with equal shingle sets are one node. Many universal hash minima, cut into bands,
bring similar nodes into common buckets. Within each bucket, signatures are compared; nodes
with similar signatures form a family, whose pairs are confirmed on the full sets. Connected
components of the confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from zonemart.llm.components import connected_components
from zonemart.llm.hashing import mixed, text_bytes, word_hashes
from zonemart.llm.tables import map_texts, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75  # per cent of the union
# 40 bands of 5 minima: sets with three quarters in common miss all buckets once in 50,000 pairs.
BANDS, BAND_ROWS = 40, 5
MINIMA = BANDS * BAND_ROWS
# Signatures that agree in fewer minima than this share belong to sets below MIN_SIMILARITY
# (five standard deviations away).
MIN_AGREEMENT = 0.6
# Larger families are compared block by block.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 700, 400_000
# So are the signatures of larger buckets.
BLOCK_SIGNATURES = 4_000
MATRIX_COLUMNS = 8_192

_random = np.random.default_rng(20_240_501)
FACTORS = _random.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 2**32, (MINIMA, 1), dtype=np.uint32)


def shingle_set(text: np.ndarray) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; of the whole text if it has fewer words."""
    words = word_hashes(text)
    if not len(words):
        return words
    length = min(SHINGLE_WORDS, len(words))
    shingles = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        shingles = mixed(shingles + words[i : len(words) - length + 1 + i])
    return np.unique(shingles)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash (a * x + b) over the set."""
    low = np.full(MINIMA, 2**32 - 1, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(x), 2048):
        np.minimum(low, (FACTORS * x[None, start : start + 2048] + SHIFTS).min(axis=1), out=low)
    return low


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, buckets, signature) of every document.

    Two sums identify the set, buckets are its bands, and the signature is a byte of each minimum.
    """

    def sketch(texts: pa.Array) -> list[list]:
        rows = []
        for text in text_bytes(texts):
            shingles = shingle_set(text)
            if not len(shingles):
                rows.append((0, 0, 0, [], b""))
                continue
            low = minima(shingles)
            bands = np.arange(BANDS, dtype=np.uint64)
            for row in low.reshape(BANDS, BAND_ROWS).T:
                bands = mixed(bands + row)
            sums = mixed(shingles + np.uint64(1)).sum(), mixed(shingles + np.uint64(2)).sum()
            rows.append((len(shingles), *(int(s.astype(np.int64)) for s in sums), bands.view(np.int64), low.astype(np.uint8).tobytes()))
        return [list(column) for column in zip(*rows, strict=True)] or [[], [], [], [], []]

    return map_texts(docs, "n_shingles bigint, set_a bigint, set_b bigint, buckets array<bigint>, signature binary", sketch)


def similar_signatures(members: pa.Table) -> pa.Table:
    """Links (a, b) that connect all members whose signatures agree, directly or through others.

    members holds node and signature. Each node found is compared with those not found yet, so
    a bucket of near copies costs little more than one comparison for each.
    """
    rest = members.column("node").to_numpy()
    signatures = np.frombuffer(b"".join(members.column("signature").to_pylist()), np.uint8).reshape(-1, MINIMA)
    found, a, b = [], [], []
    while len(rest):
        if not found:
            found.append((rest[0], signatures[0]))
            rest, signatures = rest[1:], signatures[1:]
        node, signature = found.pop()
        near = np.count_nonzero(signatures == signature, axis=1) >= MIN_AGREEMENT * MINIMA
        if near.any():
            found.extend(zip(rest[near], signatures[near], strict=True))
            a.extend(rest[near])
            b.extend([node] * int(near.sum()))
            rest, signatures = rest[~near], signatures[~near]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def confirmed_links(members: pa.Table) -> pa.Table:
    """Links (a, b) that connect every group of members whose sets are similar enough.

    members holds node and shingles. Each node links to the smallest node of its group, so
    there are fewer links than members.
    """
    nodes = members.column("node").to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in members.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[code]
    order = np.flatnonzero(shared[code])
    order = order[np.argsort(column[order], kind="stable")]
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), MATRIX_COLUMNS):
        low, high = np.searchsorted(column, (start, start + MATRIX_COLUMNS))
        block = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        block[owner[low:high], column[low:high] - start] = 1
        common += block @ block.T
    linked = 100 * common >= MIN_SIMILARITY * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    least = nodes.copy()
    while True:
        lower = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == least).all():
            break
        least = lower
    moved = least != nodes
    return pa.table({"a": nodes[moved], "b": least[moved]})


def _in_blocks(members: DataFrame, group: str) -> GroupedData:
    """Deal the nodes of each group into n_blocks blocks, every two of which meet in one task."""
    own = F.pmod(F.xxhash64("node"), "n_blocks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda b: (b != F.col("own")) | (F.col("n_blocks") == 1))
    placed = members.withColumn("own", own).withColumn("other", F.explode(others))
    return placed.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("own", "other", "n_blocks").groupBy(group, "i", "j")


def _families(nodes: DataFrame) -> DataFrame:
    """(node, family, n_blocks) for nodes whose signature is similar to another's in a common bucket.

    Near copies share most of their buckets. Of buckets with the same members only one is
    searched, so signatures travel once per different company, not once per band.
    """
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = (
        placed.groupBy("bucket")
        .agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n"), F.sum(F.xxhash64("node") % 2**40).alias("members"))
        .where("low != high")
    )
    searched = shared.groupBy("low", "high", "n", "members").agg(F.min("bucket").alias("of"))
    members = placed.join(searched, F.col("bucket") == F.col("of")).select(
        F.col("node").alias("member"), "bucket", F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int").alias("n_blocks")
    )
    signed = members.join(nodes.select("node", "signature"), F.col("member") == F.col("node")).drop("member")
    links = _in_blocks(signed, "bucket").applyInArrow(similar_signatures, "a bigint, b bigint")
    families = stored(
        connected_components(links).join(nodes.select("node", "n_shingles"), "node").withColumnRenamed("component", "family"),
        "families",
    )
    blocks = families.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks")
    )
    return families.select("node", "family").join(blocks, "family")


def _links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Confirmed links (a, b) within families; every two blocks of a family meet in one group.

    The list of family members grows with the documents, so it is merged, not broadcast.
    """

    def sets(texts: pa.Array) -> list[list]:
        return [[shingle_set(text).tobytes() for text in text_bytes(texts)]]

    members = map_texts(
        docs.select("doc_id", "text").join(families.hint("merge"), F.col("doc_id") == F.col("node")),
        "shingles binary",
        sets,
        keep=("node", "family", "n_blocks"),
    )
    return _in_blocks(members, "family").applyInArrow(confirmed_links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: (doc_id, n_shingles, component_id, kept), one row per input row.

    Words are runs of non-white-space with A-Z read as a-z. Two documents are linked when
    their sets of five-word shingles share at least three quarters of the union; component_id
    is the smallest doc_id that links reach, and kept marks that document. A text of fewer
    words is one shingle. Null, empty and blank texts have no shingles and no links. A row
    without doc_id stays alone, with a null component_id, and is kept. Rows that repeat a
    doc_id count as the same document. Only doc_id and text are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = stored(sketches(docs), "sketches")
    linkable = measured.where("n_shingles > 0 and doc_id is not null")
    sets = linkable.groupBy(F.col("set_a").alias("a"), F.col("set_b").alias("b")).agg(F.min("doc_id").alias("node"))
    sets = stored(sets, "sets")
    nodes = linkable.join(
        sets, (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("doc_id") == F.col("node"))
    ).select("node", "n_shingles", "buckets", "signature")
    links = _links(docs, _families(stored(nodes.dropDuplicates(["node", "signature"]), "nodes")))
    components = connected_components(links).withColumnRenamed("node", "of_node")
    grouped = sets.join(components, F.col("node") == F.col("of_node"), "left").select(
        "a", "b", F.coalesce("component", "node").alias("component_id")
    )
    return measured.join(
        grouped, (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b")) & (F.col("n_shingles") > 0), "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
