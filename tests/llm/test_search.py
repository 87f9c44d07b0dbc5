"""Benchmark passages and nearest vectors against brute force."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import SCHEMA, documents
from zonemart.llm import decontamination, kd_search
from zonemart.llm.decontamination import contamination, find_passages
from zonemart.llm.kd_search import top_k


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def leaks(rows, items):
    out = {}
    for doc_id, text, *_ in rows:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        out[doc_id] = len(words), len(hit), sorted(str(i) for i in found if i is not None)
    return out


@pytest.fixture(scope="module")
def rows():
    return documents(3)


@pytest.fixture(scope="module")
def items(rows):
    """Whole texts, parts and short texts of the documents as made-up test questions."""
    texts = [text for _, text, *_ in sorted(rows, key=lambda r: r[0] or 0) if text]
    parts = [" ".join(t.split()[3:25]) for t in texts[:12]] + [" ".join(t.split()[:4]) for t in texts[12:18]]
    return [*enumerate(parts), (90, texts[3].title()), (91, None), (92, "?!"), (3, parts[3]), (None, parts[4]), (93, "a")]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 900])
def test_passages(spark, rows, items, block_bytes, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in contamination(docs, benchmark).collect()}
    assert result == leaks(rows, items)


def test_passages_are_located_in_the_original_text(spark):
    question = "Wie heißt der Fluss, der durch die große alte Stadt fließt?"
    text = f"Übung 1) {question.upper().replace('SS', 'ß')} -- {question}"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = find_passages(docs, spark.createDataFrame([(7, question)], "item_id long, text string")).first()
    found = [text.encode()[p.from_byte : p.to_byte].decode() for p in row.passages]
    assert question.rstrip("?") in found


def test_leaks_of_the_sample_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    result = {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in contamination(docs, benchmark).collect()}
    expected = leaks(docs.select("doc_id", "text").collect(), [tuple(row) for row in benchmark.select("item_id", "text").collect()])
    assert result == expected
    assert any(hit for _, hit, _ in result.values())


def best(vectors, k):
    whole = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in vectors
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for row, (query, asked) in enumerate(whole):
        if query % 5 == 0:
            others = [(i, v) for other, (i, v) in enumerate(whole) if other != row and len(v) == len(asked)]
            scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in others)
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [kd_search.SHARD_VECTORS, 60])
def test_top_k(spark, shard, monkeypatch):
    monkeypatch.setattr(kd_search, "SHARD_VECTORS", shard)
    monkeypatch.setattr(kd_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(kd_search, "LEAF_VECTORS", 8)
    rng = random.Random(5)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    vectors += [(i, [0.5, -0.25, 1.0, 0.0, 2.0, 1.5]) for i in range(300, 380)]
    vectors += [(400, None), (405, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (410, [math.nan] * 6), (415, [math.inf] * 6), (420, [1.0, 2.0]), (421, [3.0, 1.0]), (425, []), (None, [1.0] * 6)]
    vectors += [vectors[10], vectors[11], vectors[11]]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    result = top_k(table, F.col("vec_id") % 5 == 0, k=5)
    assert sorted(tuple(row) for row in result.collect()) == best(vectors, 5)


def test_top_k_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(kd_search, "SHARD_VECTORS", 60)
    monkeypatch.setattr(kd_search, "QUERY_BLOCK", 20)
    rng = random.Random(6)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    # Small tables would otherwise end in one partition, where every query meets every shard.
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        result = top_k(table, F.col("vec_id") % 5 == 0, k=5).collect()
    finally:
        spark.conf.unset(merge)
    assert sorted(tuple(row) for row in result) == best(vectors, 5)


def test_top_k_of_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k(table, F.col("vec_id") % 50 == 0).count() == 0
