"""Mixing sources: targets by an iterative definition, and what the mix takes."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.odd_rows import SCHEMA, documents
from zonemart.llm.source_mix import mix_sources, repeat_documents


def targets(sizes):
    """Share 150% of all words by weight; cap at twice a source's words and share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[n] for n in open_)
        for name in open_:
            target[name] += left * weight[name] / total
        left = sum(max(0, target[n] - 2 * sizes[n]) for n in open_)
        open_ = {n for n in open_ if target[n] < 2 * sizes[n]}
        target = {n: min(t, 2 * sizes[n]) for n, t in target.items()}
    return target


def check(rows, found):
    size = {doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text, _ in rows}
    totals = Counter()
    for doc_id, _, source in rows:
        totals[source] += size[doc_id]
    expected, taken = targets(totals), Counter()
    assert len(found) == len(rows)
    for row in found:
        assert (row["size"], row.source_size) == (size[row.doc_id], totals[row.source])
        assert row.target == pytest.approx(expected[row.source])
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row["size"]
        taken[row.source] += row.taken
    for source, target in expected.items():
        largest = max(size[doc_id] for doc_id, _, of in rows if of == source)
        assert abs(taken[source] - target) <= largest


def test_mix_of_odd_rows(spark):
    rows = documents(2)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs).collect()
    check([(r[0], r[1], r[3]) for r in rows], found)
    again = {row.doc_id: row.taken for row in mix_sources(docs.repartition(7)).collect()}
    assert again == {row.doc_id: row.taken for row in found}
    copies = Counter(row.doc_id for row in repeat_documents(docs).collect())
    assert copies == Counter({row.doc_id: row.copies for row in found if row.copies})


def test_mix_of_the_sample_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    check([tuple(row) for row in docs.select("doc_id", "text", "source").collect()], mix_sources(docs).collect())


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert {row.target for row in mix_sources(blank).collect()} == {0.0}
