"""Exact, line-wise and near duplicates against brute force on small rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import SCHEMA, documents
from zonemart.llm.components import connected_components
from zonemart.llm.line_dedup import dedupe_lines
from zonemart.llm.near_dedup import near_duplicates
from zonemart.llm.suffix_dedup import remove_repeated_strings


def order(row):
    return (row[0] is not None, row[0] or 0)


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def without_repeats(rows, length=100):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=order):
        raw = (text or "").encode()
        gone = set()
        for start in range(len(raw) - length + 1):
            string = raw[start : start + length]
            if string in seen:
                gone.update(range(start, start + length))
            seen.add(string)
        out[doc_id] = bytes(b for i, b in enumerate(raw) if i not in gone), len(gone)
    return out


def check_strings(result, rows):
    expected = without_repeats(rows)
    assert len(result) == len(rows)
    for row in result:
        removed = sum(span["to"] - span["from"] for span in row.spans)
        assert (bytes(row.kept), removed) == expected[row.doc_id], row.doc_id
        assert all(a["to"] < b["from"] for a, b in zip(row.spans, row.spans[1:]))


def test_strings_that_start_earlier_are_removed(docs, rows):
    check_strings(remove_repeated_strings(docs).collect(), rows)


def test_strings_of_the_sample_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    check_strings(remove_repeated_strings(docs).collect(), [tuple(row) for row in docs.collect()])


def test_many_runs_around_one_anchor(spark):
    """A common passage in ever different surroundings, more often than a batch sends on."""
    passage = "".join(chr(97 + i * 7 % 26) for i in range(130))
    rows = [(i, f"{i * 7919:x} " * 9 + passage + f" {i * 104729:x}" * 9) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    check_strings(remove_repeated_strings(docs).collect(), rows)


def test_many_texts_without_an_id_of_their_own(spark):
    """Thousands of texts, made up for the test, that have no id or share one."""
    passage = " ".join(f"{i * i}" for i in range(30))
    texts = [f"{i * 7919:x} " * 3 + (passage if i % 3 == 0 else f"{i * 104729:x}-" * 20) for i in range(9000)]
    docs = spark.createDataFrame([(5 if i % 2 else None, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(6)
    in_order = docs.selectExpr("text", "doc_id", "xxhash64(text) as key").orderBy(F.asc_nulls_first("doc_id"), "key").collect()
    expected = without_repeats([(i, row.text) for i, row in enumerate(in_order)])
    result = remove_repeated_strings(docs).collect()
    assert Counter((row.doc_id, bytes(row.kept)) for row in result) == Counter((row.doc_id, expected[i][0]) for i, row in enumerate(in_order))


def without_repeated_lines(rows):
    seen, out = {}, {}
    for doc_id, text, *_ in sorted(rows, key=order):
        lines = text.split("\n") if text is not None else []
        gone = set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if "".join(window).strip(" "):
                if window in seen:
                    gone.update(range(start, start + 3))
                seen[window] = doc_id
        kept = None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone)
        out[doc_id] = kept, len(lines), len(gone)
    return out


def test_line_passages_that_start_earlier_are_removed(docs, rows):
    result = {row.doc_id: (row.text, row.n_lines, row.n_removed) for row in dedupe_lines(docs).collect()}
    assert result == without_repeated_lines(rows)
    assert any(n for _, _, n in result.values())


def test_line_passages_of_the_sample_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    result = {row.doc_id: (row.text, row.n_lines, row.n_removed) for row in dedupe_lines(docs).collect()}
    assert result == without_repeated_lines([tuple(row) for row in docs.collect()])


def groups(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    ids = [i for i in sorted(component, key=lambda i: order((i,))) if i is not None and sets[i]]
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_near_duplicates(docs, rows):
    result = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates(docs).collect()}
    assert result == groups(rows)
    assert sum(not kept for _, _, kept in result.values()) > 5


def test_near_duplicates_of_the_sample_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    result = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates(docs).collect()}
    assert result == groups([tuple(row) for row in docs.collect()])


def test_families_of_several_blocks(spark, monkeypatch):
    """Edited copies of one made-up text, compared in blocks of ten documents."""
    import zonemart.llm.near_dedup as near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 10)
    base = [f"w{i * 31 % 97}x{i}" for i in range(120)]
    rows = []
    for i in range(45):
        words = list(base)
        for j in range(1 + i % 6):
            words[(i * 13 + j * 29) % 120] = f"edit{i}-{j}"
        rows.append((100 - i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates(docs).collect()}
    assert result == groups(rows)


def test_a_common_template_makes_no_family(spark, monkeypatch):
    """Made-up pages that share a third of their shingles, two of them with a near copy."""
    import zonemart.llm.near_dedup as near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", 20)
    template = " ".join(f"menu{i}" for i in range(110))
    rows = [(i, f"{template} " + " ".join(f"page{i}-{j}" for j in range(90))) for i in range(400)]
    rows += [(1000 + i, f"{rows[i][1]} printed version") for i in (7, 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sketches = near_dedup.sketches(docs).withColumnRenamed("doc_id", "node")
    assert {row.node for row in near_dedup._families(sketches).collect()} == {7, 300, 1007, 1300}
    result = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near_duplicates(docs).collect()}
    assert result == groups(rows)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 70), (70, 50), (80, 80), (None, 3), (99, 90)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    members = defaultdict(set)
    for row in found:
        members[row.component].add(row.node)
    assert members == {1: set(range(1, 41)), 50: {50, 60, 70}, 90: {90, 99}}


@pytest.mark.parametrize("operator", [remove_repeated_strings, dedupe_lines, near_duplicates])
def test_empty_tables_and_repeated_rows(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert operator(empty).count() == 0
    text = "\n".join(f"made-up line number {i}" for i in range(12))
    twice = spark.createDataFrame([(1, text), (1, text), (1, "other words " * 20)], "doc_id long, text string")
    assert operator(twice).count() == 3
