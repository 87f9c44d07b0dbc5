"""Periodic runs against a search that tries every period."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.odd_rows import SCHEMA, documents
from zonemart.llm.periodic_runs import MIN_WORDS, find_runs, periodic_runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by extending every stretch for every period; the smallest period counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_small_alphabets():
    rng = random.Random(1)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 60))]
        assert sorted(find_runs(words)) == every_run(words)


def test_documents(spark):
    """Texts with planted repetitions, made up for the test, beside odd rows."""
    rng = random.Random(2)
    rows = documents(3)
    for i in range(120):
        words = [f"w{rng.randrange(6)}" for _ in range(rng.randint(0, 80))]
        start, period = rng.randint(0, len(words)), rng.randint(1, 20)
        words[start:] = [words[start + (i % period)] if start + (i % period) < len(words) else "x" for i in range(len(words) - start)]
        rows.append((10_000 + i // 2, rng.choice([" ", "\n", " \t "]).join(words), *rows[0][2:]))
    result = periodic_runs(spark.createDataFrame(rows, SCHEMA).withColumn("runs", F.lit(1))).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = [run for run in every_run(words) if run[1] >= MIN_WORDS]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped).decode()
        expected.append((doc_id, len(words), sorted(runs, key=lambda run: (run[0], run[2])), kept))
    assert sorted(((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in result), key=repr) == sorted(expected, key=repr)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
