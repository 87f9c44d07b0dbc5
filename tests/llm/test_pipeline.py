"""The corpus pipeline: every stage keeps its promises on its own input."""

from __future__ import annotations

import corpus_pipeline
from zonemart.llm.decontamination import contamination
from zonemart.llm.tables import read_table, stored


def test_stages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = read_table(spark, data_dir, "documents").withColumnRenamed("n_chars", "score")
    columns, sizes = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, data_dir), "test")
        sizes.append(docs.count())
        if name != "token ids":
            assert docs.columns == columns
            assert docs.exceptAll(before.unionByName(before)).count() == 0
        if name == "decontamination":
            assert not contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated").count()
    assert docs.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert 1000 > sizes[0] > sizes[1] > sizes[2] > 300
    assert sizes[3] == sizes[4]


def test_null_and_repeated_ids(spark, scratch):
    """All texts are made up for the test."""
    leak, clean, other = (" ".join(f"{word}{i}" for i in range(60)) for word in ("leak", "clean", "other"))
    spark.createDataFrame([("b1", leak)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, leak), (None, clean), (1, f"{leak} end"), (1, other), (2, clean)], schema)
    left = corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()
    assert sorted(map(tuple, left), key=repr) == sorted([(None, clean), (1, other), (2, clean)], key=repr)
    docs = spark.createDataFrame([(1, clean), (2, f"{clean} end"), (2, other), (None, f"{other} end"), (None, leak)], schema)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted(map(tuple, left), key=repr) == sorted([(1, clean), (2, other), (None, leak)], key=repr)
