"""Intermediate tables in the work folder."""

from __future__ import annotations

import time

from zonemart.llm.tables import CLEAN_SHUFFLES, stored


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {name for name in names if name.startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(CLEAN_SHUFFLES)
    table = stored(spark.range(1000).repartition(5, "id"), "numbers")
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(CLEAN_SHUFFLES) == setting
    assert table.count() == 1000
