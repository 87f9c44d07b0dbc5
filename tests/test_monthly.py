"""The monthly run: fixed names, reruns that change nothing, and the same tables as one build."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from zonemart.plans import monthly
from zonemart.sources.store import MissingTableError, TableStore


def test_store_switches_only_when_a_version_is_complete(spark, scratch):
    tables = TableStore(spark, scratch)
    with pytest.raises(MissingTableError, match="there is no table t"):
        tables.read("t")
    tables.replace("t", spark.range(3))
    old = tables.read("t")
    failing = spark.range(9).select(F.when(F.col("id") > 4, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        tables.replace("t", failing)
    assert tables.read("t").count() == 3
    tables.replace("t", tables.read("t").select((F.col("id") + 10).alias("id")))
    assert {row.id for row in tables.read("t").collect()} == {10, 11, 12}
    assert old.count() == 3
    tables.replace("t", tables.read("t").limit(0))
    assert tables.read("t").count() == 0
