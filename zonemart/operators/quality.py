"""Data-quality checks that return a report and, through a thin gate, fail the run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityGateError(AssertionError):
    """Raised when a quality check fails; the message names every failed column."""


def _stack(rows: list[list], names: Sequence[str], one_row: DataFrame) -> DataFrame:
    """Turn the single aggregated row into report rows with an inline() generator (no extra pass)."""
    structs = [F.struct(*[v.alias(n) for n, v in zip(names, row)]) for row in rows]
    return one_row.select(F.inline(F.array(*structs)))


def check_nonnegative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: min_value (as double, NULL if none), negative_rows and passed (min present and >= 0).

    All columns are checked in one aggregation pass.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.min(F.col(c).cast("double")).alias(f"min__{c}"),
            F.count_if(F.col(c) < 0).alias(f"neg__{c}"),
        ]
    one = df.agg(*aggs)
    rows = [
        [
            F.lit(c),
            F.col(f"min__{c}"),
            F.col(f"neg__{c}").cast("bigint"),
            F.coalesce(F.col(f"min__{c}") >= 0, F.lit(False)),
        ]
        for c in columns
    ]
    return _stack(rows, ["column_name", "min_value", "negative_rows", "passed"], one)


def check_keys_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per key column: null_rows and passed (no NULL), in one aggregation pass."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"nulls__{c}") for c in columns])
    rows = [
        [F.lit(c), F.col(f"nulls__{c}").cast("bigint"), F.col(f"nulls__{c}") == 0] for c in columns
    ]
    return _stack(rows, ["column_name", "null_rows", "passed"], one)


def gate_report(df: DataFrame, nonnegative: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One report over all rows: 'nonnegative' rows (failing = values < 0; an empty or all-NULL
    column fails) and 'not_null' rows (failing = NULLs), from a single aggregation."""
    aggs = []
    for c in nonnegative:
        aggs += [F.count_if(F.col(c) < 0).alias(f"neg__{c}"), F.count(F.col(c)).alias(f"nn__{c}")]
    for c in keys:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls__{c}"))
    one = df.agg(*aggs)
    rows = [
        [
            F.lit("nonnegative"),
            F.lit(c),
            F.col(f"neg__{c}").cast("bigint"),
            (F.col(f"neg__{c}") == 0) & (F.col(f"nn__{c}") > 0),
        ]
        for c in nonnegative
    ] + [
        [F.lit("not_null"), F.lit(c), F.col(f"nulls__{c}").cast("bigint"), F.col(f"nulls__{c}") == 0]
        for c in keys
    ]
    return _stack(rows, ["check", "column_name", "failing_rows", "passed"], one)


def enforce(report: DataFrame) -> None:
    """Fail the run when any check of the report failed, naming every failed column."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(
            f"{r['check']}:{r['column_name']}" if "check" in r.asDict() else r["column_name"] for r in failed
        )
        raise QualityGateError(f"quality checks failed for {names}")
