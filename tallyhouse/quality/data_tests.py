"""Declarative column-level data tests that report failures without dropping rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull

from tallyhouse.operators.frames import aggregate_by


@dataclass(frozen=True)
class DataTest:
    """A data quality check on a single column."""

    kind: Literal["not_null", "unique"]
    column: str

    def __str__(self) -> str:
        return f"{self.kind}({self.column})"


def not_null(*columns: str) -> tuple[DataTest, ...]:
    """Create a test for each column that counts its null values."""
    return tuple(DataTest("not_null", column) for column in columns)


def unique(*columns: str) -> tuple[DataTest, ...]:
    """Create a test for each column that counts distinct non-null values with duplicates."""
    return tuple(DataTest("unique", column) for column in columns)


def null_count_aggregates(tests: Sequence[DataTest]) -> dict[str, Column]:
    """Return null-count aggregates keyed by test name, for collection during a table write."""
    return {
        str(test): count_if(isnull(test.column))
        for test in tests
        if test.kind == "not_null"
    }


def count_failures(
    table: DataFrame,
    tests: Sequence[DataTest],
    null_counts: Mapping[str, int] | None = None,
) -> dict[DataTest, int]:
    """Run the tests on a table and return the failure count for each.

    All not-null tests share one scan, which is skipped if ``null_counts`` is provided.
    """
    if null_counts is None and null_count_aggregates(tests):
        null_counts = aggregate_by(table, [], **null_count_aggregates(tests)).first()
    failures = {
        test: null_counts[str(test)] for test in tests if test.kind == "not_null"
    }
    for test in tests:
        if test.kind == "unique":
            values = table.select(col(test.column).alias("value")).dropna()
            failures[test] = values.groupBy("value").count().filter("count > 1").count()
    return failures
