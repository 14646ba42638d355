"""Data quality checks: list the violations of one check, or count failures for many in a single pass."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls. Empty strings pass."""

    column: str
    name: ClassVar[str] = "not_null"

    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange:
    """Check that a column's values are within an inclusive range. Nulls pass."""

    column: str
    low: float
    high: float
    name: ClassVar[str] = "accepted_range"

    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""
        return ~col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column contains only accepted values. Nulls pass."""

    column: str
    values: Collection[object]
    name: ClassVar[str] = "accepted_values"

    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""
        value = col(self.column)
        return value.isNotNull() & ~value.isin(list(self.values))


Check = NotNull | AcceptedRange | AcceptedValues


def not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the failing column in ``column_name``."""
    null_columns = array(*[when(NotNull(column).fails(), column) for column in columns])
    any_null = reduce(
        lambda a, b: a | b, [NotNull(column).fails() for column in columns]
    )
    return df.filter(any_null).withColumn(
        "column_name", explode(array_compact(null_columns))
    )


def accepted_range_violations(
    df: DataFrame, column: str, low: float, high: float
) -> DataFrame:
    """Return the rows where ``column`` is outside the inclusive range."""
    return df.filter(AcceptedRange(column, low, high).fails())


def accepted_values_violations(
    df: DataFrame, column: str, values: Collection
) -> DataFrame:
    """Return each non-null value that is not in ``values``, with its row count in ``failing_rows``."""
    violations_df = df.filter(AcceptedValues(column, values).fails())
    return violations_df.groupBy(column).agg(count("*").alias("failing_rows"))


def _check_table(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    result_structs = [
        struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            count("*").alias("checked_rows"),
            count_if(check.fails()).alias("failing_rows"),
        )
        for check in checks
    ]
    summary_df = df.agg(array(*result_structs).alias("outcomes"))
    return summary_df.select(lit(model).alias("model"), inline("outcomes"))


def run_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one result row per check. Each table is scanned once, regardless of the number of checks."""
    table_results = [
        _check_table(model, tables[model], model_checks)
        for model, model_checks in checks.items()
    ]
    results_df = reduce(DataFrame.unionByName, table_results)
    return results_df.withColumn("passed", col("failing_rows") == 0)
