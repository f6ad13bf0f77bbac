"""Numeric expressions with consistent null handling across metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from cohortmill.schemas import MONEY_TOTAL


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def is_true(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def indicator(condition: Column | str) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(as_column(condition), 1).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def share_of_rows(condition: Column | str) -> Column:
    """Aggregate to the fraction of rows matching the condition; null if there are no rows."""
    return safe_divide(count_if(condition), count("*"))


def sum_money(amount: Column | str) -> Column:
    """Aggregate monetary amounts to an exact sum; 0 if all are null."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def floor_div(numerator: Column | str, denominator: Column | int) -> Column:
    """Compute the exact floor division of non-negative integers."""
    return call_function("div", as_column(numerator).cast("bigint"), lit(denominator))


def ceil_div(numerator: Column | str, denominator: int) -> Column:
    """Compute the ceiling of ``numerator / denominator`` using exact integer arithmetic."""
    return floor_div(as_column(numerator) + (denominator - 1), denominator)
