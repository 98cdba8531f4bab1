"""Column expression helpers shared by the coding rules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return condition.eqNullSafe(True)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the result of the first case whose condition is true, else ``default``."""
    (condition, result), *remaining_cases = cases
    case_expr = F.when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def map_values(
    column: ColumnOrName, mapping: Mapping, default: object = None
) -> Column:
    """Map values by exact match. Null and unmapped values return ``default``."""
    value = as_column(column)
    return first_match(
        ((value == source_value, code) for source_value, code in mapping.items()),
        default,
    )


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the whole string matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def finite(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(column)
    return F.when(F.abs(number) < float("inf"), number)


def decimal_text(column: ColumnOrName) -> Column:
    """Format a decimal without an exponent or trailing fractional zeros: 0.5, -7.25, 100."""
    text = as_column(column).cast("string")
    trimmed = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    return F.when(text.contains("."), trimmed).otherwise(text)


def total(column: ColumnOrName) -> Column:
    """Sum a group's values, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def count_distinct_with_null(column: ColumnOrName) -> Column:
    """Count a group's distinct values, including null."""
    return F.count_distinct(column) + F.max(F.isnull(column).cast("int"))
