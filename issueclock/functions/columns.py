"""General-purpose column expression helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def or_zero(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def is_finite(number: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def null_safe_not_equal(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for inequality, treating null as equal only to null (``IS DISTINCT FROM``)."""
    return ~as_column(left).eqNullSafe(as_column(right))


def sql_literal(value: str | None) -> str:
    """Format a string as an escaped Spark SQL literal, or ``NULL`` for None."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
