"""Null-safe arithmetic expressions that never raise, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when

from petrilake.schemas import FLOAT


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(value) < float("inf"), _to_column(value))


def nullify_non_finite_floats(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every float column."""
    float_columns = [field.name for field in df.schema if field.dataType == FLOAT]
    return df.withColumns({name: finite_or_null(name) for name in float_columns})


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if either operand is null or the denominator is zero."""
    return try_divide(numerator, denominator)


def null_safe_subtract(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right``, treating one null operand as zero. Return null if both are null."""
    return coalesce(_to_column(left) - or_zero(right), 0 - _to_column(right))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))
