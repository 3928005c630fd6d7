"""Numeric conversions from strings and doubles that return null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
BIGINT_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
INT_MAX = 2**31 - 1

# Differences up to this size are floating-point noise.
TOLERANCE = 1e-6


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(value.cast("double")) < float("inf"), value)


def round_to_int(value: Column) -> Column:
    """Round half away from zero, returning null for NaN or on int overflow.

    Nearly all counts are already whole numbers, and those skip the expensive decimal rounding.
    """
    return (
        F.when(value == F.rint(value), value).otherwise(F.round(value)).try_cast("int")
    )


def text_to_double(text: Column) -> Column:
    """Parse digits with an optional sign and fraction as a double; return null for any other text."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def text_to_int(text: Column) -> Column:
    """Parse a plain number such as `230.0`, rounding half away from zero; return null on int overflow."""
    return F.when(
        text.rlike(NUMBER_PATTERN), text.try_cast("decimal(18,0)").try_cast("int")
    )


def snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
