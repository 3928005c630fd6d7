"""Conversions between period labels, (year, quarter) pairs and sequential quarter indices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each pattern captures the year, then the quarter.
SHEET_PERIOD_PATTERN = r"^([0-9]{4})-t([1-4])$"
TABLE_PERIOD_PATTERN = r"^a([0-9]+)_t([0-9]+)$"

# A header that contains a match for one of these patterns is treated as a period column.
SHEET_PERIOD_MARKER = "-t"
TABLE_PERIOD_MARKER = "^a[0-9]+_t"


def parse_period(
    label: Column | str, pattern: str = SHEET_PERIOD_PATTERN, strict: bool = True
) -> tuple[Column, Column]:
    """Parse a label such as `2003-t1` into year and quarter. A null label yields nulls.

    A malformed label raises an error. Callers that report such labels themselves can pass
    `strict=False` to get nulls instead.
    """
    label = F.col(label) if isinstance(label, str) else label
    error_or_null = F.when(
        F.lit(strict) & label.isNotNull(),
        F.raise_error(F.concat(F.lit("Malformed period: "), label)),
    )
    year, quarter = (
        F.regexp_extract(label, pattern, group).try_cast("int") for group in (1, 2)
    )
    return F.coalesce(year, error_or_null), F.coalesce(quarter, error_or_null)


def to_quarter_index(year: Column | int, quarter: Column | int) -> Column | int:
    """Return the number of quarters since year 0, so consecutive quarters differ by 1 across years."""
    return year * 4 + quarter - 1


def year_from_index(quarter_index: Column) -> Column:
    return F.floor(quarter_index / 4).cast("int")


def quarter_from_index(quarter_index: Column) -> Column:
    return (F.pmod(quarter_index, F.lit(4)) + 1).cast("int")
