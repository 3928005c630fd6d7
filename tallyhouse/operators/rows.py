"""Value cleaning, row filtering, deduplication, unions and row-count audits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.functions.text import null_if_empty, repair, trim_space
from tallyhouse.operators.columns import column


def _map_columns(
    table: DataFrame,
    dtype: str,
    transform: Callable[[Column], Column],
    columns: Sequence[str] | None,
) -> DataFrame:
    if columns is None:
        columns = [name for name, col_dtype in table.dtypes if col_dtype == dtype]
    return table.withColumns({name: transform(column(name)) for name in columns})


def repair_text(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove undecodable characters from `columns` (default: all string columns)."""
    return _map_columns(table, "string", repair, columns)


def trim_text(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim `columns` (default: all string columns) and convert empty strings to null."""
    return _map_columns(
        table, "string", lambda text: null_if_empty(trim_space(text)), columns
    )


def nans_to_nulls(table: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return _map_columns(table, "double", nan_to_null, None)


def filter_equals(table: DataFrame, name: str, value: Any) -> DataFrame:
    """Keep the rows where column `name` equals `value`. The comparison is case- and accent-sensitive."""
    return table.filter(column(name) == F.lit(value))


def _not_null_conditions(columns: Sequence[str]) -> list[Column]:
    return [column(name).isNotNull() for name in columns]


def drop_empty_rows(table: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows in which every column in `subset` (default: all columns) is null."""
    conditions = _not_null_conditions(table.columns if subset is None else subset)
    return table.filter(reduce(or_, conditions, F.lit(False)))


def drop_null_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of `keys` is null."""
    return table.filter(reduce(and_, _not_null_conditions(keys), F.lit(True)))


def drop_incomplete_rows(table: DataFrame) -> DataFrame:
    """Drop the rows in which any value is null."""
    return drop_null_keys(table, table.columns)


def dedupe_rows(table: DataFrame) -> DataFrame:
    """Remove duplicate rows. Nulls compare equal, and NaN is converted to null first."""
    return nans_to_nulls(table).distinct()


def get_distinct_members(
    table: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Return the distinct values of `columns`, each with its minimum `order_col`."""
    return table.groupBy(*map(column, columns)).agg(
        F.min(column(order_col)).alias(order_col)
    )


def get_latest_by_key(
    table: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key.

    Implemented as an aggregation, so hot keys are partially aggregated before the shuffle.
    """
    value_names = [name for name in table.columns if name not in keys]
    latest = F.max_by(F.struct(*value_names), F.struct(*order_by)).alias("_latest")
    return (
        table.groupBy(*keys)
        .agg(latest)
        .select(*keys, "_latest.*")
        .select(*table.columns)
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), batches)


def audit_row_counts(before: DataFrame, after: DataFrame, source_col: str) -> DataFrame:
    """Return a step's input, output and removed row counts, grouped by `source_col`."""
    tagged = union_batches(
        df.select(source_col, F.lit(is_input).alias("_input"))
        for df, is_input in ((before, True), (after, False))
    )
    counts = tagged.groupBy(source_col).agg(
        F.count_if("_input").alias("rows_in"),
        F.count_if(~F.col("_input")).alias("rows_out"),
    )
    return counts.withColumn("removed", F.col("rows_in") - F.col("rows_out"))
