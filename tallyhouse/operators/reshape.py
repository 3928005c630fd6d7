"""Unpivot wide tables to long format. Nulls and zeros are kept: output rows = input rows * selected columns."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import normalize_label
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.functions.periods import SHEET_PERIOD_PATTERN, SHEET_PERIOD_MARKER
from tallyhouse.operators.columns import (
    ColumnRule,
    match_allowlist,
    column,
    match_denylist,
    match_prefix,
)


def unpivot_by_rule(
    wide_df: DataFrame, ids: Sequence[str], rule: ColumnRule, prefix: str | None = None
) -> DataFrame:
    """Unpivot the columns selected by `rule` into (`ids`, label, value) rows.

    The label is the normalized column name. Values keep their type if all selected columns share
    one, and are cast to string otherwise.
    """
    value_names = rule(match_denylist(ids)(wide_df.columns))
    id_cols = [column(name) for name in ids]
    if not value_names:
        null_string = F.lit(None).cast("string")
        return wide_df.select(
            *id_cols, null_string.alias("label"), null_string.alias("value")
        ).limit(0)
    if len({dtype for name, dtype in wide_df.dtypes if name in value_names}) > 1:
        wide_df = wide_df.withColumns(
            {name: column(name).cast("string") for name in value_names}
        )
    long_df = wide_df.unpivot(
        id_cols, [column(name) for name in value_names], "label", "value"
    )
    return long_df.withColumn("label", normalize_label("label", prefix))


def unpivot_by_prefix(wide_df: DataFrame, ids: Sequence[str], prefix: str) -> DataFrame:
    """Unpivot the columns that start with `prefix`, stripping the prefix from the label."""
    return unpivot_by_rule(wide_df, ids, match_prefix(prefix), prefix)


def unpivot_by_exclusion(
    wide_df: DataFrame, ids: Sequence[str], denylist: Collection[str]
) -> DataFrame:
    """Unpivot all non-id columns except those in `denylist`."""
    return unpivot_by_rule(wide_df, ids, match_denylist(denylist))


def unpivot_by_allowlist(
    wide_df: DataFrame, ids: Sequence[str], allowlist: Sequence[str]
) -> DataFrame:
    """Unpivot the columns in `allowlist`, ignoring any that are missing from the table."""
    return unpivot_by_rule(wide_df, ids, match_allowlist(allowlist))


def parse_period_columns(
    names: Sequence[str],
    pattern: str = SHEET_PERIOD_PATTERN,
    marker: str | None = SHEET_PERIOD_MARKER,
) -> dict[str, tuple[int, int]]:
    """Map each column name that matches `pattern` to its (year, quarter).

    Raises ValueError if a name contains the period `marker` but does not match `pattern`.
    """
    matches = {name: re.match(pattern, name) for name in names}
    malformed = [
        name
        for name, match in matches.items()
        if marker and re.search(marker, name) and not match
    ]
    if malformed:
        raise ValueError(f"Malformed period columns: {malformed}")
    return {
        name: (int(match[1]), int(match[2])) for name, match in matches.items() if match
    }


def unpivot_periods(
    wide_df: DataFrame,
    ids: Sequence[str],
    value_col: str,
    pattern: str = SHEET_PERIOD_PATTERN,
    marker: str | None = SHEET_PERIOD_MARKER,
    distinct: bool = False,
) -> DataFrame:
    """Unpivot the columns found by `parse_period_columns` into (`ids`, annee, num_trimestre, `value_col`) rows.

    NaN becomes null. With `distinct`, input rows are first deduplicated on `ids` and the period values.
    """
    periods = parse_period_columns(wide_df.columns, pattern, marker)
    values = F.array(*[column(name).try_cast("double") for name in periods]).cast(
        "array<double>"
    )
    structs_sql = ", ".join(
        f"struct({year}, {quarter})" for year, quarter in periods.values()
    )
    period_array = F.expr(f"array({structs_sql})").cast(
        "array<struct<annee: int, num_trimestre: int>>"
    )
    period = period_array[F.col("_period")]
    id_cols = [column(name) for name in ids]
    packed_df = wide_df.select(
        *id_cols, F.transform(values, nan_to_null).alias("_cells")
    )
    if distinct:
        packed_df = packed_df.distinct()
    long_df = packed_df.select(
        *id_cols, F.posexplode_outer("_cells").alias("_period", value_col)
    )
    return long_df.filter("_period IS NOT NULL").select(
        *id_cols,
        period["annee"].alias("annee"),
        period["num_trimestre"].alias("num_trimestre"),
        value_col,
    )
