"""Select, rename and add columns. Names may contain any character, including dots and commas."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import WHITESPACE_CHARS

ColumnRule = Callable[[Sequence[str]], list[str]]


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_headers(df: DataFrame, snake: bool = False) -> DataFrame:
    """Lower-case and trim the column names; with `snake`, also replace spaces with `_`.

    Raises ValueError if two columns would get the same name.
    """
    names = [name.strip(WHITESPACE_CHARS).lower() for name in df.columns]
    if snake:
        names = [name.replace(" ", "_") for name in names]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Headers clash once normalised: {duplicates}")
    return df.toDF(*names)


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Collection[str] = ()
) -> DataFrame:
    """Select the columns in `keep` (all by default) in the given order, excluding those in `drop`."""
    names = df.columns if keep is None else keep
    return df.select(*[column(name) for name in names if name not in drop])


def rename_columns(
    df: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Rename all columns by position, or by name if given a mapping, ignoring missing columns."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def match_containing(substring: str) -> ColumnRule:
    return lambda names: [name for name in names if substring in name]


def match_prefix(prefix: str) -> ColumnRule:
    return lambda names: [name for name in names if name.startswith(prefix)]


def match_denylist(denied: Collection[str]) -> ColumnRule:
    return lambda names: [name for name in names if name not in denied]


def match_allowlist(allowed: Sequence[str]) -> ColumnRule:
    """Return a rule that selects the allowed columns that exist, deduplicated and in allowlist order."""
    return lambda names: [name for name in dict.fromkeys(allowed) if name in names]


def select_columns_by_rule(
    df: DataFrame, rule: ColumnRule, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Select `id_columns`, followed by the remaining columns that match `rule`."""
    return project_columns(
        df, [*id_columns, *rule(match_denylist(id_columns)(df.columns))]
    )


def add_literal_columns(
    df: DataFrame, literals: Mapping[str, tuple[Any, str]]
) -> DataFrame:
    """Add constant columns, each given as (value, SQL type) so that nulls are typed too."""
    return df.withColumns(
        {
            name: F.lit(value).cast(sql_type)
            for name, (value, sql_type) in literals.items()
        }
    )
