"""Skew-aware joins to lookup and dimension tables of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.columns import column
from tallyhouse.runtime import (
    get_broadcast_threshold,
    get_shuffle_partitions,
    repartition_by_row_count,
    compute_task_count,
)
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

# A key is salted when its row count exceeds this fraction of an average shuffle partition.
HOT_KEY_SHARE = 0.25

_KEY_COUNT_COLUMN = "_uses"


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size: eight bytes per field, plus string, binary and nested data."""
    size = F.lit(8 * (len(table.columns) + 1)).cast("long")
    for field in table.schema:
        value = column(field.name)
        if not isinstance(field.dataType, AtomicType):
            value = F.to_json(value)
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size += F.coalesce(F.octet_length(value), F.lit(0))
    return size


def count_keys(
    df: DataFrame, on: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the row count for each distinct key, or the sum of `weight` if given."""
    return df.groupBy(*on).agg(
        (F.sum(weight) if weight else F.count("*")).alias(_KEY_COUNT_COLUMN)
    )


def _salted_join(
    df: DataFrame, table: DataFrame, on: list[str], how: str, usage: DataFrame
) -> DataFrame:
    """Run a sort-merge join, salting each hot key in proportion to its row count."""
    total_rows, max_key_count = usage.agg(
        sum_or_zero(_KEY_COUNT_COLUMN), F.max(_KEY_COUNT_COLUMN)
    ).first()
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        compute_task_count(df.sparkSession, total_rows),
    )
    hot_key_threshold = max(HOT_KEY_SHARE * total_rows / num_partitions, 1)

    def sort_merge_join(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        return repartition_by_row_count(left, total_rows, *keys).join(
            repartition_by_row_count(right, total_rows, *keys).hint("merge"), keys, how
        )

    if (max_key_count or 0) <= hot_key_threshold:
        return sort_merge_join(df, table, on)
    # Fewer than num_partitions / HOT_KEY_SHARE keys can be hot, which bounds the broadcast size.
    hot_keys = usage.filter(F.col(_KEY_COUNT_COLUMN) > hot_key_threshold).select(
        F.struct(*on).alias("_hot"),
        F.ceil(F.col(_KEY_COUNT_COLUMN) / hot_key_threshold).alias("_ways"),
    )
    join_condition = [F.col(name).eqNullSafe(F.col("_hot")[name]) for name in on]
    num_salts = F.coalesce("_ways", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(hot_keys), join_condition, "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_ways")
        )

    # Derive the salt from a row hash so that partitioning is deterministic across task retries.
    left = add_salt(df, F.pmod(F.xxhash64(*map(column, df.columns)), num_salts))
    right = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return sort_merge_join(left, right, [*on, "_salt"]).drop("_salt")


class SkewAwareLookup:
    """A reusable lookup table for joins whose keys may be heavily skewed.

    The table is materialized and its size estimated once. Each join then uses the first applicable
    strategy below; all three produce the same result:

    1. broadcast the table, if it is within the session's broadcast threshold;
    2. count the input's keys and broadcast only the matching entries, if they are within the threshold;
    3. shuffle both sides, salting the hot keys identified by those counts.

    If the table is derived from `count_keys` of the input, with one row per key, its counts are reused.
    Additional `metrics` are computed during materialization and exposed in `measured`.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], **metrics: Column):
        self.on = list(on)
        materialized, self.measured = materialize_with_metrics(
            table, size=sum_or_zero(_estimate_row_bytes(table)), **metrics
        )
        self.table = materialized.drop(_KEY_COUNT_COLUMN)
        self._usage = materialized if _KEY_COUNT_COLUMN in table.columns else None
        self.is_small = self.measured["size"] <= get_broadcast_threshold(
            table.sparkSession
        )

    def join(
        self, df: DataFrame, how: str = "inner", usage: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to the lookup table with an inner, left, left semi or left anti join.

        Pass `usage` to avoid counting keys when `df` is expensive to compute. It must be the
        `count_keys` result of a DataFrame that contains every key in `df`.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.on, how)
        if self._usage is not None:
            return _salted_join(df, self.table, self.on, how, self._usage)
        usage = materialize(count_keys(df, self.on) if usage is None else usage)
        pruned_lookup = SkewAwareLookup(
            self.table.join(usage, self.on, "left_semi"), self.on
        )
        if pruned_lookup.is_small:
            return pruned_lookup.join(df, how)
        return _salted_join(df, pruned_lookup.table, self.on, how, usage)


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a single-use lookup table; see `SkewAwareLookup`."""
    return SkewAwareLookup(table, on).join(df, how)


def join_left_composite(
    spine: DataFrame, others: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join each table to the spine. Unmatched rows get nulls; multiple matches fan out.

    The tables scale with the spine, so none is broadcast. All joins use the same keys, so the spine
    is shuffled and sorted only once.
    """
    return reduce(
        lambda joined, other: joined.join(other.hint("merge"), list(keys), "left"),
        others,
        spine,
    )


def join_inner_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    foreign_key: str,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Add dimension attributes to the facts, dropping facts with no matching dimension member."""
    members = dimension.select(F.col(key).alias(foreign_key), *attributes)
    return join_lookup(facts, members, [foreign_key]).select(
        *map(column, facts.columns), *attributes
    )


def lookup_foreign_key(
    df: DataFrame,
    name_col: str,
    dimension: DataFrame,
    member_name_col: str,
    foreign_key: str,
) -> DataFrame:
    """Add `foreign_key`: the highest dimension `id` with an exact name match, or null if there is none."""
    ids = dimension.groupBy(F.col(member_name_col).alias(name_col)).agg(
        F.max("id").alias(foreign_key)
    )
    return join_lookup(df, ids, [name_col], "left").select(
        *map(column, df.columns), foreign_key
    )
