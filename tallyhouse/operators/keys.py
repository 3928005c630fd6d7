"""Generate gap-free surrogate keys without moving the table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.runtime import (
    get_shuffle_partitions,
    repartition_by_row_count,
    compute_task_count,
)
from tallyhouse.storage.scratch import materialize_as_parquet

# Sampled boundaries produce uneven ranges, so assign many per task to balance the load.
_RANGES_PER_TASK = 32
# Tasks sized by row count tolerate more imbalance and need fewer ranges.
_RANGES_PER_SIZED_TASK = 8
# Cap the range count, since every task receives one boundary key and one count per range.
MAX_RANGES = 2**17


def add_surrogate_key(
    table: DataFrame, order_by: Sequence[str], start_after: int = 0, name: str = "id"
) -> DataFrame:
    """Prepend sequential ids from `start_after` + 1, in ascending `order_by` order with nulls first.

    The table is range partitioned and rows are numbered within each partition. That result is
    materialized first, so executor loss cannot move a row to another partition. Offsets are then
    computed from the per-partition row counts.
    """
    # Within a partition, monotonically_increasing_id is a constant plus the row's position.
    partitioned = materialize_as_parquet(
        table.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    for partition_id, min_position, row_count in sorted(partition_stats):
        offsets[partition_id] = start_after + 1 - min_position
        start_after += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        F.col("_range")
    ]
    return partitioned.select((F.col("_position") + offset).alias(name), "*").drop(
        "_range", "_position"
    )


def compute_range_count(spark: SparkSession, size: int = 0) -> int:
    """Return how many sample rows `add_surrogate_key_by_counts` can use for a table of `size` rows."""
    num_ranges = max(
        _RANGES_PER_TASK * get_shuffle_partitions(spark),
        _RANGES_PER_SIZED_TASK * compute_task_count(spark, size),
    )
    return min(num_ranges, MAX_RANGES)


def _with_range_id(
    table: DataFrame, order_by: Sequence[str], sample: DataFrame, max_bounds: int
) -> DataFrame:
    """Add `_range`, the number of boundary keys less than or equal to the row's sort key.

    Up to `max_bounds` boundary keys are drawn pseudo-randomly from `sample`.
    """
    sort_key = F.struct(*order_by)
    sampled_keys = (
        sample.select(sort_key.alias("key"))
        .orderBy(F.xxhash64("key"))
        .limit(max_bounds)
    )
    bounds_df = sampled_keys.agg(F.sort_array(F.collect_list("key")).alias("bounds"))
    ((bounds_json, num_bounds),) = bounds_df.select(
        F.to_json("bounds"), F.size("bounds")
    ).collect()
    bounds = F.from_json(F.lit(bounds_json), bounds_df.schema["bounds"].dataType)
    range_id = F.col("_range")
    # Unroll the binary search into one projection per step, since a lambda would not use codegen.
    bucketed = table.withColumn("_range", F.lit(0))
    for step in (2**power for power in reversed(range(num_bounds.bit_length()))):
        should_advance = F.get(bounds, range_id + (step - 1)) <= sort_key
        bucketed = bucketed.withColumn(
            "_range", range_id + F.when(should_advance, step).otherwise(0)
        )
    return bucketed


def add_surrogate_key_by_counts(
    table: DataFrame,
    order_by: Sequence[str],
    sample: DataFrame,
    name: str = "id",
    size: int = 0,
) -> DataFrame:
    """Assign the same ids as `add_surrogate_key` without materializing a table that is about to be written.

    The keys in `sample` define fixed range boundaries, so task retries assign every row to the same
    range. A single query then counts and numbers the rows in each range. The sample affects only
    load balancing, never the ids. `table` must be deterministic. `size`, its approximate row count
    if known, determines the number of tasks.
    """
    bucketed = _with_range_id(
        table, order_by, sample, compute_range_count(table.sparkSession, size)
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        bucketed.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_before"))
    )
    position = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    ranked = repartition_by_row_count(bucketed, size, "_range").withColumn(
        "_position", position
    )
    numbered = ranked.join(F.broadcast(offsets), "_range").select(
        F.expr("_before + _position").alias(name), "*"
    )
    return numbered.drop("_range", "_before", "_position")


def add_surrogate_key_after_max(
    table: DataFrame, order_by: Sequence[str], existing: DataFrame, name: str = "id"
) -> DataFrame:
    """Assign sequential ids after the maximum key in `existing`. Existing gaps are not filled."""
    max_key = existing.agg(F.max(name)).first()[0]
    return add_surrogate_key(table, order_by, max_key or 0, name)
