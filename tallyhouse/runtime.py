"""Helpers for Spark session configuration, partition sizing and concurrent actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# Target number of narrow rows per task in a sort or aggregation.
ROWS_PER_TASK_KEY = "spark.tallyhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 400_000

_BYTE_SIZE_PATTERN = re.compile(r"(-?\d+)\s*([kmgtp]?)b?")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to process `row_count` rows."""
    return -(
        -row_count // int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))
    )


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the `row_count` expected downstream.

    Spark's own sizing is capped at the session's shuffle partitions, uses compressed sizes and
    ignores explodes, so it is only relied on when the rows fit in a single task.
    """
    spark = df.sparkSession
    num_tasks = compute_task_count(spark, row_count)
    if num_tasks <= 1:
        return df.repartition(*keys)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartition(max(num_tasks, min_partitions), *keys)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the adaptive broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get(
        BROADCAST_THRESHOLD_KEY, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    amount, unit = _BYTE_SIZE_PATTERN.fullmatch(setting.strip().lower()).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the scan has so few partitions that cores could be left idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
