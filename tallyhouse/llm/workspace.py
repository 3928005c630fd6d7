"""Materialize intermediate tables to shared storage, so losing an executor recomputes at most one step."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime import (
    BROADCAST_THRESHOLD_KEY,
    get_broadcast_threshold,
    session_settings,
)
from tallyhouse.storage.paths import HadoopPath
from tallyhouse.storage.scratch import get_checkpoint_folder, new_temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    # Upstream shuffle files are never read again once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Joins between materialized tables rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast only on runtime statistics; compressed file size is a poor estimate of in-memory size.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}


def _write_and_reload(folder: HadoopPath, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with session_settings(
        spark,
        {BROADCAST_THRESHOLD_KEY: str(get_broadcast_threshold(spark)), **_WRITE_CONF},
    ):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files that last until the application ends, and read them back."""
    return _write_and_reload(new_temporary_folder(rows.sparkSession), rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with HadoopPath(spark, get_checkpoint_folder(spark)).working_folder() as folder:
        yield partial(_write_and_reload, folder)
