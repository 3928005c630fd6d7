"""Streaming hourly aggregates of vote counting progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.plans.lines import ROUND_KEY
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import TableStore, Table
from tallyhouse.streaming.batches import publish_each_batch, this_batch
from tallyhouse.streaming.replay import replay

HOURLY_PROGRESS_TABLE = "hourly_progress"

_REQUIRED_COLUMNS = ("line_id", "ville", *ROUND_KEY, "publie_le", "bureau", "exprimes")
_HOUR_KEY = (*ROUND_KEY, "hour_start")
_COUNT_COLUMNS = ("n_lines", "n_towns", "n_incomplete", "exprimes")

# Each line emits two rows: one for the line-level counts and one for the hourly distinct town count.
_INCREMENTS_EXPR = f"""stack(2,
    line_id, null, 1, 0, int(bureau IS NULL OR exprimes IS NULL), exprimes,
    null, ville, 0, 1, 0, 0
) AS (line_id, ville, {", ".join(_COUNT_COLUMNS)})"""


def _deduplicate_increments(lines: DataFrame) -> DataFrame:
    """Emit the count increments for each line and each (town, hour) only in the first micro-batch containing it.

    The state store tracks both. There is no watermark because lines that arrive days late must still be
    counted. Unlike `dropDuplicates`, an aggregation combines a high-volume town's rows before the shuffle.
    """
    hour_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("publie_le") / 3600) * 3600
    ).alias("hour_start")
    increments_df = lines.select(*ROUND_KEY, hour_start, F.expr(_INCREMENTS_EXPR))
    grouped = increments_df.withColumn("batch", this_batch()).groupBy(
        *increments_df.columns
    )
    return (
        grouped.agg((F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .select(*_HOUR_KEY, *_COUNT_COLUMNS)
    )


def keep_hourly_progress(lines: DataFrame, store: TableStore) -> DataStreamWriter:
    """Publish line, town and valid vote counts per UTC hour after each micro-batch."""

    def stage_batch(batch_df: DataFrame) -> dict[str, Table]:
        hourly_df = (
            batch_df.unionByName(
                store.load(store.table_like(HOURLY_PROGRESS_TABLE, batch_df))
            )
            .groupBy(*_HOUR_KEY)
            .agg(*[sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS])
        )
        return {HOURLY_PROGRESS_TABLE: store.stage(HOURLY_PROGRESS_TABLE, hourly_df)}

    return publish_each_batch(
        _deduplicate_increments(lines), store, stage_batch
    ).outputMode("update")


def stream_hourly_progress(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the presidential lines through the hourly progress stream and return the final counts."""
    store = TableStore(spark, target)
    replay(
        read_table(spark, source, "presidential_lines").select(*_REQUIRED_COLUMNS),
        store,
        keep_hourly_progress,
    )
    return store.read(HOURLY_PROGRESS_TABLE)
