"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.storage.paths import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, on storage that survives executor loss.

    It must be configured on a cluster. Local mode falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir is not None:
        if current_dir is None or not current_dir.startswith(
            str(HadoopPath(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = HadoopPath(
            spark, Path(tempfile.gettempdir()).as_uri()
        ).new_temporary_folder()
        sc.setCheckpointDir(str(temp_dir))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch directory path for a job that has no output target."""
    return f"{get_checkpoint_folder(spark)}/job-{uuid.uuid4().hex}"


def new_temporary_folder(spark: SparkSession) -> HadoopPath:
    """Create a temporary directory that is deleted when the application exits."""
    return HadoopPath(spark, get_checkpoint_folder(spark)).new_temporary_folder()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` like `materialize` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_cols))
    return materialized_df, observation.get


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet, which gives Spark size statistics and allows column pruning.

    Iterative jobs need this periodically: a checkpoint retains its plan's size estimate, and each
    self-join squares that estimate until the arithmetic stalls query planning.
    """
    path = f"{new_temporary_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
