"""Recovery drills: show that jobs reach the same final state despite interruptions and late-arriving data."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.rows import union_batches
from tallyhouse.plans.clean_folder import CleanFolder
from tallyhouse.plans.incremental import STATION_LINES, merge_station_lines
from tallyhouse.plans.lines import STATION_ROUND_KEY
from tallyhouse.plans.schema import MUNICIPAL_RESULTS
from tallyhouse.plans.warehouse import (
    WarehouseLoad,
    describe_inputs,
    open_warehouse,
    refresh_warehouse,
    table_builders,
    warehouse_report,
)
from tallyhouse.sources.folder import read_raw_files
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import TableStore
from tallyhouse.streaming.replay import split_into_deliveries

FIRST_RUN_CUTOFF = datetime(2022, 1, 1, tzinfo=UTC)


class SimulatedFailure(RuntimeError):
    """Raised by a drill to interrupt a job."""


def clean_folder_resume(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    stop_at: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Clean the files delivered before `stop_at`, resume on all files, and report which run wrote each."""
    files = read_raw_files(spark, source)
    first_run = CleanFolder(spark, target)
    first_run.clean(files.filter(F.col("modified_at") < F.lit(stop_at)), resume=True)
    report = CleanFolder(spark, first_run.path).clean(files, resume=True)
    return report.select("file_path", "status", "rows_out", "written_in_run")


def load_warehouse_restart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Interrupt a load before its last table and restart it, reporting what readers see after each phase."""
    store = open_warehouse(spark, source, target)
    with suppress(SimulatedFailure), WarehouseLoad(
        store, describe_inputs(spark, source)
    ) as load:
        builders = table_builders(spark, source)
        load.prepare(
            {
                name: builders[name]
                for name in builders
                if name != MUNICIPAL_RESULTS.name
            }
        )
        raise SimulatedFailure(f"stopped before {MUNICIPAL_RESULTS.name}")
    reports_by_phase = {"stopped": warehouse_report(store)}
    reports_by_phase["restarted"] = refresh_warehouse(spark, source, store.root)
    return union_batches(
        report.select(
            F.lit(phase).alias("phase"), "table_name", "n_rows", "max_id", "votes"
        )
        for phase, report in reports_by_phase.items()
    )


def upsert_station_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert all presidential lines in out-of-order batches, replay the first, and return the current lines."""
    lines = read_table(spark, source, "presidential_lines")
    store = TableStore(spark, target)
    batch_paths = split_into_deliveries(lines)
    for batch_path in [*batch_paths, *batch_paths[:1]]:
        merge_station_lines(
            store, spark.read.schema(lines.schema).parquet(str(batch_path))
        )
    return store.read(STATION_LINES).select(
        *STATION_ROUND_KEY,
        "line_id",
        "publie_le",
        "inscrits",
        "votants_urne",
        "exprimes",
    )
