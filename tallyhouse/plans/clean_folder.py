"""Stage one: convert each CSV or Excel file in a folder to a clean UTF-8 CSV file."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.rows import get_latest_by_key
from tallyhouse.plans.cleaning import (
    FAILED,
    OK,
    assess_files,
    build_clean_blocks,
    flag_output_collisions,
)
from tallyhouse.runtime import session_settings
from tallyhouse.sinks.csv_files import write_named_files
from tallyhouse.sources.fetching import current_file_size
from tallyhouse.sources.folder import (
    CSV,
    files_from_archive,
    list_folder,
    read_raw_files,
    select_files,
)
from tallyhouse.sources.records import explode_cells, open_csv_files, read_records
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.journal import Journal
from tallyhouse.storage.paths import HadoopPath
from tallyhouse.storage.scratch import new_scratch_folder, materialize
from tallyhouse.storage.store import TableStore
from tallyhouse.storage.task_files import TaskFolder

_METADATA_DIR = "_cleaning"
_RECEIPTS_DIR = f"{_METADATA_DIR}/receipts"
WITHDRAWN_DIR = f"{_METADATA_DIR}/withdrawn"

# A file is reprocessed if any of these columns has changed.
_FINGERPRINT_COLUMNS = ("modified_at", "size", "charset", "sniff")
_FILE_METADATA_COLUMNS = (
    *_FINGERPRINT_COLUMNS,
    "encoding",
    "status",
    "reason",
    "output_name",
    "headers",
    "written_in_run",
)
_REPORT_SCHEMA = (
    "file_path string, modified_at timestamp, size bigint, charset string, sniff boolean, encoding string, "
    "status string, reason string, output_name string, headers array<string>, written_in_run int, "
    "rows_in bigint, rows_out bigint, output_size bigint"
)

# Each row holds an entire file, so the default Arrow batch size of 10,000 rows is too large.
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**21),
}


def _with_write_failures(write_results: DataFrame) -> DataFrame:
    has_error = F.col("write_error").isNotNull()
    overrides = {
        "status": FAILED,
        "reason": F.concat(F.lit("cannot write the output: "), "write_error"),
    }
    overrides |= dict.fromkeys(["output_name", "written_in_run", "rows_in"])
    updated_cols = {
        name: F.when(has_error, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return write_results.withColumns(updated_cols).drop("write_error")


def _move_to_subfolder(
    batches: Iterable[pa.RecordBatch], uri: str, subfolder: str
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    for batch in batches:
        for name in batch["output_name"].to_pylist():
            # On a task retry, the file may already have been moved.
            with suppress(FileNotFoundError):
                folder.move(name, f"{subfolder}/{name}")
        yield batch


class CleanFolder:
    """An output folder of `<stem>_clean.csv` files, with a report on their inputs.

    An output is moved to `WITHDRAWN_DIR` if its input is later deleted, becomes invalid or has an
    output name collision, so readers do not pick up stale data. Files without a matching write
    receipt are left untouched.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_folder(spark)
        self._uri = HadoopPath(spark, self.path).uri
        self._store = TableStore(spark, f"{self.path}/{_METADATA_DIR}")
        self._runs = Journal(spark, f"{self.path}/{_METADATA_DIR}/runs")

    def clean(
        self, files: DataFrame, resume: bool = False, sniff: bool = False
    ) -> DataFrame:
        """Clean the files into this folder and return the new report.

        Per-file read and write errors are reported without failing the run. Existing outputs are
        overwritten, except that `resume` keeps those completed by a previous run, even a failed
        one, from the same input with the same options. For `sniff`, see `assess_files`.
        """
        run_id = self._runs.add({"resume": resume, "sniff": sniff})
        has_receipts = HadoopPath(self.spark, f"{self.path}/{_RECEIPTS_DIR}").exists()
        pending = flag_output_collisions(files).withColumn("sniff", F.lit(sniff))
        completed = None
        if resume and has_receipts:
            completed = materialize(self._finished(pending))
            pending = join_lookup(
                pending, completed.select("file_path"), ["file_path"], "left_anti"
            )
        assessed = assess_files(pending, sniff)
        with_run_id = assessed.withColumn(
            "written_in_run", F.when(F.col("status") == OK, run_id)
        )
        report = _with_write_failures(
            write_named_files(
                build_clean_blocks(with_run_id, _FILE_METADATA_COLUMNS),
                self.path,
                _RECEIPTS_DIR,
            )
        )
        with session_settings(self.spark, _SMALL_ARROW_BATCH_CONF):
            report = self._store.replace(
                "report", report if completed is None else report.unionByName(completed)
            )
        if has_receipts:
            self._withdraw_all_but(report, run_id)
        return report

    def _own_outputs(self) -> DataFrame:
        """Return the latest receipt for each output whose current size matches the recorded size."""
        receipts = self.spark.read.schema(_REPORT_SCHEMA).parquet(
            f"{self.path}/{_RECEIPTS_DIR}"
        )
        latest = get_latest_by_key(
            receipts.filter("output_size IS NOT NULL"),
            ["output_name"],
            ["written_in_run"],
        )
        return latest.filter(
            current_file_size(self._uri, "output_name") == F.col("output_size")
        )

    def _finished(self, files: DataFrame) -> DataFrame:
        fingerprint = F.struct("file_path", *_FINGERPRINT_COLUMNS).alias("_state")
        input_fingerprints = files.filter("NOT collides").select(fingerprint)
        return (
            self._own_outputs()
            .select("*", fingerprint)
            .join(input_fingerprints, "_state", "left_semi")
            .drop("_state")
        )

    def _withdraw_all_but(self, report: DataFrame, run_id: int) -> None:
        stale = materialize(
            self._own_outputs()
            .join(report, "output_name", "left_anti")
            .select("output_name")
        )
        stale.mapInArrow(
            partial(
                _move_to_subfolder, uri=self._uri, subfolder=f"{WITHDRAWN_DIR}/{run_id}"
            ),
            stale.schema,
        ).count()

    def report(self) -> DataFrame:
        """Return the report of the last completed run, with one row per input file."""
        return self._store.read("report")

    def records(self, only: DataFrame | None = None) -> DataFrame:
        """Read the successfully cleaned files as (file_path, modified_at, headers, row_no, cells).

        `file_path` is the input path, and `only` optionally lists the paths to read. Filters on
        `file_path` or `headers` are pushed down to the report, so excluded files are never opened.
        """
        files = self.report().filter(F.col("status") == OK)
        if only is not None:
            files = files.join(only, "file_path", "left_semi")
        output_files = files.selectExpr(
            "file_path",
            "modified_at",
            "output_name AS stored_as",
            "output_size AS size",
            "string(null) AS charset",
            "headers AS reported_headers",
        )
        opened = open_csv_files(
            output_files.withColumn("folder", F.lit(self._uri)), lambda _: F.lit(",")
        )
        raise_on_defect = F.when(
            F.col("defect").isNotNull(),
            F.raise_error(F.concat_ws(": ", "stored_as", "defect")),
        )
        validated = opened.withColumns(
            {"headers": F.col("reported_headers"), "defect": raise_on_defect}
        )
        return read_records(validated, ["modified_at"])


def summarize_report(report: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the status and row counts for each file in a cleaning report."""
    removed = (F.col("rows_in") - F.col("rows_out")).alias("removed")
    return report.select(
        "file_path",
        "status",
        "output_name",
        "rows_in",
        "rows_out",
        removed,
        *extra_cols,
    )


def clean_directory(
    spark: SparkSession,
    raw: str,
    clean: str,
    resume: bool = False,
    sniff: bool = False,
    charset: str | None = None,
) -> DataFrame:
    """Clean the files in the `raw` folder into the `clean` folder and return a per-file summary.

    `charset` sets the encoding of all CSV files that have no byte-order mark.
    """
    report = CleanFolder(spark, clean).clean(
        list_folder(spark, raw, charset), resume, sniff
    )
    return summarize_report(report, "reason")


def clean_folder(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the files archived in `raw_files` into the `target` folder and return a per-file summary."""
    return summarize_report(
        CleanFolder(spark, target).clean(read_raw_files(spark, source))
    )


def clean_file_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the archived files and return one row per cell of the cleaned output."""
    folder = CleanFolder(spark, target)
    folder.clean(read_raw_files(spark, source))
    return explode_cells(folder.records().drop("modified_at"))


def clean_declared_encodings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean legacy CSV files using each sender's declared encoding and return one row per cell."""
    folder = CleanFolder(spark, target)
    report = folder.clean(
        select_files(files_from_archive(read_table(spark, source, "legacy_files")), CSV)
    )
    records = join_lookup(
        folder.records(), report.select("file_path", "encoding"), ["file_path"]
    )
    return explode_cells(records).select(
        "file_path", "row_no", "col_no", "encoding", "header", "value"
    )
