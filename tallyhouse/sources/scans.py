"""Jobs that inspect and profile the raw files before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.charsets import encoding_confidence
from tallyhouse.functions.delimited import DELIMITERS, sniff_delimiter, split_fields
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.text import drop_replacements
from tallyhouse.sources.folder import (
    CSV,
    XLS,
    XLSX,
    file_extension,
    read_raw_files,
    select_files,
    stem,
)
from tallyhouse.sources.records import (
    data_records,
    decode_files,
    explode_cells,
    open_csv_files,
    open_files,
    read_records,
    repartition_by_block,
    split_by_size,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import TableStore

UNPARSABLE_FILES = "unparsable_files"


def scan_file_listing(spark: SparkSession, source: str) -> DataFrame:
    """List the input files for cleaning, with the format that determines how each is read."""
    files = select_files(read_table(spark, source, "raw_files"))
    return files.select(
        "file_path",
        stem().alias("stem"),
        file_extension().alias("format"),
        "modified_at",
    )


def scan_detect_encoding(spark: SparkSession, source: str) -> DataFrame:
    """Detect each CSV file's encoding and list the distinct non-ASCII characters in its decoded text.

    Characters that do not belong to the file's language make a misdetected encoding easy to spot.
    """
    files = decode_files(select_files(read_raw_files(spark, source), CSV))
    non_ascii = F.regexp_extract_all(
        drop_replacements("text"), F.lit(r"[^\x00-\x7F]"), 0
    )
    return files.select(
        "file_path",
        "encoding",
        F.length(drop_replacements("text")).cast("long").alias("n_chars"),
        F.array_join(F.sort_array(F.array_distinct(non_ascii)), "").alias("non_ascii"),
        encoding_confidence(F.col("text"), F.col("encoding")).alias("confidence"),
    )


def _report_unparsable_and_read_cells(
    opened_files: DataFrame, target: str | None, *passthrough_columns: str
) -> DataFrame:
    invalid_files = opened_files.filter(F.col("defect").isNotNull())
    report = invalid_files.select("file_path", F.col("defect").alias("reason"))
    TableStore(opened_files.sparkSession, target).replace(UNPARSABLE_FILES, report)
    cells = explode_cells(read_records(opened_files, passthrough_columns))
    return cells.select(
        "file_path", "row_no", "col_no", *passthrough_columns, "header", "value"
    )


def scan_csv_fallback(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return one row per CSV cell, using a semicolon delimiter and falling back to a comma.

    Malformed files produce no cells and are reported in the `unparsable_files` table with the reason.
    """
    opened_files = open_csv_files(select_files(read_raw_files(spark, source), CSV))
    return _report_unparsable_and_read_cells(opened_files, target, "delimiter")


def scan_excel(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return one row per cell of each .xlsx workbook's first sheet, using its first row as the header.

    Corrupt or empty workbooks are reported in the `unparsable_files` table instead.
    """
    opened_files = open_files(select_files(read_raw_files(spark, source), XLSX))
    return _report_unparsable_and_read_cells(materialize(opened_files), target)


def scan_excel_legacy(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Like `scan_excel`, but for the legacy binary .xls workbooks that hold the oldest results."""
    opened_files = open_files(select_files(read_raw_files(spark, source), XLS))
    return _report_unparsable_and_read_cells(materialize(opened_files), target)


def scan_csv_sniffed(spark: SparkSession, source: str) -> DataFrame:
    """Sniff each CSV file's delimiter from its first line and count its columns, rows and non-empty values.

    All three counts are null if the file cannot be parsed with that delimiter.
    """
    opened_files = open_csv_files(
        select_files(read_raw_files(spark, source), CSV), sniff_delimiter
    )
    is_valid = F.col("defect").isNull()
    n_columns = F.when(is_valid, F.size("headers")).alias("n_columns")
    records = F.posexplode_outer(F.when(is_valid, data_records())).alias(
        "row_no", "record"
    )
    small_df, large_df = (
        files.select("file_path", "delimiter", n_columns, records)
        for files in split_by_size(opened_files)
    )
    n_values = F.array_size(
        F.array_remove(split_fields(F.col("record"), F.col("delimiter")), "")
    )
    is_parsed = F.col("n_columns").isNotNull()
    delimiter_names = F.map_from_arrays(
        F.lit(list(DELIMITERS.values())), F.lit(list(DELIMITERS))
    )
    return (
        small_df.unionByName(repartition_by_block(large_df))
        .groupBy("file_path", "delimiter", "n_columns")
        .agg(
            F.when(is_parsed, F.count("record")).alias("n_rows"),
            F.when(is_parsed, sum_or_zero(n_values)).alias("n_values"),
        )
        .withColumn("delimiter", delimiter_names[F.col("delimiter")])
    )
