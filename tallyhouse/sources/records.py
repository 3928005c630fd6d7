"""Parse any number of files, with differing layouts, into records in a single scan.

An *opened* file is a row with its decoded `text`, its `delimiter`, its raw `headers`, and a
`defect` giving the reason it cannot be parsed as a table (null if it is valid). A very large file
read from a filesystem folder has one such row per piece; `rows_before` counts the records in the
preceding pieces and `rows_elsewhere` those in all other pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import charsets, delimited
from tallyhouse.functions.numbers import INT_MAX
from tallyhouse.functions.text import null_if_empty
from tallyhouse.sources.fetching import FETCH_FAILURE_REASON, with_file_bytes
from tallyhouse.sources.folder import CSV, XLS, file_extension
from tallyhouse.sources.pieces import open_in_pieces
from tallyhouse.sources.workbooks import first_sheet_as_csv, open_workbooks_in_pieces

# Files up to this size are processed by the task that reads them. Larger files are only split into
# records there, and the records are shuffled across the cluster in blocks.
LARGE_FILE_BYTES_KEY = "spark.tallyhouse.largeFileBytes"
DEFAULT_LARGE_FILE_BYTES = 2**21
RECORDS_PER_BLOCK = 1024

# Filesystem files above this size are opened in pieces of this size instead of being loaded whole.
PIECE_BYTES_KEY = "spark.tallyhouse.pieceBytes"
DEFAULT_PIECE_BYTES = 2**23

DelimiterSelector = Callable[[Column], Column]


def decode_files(files: DataFrame, only: Column | None = None) -> DataFrame:
    """Add each file's `encoding` and `text`. If `only` is given, decode just the files that match it."""
    file_bytes = F.col("file_bytes")
    encoding = charsets.infer_encoding(file_bytes, F.col("charset"))
    files_with_encoding = with_file_bytes(files).withColumn(
        "encoding", encoding if only is None else F.when(only, encoding)
    )
    return files_with_encoding.withColumn(
        "text", charsets.decode(file_bytes, F.col("encoding"))
    )


def _with_headers(files: DataFrame, known_defect: Column) -> DataFrame:
    text = F.col("text")
    delimiter = F.col("delimiter")
    headers = F.col("_headers")
    defect = F.coalesce(
        F.when(F.col("file_bytes").isNull(), FETCH_FAILURE_REASON),
        known_defect,
        charsets.find_encoding_error(F.col("encoding"), F.col("charset")),
        delimited.find_format_error(text, delimiter, F.array_size(headers)),
    )
    # Emit both columns from a generator to block predicate pushdown. Otherwise Catalyst would push
    # a later filter on them down to the scan and decode each file again for every reference to `text`.
    headers_and_defect = F.inline(
        F.array(F.struct(headers.alias("headers"), defect.alias("defect")))
    )
    return (
        files.withColumn("_first", delimited.first_record(text, delimiter))
        .withColumn("_headers", delimited.split_fields(F.col("_first"), delimiter))
        .select("*", headers_and_defect)
        .withColumns(
            dict.fromkeys(["rows_before", "rows_elsewhere"], F.lit(0).cast("long"))
        )
        .drop("file_bytes", "_first", "_headers")
    )


def _get_size_setting(files: DataFrame, key: str, default: int) -> int:
    return int(files.sparkSession.conf.get(key, str(default)))


def _open_whole_or_in_pieces(
    files: DataFrame,
    delimiter: Column,
    open_whole: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    piece_bytes = _get_size_setting(files, PIECE_BYTES_KEY, DEFAULT_PIECE_BYTES)
    needs_split = _is_large(files) & (F.col("size") > piece_bytes)
    is_csv = file_extension("stored_as") == CSV
    if "file_bytes" in files.columns:
        return open_whole(files, delimiter)
    csv_count, workbook_count = (
        files.filter(needs_split).agg(F.count_if(is_csv), F.count_if(~is_csv)).first()
    )
    opened_files = open_whole(files.filter(~needs_split), delimiter)
    if csv_count:
        opened_files = opened_files.unionByName(
            open_in_pieces(files.filter(needs_split & is_csv), delimiter, piece_bytes)
        )
    if workbook_count:
        opened_files = opened_files.unionByName(
            open_workbooks_in_pieces(files.filter(needs_split & ~is_csv), piece_bytes)
        )
    return opened_files


def _open_text_files(files: DataFrame, delimiter: Column) -> DataFrame:
    return _with_headers(
        decode_files(files).withColumn("delimiter", delimiter), F.lit(None)
    )


def _open_text_files_and_workbooks(files: DataFrame, delimiter: Column) -> DataFrame:
    is_csv = file_extension() == CSV
    sheet = F.col("_sheet")
    converted_sheet = first_sheet_as_csv(
        F.when(~is_csv, F.col("file_bytes")), file_extension() == XLS
    )
    decoded = (
        decode_files(
            with_file_bytes(files).withColumn("_sheet", converted_sheet), only=is_csv
        )
        .withColumn("text", F.coalesce("text", sheet["text"]))
        .withColumn("delimiter", F.when(is_csv, delimiter).otherwise(","))
    )
    return _with_headers(decoded, sheet["defect"]).drop("_sheet")


def open_csv_files(
    files: DataFrame, detect_delimiter: DelimiterSelector = delimited.semicolon_or_comma
) -> DataFrame:
    """Open CSV files of unknown encoding, applying `detect_delimiter` to each file's text."""
    return _open_whole_or_in_pieces(
        files, detect_delimiter(F.col("text")), _open_text_files
    )


def open_files(
    files: DataFrame, detect_delimiter: DelimiterSelector = delimited.semicolon_or_comma
) -> DataFrame:
    """Open CSV files and workbooks based on their extension. Only workbooks are parsed in Python."""
    return _open_whole_or_in_pieces(
        files, detect_delimiter(F.col("text")), _open_text_files_and_workbooks
    )


def _is_large(files: DataFrame) -> Column:
    return F.col("size") > _get_size_setting(
        files, LARGE_FILE_BYTES_KEY, DEFAULT_LARGE_FILE_BYTES
    )


def split_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (small files, large files). The filter is pushed down to the scan, so no file is opened twice."""
    return files.filter(~_is_large(files)), files.filter(_is_large(files))


def data_records() -> Column:
    """Return the raw records of an opened file, excluding the header."""
    return F.slice(
        delimited.split_records(F.col("text"), F.col("delimiter")), 2, INT_MAX - 1
    )


def block_number() -> Column:
    """Return the block index of `row_no`. A block holds up to `RECORDS_PER_BLOCK` consecutive records."""
    return F.floor(F.col("row_no") / RECORDS_PER_BLOCK)


def repartition_by_block(records: DataFrame) -> DataFrame:
    """Repartition records by file and block to distribute large files across tasks."""
    return records.repartition("file_path", block_number())


def record_cells(
    record: Column,
    delimiter: Column,
    width: Column,
    parse_field: Callable[[Column], Column],
) -> Column:
    """Split a record into fields, pad them with nulls to `width` and apply `parse_field` to each."""
    fields = delimited.split_fields(record, delimiter)
    return F.zip_with(
        fields, F.array_repeat(F.lit(0), width), lambda field, _: parse_field(field)
    )


def read_records(
    opened_files: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one (file_path, `passthrough_columns`, headers, row_no, cells) row per data record.

    Files with a defect are skipped. `row_no` is 1-based and follows file order. Empty fields and
    missing trailing fields are null.
    """
    valid_files = opened_files.filter(F.col("defect").isNull())
    exploded = F.posexplode(delimited.split_records(F.col("text"), F.col("delimiter")))
    row_no = (F.col("rows_before") + F.col("pos")).alias("row_no")
    small_df, large_df = (
        files.select("*", exploded).drop("text").filter("pos > 0").select("*", row_no)
        for files in split_by_size(valid_files)
    )
    cells = record_cells(
        F.col("col"), F.col("delimiter"), F.size("headers"), null_if_empty
    ).alias("cells")
    return small_df.unionByName(repartition_by_block(large_df)).select(
        "file_path", *passthrough_columns, "headers", "row_no", cells
    )


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode `headers` and `cells` into one (col_no, header, value) row per column."""
    passthrough_columns = [
        name for name in records.columns if name not in ("headers", "cells")
    ]
    pairs = F.posexplode(F.arrays_zip("headers", "cells")).alias("_index", "_pair")
    return records.select(*passthrough_columns, pairs).select(
        *passthrough_columns,
        (F.col("_index") + 1).alias("col_no"),
        F.col("_pair.headers").alias("header"),
        F.col("_pair.cells").alias("value"),
    )


def cell_by_header(header: Column | str) -> Column:
    """Return a record's value for the given header, or null if its file has no such column."""
    return F.get("cells", F.array_position("headers", F.lit(header)).cast("int") - 1)
