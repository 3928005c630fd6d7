"""Cleaning rules: normalize headers, repair and trim values, and drop empty and duplicate rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.delimited import (
    join_fields,
    semicolon_or_comma,
    sniff_delimiter,
    split_fields,
)
from tallyhouse.functions.text import (
    NULL_MARKERS,
    drop_replacements,
    normal_header,
    null_if_empty,
    null_if_missing,
    trim_space,
)
from tallyhouse.operators.columns import column, normalize_headers
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import renumber
from tallyhouse.operators.rows import (
    dedupe_rows,
    drop_empty_rows,
    repair_text,
    trim_text,
)
from tallyhouse.sources.folder import read_raw_files, select_files, stem
from tallyhouse.sources.records import (
    block_number,
    data_records,
    open_files,
    record_cells,
    repartition_by_block,
    split_by_size,
)
from tallyhouse.storage.scratch import materialize_with_metrics

OK = "ok"
FAILED = "failed"
COLLISION = "collision"
OUTPUT_SUFFIX = "_clean.csv"


def clean_table(
    df: DataFrame, missing_marks: Collection[str] = NULL_MARKERS
) -> DataFrame:
    """Apply the cleaning rules to a DataFrame. Row order is not preserved."""
    normalized = trim_text(repair_text(normalize_headers(df)))
    string_cols = [name for name, dtype in normalized.dtypes if dtype == "string"]
    cleaned = normalized.withColumns(
        {name: null_if_missing(column(name), missing_marks) for name in string_cols}
    )
    return dedupe_rows(drop_empty_rows(cleaned))


def flag_output_collisions(files: DataFrame) -> DataFrame:
    """Select the files to clean, setting `collides` for those that would share an output name."""
    selected = select_files(files).withColumn("stem", stem())
    duplicate_stems = (
        selected.groupBy("stem")
        .agg((F.count("*") > 1).alias("collides"))
        .filter("collides")
    )
    return (
        join_lookup(selected, duplicate_stems, ["stem"], "left")
        .fillna({"collides": False})
        .drop("stem")
    )


def assess_files(files: DataFrame, sniff: bool = False) -> DataFrame:
    """Open the files, normalize their `headers`, and add `status`, `reason` and `output_name`.

    `files` must have a `collides` column. With `sniff`, a CSV file's delimiter is the most frequent
    one in its first line, and tabs and pipes are also considered.
    """
    opened = open_files(files, sniff_delimiter if sniff else semicolon_or_comma)
    opened = opened.withColumn("headers", F.transform("headers", normal_header))
    has_duplicate_headers = F.size(F.array_distinct("headers")) < F.size("headers")
    rejection_rules = [
        (F.col("collides"), COLLISION, F.lit("another file has the same stem")),
        (F.col("defect").isNotNull(), FAILED, F.col("defect")),
        (
            has_duplicate_headers,
            FAILED,
            F.lit("two headers are equal once lower-cased and trimmed"),
        ),
    ]
    status = F.coalesce(
        *[F.when(condition, status) for condition, status, _ in rejection_rules],
        F.lit(OK),
    )
    reason = F.coalesce(
        *[F.when(condition, reason) for condition, _, reason in rejection_rules]
    )
    output_name = F.when(F.col("status") == OK, F.concat(stem(), F.lit(OUTPUT_SUFFIX)))
    assessed = opened.withColumns({"status": status, "reason": reason})
    return assessed.withColumn("output_name", output_name)


def read_cleanable_files(spark: SparkSession, source: str) -> DataFrame:
    """Assess the files in the `raw_files` source table and return those that can be cleaned."""
    return assess_files(flag_output_collisions(read_raw_files(spark, source))).filter(
        F.col("status") == OK
    )


def _clean_line(record: Column) -> Column:
    """Clean a record and serialize it as a CSV line. Two lines are equal only if their values are."""
    fields = record_cells(
        record, F.col("delimiter"), F.col("_width"), drop_replacements
    )
    values = F.transform(fields, trim_space)
    return join_fields(
        F.transform(values, lambda value: null_if_missing(value, NULL_MARKERS))
    )


def _has_value(line: Column) -> Column:
    """Check whether a line has any value. An empty row consists of just `_width - 1` commas."""
    return F.octet_length(line) >= F.col("_width")


def _split_records_by_file_size(
    assessed: DataFrame, passthrough_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split files by size, adding their raw `_records` and a `file` struct of path and `passthrough_cols`."""
    is_ok = F.col("status") == OK
    return split_by_size(
        assessed.withColumn(
            "_records", F.when(is_ok, data_records()).otherwise(F.array())
        )
        .withColumn(
            "rows_in", F.when(is_ok, F.size("_records") + F.col("rows_elsewhere"))
        )
        .withColumns(
            {
                "_width": F.size("headers"),
                "file": F.struct("file_path", *passthrough_cols),
            }
        )
    )


def _clean_small_file_lines() -> Column:
    """Build an array of a file's clean lines, header first, without a shuffle."""
    lines = F.array_distinct(F.filter(F.transform("_records", _clean_line), _has_value))
    return F.concat(F.array(join_fields(F.col("headers"))), lines)


def _clean_large_file_lines(files: DataFrame) -> DataFrame:
    """Clean lines across all tasks, returning each distinct line with the `row_no` of its first occurrence.

    Only the header row keeps `file`, to minimize the amount of data shuffled.
    """
    is_header = F.col("file").isNotNull()
    line = F.col("line")
    with_header = F.concat(F.array(join_fields(F.col("headers"))), "_records")
    records = files.select(
        "*", F.posexplode(with_header).alias("pos", "line")
    ).selectExpr(
        "file_path",
        "delimiter",
        "_width",
        "if(pos = 0, file, null) AS file",
        "if(pos = 0, 0, rows_before + pos) AS row_no",
        "line",
    )
    # Drop empty rows only after deduplication, so that each line is computed once.
    first_row_no = F.min(F.when(is_header | _has_value(line), F.col("row_no")))
    return (
        repartition_by_block(records)
        .withColumn("line", F.when(is_header, line).otherwise(_clean_line(line)))
        .groupBy("file_path", "file", "line")
        .agg(first_row_no.alias("row_no"))
        .filter("row_no IS NOT NULL")
    )


def build_clean_lines(
    assessed: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the clean CSV lines of assessed files as (file_path, `passthrough_cols`, row_no, line).

    Row 0 is the header and exists for every file, even one that cannot be cleaned. Deduplication
    keeps the first occurrence of each record, and the remaining records are numbered from 1.
    """
    small_files, large_files = _split_records_by_file_size(assessed, passthrough_cols)
    lines = small_files.select(
        "file_path",
        *passthrough_cols,
        F.posexplode(_clean_small_file_lines()).alias("row_no", "line"),
    )
    large_file_lines, metrics = materialize_with_metrics(
        _clean_large_file_lines(large_files), lines=F.count("*")
    )
    if metrics["lines"]:
        numbered = renumber(
            large_file_lines.drop("file"), ["file_path"], "row_no", first=0
        )
        file_metadata = large_file_lines.filter("row_no = 0").select("file.*")
        lines = lines.unionByName(join_lookup(numbered, file_metadata, ["file_path"]))
    return lines.withColumn("row_no", F.col("row_no").cast("long"))


def build_clean_blocks(
    assessed: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Group the clean lines into blocks for writing, as (file_path, block_no, file, lines).

    A small file is a single block. All blocks of a large file go to the same partition. In block
    0, `file` holds the path, the `passthrough_cols` and `rows_in`.
    """
    small_files, large_files = _split_records_by_file_size(
        assessed, [*passthrough_cols, "rows_in"]
    )
    small_file_blocks = small_files.withColumns(
        {"block_no": F.lit(0), "lines": _clean_small_file_lines()}
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("row_no", "line")))["line"]
    blocks = (
        _clean_large_file_lines(large_files)
        .groupBy("file_path", block_number().alias("block_no"))
        .agg(
            F.first("file", ignorenulls=True).alias("file"), sorted_lines.alias("lines")
        )
    )
    return blocks.repartition("file_path").unionByName(
        small_file_blocks.select(*blocks.columns)
    )


def parse_line_cells() -> Column:
    """Parse a clean `line` into an array of values."""
    return F.transform(split_fields(F.col("line"), F.lit(",")), null_if_empty)


def build_clean_records(assessed: DataFrame) -> DataFrame:
    """Return one (file_path, modified_at, headers, row_no, cells) row per cleaned record."""
    lines = build_clean_lines(assessed, ["modified_at", "headers"]).filter("row_no > 0")
    return lines.withColumn("cells", parse_line_cells()).drop("line")
