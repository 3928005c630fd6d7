"""Parallel reads of CSV files too large for one task, split into record-aligned pieces.

A line break may be inside a quoted field, which a task starting mid-file cannot detect. The first
pass therefore computes each piece's final quote state for both possible initial states, outside
and inside quotes. Chaining these states identifies the split points that fall inside a record,
which are then moved to the end of that record. The second pass validates and counts the records.
Only metadata, one row per piece, is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import charsets, delimited
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.rows import union_batches
from tallyhouse.sources.fetching import (
    FETCH_FAILURE_REASON,
    fetch_byte_range,
    repartition_by_bytes,
)
from tallyhouse.storage.scratch import materialize, materialize_with_metrics

# The header search doubles its step size on each iteration, up to this many pieces.
_MAX_PIECES_PER_STEP = 8


def _with_text(ranges: DataFrame) -> DataFrame:
    """Add the decoded `text` from `start` to `end`, inferring `encoding` if the column is absent."""
    start = F.col("start")
    end = F.col("end")
    raw_bytes = F.col("_bytes")
    fetched = repartition_by_bytes(ranges, F.least(end, "size") - start)
    fetched = fetched.withColumn("_bytes", fetch_byte_range(start, end))
    if "encoding" not in ranges.columns:
        fetched = fetched.withColumn(
            "encoding", charsets.infer_encoding(raw_bytes, F.col("charset"))
        )
    return fetched.withColumn(
        "text", charsets.decode(raw_bytes, F.col("encoding"))
    ).drop("_bytes")


def _with_delimiter(files: DataFrame, delimiter: Column, piece_bytes: int) -> DataFrame:
    """Add each file's `delimiter`, reading more of the header until it can be detected."""
    text = F.col("text")
    start = F.col("start")
    end = F.col("end")
    search_columns = {
        "delimiter": delimiter,
        "_known": text.isNull()
        | (end >= F.col("size"))
        | delimited.has_complete_first_field(text),
        "start": F.when(text.rlike(r"[^\r\n]"), start).otherwise(end),
        "end": end + F.least(end, F.lit(_MAX_PIECES_PER_STEP * piece_bytes)),
    }
    pending = files.withColumns(
        {"start": F.lit(0), "end": F.lit(piece_bytes).cast("long")}
    )
    resolved_dfs = []
    while True:
        probed = (
            _with_text(pending).withColumns(search_columns).drop("text", "encoding")
        )
        probed, metrics = materialize_with_metrics(
            probed, pending=F.count_if(~F.col("_known"))
        )
        resolved_dfs.append(probed.filter("_known").select(*files.columns, "delimiter"))
        if not metrics["pending"]:
            return union_batches(resolved_dfs)
        pending = probed.filter("NOT _known")


def _record_continuation(text: Column) -> Column:
    """Return the text that completes the previous range's last record, skipping the prefixed line feed."""
    return delimited.extract_record_remainder(
        F.substr(text, F.lit(2)), F.col("delimiter")
    )


def _scan_pieces(files: DataFrame, piece_bytes: int) -> DataFrame:
    start_offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(piece_bytes))
    pieces = files.withColumn("start", F.explode(start_offsets)).withColumn(
        "end", F.col("start") + piece_bytes
    )
    state_columns = {
        name: delimited.ends_inside_quotes(
            F.concat(F.lit(prefix), "text"), F.col("delimiter")
        )
        for name, prefix in (("if_outside", ""), ("if_inside", '"'))
    }
    state_columns["ends_record"] = _record_continuation(F.col("text")).isNotNull()
    state_columns["is_blank"] = F.col("text").rlike(r"\A[\r\n]*+\z").eqNullSafe(True)
    return _with_text(pieces).withColumns(state_columns).drop("text")


def _align_to_record_boundaries(scanned_pieces: DataFrame) -> DataFrame:
    """Merge each piece that lies entirely inside a record into the previous one, and resolve the encoding.

    When a range `starts_inside` a record, the previous range reads the rest of that record from
    between its own `end` and `tail_end`. Blank pieces before `header_at` are dropped.
    """
    file_window = Window.partitionBy("file_path")
    offset_window = file_window.orderBy("start")
    run_window = Window.partitionBy("file_path", "_run").orderBy("start")
    # A piece whose final quote state is independent of its initial state starts a run.
    # Each later piece in the run either preserves or toggles the state.
    ends_inside = F.pmod(F.count_if("if_outside").over(run_window), F.lit(2)) == 1
    boundary_columns = {
        "tail_end": F.lead(F.when(F.col("starts_inside"), F.col("end"))).over(
            offset_window
        ),
        # Pieces only remain after the last range if a quote is unclosed, which is detectable without them.
        "end": F.coalesce(F.lead("start").over(offset_window), "end"),
    }
    return (
        scanned_pieces.withColumn(
            "encoding",
            charsets.resolve_file_encoding(F.col("encoding")).over(file_window),
        )
        .withColumn(
            "_run",
            F.count_if(F.col("if_outside") == F.col("if_inside")).over(offset_window),
        )
        .withColumn("_ends_inside", ends_inside)
        .withColumn(
            "starts_inside", F.lag("_ends_inside", default=False).over(offset_window)
        )
        .withColumn(
            "header_at",
            F.coalesce(
                F.min(F.when(~F.col("is_blank"), F.col("start"))).over(file_window),
                F.lit(0),
            ),
        )
        .filter("start >= header_at AND (ends_record OR NOT starts_inside)")
        .withColumns(boundary_columns)
        .drop(
            "if_outside", "if_inside", "ends_record", "is_blank", "_run", "_ends_inside"
        )
    )


def _with_parsable_text(ranges: DataFrame) -> DataFrame:
    """Add the `text` of each range's records, with a placeholder header for ranges after the first."""
    text = F.col("text")
    body = F.when(
        F.col("starts_inside"), F.substr(text, F.length(_record_continuation(text)) + 2)
    ).otherwise(text)
    tail = _record_continuation(charsets.decode(F.col("_tail"), F.col("encoding")))
    placeholder_header = F.when(
        F.col("start") > F.col("header_at"), "header"
    ).otherwise("")
    return (
        _with_text(ranges)
        .withColumn("_tail", fetch_byte_range(F.col("end"), F.col("tail_end")))
        .withColumn(
            "text",
            F.concat(
                placeholder_header,
                body,
                F.when(F.col("tail_end").isNull(), "").otherwise(tail),
            ),
        )
        .drop("_tail")
    )


def with_file_totals(pieces: DataFrame) -> DataFrame:
    """Add the file-level defect and row counts to each piece, using its `start` and `_rows` columns."""
    file_window = Window.partitionBy("file_path")
    file_level_columns = {
        "defect": F.max("defect").over(file_window),
        "rows_before": F.sum("_rows").over(file_window.orderBy("start"))
        - F.col("_rows"),
        "rows_elsewhere": F.sum("_rows").over(file_window) - F.col("_rows"),
    }
    return pieces.withColumns(file_level_columns).drop("_rows")


def _validate_ranges(ranges: DataFrame) -> DataFrame:
    text = F.col("text")
    delimiter = F.col("delimiter")
    header_records = _with_parsable_text(ranges.filter("start = header_at")).withColumn(
        "text", delimited.first_record(text, delimiter)
    )
    headers = header_records.select(
        "file_path", delimited.split_fields(text, delimiter).alias("headers")
    )
    defect = F.when(text.isNull(), FETCH_FAILURE_REASON).otherwise(
        delimited.find_format_error(text, delimiter, F.array_size("headers"))
    )
    validated = _with_parsable_text(
        join_lookup(ranges, headers, ["file_path"])
    ).withColumns(
        {
            "defect": F.coalesce(
                charsets.find_encoding_error(F.col("encoding"), F.col("charset")),
                defect,
            ),
            "_rows": F.array_size(delimited.split_records(text, delimiter)) - 1,
        }
    )
    return with_file_totals(validated.drop("text"))


def open_in_pieces(files: DataFrame, delimiter: Column, piece_bytes: int) -> DataFrame:
    """Open CSV files as one row per piece of about `piece_bytes`, with the file's headers and defect."""
    even_piece_bytes = piece_bytes + piece_bytes % 2
    scanned_pieces = _scan_pieces(
        _with_delimiter(files, delimiter, even_piece_bytes), even_piece_bytes
    )
    ranges = materialize(_align_to_record_boundaries(scanned_pieces))
    fetch_error = F.when(
        F.col("defect").isNull(),
        F.raise_error(F.concat("stored_as", F.lit(f": {FETCH_FAILURE_REASON}"))),
    )
    opened_files = _with_parsable_text(
        materialize(_validate_ranges(ranges))
    ).withColumn("text", F.coalesce("text", fetch_error))
    return opened_files.drop("start", "end", "tail_end", "starts_inside", "header_at")
