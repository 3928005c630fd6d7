"""Convert Excel workbooks to CSV text so that downstream steps handle all files uniformly."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyhouse.functions.delimited import NO_HEADER
from tallyhouse.sources.fetching import repartition_by_bytes
from tallyhouse.sources.folder import XLS, file_extension
from tallyhouse.sources.pieces import with_file_totals
from tallyhouse.sources.xls import read_first_xls_sheet
from tallyhouse.sources.xlsx import read_first_xlsx_sheet
from tallyhouse.storage.scratch import materialize_as_parquet
from tallyhouse.storage.task_files import TaskFolder

_WHOLE_SHEET_TYPE = pa.struct({"text": pa.string(), "defect": pa.string()})
_PIECE_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("start", pa.int64()),
        ("_rows", pa.int64()),
        ("headers", pa.list_(pa.string())),
    ]
    + list(_WHOLE_SHEET_TYPE)
)


def _rows_to_csv_pieces(
    rows: Iterable[dict[int, str]], piece_chars: float
) -> Iterator[dict[str, Any]]:
    """Serialise non-empty rows as CSV pieces. The first row sets the column count and is each piece's header."""
    non_empty_rows = (cells for cells in rows if any(cells.values()))
    header_row = next(non_empty_rows, {})
    column_indices = range(
        1 + max((index for index, value in header_row.items() if value), default=-1)
    )
    headers = [header_row.get(index, "") for index in column_indices]
    is_full = True
    defect = None if headers else NO_HEADER
    while is_full:
        buffer = io.StringIO()
        row_count = 0
        is_full = False
        writer = csv.writer(buffer)
        writer.writerow(headers)
        for row_count, cells in enumerate(non_empty_rows, 1):
            writer.writerow([cells.get(index, "") for index in column_indices])
            if is_full := buffer.tell() >= piece_chars:
                break
        yield {
            "text": buffer.getvalue(),
            "_rows": row_count,
            "headers": headers,
            "defect": defect,
        }


def _convert_workbook(
    open_workbook: Callable[[], BinaryIO], is_xls: bool, piece_chars: float
) -> Iterator[dict[str, Any]]:
    # A corrupt workbook can raise zipfile, zlib, XML parser, struct or lookup errors. Catch them
    # all, since the failure only affects this workbook.
    try:
        with open_workbook() as stream:
            yield from _rows_to_csv_pieces(
                (
                    read_first_xls_sheet(stream.read())
                    if is_xls
                    else read_first_xlsx_sheet(stream)
                ),
                piece_chars,
            )
    except MemoryError:
        raise
    except Exception as error:
        yield {"defect": f"unreadable workbook: {str(error) or type(error).__name__}"}


def _convert_whole_workbooks(contents: pa.Array, is_xls: pa.Array) -> pa.Array:
    def convert_file(file_bytes: bytes | None, is_xls_file: bool) -> dict[str, Any]:
        return (
            {}
            if file_bytes is None
            else next(
                _convert_workbook(
                    partial(io.BytesIO, file_bytes), is_xls_file, math.inf
                )
            )
        )

    return pa.array(
        map(convert_file, contents.to_pylist(), is_xls.to_pylist()), _WHOLE_SHEET_TYPE
    )


def first_sheet_as_csv(file_bytes: Column, is_xls: Column) -> Column:
    """Convert a workbook's first sheet to a struct of its CSV `text` and its `defect`, if any."""
    return F.arrow_udf(_convert_whole_workbooks, from_arrow_type(_WHOLE_SHEET_TYPE))(
        file_bytes, is_xls
    )


def open_workbooks_in_pieces(files: DataFrame, piece_chars: int) -> DataFrame:
    """Open workbooks from a filesystem folder as one row per piece, streaming each sheet to limit memory use."""

    def convert_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for workbook in (
            workbook for batch in batches for workbook in batch.to_pylist()
        ):
            open_workbook = partial(
                TaskFolder(workbook["folder"]).open, workbook["stored_as"]
            )
            for piece_index, piece in enumerate(
                _convert_workbook(open_workbook, workbook["is_xls"], piece_chars)
            ):
                yield pa.RecordBatch.from_pylist(
                    [{**workbook, "start": piece_index, **piece}], _PIECE_SCHEMA
                )

    workbooks = repartition_by_bytes(files, F.col("size")).withColumn(
        "is_xls", file_extension() == XLS
    )
    pieces = materialize_as_parquet(
        workbooks.mapInArrow(convert_partition, from_arrow_schema(_PIECE_SCHEMA))
    )
    piece_metadata = (
        with_file_totals(pieces.drop("text"))
        .where("defect IS NULL OR start = 0")
        .join(files, "file_path")
    )
    opened_files = (
        pieces.select("file_path", "start", "text")
        .join(piece_metadata, ["file_path", "start"])
        .drop("start")
    )
    return opened_files.withColumns(
        {"delimiter": F.lit(","), "encoding": F.lit(None).cast("string")}
    )
