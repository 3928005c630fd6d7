"""Distributed reads of whole files or byte ranges from a filesystem folder."""

from __future__ import annotations

import codecs
import re
from contextlib import suppress
from functools import cache
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.storage.task_files import TaskFolder

# A range must fit in one Spark value, even after decoding. Only an oversized record can reach this limit.
MAX_FETCH_BYTES = 2**29
FETCH_FAILURE_REASON = "missing, locked, changed since it was listed, or with a record too long for one value"

_BYTES_PER_TASK = 2**27
_BYTES_PER_BATCH = 2**22
_SEARCH_BYTES = 2**16

# Byte-order mark (empty if absent) -> (encoded line feed, regex matching the rest of a line).
_LINE_ENDINGS_BY_BOM = {
    codecs.BOM_UTF16_LE: (b"\n\0", rb"(?s)(?:..)*?[\r\n]\0"),
    codecs.BOM_UTF16_BE: (b"\0\n", rb"(?s)(?:..)*?\0[\r\n]"),
    codecs.BOM_UTF8: (b"\n", rb"[^\r\n]*[\r\n]"),
    b"": (b"\n", rb"[^\r\n]*[\r\n]"),
}


def _read_lines(stream: pa.NativeFile, start: int, end: int) -> bytes:
    if start == 0 and end >= stream.size():
        return stream.read()
    bom = next(filter(stream.read_at(3, 0).startswith, _LINE_ENDINGS_BY_BOM))
    line_feed, rest_of_line_pattern = _LINE_ENDINGS_BY_BOM[bom]

    def find_next_line_start(offset: int) -> int:
        for window_start in range(offset, stream.size(), _SEARCH_BYTES):
            if match := re.match(
                rest_of_line_pattern, stream.read_at(_SEARCH_BYTES, window_start)
            ):
                return window_start + match.end()
        return stream.size()

    aligned_start, prefix = (
        (find_next_line_start(start), bom + line_feed) if start else (0, b"")
    )
    return prefix + stream.read_at(
        find_next_line_start(end) - aligned_start, aligned_start
    )


# Spark infers the UDF type from these hints and only recognises `typing.Iterator`.
def _fetch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fetch byte ranges. Missing or forbidden files yield null; other I/O errors trigger a task retry."""
    open_folder = cache(TaskFolder)

    def read_range(
        folder: str, stored_as: str, size: int, start: int, end: int | None
    ) -> bytes | None:
        if end is None:
            return None
        with suppress(FileNotFoundError, PermissionError), open_folder(folder).open(
            stored_as
        ) as stream:
            if stream.size() == size and min(end, size) - start <= MAX_FETCH_BYTES:
                return _read_lines(stream, start, end)
        return None

    for requests in batches:
        contents, buffered_bytes = [], 0
        for request in requests.to_pylist():
            if buffered_bytes > _BYTES_PER_BATCH:
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0
            contents.append(read_range(**request))
            buffered_bytes += len(contents[-1] or b"")
        yield pa.array(contents, pa.binary())


def fetch_byte_range(start: Column, end: Column) -> Column:
    """Read the bytes of the file `folder`/`stored_as` between two even offsets.

    Both offsets advance to the next line boundary, so adjacent ranges have no overlaps or gaps.
    Every range after the first is prefixed with the file's byte-order mark and a line feed, so it
    can be decoded independently. The result is null if `end` is null or the file cannot be
    fetched (see `FETCH_FAILURE_REASON`).
    """
    request = F.struct(
        "folder", "stored_as", "size", start.alias("start"), end.alias("end")
    )
    return F.arrow_udf(_fetch_batches, "binary")(request)


def repartition_by_bytes(df: DataFrame, size_bytes: Column) -> DataFrame:
    """Repartition by total data volume, where each row represents `size_bytes` bytes to read."""
    total_bytes = df.agg(sum_or_zero(size_bytes)).first()[0]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(total_bytes // _BYTES_PER_TASK, parallelism))


def with_file_bytes(files: DataFrame) -> DataFrame:
    """Fetch each file's full content into `file_bytes`, unless that column already exists."""
    if "file_bytes" in files.columns:
        return files
    repartitioned = repartition_by_bytes(files, F.col("size"))
    return repartitioned.withColumn(
        "file_bytes", fetch_byte_range(F.lit(0), F.col("size"))
    )


def current_file_size(folder_uri: str, file_name: Column | str) -> Column:
    """Return each file's current size, or null, looked up on the executors without listing the folder."""

    def get_file_sizes(file_names: pa.Array) -> pa.Array:
        return pa.array(
            TaskFolder(folder_uri).sizes(file_names.to_pylist()), pa.int64()
        )

    return F.arrow_udf(get_file_sizes, "long")(file_name)
