"""UTF-8 CSV writers: one table as a folder of part files, or many tables as named files."""

from __future__ import annotations

import codecs
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.storage.journal import Journal
from tallyhouse.storage.paths import HadoopPath
from tallyhouse.storage.task_files import TaskFolder, InvalidFileNameError

FILES_PER_RECEIPT = 1000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(table: DataFrame, folder: str, byte_order_mark: bool = False) -> None:
    """Write a table to a folder of CSV part files, each with a header row.

    The part files are staged first and then replace those of the previous export, which are
    archived under `_exports/replaced`. Other files in the folder are left untouched.

    Excel needs the `byte_order_mark` to recognise UTF-8. Spark can only write it as a prefix
    of the first column name, so that name must not require quoting.
    """
    if byte_order_mark:
        first_column, *other_columns = table.columns
        if set(first_column) & set('",\r\n'):
            raise ValueError(
                f"A byte-order mark cannot precede the quoted header {first_column!r}"
            )
        table = table.toDF(codecs.BOM_UTF8.decode() + first_column, *other_columns)
    target = HadoopPath(table.sparkSession, folder)
    staging_dir = target / f"_exports/{uuid.uuid4().hex}"
    journal = Journal(table.sparkSession, f"{folder}/_exports")
    table.write.options(**_CSV_OPTIONS).csv(str(staging_dir))
    new_parts = [name for name in staging_dir.names() if name.endswith(".csv")]
    previous_parts = set(target.names()).intersection(journal.latest().get("parts", []))
    # Write the journal entry first, so the next export can clean up if a move below fails.
    journal.add({"parts": [*sorted(previous_parts), *new_parts]})
    for name in previous_parts:
        (target / name).move_to(target / f"_exports/replaced/{name}")
    for name in new_parts:
        (staging_dir / name).move_to(target / name)


def _write_partition_files(
    folder: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict[str, Any]]:
    all_blocks = (block for batch in batches for block in batch.to_pylist())
    for _, blocks in groupby(all_blocks, key=itemgetter("file_path")):
        first_block = next(blocks)
        file_metadata = first_block["file"]
        if file_metadata["output_name"] is None:
            yield file_metadata
            continue
        try:
            with folder.create(file_metadata["output_name"]) as stream:
                bytes_written, n_lines = stream.write(codecs.BOM_UTF8), 0
                for block in chain([first_block], blocks):
                    bytes_written += stream.write(block["text"] + b"\n")
                    n_lines += block["n_lines"]
        except InvalidFileNameError as error:
            yield {**file_metadata, "write_error": str(error)}
        else:
            yield {
                **file_metadata,
                "rows_out": n_lines - 1,
                "output_size": bytes_written,
            }


def _write_partition(
    batches: Iterable[pa.RecordBatch], uri: str, receipts: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    write_results = _write_partition_files(folder, batches)
    while result_batch := list(islice(write_results, FILES_PER_RECEIPT)):
        receipt = pa.Table.from_pylist(result_batch, schema)
        with folder.create(f"{receipts}/{uuid.uuid4().hex}.parquet") as stream:
            pq.write_table(receipt, stream)
        yield from receipt.to_batches()


def write_named_files(blocks: DataFrame, folder: str, receipts: str) -> DataFrame:
    """Write each file's blocks of lines to `folder`/`output_name`, with a byte-order mark.

    Spark's writer cannot set file names, so the tasks write the files directly. `blocks` has the
    columns `file_path`, `block_no` and `lines`, and each file's first block holds its metadata in
    the struct `file`. All blocks of a file must be in the same partition, where they are streamed
    to the output. Files with a null `output_name` are not written.

    The write is lazy and idempotent: it runs when the returned DataFrame is evaluated. That
    DataFrame holds each file's metadata plus `rows_out` and `output_size`, or a `write_error` if
    the file name is invalid. Other errors propagate so that Spark retries the task. Tasks also
    persist these rows incrementally to the `receipts` subfolder, so they survive a job failure.
    """
    metadata_df = blocks.select("file.*")
    schema = (
        metadata_df.schema.toNullable()
        .add("rows_out", "long")
        .add("output_size", "long")
    )
    schema = schema.add("write_error", "string")
    uri = HadoopPath(blocks.sparkSession, folder).uri
    write_partition = partial(
        _write_partition, uri=uri, receipts=receipts, schema=to_arrow_schema(schema)
    )
    serialized_blocks = blocks.sortWithinPartitions("file_path", "block_no").select(
        "file_path",
        "file",
        F.array_join("lines", "\n").cast("binary").alias("text"),
        F.size("lines").alias("n_lines"),
    )
    return serialized_blocks.mapInArrow(write_partition, schema)
