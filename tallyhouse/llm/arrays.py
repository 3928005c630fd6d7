"""NumPy views of the Arrow batches that Spark passes to a task, and vectorised hash functions."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Text is processed in blocks of this many bytes to bound task memory.
BLOCK_BYTES = 1 << 20

# Matches non-ASCII, non-word characters, a class that includes combining marks.
_COMBINING_MARK_RUN_PATTERN = re.compile(r"([^\x00-\x7f\w]{256})")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def find(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of each key in `table`, or -1 if it is missing."""
    return pc.index_in(pa.array(keys), pa.array(table)).fill_null(-1).to_numpy()


def hash_words(
    symbols: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and 64-bit hash of each run of symbols selected by the `in_word` mask."""
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    # Use a separate random multiplier per position. A polynomial hash would let long words collide.
    terms = mix64(np.arange(sizes.max()))[concat_ranges(np.zeros_like(starts), sizes)]
    terms *= symbols[in_word].astype(np.uint64) + np.uint64(1)
    return starts, mix64(np.add.reduceat(terms, sizes_to_offsets(sizes)[:-1]))


def hash_ngrams(values: np.ndarray, shifts: Iterable[int]) -> np.ndarray:
    """Hash the values at the given offsets from each position, zero-padding past the end."""
    hashes = np.zeros(len(values), np.uint64)
    for shift in shifts:
        hashes[: max(len(values) - shift, 0)] += values[shift:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_string_list(texts: pa.Array) -> list[str]:
    """Decode texts, replacing the invalid UTF-8 that Spark allows in strings. Nulls become empty."""
    return [data.decode(errors="replace") for data in to_bytes_list(texts)]


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, each LF-terminated, and their offsets. Nulls become empty."""
    parts = texts.cast(pa.large_binary()).fill_null(b"")
    newline = pa.scalar(b"\n", parts.type)
    separator = pa.scalar(b"", parts.type)
    terminated = pc.binary_join_element_wise(parts, newline, separator)
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2], np.uint8)[: offsets[-1]], offsets


def normalize_unicode(form: str, text: str) -> str:
    """Convert text to the given Unicode normal form.

    Python sorts a run of combining marks in quadratic time, so runs longer than any found in
    natural language are normalised in chunks. No characters are dropped.
    """
    if unicodedata.is_normalized(form, text):
        return text
    return "".join(
        unicodedata.normalize(form, chunk)
        for chunk in _COMBINING_MARK_RUN_PATTERN.split(text)
    )


def concat_code_points(
    texts: pa.Array, preprocess: Callable[[str], str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts after `preprocess`, and their offsets. Nulls become empty."""
    strings = [preprocess(text) for text in to_string_list(texts)]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, sizes_to_offsets(np.array([len(string) for string in strings]))


def build_unicode_category_table() -> np.ndarray:
    """Build a lookup table from code point to major Unicode category, such as L for letters."""
    categories = "".join(
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return np.frombuffer(categories.encode(), "S1")


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list array."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def split_batches_by_size(
    batches: Batches, column_name: str = "text", block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches so that `column_name` holds about `block_bytes` in each. A single text is never split."""
    for batch in batches:
        starts = sizes_to_offsets(
            pc.binary_length(batch[column_name]).fill_null(0).to_numpy() + 1
        )[:-1]
        boundaries = run_offsets(starts // block_bytes)
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, end - start)


def apply_blockwise(
    function: Callable[..., pa.Array],
    data_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply `function` as an Arrow UDF to each block of `text` and the matching rows of `extra_columns`."""

    def apply(*columns: pa.Array) -> pa.Array:
        blocks = split_batches_by_size(
            [pa.record_batch({str(i): column for i, column in enumerate(columns)})], "0"
        )
        return pa.concat_arrays([function(*block.columns) for block in blocks])

    # Marked nondeterministic only to stop the optimiser from duplicating the UDF call in filters.
    return F.arrow_udf(apply, data_type).asNondeterministic()(text, *extra_columns)


def iter_groups(batches: Batches, key_column: str) -> Iterator[tuple[int, Batches]]:
    """Iterate over (key, batches) for each group. The rows must be sorted by `key_column`."""

    def iter_slices() -> Batches:
        for batch in batches:
            boundaries = run_offsets(batch[key_column].to_numpy())
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(boundaries[:-1], boundaries[1:])
            )

    return groupby(iter_slices(), lambda rows: rows[key_column][0].as_py())


def align_batches_to_groups(batches: Batches, key_column: str) -> Batches:
    """Rebatch rows so that no group spans two batches. The groups must be of bounded size."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_group_start = (
            run_offsets(rows[key_column].to_numpy())[-2] if len(rows) else 0
        )
        pending = [rows.slice(last_group_start)]
        if last_group_start:
            yield rows.slice(0, last_group_start)
    yield from filter(len, pending)
