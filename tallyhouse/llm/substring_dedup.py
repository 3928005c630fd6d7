"""Exact substring deduplication using suffix arrays.

Building one suffix array for the whole corpus would take many shuffles. Only suffixes that share a
prefix of `length` bytes need to be compared, so they are partitioned by that prefix's *anchor*: its
minimizer, the smallest hash among its n-grams. Adjacent suffixes usually have the same anchor and
are shuffled together as one text *fragment*. All fragments with the same anchor go to one task,
which sorts their suffixes with the difference-cover algorithm and compares adjacent entries.

Hashes are used only for partitioning. Duplicates are always identified by comparing bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Batches,
    hash_ngrams,
    split_batches_by_size,
    concat_bytes,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    align_batches_to_groups,
)
from tallyhouse.llm.census import DocumentBlock, map_with_global_counts
from tallyhouse.llm.corpus import DOC_KEY_COLUMNS, document_key, text_or_empty
from tallyhouse.llm.spans import between, total_span_length, merge_spans, with_spans
from tallyhouse.llm.suffix_array import (
    covering_shifts,
    uint64_windows,
    same_prefix_as_previous,
    build_suffix_array,
)
from tallyhouse.llm.workspace import Materializer, materialize, workspace
from tallyhouse.operators.rows import union_batches
from tallyhouse.runtime import get_shuffle_partitions

_FRAGMENTS_SCHEMA = (
    "anchor bigint, doc bigint, variant bigint, start int, end int, body binary"
)
_RANGES_SCHEMA = "doc bigint, variant bigint, start int, end int"
_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
_SORT_BYTES = 1 << 17
_FRAGMENTS_PER_BATCH = 1 << 13


def _cut(
    data: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Split `concat_bytes` output by `width`-byte anchors and return each fragment's anchor, start and size."""
    hashes = hash_ngrams(uint64_windows(data), covering_shifts(width))
    # Pack the position into the low 32 bits, so a window's minimum is its leftmost smallest hash.
    window_min = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(data), dtype=np.uint64
    )
    covered, ngrams_per_window = 1, length - width + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        covered = covered + step
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length, 0)
    )
    anchor_positions = window_min[window_starts].astype(np.uint32)
    run_bounds = run_offsets(anchor_positions)
    return (
        mix64(hashes[anchor_positions[run_bounds[:-1]]]),
        window_starts[run_bounds[:-1]],
        np.diff(run_bounds) + length - 1,
    )


def _build_fragment_rows(
    block: DocumentBlock,
    base_offsets: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> Batches:
    """Yield record batches for the given fragments. `base_offsets` locates each text within its document."""
    for batch_start in range(0, len(anchors), _FRAGMENTS_PER_BATCH):
        anchor, start, size = (
            values[batch_start : batch_start + _FRAGMENTS_PER_BATCH]
            for values in (anchors, starts, sizes)
        )
        text_idx = np.searchsorted(block.offsets, start, "right") - 1
        start_in_doc = (
            base_offsets[text_idx] + start - block.offsets[text_idx]
        ).astype(np.int32)
        buffers = map(
            pa.py_buffer,
            (
                sizes_to_offsets(size).astype(np.int32),
                block.data[concat_ranges(start, size)],
            ),
        )
        yield pa.record_batch(
            {
                "anchor": anchor.view(np.int64),
                "doc": block.doc[text_idx],
                "variant": block.variant[text_idx],
                "start": start_in_doc,
                "end": start_in_doc + size.astype(np.int32),
                "body": pa.Array.from_buffers(pa.binary(), len(size), [None, *buffers]),
            }
        )


def _find_shared_fragments(
    docs: DataFrame, materialize_temp: Materializer, length: int, width: int
) -> DataFrame:
    """Return the fragments whose anchor occurs more than once, since only these can contain duplicates."""

    def extract_anchors(block: DocumentBlock) -> np.ndarray:
        return _cut(block.data, block.offsets, length, width)[0]

    def filter_shared(block: DocumentBlock, get_counts) -> Batches:
        fragments = _cut(block.data, block.offsets, length, width)
        is_shared = get_counts(fragments[0]) > 1
        return _build_fragment_rows(
            block,
            np.zeros_like(block.doc),
            *(values[is_shared] for values in fragments),
        )

    with workspace(docs.sparkSession) as materialize_counts:
        return materialize_temp(
            map_with_global_counts(
                docs,
                materialize_counts,
                extract_anchors,
                (length - width + 2) / 2,
                filter_shared,
                _FRAGMENTS_SCHEMA,
            )
        )


def _resplit_fragments(batches: Batches, length: int, width: int) -> Batches:
    for batch in split_batches_by_size(batches, "body"):
        data, offsets = concat_bytes(batch["body"])
        block = DocumentBlock(
            batch["doc"].to_numpy(), batch["variant"].to_numpy(), offsets, data
        )
        yield from _build_fragment_rows(
            block, batch["start"].to_numpy(), *_cut(data, offsets, length, width)
        )


def _find_repeated_ranges(batches: Batches, length: int) -> Batches:
    """Yield the byte ranges that duplicate earlier content. Input fragments must be sorted by anchor."""
    for batch in align_batches_to_groups(
        split_batches_by_size(batches, "body", _SORT_BYTES), "anchor"
    ):
        # Sort so that a smaller buffer offset means an earlier position in the corpus.
        batch = batch.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        data, offsets = concat_bytes(batch["body"])
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - length)] = True

        suffixes = build_suffix_array(data.astype(np.int64) + 1)
        suffixes = suffixes[is_window_start[suffixes]]
        group_starts = np.flatnonzero(~same_prefix_as_previous(data, suffixes, length))
        is_duplicate = is_window_start.copy()
        is_duplicate[np.minimum.reduceat(suffixes, group_starts)] = False

        run_bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        fragment_idx = offsets_to_segment_ids(offsets)[run_bounds[::2]]
        shift = batch["start"].to_numpy()[fragment_idx] - offsets[fragment_idx]
        yield pa.record_batch(
            {
                **{name: batch[name].take(fragment_idx) for name in DOC_KEY_COLUMNS},
                "start": (run_bounds[::2] + shift).astype(np.int32),
                "end": (run_bounds[1::2] + shift + length - 1).astype(np.int32),
            }
        )


def find_repeated_byte_spans(
    docs: DataFrame, length: int = 100, group_bytes: int = 1 << 18
) -> DataFrame:
    """Return, per document key, the byte `spans` that `remove_repeated_substrings` removes.

    Identical fragments are deduplicated before the shuffle, so only the first is suffix-sorted.
    Skewed anchors that still have over `group_bytes` of fragments are re-split with wider anchors.
    This terminates at the latest when the anchor covers the whole prefix, so every sort is bounded
    in size and no duplicates are missed.
    """
    if not 8 <= length <= group_bytes <= 1 << 21:
        raise ValueError("Need 8 <= length <= group_bytes <= 2 MB")
    width = max(8, length // 3)
    range_dfs = []
    spark = docs.sparkSession
    with workspace(spark) as materialize_temp:
        fragments_df = _find_shared_fragments(docs, materialize_temp, length, width)
        while True:
            first_occurrence = F.min(F.struct(*_POSITION_COLUMNS, "end")).alias("first")
            distinct_df = materialize_temp(
                fragments_df.groupBy("anchor", "body")
                .agg(first_occurrence)
                .select("anchor", "first.*", "body")
            )
            range_dfs.append(
                fragments_df.select(*_POSITION_COLUMNS, "end").join(
                    distinct_df, _POSITION_COLUMNS, "left_anti"
                )
            )
            if width == length:
                break
            is_skewed = (F.sum(F.col("end") - F.col("start")) > group_bytes).alias(
                "crowded"
            )
            anchors_df = materialize_temp(
                distinct_df.groupBy("anchor")
                .agg(F.count("*").alias("n"), is_skewed)
                .filter("n > 1")
            )
            candidates_df = materialize_temp(
                distinct_df.join(anchors_df.drop("n"), "anchor")
            )
            unskewed_df, skewed_df = candidates_df.filter(
                "NOT crowded"
            ), candidates_df.filter("crowded")
            partitioned_df = unskewed_df.repartition(
                get_shuffle_partitions(spark), "anchor"
            ).sortWithinPartitions("anchor")
            range_dfs.append(
                materialize_temp(
                    partitioned_df.mapInArrow(
                        partial(_find_repeated_ranges, length=length), _RANGES_SCHEMA
                    )
                )
            )
            if not skewed_df.count():
                break
            width = length - (length - width) // 4
            fragments_df = materialize_temp(
                skewed_df.mapInArrow(
                    partial(_resplit_fragments, length=length, width=width),
                    _FRAGMENTS_SCHEMA,
                )
            )
        return materialize(merge_spans(union_batches(range_dfs)))


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, group_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs earlier.

    Earlier means in a smaller `doc_id`, or at a smaller offset in the same text. Matches may
    overlap, never cross documents, and are computed on the original input. Returns one row per
    input row with `doc_id`, `n_bytes`, `n_removed`, `spans` (the merged removed ranges, zero-based
    and end-exclusive) and `kept`, which is binary because a span may split a UTF-8 character.

    Null texts are treated as empty, and a null `doc_id` sorts last. Duplicate rows count as one
    document and get the same result. Other columns are ignored; empty input gives empty output.
    """
    spans_df = find_repeated_byte_spans(docs, length, group_bytes)
    joined_df = with_spans(
        docs.select(
            "doc_id", text_or_empty().cast("binary").alias("data"), *document_key()
        ),
        spans_df,
    )
    # Casting to string preserves arbitrary bytes, and only strings can be concatenated in linear time.
    retained_segments = between(
        F.col("spans"),
        F.length("data"),
        lambda pos, size: F.substring("data", pos, size).cast("string"),
    )
    return joined_df.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        total_span_length(F.col("spans")).alias("n_removed"),
        "spans",
        F.array_join(retained_segments, "").cast("binary").alias("kept"),
    )
