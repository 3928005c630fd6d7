"""Corpus-wide frequency counts of keys extracted from text.

A corpus has about as many shingles as words, too many to shuffle as rows together with their
documents. Documents are therefore packed into blocks. Each block pre-aggregates its keys and
shuffles the counts as one array per hash bucket. Totals above one are joined back to the block.

Keys are reduced to 32 bits within a bucket of bounded size, so about one in 5,000 collides with
another and shares its count. Collisions never cause an undercount, and a key has the same count
in every block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Batches,
    to_list_array,
    iter_groups,
    find,
    from_list_array,
    split_batches_by_size,
    concat_bytes,
    run_offsets,
)
from tallyhouse.llm.corpus import document_key
from tallyhouse.llm.workspace import Materializer
from tallyhouse.runtime import get_shuffle_partitions, ensure_min_parallelism

# Counts saturate at this value; keys that reach it are treated as equally frequent.
MAX_COUNT = 2**15 - 1
KEYS_PER_BUCKET = 1 << 19

_BLOCKS_SCHEMA = "doc array<bigint>, variant array<bigint>, offsets array<bigint>, size bigint, data binary"
_COUNTS_SCHEMA = "block bigint, bucket bigint, keys array<int>, counts array<smallint>"
_NO_BLOCK = -1


@dataclass(frozen=True)
class DocumentBlock:
    """A block of documents: their keys and their concatenated UTF-8 bytes, each text LF-terminated."""

    doc: np.ndarray
    variant: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def _pack_blocks(batches: Batches) -> Batches:
    for rows in split_batches_by_size(batches):
        data, offsets = concat_bytes(rows["text"])
        list_columns = {
            "doc": rows["doc"],
            "variant": rows["variant"],
            "offsets": offsets,
        }
        yield pa.record_batch(
            {
                **{
                    name: to_list_array(values, np.array([0, len(values)]))
                    for name, values in list_columns.items()
                },
                "size": [len(data)],
                "data": [pa.compress(data, "zstd", asbytes=True)],
            }
        )


def _unpack_block(rows: pa.RecordBatch, row_index: int) -> DocumentBlock:
    data = pa.decompress(
        rows["data"][row_index].as_buffer(), rows["size"][row_index].as_py(), "zstd"
    )
    list_columns = (
        rows[name][row_index].values.to_numpy()
        for name in ("doc", "variant", "offsets")
    )
    return DocumentBlock(*list_columns, np.frombuffer(data, np.uint8))


def _keys_to_slots(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each key to a slot: its bucket in the upper 32 bits and a fingerprint in the lower 32."""
    upper_bits = keys >> np.uint64(32)
    fingerprints = (keys ^ upper_bits) & np.uint64(0xFFFFFFFF)
    return (upper_bits % np.uint64(num_buckets) << np.uint64(32) | fingerprints).view(
        np.int64
    )


def _entries_to_batch(
    block_ids: np.ndarray, slots: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": block_ids[offsets[:-1]],
            "bucket": slots[offsets[:-1]] >> 32,
            "keys": to_list_array(slots.astype(np.int32), offsets),
            "counts": to_list_array(
                np.minimum(counts, MAX_COUNT).astype(np.int16), offsets
            ),
        }
    )


def _batch_to_entries(rows: pa.RecordBatch) -> np.ndarray:
    """Invert `_entries_to_batch`, returning a matrix whose rows are block IDs, slots and counts."""
    keys, offsets = from_list_array(rows["keys"])
    block_ids, buckets = (
        np.repeat(rows[name].to_numpy(), np.diff(offsets))
        for name in ("block", "bucket")
    )
    return np.stack(
        [
            block_ids,
            buckets << 32 | keys.view(np.uint32),
            from_list_array(rows["counts"])[0],
        ]
    )


def aggregate_bucket_counts(
    chunks: Iterator[np.ndarray], limit: int = 2 * KEYS_PER_BUCKET
) -> Iterator[np.ndarray]:
    """Yield a bucket's (block, slot, count) entries with each count replaced by its slot's total.

    Each time `limit` new entries are buffered, those whose total has reached `MAX_COUNT` are
    flushed. This bounds memory use for a hot key that occurs in every block.
    """

    def with_slot_totals(entries: np.ndarray) -> np.ndarray:
        slot_indices = pa.array(entries[1]).dictionary_encode().indices.to_numpy()
        totals = np.minimum(np.bincount(slot_indices, entries[2]), MAX_COUNT).astype(
            np.int64
        )
        return np.stack([entries[0], entries[1], totals[slot_indices]])

    buffered, num_new_entries = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        num_new_entries += chunk.shape[1]
        if num_new_entries >= limit:
            entries = np.hstack(buffered)
            totals = with_slot_totals(entries)
            is_saturated = totals[2] == MAX_COUNT
            yield totals[:, is_saturated & (entries[0] != _NO_BLOCK)]
            slots = np.unique(entries[1, is_saturated])
            sentinels = np.stack(
                [np.full_like(slots, _NO_BLOCK), slots, np.full_like(slots, MAX_COUNT)]
            )
            buffered = [entries[:, ~is_saturated], sentinels]
            num_new_entries = 0
    totals = with_slot_totals(np.hstack(buffered))
    yield totals[:, totals[0] != _NO_BLOCK]


def _emit_repeated_key_counts(batches: Batches) -> Batches:
    for _, bucket_batches in iter_groups(batches, "bucket"):
        for totals in aggregate_bucket_counts(map(_batch_to_entries, bucket_batches)):
            block_ids, slots, counts = totals[:, totals[2] > 1]
            yield _entries_to_batch(block_ids, slots, counts, run_offsets(block_ids))


def map_with_global_counts(
    docs_df: DataFrame,
    materialize: Materializer,
    extract_keys: Callable[[DocumentBlock], np.ndarray],
    bytes_per_key: float,
    map_block: Callable[[DocumentBlock, Callable[[np.ndarray], np.ndarray]], Batches],
    schema: str,
) -> DataFrame:
    """Count keys across all blocks, then return the rows of `map_block(block, get_counts)` for each.

    `extract_keys` returns a block's keys as unsigned 64-bit hashes, and `get_counts` looks up the
    corpus-wide totals of any of those keys. `bytes_per_key` is the estimated amount of text per
    key and determines the number of buckets.
    """
    texts_df = ensure_min_parallelism(docs_df.select(*document_key(), "text"), "doc")
    blocks_df = materialize(
        texts_df.mapInArrow(_pack_blocks, _BLOCKS_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    total_bytes = blocks_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs_df.sparkSession)
    num_buckets = max(
        8 * num_partitions, math.ceil(total_bytes / bytes_per_key / KEYS_PER_BUCKET)
    )

    def count_block_keys(batches: Batches) -> Batches:
        for rows in batches:
            for i, block_id in enumerate(rows["block"].to_pylist()):
                slots, counts = np.unique(
                    _keys_to_slots(extract_keys(_unpack_block(rows, i)), num_buckets),
                    return_counts=True,
                )
                yield _entries_to_batch(
                    np.full_like(slots, block_id),
                    slots,
                    counts,
                    run_offsets(slots >> 32),
                )

    def map_partition(batches: Batches) -> Batches:
        for _, block_batches in iter_groups(batches, "block"):
            rows = pa.concat_batches(list(block_batches))
            _, slots, counts = _batch_to_entries(rows.slice(1))
            totals = np.append(counts, 1)
            yield from map_block(
                _unpack_block(rows, 0),
                lambda keys: totals[find(_keys_to_slots(keys, num_buckets), slots)],
            )

    local_counts_df = blocks_df.mapInArrow(
        count_block_keys, _COUNTS_SCHEMA
    ).repartition(num_partitions, "bucket")
    global_counts_df = materialize(
        local_counts_df.sortWithinPartitions("bucket").mapInArrow(
            _emit_repeated_key_counts, _COUNTS_SCHEMA
        )
    )
    # A block row has a null bucket, so it sorts before its count rows.
    combined_df = blocks_df.unionByName(
        global_counts_df, allowMissingColumns=True
    ).repartition(num_partitions, "block")
    return combined_df.sortWithinPartitions("block", "bucket").mapInArrow(
        map_partition, schema
    )
