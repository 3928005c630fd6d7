"""Fuzzy matching within an edit distance of two, using blocking to avoid a cross join.

Each target is split into short segments. Two edits affect at most two segments, so a matching text
equals the target once those two are masked. Each pair of masked segments produces a blocking key,
and only strings that share a key are compared. Blocking introduces no false negatives.

Short labels, and labels with a long common prefix, can produce hot blocks. These are subdivided
with refined keys, which mask individual characters and the gaps between them instead. Strings that
share a refined key are always within the edit distance, so no comparisons are wasted.

Each string has hundreds of refined keys, so they are generated inside the task that processes the
block. They are shuffled only for blocks that are too large for a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.runtime import get_shuffle_partitions, repartition_by_row_count
from tallyhouse.storage.scratch import materialize_with_metrics

MAX_EDIT_DISTANCE = 2

# Affects performance only: shorter segments mean more keys to shuffle, longer ones mean larger blocks.
_SEGMENT_LENGTH = 5

# Longer strings get longer segments, which bounds the number of keys per string.
_MAX_SEGMENTS = 32

# Short strings get shorter segments, so that each key retains most of the string.
_MIN_SEGMENTS = 5

# A block with more targets than this is hot and is subdivided with refined keys.
HOT_BLOCK_THRESHOLD = 16

# Approximate row count (texts plus targets) above which a block is too large for one task.
HUGE_CROWD = 20_000
_SAMPLING_INTERVAL = 64

_ROWS_PER_CHUNK = 4096
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def _segment_count(length: Column) -> Column:
    return F.least(
        F.greatest(F.ceil(length / _SEGMENT_LENGTH), F.lit(_MIN_SEGMENTS)),
        F.lit(_MAX_SEGMENTS),
    )


def _build_blocking_keys(
    texts: DataFrame, name: str, length_deltas: list[int]
) -> DataFrame:
    """Generate blocking keys, allowing each masked segment's length to differ by any of `length_deltas`.

    `_blanks` holds the start and end offsets of both masked segments.
    """
    text = F.col(name)
    length = F.col("_length")
    num_segments = F.col("_segments")
    first, second = F.col("_first"), F.col("_second")

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * length / num_segments).cast("int")

    prefix = F.left(text, segment_start(first))
    suffix = F.right(text, length - segment_start(second + 1))
    middle_start = segment_start(first + 1)
    middle = F.substr(
        text, middle_start + F.col("_shift") + 1, segment_start(second) - middle_start
    )
    first_mask = F.array(segment_start(first), middle_start + F.col("_shift"))
    second_mask = F.array(
        segment_start(second) + F.col("_shift"), F.length(text) - F.length(suffix)
    )
    key = F.xxhash64(length, first, second, prefix, middle, suffix)
    return (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), name)
        .withColumn("_shift", F.explode(F.lit(length_deltas)))
        .withColumn("_growth", F.explode(F.lit(length_deltas)))
        .withColumn("_length", F.length(text) - F.col("_shift") - F.col("_growth"))
        .withColumn("_segments", _segment_count(length))
        .withColumn("_first", F.explode(F.sequence(F.lit(0), num_segments - 2)))
        .withColumn("_second", F.explode(F.sequence(first + 1, num_segments - 1)))
        .select(
            *texts.columns,
            key.alias("_key"),
            F.array(first_mask, second_mask).alias("_blanks"),
        )
    )


def _refine_blocking_keys(keyed: DataFrame, name: str) -> DataFrame:
    """Generate a refined key for every choice of one or two edit positions within a string's `_blanks`.

    Position 2i is the gap before character i, and position 2i + 1 is the character itself.
    """
    columns = keyed.drop("_key", "_blanks").columns
    text = F.col(name)
    bounds = F.transform(
        "_blank",
        lambda offset: 2 * F.least(F.greatest(offset, F.lit(0)), F.length(text)),
    )
    positions = (
        keyed.withColumn("_blank", F.explode("_blanks"))
        .select(*columns, F.explode(F.sequence(bounds[0], bounds[1])).alias("_place"))
        .groupBy(*columns)
        .agg(F.collect_set("_place").alias("_places"))
    )
    first, second = F.col("_one"), F.col("_other")
    second_positions = F.filter(
        "_places", lambda position: position >= first + first % 2
    )
    prefix = F.left(text, F.shiftright(first, 1))
    middle = F.substr(
        text,
        F.shiftright(first + 1, 1) + 1,
        F.shiftright(second, 1) - F.shiftright(first + 1, 1),
    )
    suffix = F.substr(text, F.shiftright(F.coalesce(second, first) + 1, 1) + 1)
    return (
        positions.withColumn("_one", F.explode("_places"))
        .withColumn(
            "_other",
            F.explode(F.array_append(second_positions, F.lit(None).cast("int"))),
        )
        .select(
            *columns,
            F.explode(
                F.array(F.xxhash64(prefix, middle, suffix), F.xxhash64(text))
            ).alias("_key"),
        )
        .distinct()
    )


def _runs(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges [start, start + size) and return each element's range index and value."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(sizes) + sizes)[range_idx],
    )


def _refine_blocking_keys_in_task(
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Generate refined keys in NumPy, like `_refine_blocking_keys`.

    Returns row indices and polynomial hashes in which masked positions count as zero.
    """
    texts = [f"{text}$" for text in rows["_text"].to_pylist()]
    lengths = np.array(list(map(len, texts)), np.int64)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") + np.uint64(
        1
    )
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_BASE))
    prefix_sums = np.cumulative_sum(
        code_points * powers[_runs(0 * lengths, lengths)[1]], include_initial=True
    )
    starts = np.cumsum(lengths) - lengths
    full_hashes = prefix_sums[starts + lengths] - prefix_sums[starts]

    bounds = 2 * np.clip(
        rows["_blanks"].flatten().to_numpy().reshape(-1, 4), 0, lengths[:, None] - 1
    )
    bounds[:, 2] = np.maximum(bounds[:, 2], bounds[:, 1] + 1)
    lower, upper = bounds.reshape(-1, 2).T
    mask_idx, position = _runs(lower, np.maximum(upper - lower + 1, 0))
    row_idx = mask_idx // 2
    start = starts[mask_idx // 2]
    # Masking a gap shifts all subsequent characters right by one.
    shift = np.where(position % 2, np.uint64(1), _HASH_BASE)
    prefix_term = (
        prefix_sums[start + position // 2]
        - prefix_sums[start]
        - shift * (prefix_sums[start + (position + 1) // 2] - prefix_sums[start])
    )
    one_edit_hashes = prefix_term + shift * full_hashes[row_idx]
    next_idx = np.arange(len(row_idx)) + position % 2
    first, second = _runs(
        next_idx, np.searchsorted(row_idx, row_idx, "right") - next_idx
    )
    two_edit_hashes = prefix_term[first] + shift[first] * one_edit_hashes[second]
    return np.concatenate(
        [np.arange(len(rows)), row_idx, row_idx[first]]
    ), np.concatenate([full_hashes, one_edit_hashes, two_edit_hashes]).view(np.int64)


def _pair_within_blocks(rows: pa.RecordBatch, nearest: int | None) -> pa.RecordBatch:
    """Generate candidate pairs from complete blocks. Each block's targets must be sorted by `_text`."""
    block_keys = rows["_key"].to_numpy()
    is_target = rows["_is_target"].to_numpy(zero_copy_only=False)
    block_idx = np.unique(block_keys, return_inverse=True)[1]
    n_targets, n_texts = (
        np.bincount(block_idx, side)[block_idx] for side in (is_target, ~is_target)
    )
    is_hot = n_targets > HOT_BLOCK_THRESHOLD
    has_both_sides = (n_targets > 0) & (n_texts > 0)
    regular_rows = np.flatnonzero(has_both_sides & ~is_hot)
    hot_rows = np.flatnonzero(has_both_sides & is_hot)
    refined_idx, refined_keys = _refine_blocking_keys_in_task(rows.take(hot_rows))
    row_idx = np.concatenate([regular_rows, hot_rows[refined_idx]])
    join_keys = block_keys[row_idx] + np.concatenate([0 * regular_rows, refined_keys])

    is_target_key = is_target[row_idx]
    probe_keys = pa.array(join_keys[~is_target_key]).dictionary_encode()
    target_codes = (
        pc.index_in(join_keys[is_target_key], probe_keys.dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    matched_codes, target_rows = np.divmod(
        np.unique(
            (target_codes * len(rows) + row_idx[is_target_key])[target_codes >= 0]
        ),
        len(rows),
    )
    target_counts = np.bincount(matched_codes, minlength=len(probe_keys.dictionary))
    probe_codes = probe_keys.indices.to_numpy()
    has_match = target_counts[probe_codes] > 0
    text_rows = row_idx[~is_target_key][has_match]
    probe_codes = probe_codes[has_match]
    max_matches = np.where(
        is_hot[text_rows],
        len(rows) if nearest is None else nearest,
        HOT_BLOCK_THRESHOLD,
    )
    probe_idx, match_idx = _runs(
        (np.cumsum(target_counts) - target_counts)[probe_codes],
        np.minimum(target_counts[probe_codes], max_matches),
    )
    unique_idx = np.unique(
        text_rows[probe_idx] * len(rows) + target_rows[match_idx], return_index=True
    )[1]
    probe_idx = probe_idx[unique_idx]
    match_idx = match_idx[unique_idx]
    columns = [
        probe_keys.dictionary.take(probe_codes[probe_idx]),
        rows["_text"].take(text_rows[probe_idx]),
        rows["_text"].take(target_rows[match_idx]),
    ]
    return pa.record_batch(columns, ["_key", "_text", "_target"])


def _generate_pairs_in_task(
    batches: Iterable[pa.RecordBatch], nearest: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs from batches sorted by `_key`, in chunks that never split a block."""
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            rows = pa.concat_batches([*buffered, batch.slice(start, _ROWS_PER_CHUNK)])
            keys = rows["_key"].to_numpy()
            last_block_start = np.searchsorted(keys, keys[-1])
            buffered = [rows.slice(last_block_start)]
            if last_block_start:
                yield _pair_within_blocks(rows.slice(0, last_block_start), nearest)
    for rows in buffered:
        yield _pair_within_blocks(rows, nearest)


def _generate_pairs_by_join(keyed: DataFrame, nearest: int | None) -> DataFrame:
    """Generate candidate pairs with a shuffle join on refined keys, spreading each block across tasks."""
    probes, index = (
        _refine_blocking_keys(keyed.filter(predicate).drop("_is_target"), "_text")
        for predicate in ("NOT _is_target", "_is_target")
    )
    if nearest is not None:
        rank = F.row_number().over(Window.partitionBy("_key").orderBy("_text"))
        index = (
            index.withColumn("_rank", rank)
            .filter(F.col("_rank") <= nearest)
            .drop("_rank")
        )
    # Force a sort-merge join: Spark's size estimate ignores the explodes and could trigger a broadcast.
    return probes.join(
        index.withColumnRenamed("_text", "_target").hint("merge"), "_key"
    )


def _build_text_and_target_keys(strings: DataFrame) -> DataFrame:
    probes = _build_blocking_keys(strings.filter("NOT _is_target"), "_text", [-1, 0, 1])
    return probes.unionByName(
        _build_blocking_keys(strings.filter("_is_target"), "_text", [0])
    )


def generate_candidate_pairs(
    texts: DataFrame, text: str, targets: DataFrame, target: str, nearest: int | None
) -> DataFrame:
    """Return the (`_key`, `text`, `target`) candidates for `find_fuzzy_matches`. A pair may appear under several keys."""
    tagged = (
        texts.select(text, F.lit(False))
        .union(targets.select(target, F.lit(True)))
        .toDF("_text", "_is_target")
    )
    num_segments = _segment_count(F.length("_text"))
    num_keys = (
        num_segments
        * (num_segments - 1)
        / 2
        * F.when(F.col("_is_target"), 1).otherwise(9)
    )
    strings, input_metrics = materialize_with_metrics(
        tagged.dropna(), keys=sum_or_zero(num_keys.cast("long"))
    )
    # Sampling affects only how a block is processed, never which matches are found.
    sample = _build_text_and_target_keys(
        strings.filter(F.pmod(F.xxhash64("_text"), F.lit(_SAMPLING_INTERVAL)) == 0)
    )
    oversized_keys = (
        sample.groupBy("_key")
        .count()
        .filter(F.col("count") * _SAMPLING_INTERVAL > HUGE_CROWD)
    )
    oversized_keys, oversized_metrics = materialize_with_metrics(
        oversized_keys, keys=F.count("*")
    )
    keyed = _build_text_and_target_keys(strings)
    # Each oversized key accounts for thousands of rows, so there are few enough to broadcast.
    in_task_rows = (
        keyed.join(F.broadcast(oversized_keys), "_key", "left_anti")
        if oversized_metrics["keys"]
        else keyed
    )
    pairs = (
        repartition_by_row_count(
            in_task_rows.withColumn("_blanks", F.flatten("_blanks")),
            input_metrics["keys"],
            "_key",
        )
        .sortWithinPartitions("_key", "_text")
        .mapInArrow(
            partial(_generate_pairs_in_task, nearest=nearest),
            "_key bigint, _text string, _target string",
        )
    )
    if oversized_metrics["keys"]:
        pairs = pairs.unionByName(
            _generate_pairs_by_join(
                keyed.join(F.broadcast(oversized_keys), "_key", "left_semi"), nearest
            )
        )
    return pairs.toDF("_key", text, target)


def find_fuzzy_matches(
    texts: DataFrame,
    text: str,
    targets: DataFrame,
    target: str,
    nearest: int | None = None,
) -> DataFrame:
    """Return the distinct text and target pairs within two edits, with their Levenshtein `distance`.

    If `nearest` is set, keep at most that many targets per text, ranked by distance and then by name.
    Each blocking key then yields at most max(`HOT_BLOCK_THRESHOLD`, `nearest`) candidates per text.
    """
    distance = F.levenshtein(text, target, MAX_EDIT_DISTANCE)
    candidates = generate_candidate_pairs(texts, text, targets, target, nearest).drop(
        "_key"
    )
    matches = candidates.withColumn("distance", distance).filter("distance >= 0")
    if nearest is not None:
        # Spark applies this limit within each task first, so lower-ranked targets are not shuffled.
        rank = F.dense_rank().over(Window.partitionBy(text).orderBy("distance", target))
        matches = (
            matches.withColumn("_rank", rank)
            .filter(F.col("_rank") <= nearest)
            .drop("_rank")
        )
    matches = matches.distinct()
    for side, join_key in ((texts, text), (targets, target)):
        if len(side.columns) > 1:
            matches = matches.join(side.distinct().hint("merge"), join_key)
    return matches.select(*texts.columns, *targets.columns, "distance")
