"""Detect benchmark contamination in training text: retrieve candidates with BM25, then verify word overlap.

Benchmark items are indexed, and every passage of every document is a query. Words are sequences of
letters, marks and digits. Matching ignores case and the punctuation between words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    Batches,
    to_list_array,
    apply_blockwise,
    find,
    from_list_array,
    hash_ngrams,
    split_batches_by_size,
    concat_code_points,
    normalize_unicode,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    build_unicode_category_table,
    hash_words,
)
from tallyhouse.llm.wand import BlockMaxIndex
from tallyhouse.llm.workspace import Materializer, materialize, workspace

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_ITEMS_SCHEMA = "item_id bigint, words array<bigint>, asked int"
_OVERLAP_FIELDS = {
    "item_id": "bigint",
    "passage_start": "bigint",
    "score": "double",
    "question_words": "bigint",
    "answer_words": "bigint",
    "question_found": "bigint",
    "answer_found": "bigint",
    "run_found": "bigint",
}
_WORDS_PER_BATCH = 1 << 20
# Subtracted from the minimum leak score to absorb rounding error, as passage scores are summed in a different order.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that decide whether a passage leaks a benchmark item.

    An item's words are *matched* where the passage contains `gram_words` of them consecutively, or
    the entire question or answer if that is shorter. A passage is a leak if it matches `item_share`
    of the item, or `part_share` of the question or the answer, and that match covers at least
    `min_words` or the entire item. Any `run_words` consecutive words of the item also count as a
    leak, regardless of item length.
    """

    gram_words: int = 4
    item_share: float = 0.5
    part_share: float = 0.8
    min_words: int = 8
    run_words: int = 13

    def is_leak(self, overlap: Column) -> Column:
        lengths, matches = (
            [overlap[f"{part}_{metric}"] for part in ("question", "answer")]
            for metric in ("words", "found")
        )
        min_matches = F.least(F.lit(self.min_words), sum(lengths))
        leaked = sum(matches) >= F.greatest(self.item_share * sum(lengths), min_matches)
        for part_length, part_matches in zip(lengths, matches):
            leaked |= part_matches >= F.greatest(
                self.part_share * part_length, min_matches
            )
        return leaked | (overlap["run_found"] > 0)


@cache
def _build_word_char_mask() -> np.ndarray:
    return np.isin(build_unicode_category_table(), [b"L", b"M", b"N"])


def _words(texts: pa.Array, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the word hashes with per-text offsets."""
    code_points, offsets = concat_code_points(
        texts, lambda text: normalize_unicode("NFKC", text).casefold() + " "
    )
    starts, hashes = hash_words(code_points, in_word[code_points])
    return hashes, np.searchsorted(starts, offsets)


def _tokenize_items(batches: Batches, in_word: np.ndarray) -> Batches:
    for batch in split_batches_by_size(batches, "whole"):
        (words, offsets), (_, question_offsets) = (
            _words(batch[name], in_word) for name in ("whole", "text")
        )
        sizes = np.diff(offsets)
        question_sizes = np.diff(question_offsets)
        question_sizes = np.where(
            question_sizes == sizes, (sizes + 1) // 2, question_sizes
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": to_list_array(words.view(np.int64), offsets),
                "asked": question_sizes,
            }
        )


def _with_bm25_weights(
    items: DataFrame, num_items: int, mean_length: float, materializer: Materializer
) -> DataFrame:
    """Add a `postings` column with each item's terms and their BM25 weights, normalized to sum to 1."""
    term_freqs = items.selectExpr(
        "item", "size(words) AS length", "explode(words) AS term"
    )
    term_freqs = materializer(
        term_freqs.groupBy("item", "length", "term").agg(F.count("*").alias("tf"))
    )
    idfs = materializer(
        term_freqs.groupBy("term").agg(
            F.log((num_items + 1) / (F.count("*") + 0.5)).alias("idf")
        )
    )
    tf = F.col("tf")
    length_norm = 1 - B + B * F.col("length") / mean_length
    weight = F.col("idf") * tf * (K1 + 1) / (tf + K1 * length_norm)
    weights = term_freqs.join(idfs, "term").withColumn(
        "weight", weight / F.sum(weight).over(Window.partitionBy("item"))
    )
    return items.join(
        weights.groupBy("item").agg(
            F.collect_list(F.struct("term", "weight")).alias("postings")
        ),
        "item",
    )


def _min_weight_sums(
    weights: np.ndarray, offsets: np.ndarray, fraction: float, min_counts: np.ndarray
) -> np.ndarray:
    """Sum the smallest `fraction` of each segment's weights, taking at least `min_counts` of them.

    The result is infinite for segments with too few weights.
    """
    starts, sizes = offsets[:-1], np.diff(offsets)
    required = np.maximum(np.ceil(fraction * sizes), min_counts).astype(np.int64)
    prefix_sums = np.append(
        0, np.cumsum(weights[np.lexsort((weights, offsets_to_segment_ids(offsets)))])
    )
    return np.where(
        required <= sizes,
        prefix_sums[starts + np.minimum(required, sizes)] - prefix_sums[starts],
        np.inf,
    )


def _coverage_mask(widths: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any span, given the width of the span starting at each position."""
    positions = np.arange(len(widths))
    return np.maximum.accumulate(positions + widths) > positions


class _NgramIndex:
    """Index of the n-grams in segments of the items' words.

    Each word starts an n-gram of its segment's width, unless that would cross the end of the segment.
    """

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, widths: np.ndarray | int
    ):
        sizes = np.diff(offsets)
        self.widths = np.repeat(np.broadcast_to(widths, sizes.shape), sizes)
        self.widths[
            np.arange(len(words)) + self.widths > np.repeat(offsets[1:], sizes)
        ] = 0
        self.used_widths = np.unique(self.widths[self.widths > 0]).tolist()
        hashes = np.zeros(len(words), np.uint64)
        for width in self.used_widths:
            hashes = np.where(
                self.widths == width, hash_ngrams(words, range(width)), hashes
            )
        self.hashes, self.numbers = np.unique(hashes, return_inverse=True)

    def sightings(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted n-gram occurrences, packed as `ngram_id << 32 | position`, and a mask of the covered words."""
        occurrences = [np.array([np.iinfo(np.int64).max])]
        max_widths = np.zeros(len(words), np.int64)
        for width in self.used_widths:
            ngram_ids = find(hash_ngrams(words, range(width)), self.hashes).astype(
                np.int64
            )
            positions = np.flatnonzero(ngram_ids >= 0)
            occurrences.append(ngram_ids[positions] << 32 | positions)
            max_widths[positions] = width
        return np.sort(np.concatenate(occurrences)), _coverage_mask(max_widths)

    def found(
        self,
        occurrences: np.ndarray,
        word_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the item words covered by an n-gram that occurs between their `starts` and `ends`.

        `word_idx` must list the words of complete items.
        """
        ngram_keys = self.numbers[word_idx] << 32
        widths = self.widths[word_idx]
        next_occurrences = occurrences[
            np.searchsorted(occurrences, ngram_keys | starts)
        ]
        return _coverage_mask(widths * (next_occurrences <= ngram_keys + ends - widths))


class _BenchmarkShard:
    """A subset of the benchmark items, indexed for retrieval and verification."""

    def __init__(
        self, table: pa.Table, rule: LeakRule, overlap: int, in_word: np.ndarray
    ):
        items = table.combine_chunks().to_batches()[0]
        self.rule = rule
        self.overlap = overlap
        self.in_word = in_word
        self.ids = items["item_id"]
        words, offsets = from_list_array(items["words"])
        words = words.view(np.uint64)
        question_sizes = items["asked"].to_numpy()
        # Question and answer segments alternate. A `run_words` n-gram may span a question and its answer.
        self.parts = sizes_to_offsets(
            np.stack(
                [question_sizes, np.diff(offsets) - question_sizes], axis=1
            ).ravel()
        )
        self.grams = _NgramIndex(
            words, self.parts, np.minimum(np.diff(self.parts), rule.gram_words)
        )
        self.runs = _NgramIndex(words, offsets, rule.run_words)
        self.terms = _NgramIndex(words, offsets, 1)

        terms, weights = (
            values.to_numpy() for values in items["postings"].flatten().flatten()
        )
        terms = terms.view(np.uint64)
        item_idx = items["postings"].value_parent_indices().to_numpy()
        # Split each term's weight evenly across its occurrences in the item.
        item_term_keys = (
            offsets_to_segment_ids(offsets) << 32
            | np.unique(words, return_inverse=True)[1]
        )
        _, posting_idx, tf = np.unique(
            item_term_keys, return_inverse=True, return_counts=True
        )
        self.weights = (weights[np.lexsort((terms, item_idx))] / tf)[posting_idx]
        # Normalize by each item's minimum leak score so that a threshold of 1 applies to all items.
        scaled_weights = weights / np.maximum(
            self._least_scores()[item_idx] - _FLOAT_TOLERANCE, weights
        )
        self.index = BlockMaxIndex.of(
            terms, item_idx, scaled_weights, 2 * math.isqrt(len(items))
        )

    def _least_scores(self) -> np.ndarray:
        """Return, per item, a lower bound on the BM25 score of the matched words in any leak."""
        rule, offsets = self.rule, self.parts[::2]
        min_matches = np.minimum(rule.min_words, np.diff(offsets))
        item_bounds = _min_weight_sums(
            self.weights, offsets, rule.item_share, min_matches
        )
        part_bounds = (
            _min_weight_sums(
                self.weights, self.parts, rule.part_share, np.repeat(min_matches, 2)
            )
            .reshape(-1, 2)
            .min(1)
        )
        prefix_sums = np.append(0, np.cumsum(self.weights))
        widths = self.runs.widths
        run_scores = np.where(
            widths > 0,
            prefix_sums[np.arange(len(widths)) + widths] - prefix_sums[:-1],
            np.inf,
        )
        return np.minimum.reduce(
            [item_bounds, part_bounds, np.minimum.reduceat(run_scores, offsets[:-1])]
        )

    def _passages(self, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index, start and end of sliding windows that overlap enough for any item to fit in one."""
        sizes, stride = np.diff(offsets), 2 * self.overlap
        counts = np.maximum(-((self.overlap - sizes) // stride), sizes > 0)
        text_idx = np.repeat(np.arange(len(sizes)), counts)
        starts = offsets[text_idx] + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        return (
            text_idx,
            starts,
            np.minimum(starts + stride + self.overlap, offsets[text_idx + 1]),
        )

    def _retrieved(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        terms = terms[concat_ranges(starts, ends - starts)]
        pairs = np.sort(
            (np.repeat(np.arange(len(starts)), ends - starts) << 32 | terms)[terms >= 0]
        )
        pairs = pairs[run_offsets(pairs)[:-1]]
        return self.index.search(pairs >> 32, pairs & 0xFFFFFFFF, 1.0)[:2]

    def _found(
        self,
        occurrences: tuple,
        item_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return, per (item, passage) pair, the score and the matched word counts for question, answer and long runs."""
        item_starts, answer_starts, item_ends = (
            self.parts[2 * item_idx + step] for step in range(3)
        )
        word_idx = concat_ranges(item_starts, item_ends - item_starts)
        pair_idx = np.repeat(np.arange(len(item_idx)), item_ends - item_starts)
        in_passage, in_ngram, in_run = (
            index.found(index_occurrences, word_idx, starts[pair_idx], ends[pair_idx])
            for index, index_occurrences in zip(
                (self.terms, self.grams, self.runs), occurrences
            )
        )
        in_question = word_idx < answer_starts[pair_idx]
        metrics = (
            self.weights[word_idx] * in_passage,
            in_ngram & in_question,
            in_ngram & ~in_question,
            in_run,
        )
        return np.stack(
            [np.bincount(pair_idx, metric, len(item_idx)) for metric in metrics], axis=1
        )

    def overlaps(self, texts: pa.Array) -> pa.ListArray:
        """Return, per text, the retrieved (passage, item) pairs that share a long run or at least `gram_words` words."""
        words, offsets = _words(texts, self.in_word)
        text_idx, starts, ends = self._passages(offsets)
        occurrences, (_, in_ngram, in_run) = zip(
            *(index.sightings(words) for index in (self.terms, self.grams, self.runs))
        )
        # Only words inside an indexed n-gram can match, so drop the rest from the query.
        terms = np.where(in_ngram | in_run, find(words, self.index.terms), -1)
        passage_idx, item_idx = self._retrieved(terms, starts, ends)
        sizes = np.diff(self.parts).reshape(-1, 2)[item_idx]
        chunks = np.array_split(
            np.arange(len(item_idx)), sizes.sum() // _WORDS_PER_BATCH + 1
        )
        matches = np.vstack(
            [
                self._found(
                    occurrences,
                    item_idx[chunk],
                    starts[passage_idx[chunk]],
                    ends[passage_idx[chunk]],
                )
                for chunk in chunks
            ]
        )
        scores = matches[:, 0].astype(np.float64)
        matches = matches[:, 1:].astype(np.int64)
        hits = np.flatnonzero(
            (matches[:, :2].sum(1) >= self.rule.gram_words) | (matches[:, 2] > 0)
        )
        hits = hits[np.argsort(passage_idx[hits])]
        hit_text_idx = text_idx[passage_idx[hits]]
        fields = [
            self.ids.take(item_idx[hits]),
            starts[passage_idx[hits]] - offsets[hit_text_idx],
            scores[hits],
            *sizes[hits].T,
            *matches[hits].T,
        ]
        overlaps = pa.StructArray.from_arrays(fields, list(_OVERLAP_FIELDS))
        return to_list_array(
            overlaps, np.searchsorted(hit_text_idx, np.arange(len(offsets)))
        )


def _build_benchmark_shards(
    benchmark: DataFrame, rule: LeakRule, shard_words: int
) -> Iterator[_BenchmarkShard]:
    """Yield shards of about `shard_words` words, weighted with BM25 statistics from the full benchmark."""
    full_text = F.concat_ws(
        " ", *(name for name in ("text", "answer") if name in benchmark.columns)
    )
    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), "text", full_text.alias("whole")
    ).distinct()
    with workspace(benchmark.sparkSession) as materializer:
        items = distinct_items.mapInArrow(
            partial(_tokenize_items, in_word=_build_word_char_mask()), _ITEMS_SCHEMA
        )
        items = materializer(
            items.filter("size(words) > 0").withColumn(
                "item", F.monotonically_increasing_id()
            )
        )
        num_items, num_words, max_length = items.selectExpr(
            "count(*)", "sum(size(words))", "max(size(words))"
        ).first()
        if not num_items:
            return
        weighted_items = materializer(
            _with_bm25_weights(items, num_items, num_words / num_items, materializer)
        )
        num_shards = math.ceil(num_words / shard_words)
        for shard_idx in range(num_shards):
            table = weighted_items.filter(
                F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard_idx
            ).toArrow()
            if table.num_rows:
                yield _BenchmarkShard(
                    table,
                    rule,
                    overlap=math.ceil(1.25 * max_length),
                    in_word=_build_word_char_mask(),
                )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = 2_000_000,
) -> DataFrame:
    """Add a `leaks` column with the match statistics of each leaked item and passage; see `_OVERLAP_FIELDS`.

    `benchmark` has an `item_id`, the question as `text`, and an optional `answer`. Without an answer,
    the second half of the text is used instead. The documents are neither joined nor shuffled. Only
    an index of about `shard_words` words is collected and sent to the tasks at a time. A larger
    benchmark is searched in one pass per shard, with the same result.

    Null or empty texts have no leaks, and an empty benchmark produces none. Each row is searched
    independently and in full, so null and duplicate ids pass through. Duplicate items count once,
    and items shorter than `rule.gram_words` never match. An existing `leaks` column is overwritten.
    Empty input produces empty output.
    """
    overlaps_type = (
        f"array<struct<{', '.join(map(': '.join, _OVERLAP_FIELDS.items()))}>>"
    )
    rows = docs.select(
        F.struct("*").alias("row"), F.array().cast(overlaps_type).alias("leaks")
    )
    for shard_idx, shard in enumerate(
        _build_benchmark_shards(benchmark, rule, shard_words)
    ):
        rows = materialize(rows) if shard_idx else rows
        with_overlaps = rows.withColumn(
            "overlaps",
            apply_blockwise(shard.overlaps, overlaps_type, F.col("row.text")),
        )
        rows = with_overlaps.select(
            "row", F.concat("leaks", F.filter("overlaps", rule.is_leak)).alias("leaks")
        )
    return rows.select(
        F.col("row").withField("leaks", F.sort_array("leaks")).alias("row")
    ).select("row.*")
