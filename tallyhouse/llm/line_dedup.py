"""Deduplicate repeated runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of `min_lines` consecutive lines contains several n-grams of `gram_lines` lines, and the
one with the smallest hash is the window's fingerprint. Identical runs therefore have a fingerprint
at the same offset. Positions are joined on repeated fingerprints, and each match is extended
backwards and forwards to `min_lines`. A longer match has a fingerprint in each of its windows, so
these extensions overlap and together cover the full match.

A line may be a whole paragraph, so a shorter window also counts as a run if it has at least
`min_words` words. Each such window is fingerprinted directly by its own hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    DOC_KEY_COLUMNS,
    WHITESPACE_PATTERN,
    document_key,
    text_or_empty,
)
from tallyhouse.llm.expressions import let, map_sliding_windows
from tallyhouse.llm.spans import between, total_span_length, merge_spans, with_spans
from tallyhouse.llm.workspace import Materializer, materialize, workspace

_TRIM_CHARS = " \t\x0b\x0c\r"


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(min_words: int) -> Column:
    """Return the line number, hash and word count (capped at `min_words`) of each non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        word_count = F.size(F.split(line, f"{WHITESPACE_PATTERN}+", min_words))
        return F.when(
            line != "",
            F.struct(
                line_number.alias("no"),
                F.xxhash64(line).alias("hash"),
                word_count.alias("words"),
            ),
        )

    trimmed_lines = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    return F.array_compact(F.transform(trimmed_lines, build_line_struct))


def _winnow_fingerprints(lines: Column, min_lines: int, gram_lines: int) -> Column:
    """Return each window's minimum hash, with the lines of all windows containing that n-gram (`around`)."""
    max_offset = min_lines - gram_lines

    def attach_context(ngram: Column) -> Column:
        start = F.greatest(ngram["at"] - max_offset, F.lit(0))
        context_lines = F.slice(lines, start + 1, ngram["at"] + min_lines - start)
        return F.struct(
            ngram["hash"].alias("fingerprint"), context_lines.alias("around")
        )

    ngrams = map_sliding_windows(
        lines,
        gram_lines,
        lambda ngram, index: F.struct(
            F.xxhash64(ngram["hash"]).alias("hash"), index.alias("at")
        ),
    )
    minima = map_sliding_windows(
        ngrams, max_offset + 1, lambda window, _: F.array_min(window)
    )
    # Adjacent windows often select the same n-gram, so drop consecutive duplicates.
    distinct_minima = let(
        minima,
        lambda values: F.filter(
            values, lambda x, i: ~x.eqNullSafe(F.get(values, i - 1))
        ),
    )
    return F.transform(distinct_minima, attach_context)


def _build_line_run(lines: Column, width: int) -> Column:
    return F.struct(
        lines["hash"].alias("hashes"),
        lines[0]["no"].alias("start"),
        (lines[width - 1]["no"] + 1).alias("end"),
    )


def _extend_fingerprint(context_lines: Column, min_lines: int) -> Column:
    """Return every run of `min_lines` lines that contains the fingerprint, in order of start line."""
    return map_sliding_windows(
        context_lines, min_lines, lambda window, _: _build_line_run(window, min_lines)
    )


def _runs_with_min_words(lines: Column, width: int, min_words: int) -> Column:
    """Return the windows of `width` lines that contain at least `min_words` words."""

    def build_run_if_long_enough(window: Column, _: Column) -> Column:
        word_count = F.aggregate(window["words"], F.lit(0), lambda acc, x: acc + x)
        return F.when(word_count >= min_words, _build_line_run(window, width))

    return F.array_compact(map_sliding_windows(lines, width, build_run_if_long_enough))


def _filter_repeated_fingerprints(
    positions_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Keep the positions whose `fingerprint` occurs more than once."""
    repeated_df = materializer(
        positions_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    return positions_df.join(repeated_df, "fingerprint", "left_semi").drop(
        "fingerprint"
    )


def find_repeated_line_spans(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2, min_words: int = 50
) -> DataFrame:
    """Return the line `spans` that `remove_repeated_lines` deletes, per document key."""
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    line_hashes = F.transform("lines", lambda line: line.dropFields("words"))
    fingerprints = let(
        line_hashes, lambda lines: _winnow_fingerprints(lines, min_lines, gram_lines)
    )
    with workspace(docs.sparkSession) as materializer:
        hashed_df = materializer(
            docs.select(*document_key(), "text").select(
                *DOC_KEY_COLUMNS, _hash_lines(min_words).alias("lines")
            )
        )
        matches_df = _filter_repeated_fingerprints(
            hashed_df.select(*DOC_KEY_COLUMNS, F.inline(fingerprints)), materializer
        )
        candidate_dfs = [
            matches_df.select(
                *DOC_KEY_COLUMNS,
                F.inline(_extend_fingerprint(F.col("around"), min_lines)),
            )
        ]
        for width in range(1, min_lines):
            short_runs_df = hashed_df.select(
                *DOC_KEY_COLUMNS,
                F.inline(_runs_with_min_words(F.col("lines"), width, min_words)),
            )
            candidate_dfs.append(
                _filter_repeated_fingerprints(
                    short_runs_df.withColumn("fingerprint", F.xxhash64("hashes")),
                    materializer,
                )
            )
        # Materialize each DataFrame separately so that only one's shuffle files are on disk at a time.
        runs_df = reduce(DataFrame.unionByName, map(materializer, candidate_dfs))
        # Compare each run only with its first occurrence, so frequent runs cause no pairwise blowup.
        position_columns = [*DOC_KEY_COLUMNS, "start", "end"]
        first_occurrences_df = (
            runs_df.groupBy("hashes")
            .agg(F.min(F.struct(*position_columns)).alias("first"))
            .select("first.*")
        )
        return materialize(
            merge_spans(
                runs_df.drop("hashes").join(
                    first_occurrences_df, position_columns, "left_anti"
                )
            )
        )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, gram_lines: int = 2, min_words: int = 50
) -> DataFrame:
    """Remove repeated runs of at least `min_lines` lines or `min_words` words, keeping the first occurrence.

    Occurrences are ordered by `doc_id`, then by start line, and are detected on the original input.
    Lines are split on line feeds, trimmed and compared by 64-bit hash. Blank lines neither count towards
    nor interrupt a run, and are removed only from inside one. Words are split on whitespace.
    `gram_lines` affects performance but not the result.

    Returns every input row with its updated `text`, plus `n_lines`, `n_removed_lines` and
    `removed_runs` (zero-based line numbers, end exclusive), overwriting any columns with those names.
    A null text stays null and has no lines. A null `doc_id` sorts last. Duplicate rows are treated as
    one document and get the same result. Empty input gives empty output.
    """
    spans_df = find_repeated_line_spans(docs, min_lines, gram_lines, min_words)
    rows_df = with_spans(
        docs.select(F.struct("*").alias("row"), *document_key()), spans_df
    )
    rows_df = rows_df.select("row", "spans", "row.text")
    removed_runs = F.col("spans")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_slices = between(
            removed_runs, F.size(lines), lambda start, size: F.slice(lines, start, size)
        )
        return F.array_join(F.flatten(remaining_slices), "\n")

    result = (
        F.col("row")
        .withField(
            "text",
            F.when(
                F.size(removed_runs) > 0, let(_split_lines(), join_remaining_lines)
            ).otherwise(F.col("text")),
        )
        .withField(
            "n_lines",
            F.when(F.col("text") != "", F.size(_split_lines()))
            .otherwise(0)
            .cast("long"),
        )
        .withField("n_removed_lines", total_span_length(removed_runs))
        .withField("removed_runs", removed_runs)
    )
    return rows_df.select(result.alias("row")).select("row.*")
