"""Utilities for half-open line or byte ranges to remove from documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import DOC_KEY_COLUMNS

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def merge_spans(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent (start, end) ranges into a sorted `spans` array."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > previous_max_end, F.lit(True)).cast("int")
    span_id = F.sum("opens").over(doc_window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        ranges_df.withColumn("opens", is_new_span)
        .withColumn("run", span_id)
        .groupBy(*DOC_KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def with_spans(keyed_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Left join each row to its document's `spans`, defaulting to an empty array.

    The spans table grows with the corpus, so it is never broadcast.
    """
    joined_df = keyed_df.join(spans_df.hint("merge"), DOC_KEY_COLUMNS, "left")
    return joined_df.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def between(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply `slice_fn(one-based position, size)` to the gaps before, between and after the spans."""
    gap_starts = F.concat(F.array(F.lit(0)), spans["end"])
    gap_ends = F.concat(spans["start"], F.array(length))
    return F.zip_with(
        gap_starts, gap_ends, lambda start, end: slice_fn(start + 1, end - start)
    )
