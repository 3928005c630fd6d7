"""Exact duplicates: grouped by a 128-bit hash, then confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom_cascade import build_bloom_filter, estimate_filter_bytes
from tallyhouse.llm.corpus import (
    NULL_ID_SENTINEL,
    WHITESPACE_PATTERN,
    key_to_doc_id,
    text_or_empty,
)
from tallyhouse.llm.workspace import Materializer, materialize, workspace

_MAX_FILTER_BYTES = 8 << 20


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", "")


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def _with_duplicate_candidate_bytes(
    hashed: DataFrame, stash: Materializer
) -> DataFrame:
    """Store the rows, with their `content` as `bytes` only if another row has the same `digest`.

    A Bloom filter of bounded size strips most other contents before the join shuffles them. The
    fuller it is the less it strips, which changes nothing else.
    """
    shared = stash(hashed.groupBy("digest").count().filter("count > 1"))
    count = shared.count()
    size = min(estimate_filter_bytes(count, 1 / 64), _MAX_FILTER_BYTES)
    likely = build_bloom_filter(shared.selectExpr("digest AS key"), count, size).passes(
        F.col("digest")
    )
    joined = hashed.withColumn("content", F.when(likely, F.col("content"))).join(
        shared, "digest", "left"
    )
    return stash(
        joined.withColumn("bytes", F.expr("if(count > 1, content, null)")).drop(
            "content", "count"
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    prefer: Column | None = None,
    describe: Callable[[Column], Sequence[Column]] = lambda content: (),
    digest: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """One row per input row: `doc_id`, `keep_id`, `group_size` and `kept`.

    Texts are equal if their bytes are, after `normalise`. Of equal texts the one with the greatest
    number `prefer` stays, then the one with the smallest `doc_id`. `describe` may add named columns
    computed from the normalised text.

    The first pass moves only hashes. Only texts whose hash occurs twice are stored and compared,
    so colliding texts stay apart. Copies are combined before they are shuffled, and the joins
    back to them are split where a group is large.

    A null text equals an empty one, and a null `doc_id` comes last. Repeated rows each count in
    `group_size` and share their verdict. Other columns are ignored; no rows give no rows.
    """
    content = F.col("content")
    rank = F.struct(
        F.coalesce(
            -(F.lit(0) if prefer is None else prefer).cast("double"),
            F.lit(float("inf")),
        ).alias("by"),
        F.coalesce("doc_id", F.lit(NULL_ID_SENTINEL)).alias("doc"),
    )
    text = text_or_empty() if normalise is None else normalise(text_or_empty())
    # A hash that cannot be null spares the join a filter that would compute it a second time.
    hashed = docs.select(
        rank.alias("rank"), text.cast("binary").alias("content")
    ).withColumn("digest", F.coalesce(digest(content), F.lit(b"")))
    own = F.struct(key_to_doc_id(F.col("rank.doc")).alias("doc_id"), *describe(content))
    with workspace(docs.sparkSession) as stash:
        rows = _with_duplicate_candidate_bytes(hashed.withColumn("own", own), stash)
        suspects = rows.filter("bytes IS NOT NULL")
        groups = stash(
            suspects.groupBy("digest", "bytes").agg(
                F.min("rank").alias("best"), F.count("*").alias("size")
            )
        )
        compared = suspects.join(groups, ["digest", "bytes"]).select(
            "own", "rank", "best", "size"
        )
        alone = rows.filter("bytes IS NULL").selectExpr(
            "own", "rank", "rank AS best", "1L AS size"
        )
        return materialize(
            compared.unionByName(alone).select(
                "own.doc_id",
                key_to_doc_id(F.col("best.doc")).alias("keep_id"),
                F.col("size").alias("group_size"),
                (F.col("rank") == F.col("best")).alias("kept"),
                *(
                    F.col("own")[name].alias(name)
                    for name in rows.schema["own"].dataType.names[1:]
                ),
            )
        )
