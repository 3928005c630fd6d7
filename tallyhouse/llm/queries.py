"""Queries that run each corpus operator on a full table in a source directory, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_corpus, text_or_empty
from tallyhouse.llm.decontamination import with_leaks
from tallyhouse.llm.exact_dedup import find_exact_duplicates, without_white_space
from tallyhouse.llm.jaccard import near_duplicate_groups
from tallyhouse.llm.language import identify_language, train_language_model
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.main_text import (
    read_builtin_labels,
    extract_main_text,
    train_block_tree,
)
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.stages import tokenize
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.url_filter import build_host_blocklist, classify_urls
from tallyhouse.runtime import ensure_min_parallelism

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
NUM_SHARDS = 8


def _read_repartitioned_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents with enough partitions for CPU-heavy work to use all cores, even on small files."""
    return ensure_min_parallelism(read_corpus(spark, source, "documents"), "doc_id")


def url_filter(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES` and a blocklist of hosts with disallowed names."""
    pages = read_corpus(spark, source, "pages")
    return classify_urls(pages, build_host_blocklist(pages), URL_RULES)


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(read_corpus(spark, source, "documents"))


def sharding(spark: SparkSession, source: str) -> DataFrame:
    """Shuffle documents into eight shards of equal row count and return each document's position, size and checksum."""
    content = text_or_empty().cast("binary")
    sharded_df = shuffle_into_shards(
        read_corpus(spark, source, "documents"), NUM_SHARDS
    )
    metadata_columns = {
        "size": F.length(content).cast("long") + 1,
        "text_crc32": F.crc32(content),
    }
    return sharded_df.withColumns(metadata_columns).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_corpus(spark, source, "pages"),
        train_block_tree(read_builtin_labels(spark)),
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Identify each document's language with a model trained without the 25% `held_out` split."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _read_repartitioned_documents(spark, source).withColumn("held_out", held_out)
    predictions_df = identify_language(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "entropy"
    )


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier, returning per-document counts and a checksum."""
    return remove_repeated_substrings(
        read_corpus(spark, source, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document, returning its token count and a digest of each step."""
    return tokenize(spark, _read_repartitioned_documents(spark, source), source).drop(
        "ids"
    )


def decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    leaks_df = with_leaks(
        _read_repartitioned_documents(spark, source),
        read_corpus(spark, source, "benchmark"),
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "array_distinct(leaks.item_id) AS item_ids",
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove runs of at least three lines or 50 words that also occur earlier in the corpus."""
    return remove_repeated_lines(
        read_corpus(spark, source, "documents").select("doc_id", "text")
    )


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Find exact duplicates ignoring whitespace, preferring the longest document in each group, then the first."""
    return find_exact_duplicates(
        read_corpus(spark, source, "documents"),
        normalise=without_white_space,
        prefer=F.length(text_or_empty()),
        describe=lambda content: [F.sha2(content, 256).alias("text_sha256")],
    )
