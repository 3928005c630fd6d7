"""Corpus table schemas and document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

DOC_KEY_COLUMNS = ["doc", "variant"]
NULL_ID_SENTINEL = 2**63 - 1


def read_corpus(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `source_dir`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(source_dir, table_name)
    )


def document_key() -> list[Column]:
    """Return the expressions for `DOC_KEY_COLUMNS`, the composite key that identifies and orders documents.

    Documents are ordered by `doc_id`, nulls last. Different texts with the same ID are distinct
    documents, ordered by text hash. Rows with the same ID and text are the same document.
    """
    return [
        F.coalesce("doc_id", F.lit(NULL_ID_SENTINEL)).alias("doc"),
        F.xxhash64("text").alias("variant"),
    ]


def key_to_doc_id(doc: Column) -> Column:
    """Convert a key's `doc` column back to `doc_id`, mapping the sentinel to null."""
    return F.nullif(doc, F.lit(NULL_ID_SENTINEL))


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))
