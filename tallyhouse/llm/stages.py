"""Pipeline stages that wrap the corpus operators as functions of (spark, docs, source).

Every stage except the last returns only the `documents` columns and drops any others. Nulls in
`doc_id`, `lang`, `source` and `n_chars` pass through, texts are never truncated, and empty input
gives empty output. See each operator for how it handles ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import DOCUMENT_COLUMNS, WHITESPACE_PATTERN, read_corpus
from tallyhouse.llm.decontamination import with_leaks
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.language import identify_language, train_language_model
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.tokenization import (
    encode_documents,
    load_tokenizer,
    resolve_tokenizer_path,
)

TOKENIZER_FILENAME = "word_bpe_49k.json"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that match no known language.

    Null texts and texts without letters are also dropped. For the rest, `lang` is set to the
    predicted language, or stays null if there were no training labels. Models are cross-fitted, so
    a mislabelled text cannot pass by matching itself. Texts that mix known languages are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_language_model(docs, cross_fit=True)
    accepted_df = identify_language(docs, model, label="lang", mixtures=True).filter(
        "NOT rejected"
    )
    return accepted_df.withColumn(
        "lang", F.expr("if(entropy IS NULL, lang, lang_pred)")
    ).select(*DOCUMENT_COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Deduplicate passages of at least three lines or 50 words, and drop documents that become blank.

    The first occurrence is kept, and `n_chars` is recomputed for shortened documents. Texts that
    were already null or blank are kept.
    """
    deduplicated_df = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    is_shortened = F.col("n_removed_lines") > 0
    retained_df = deduplicated_df.filter(
        ~(is_shortened & F.col("text").rlike(rf"\A{WHITESPACE_PATTERN}*+\z"))
    )
    n_chars = F.when(is_shortened, F.length("text").cast("long")).otherwise(
        F.col("n_chars")
    )
    return retained_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates. Null and blank texts are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents that contain an item from the source's `benchmark` table. Null and blank texts are kept."""
    flagged_df = with_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, source, "benchmark")
    )
    return flagged_df.filter("size(leaks) = 0").drop("leaks")


def tokenize(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return each document's token `ids`, token count, and SHA-256 digests of the ids and the decoded text."""
    return encode_documents(
        docs, load_tokenizer(resolve_tokenizer_path(TOKENIZER_FILENAME)), decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )
