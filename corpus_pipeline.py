"""Five-stage pipeline from raw documents to training token IDs, with intermediate results in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.stages import (
    cut_repeated_lines,
    drop_benchmark_leaks,
    keep_known_languages,
    keep_one_of_near_duplicates,
    tokenize,
)
from tallyhouse.llm.workspace import materialize, workspace

STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table in `sf_dir`, passing each output to the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
