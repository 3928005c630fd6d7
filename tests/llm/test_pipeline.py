from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tallyhouse.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from tallyhouse.llm.workspace import materialize
from tests.llm.corpora import (
    apply_random_edits,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)


def create_corpus_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, SCHEMAS["documents"]))


def test_each_stage_drops_only_expected_documents(spark, small):
    rng = random.Random(0)
    benchmark_texts = [
        text for (text,) in read_parquet_rows(small, "benchmark", "text")
    ]
    vocabulary = " ".join(benchmark_texts).split()

    def generate_line(num_words=60):
        return " ".join(rng.choices(vocabulary, k=num_words))

    # Build the synthetic corpus from the benchmark vocabulary so that it has a single language.
    clean_rows = [
        (doc_id, "\n".join(generate_line() for _ in range(3)), "xx", "s", 0)
        for doc_id in range(80)
    ]
    single_line_text = generate_line(300)
    unique_line = generate_line()
    injected_docs = {
        100: None,
        101: "12345 !!!",
        102: "Ωμέγα και άλφα " * 30,
        110: clean_rows[0][1],
        111: f"{clean_rows[1][1]}\n{unique_line}",
        120: single_line_text,
        121: apply_random_edits(rng, single_line_text, 2),
        130: f"{generate_line()} {benchmark_texts[0]} {generate_line()}",
        140: generate_line(200_000),
        None: generate_line(),
    }
    docs_df = create_corpus_df(
        spark,
        [
            *clean_rows,
            clean_rows[2],
            *(
                (doc_id, text, None, None, None)
                for doc_id, text in injected_docs.items()
            ),
        ],
    )
    remaining_ids = {*range(80), *injected_docs}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101, 102}, {110}, {121}, {130}]
    ):
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), small))
        remaining_ids -= dropped_ids
        assert docs_df.columns == DOCUMENT_COLUMNS
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids
    assert tuple(docs_df.filter("doc_id = 111").first()) == (
        111,
        unique_line,
        "xx",
        None,
        len(unique_line),
    )
    tokenized_rows = (
        corpus_pipeline.STAGES[-1][1](spark, with_conflicting_columns(docs_df), small)
        .drop("ids")
        .collect()
    )
    assert len(tokenized_rows) == len(remaining_ids) and all(
        row.n_tokens > 0 for row in tokenized_rows
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, small, name, stage):
    assert (
        materialize(
            stage(spark, materialize(create_corpus_df(spark, [])), small)
        ).count()
        == 0
    )


def test_full_pipeline_keeps_most_documents_without_duplicates(spark, small):
    tokenized_rows = (
        corpus_pipeline.run_pipeline(spark, small)
        .select("doc_id", "ids_sha256")
        .collect()
    )
    assert len({row.doc_id for row in tokenized_rows}) == len(tokenized_rows)
    assert (
        0.8
        < len(tokenized_rows) / len(read_parquet_rows(small, "documents", "doc_id"))
        < 1
    )
