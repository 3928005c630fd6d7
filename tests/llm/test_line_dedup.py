from __future__ import annotations

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import SCHEMAS
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.stages import cut_repeated_lines
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_parquet_rows,
    table,
)


def brute_force_line_dedup(rows, min_lines, min_words=50):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_lines = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\x0b\x0c\r"))
        ]
        for window_size in range(1, min_lines + 1):
            for start in range(len(non_blank_lines) - window_size + 1):
                line_indices, window = zip(
                    *non_blank_lines[start : start + window_size]
                )
                if window in seen and (
                    window_size == min_lines
                    or len(" ".join(window).encode().split()) >= min_words
                ):
                    removed_indices.update(range(line_indices[0], line_indices[-1] + 1))
                seen.add(window)
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


def results(deduplicated_df):
    return deduplicated_df.select("doc_id", "text", "n_removed_lines")


def test_query_matches_brute_force(spark, medium):
    expected = list(
        brute_force_line_dedup(
            read_parquet_rows(medium, "documents", "doc_id", "text"), 3
        )
    )
    assert sum(num_removed for _, _, num_removed in expected) > 0
    assert_rows_equal(results(queries.line_dedup(spark, medium)), expected)


@pytest.mark.parametrize("min_lines, gram_lines", [(1, 1), (3, 2), (5, 1)])
def test_low_cardinality_lines_match_brute_force(spark, min_lines, gram_lines):
    rng = random.Random(min_lines)
    choices = ["a", "b", " b\r", "c", "d", "", "\t"]
    texts = ["\n".join(rng.choices(choices, k=rng.randint(0, 14))) for _ in range(150)]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "\n".join(str(i % 15_000) for i in range(20_000)),
            ]
        )
    )
    deduplicated_df = remove_repeated_lines(
        create_documents_df(spark, rows), min_lines, gram_lines
    )
    assert_rows_equal(results(deduplicated_df), brute_force_line_dedup(rows, min_lines))


@pytest.mark.parametrize("min_lines, min_words", [(3, 4), (5, 6)])
def test_min_words_threshold_matches_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    choices = [
        "",
        " ",
        *(
            generate_random_text(rng, num_words).replace(" ", " \t")
            for num_words in range(1, 8)
            for _ in range(3)
        ),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(choices, k=rng.randint(0, 8))))
        for doc_id in range(150)
    ]
    deduplicated_df = remove_repeated_lines(
        create_documents_df(spark, rows), min_lines, min_words=min_words
    )
    assert_rows_equal(
        results(deduplicated_df), brute_force_line_dedup(rows, min_lines, min_words)
    )


def test_removes_duplicate_paragraph_regardless_of_line_count(spark):
    rng = random.Random(0)
    paragraph = generate_random_text(rng, 60)
    line_pair = f"{generate_random_text(rng, 25)}\n\n{generate_random_text(rng, 25)}"
    short_line = generate_random_text(rng, 49)
    first_text = f"a\n{paragraph}\nb\n{line_pair}\nc\n{short_line}"
    texts = [
        first_text,
        f"d\n{paragraph}\ne",
        f"f\n{line_pair}\ng",
        short_line,
        paragraph,
    ]
    docs_df = table(
        spark,
        [(doc_id, text, "xx", "s", 0) for doc_id, text in enumerate(texts)],
        SCHEMAS["documents"],
    )
    deduplicated_df = cut_repeated_lines(spark, docs_df, "").select("doc_id", "text")
    assert_rows_equal(
        deduplicated_df, [(0, first_text), (1, "d\ne"), (2, "f\ng"), (3, short_line)]
    )


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    rows = [(None, "a\nb\nc\nd"), (9, "a\nb\nc"), (9, "a\nb\nc"), (9, "other")]
    deduplicated_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert_rows_equal(
        results(deduplicated_df),
        [(None, "d", 3), (9, "a\nb\nc", 0), (9, "a\nb\nc", 0), (9, "other", 0)],
    )
    assert_rows_equal(
        deduplicated_df.select("row", "spans", "n_lines").filter("doc_id IS NULL"),
        [("clash", "clash", 4)],
    )


def test_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).count() == 0
