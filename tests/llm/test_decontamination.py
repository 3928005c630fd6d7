"""Tests for benchmark decontamination, using synthetic benchmark items."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import with_leaks
from tallyhouse.llm.wand import BlockMaxIndex
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "item_id long, text string, answer string")
    )


def select_leaked_item_ids(leaks_df):
    return leaks_df.selectExpr("doc_id", "array_distinct(leaks.item_id)")


def test_query_matches_substring_search(spark, medium):
    def read_normalized_texts(table_name, id_column):
        return [
            (row_id, re.sub(r"[\W_]+", " ", f" {text.casefold()} "))
            for row_id, text in read_parquet_rows(medium, table_name, id_column, "text")
        ]

    items = sorted(read_normalized_texts("benchmark", "item_id"))
    matches = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in read_normalized_texts("documents", "doc_id")
    ]
    assert any(ids for _, ids in matches)
    assert_rows_equal(
        queries.decontamination(spark, medium),
        [(doc_id, bool(ids), ids) for doc_id, ids in matches],
    )


@pytest.mark.parametrize(
    "block_items, threshold", [(1, 1.5), (4, 0.4), (16, 2.2), (500, 1.0), (8, 99)]
)
def test_pruned_search_matches_exhaustive_scoring(block_items, threshold):
    rng = np.random.default_rng(block_items)
    weights = rng.random((40, 120)) * (rng.random((40, 120)) < rng.random((40, 1)) ** 3)
    weights[np.arange(40), np.arange(40)] = 0.5
    query_terms = rng.random((60, 40)) < rng.random((60, 1))
    index = BlockMaxIndex.of(*np.nonzero(weights), weights[weights > 0], block_items)
    scores = query_terms @ weights
    expected = zip(
        *(indices.tolist() for indices in np.nonzero(scores >= threshold)),
        scores[scores >= threshold],
    )
    assert_rows_equal(
        zip(
            *(
                values.tolist()
                for values in index.search(*np.nonzero(query_terms), threshold)
            )
        ),
        expected,
    )


@pytest.mark.parametrize("shard_words", [2_000_000, 300])
def test_detects_leaks_at_any_offset_without_false_positives(spark, shard_words):
    rng = random.Random(0)
    items = [
        (item_id, generate_random_text(rng, 24), generate_random_text(rng, 10))
        for item_id in range(20)
    ]
    items += [
        (20, generate_random_text(rng, 30), None),
        (21, "what is six times seven", "42"),
        (22, "one", None),
        (23, None, None),
    ]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    cases = [
        *(
            (
                f"{generate_random_text(rng, offset)} {item_texts[0]} {generate_random_text(rng, 50)}",
                [0],
            )
            for offset in range(0, 300, 7)
        ),
        (item_texts[1].upper().replace(" ", ",\n"), [1]),
        (apply_random_edits(rng, item_texts[2], 2), [2]),
        (f"{items[3][1]} {generate_random_text(rng, 20)}", [3]),
        (
            f"{item_texts[20]} {generate_random_text(rng, 250_000)} {item_texts[4]}",
            [4, 20],
        ),
        ("Q: What is six times seven? A: 42.", [21]),
        ("what is six times seven", []),
        (" ".join(reversed(item_texts[5].split())), []),
        (" ".join(item_texts[6].split()[:7]), []),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    rows = [*enumerate(cases), (None, cases[0]), (0, cases[0])]
    docs_df = create_documents_df(spark, [(doc_id, text) for doc_id, (text, _) in rows])
    leaks_df = with_leaks(
        docs_df, create_benchmark_df(spark, [*items, items[0]]), shard_words=shard_words
    )
    assert_rows_equal(
        select_leaked_item_ids(leaks_df), [(doc_id, ids) for doc_id, (_, ids) in rows]
    )


def test_detects_13_gram_overlap_anywhere_in_long_item(spark):
    rng = random.Random(1)
    items = [
        (item_id, generate_random_text(rng, 40), generate_random_text(rng, 60))
        for item_id in range(5)
    ]
    words = " ".join(items[2][1:]).split()
    cases = [
        (words[start : start + size], ids)
        for size, ids in [(13, [2]), (12, [])]
        for start in range(101 - size)
    ]
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"x y {' '.join(excerpt)} z")
            for doc_id, (excerpt, _) in enumerate(cases)
        ],
    )
    expected = [(doc_id, ids) for doc_id, (_, ids) in enumerate(cases)]
    assert_rows_equal(
        select_leaked_item_ids(with_leaks(docs_df, create_benchmark_df(spark, items))),
        expected,
    )


def test_detects_short_question_of_common_words_despite_long_answer(spark):
    rng = random.Random(2)
    common_words = generate_random_text(rng, 9).split()
    items = [
        (item_id, " ".join(rng.sample(common_words, 9)), generate_random_text(rng, 200))
        for item_id in range(10)
    ]
    docs_df = create_documents_df(
        spark, [(item_id, question) for item_id, question, _ in items]
    )
    assert_rows_equal(
        select_leaked_item_ids(with_leaks(docs_df, create_benchmark_df(spark, items))),
        [(item_id, [item_id]) for item_id in range(10)],
    )


def test_score_matches_hand_computed_value(spark):
    benchmark_df = create_benchmark_df(
        spark, [(None, "a b c d e f g h", "i j"), (2, "a k l m n o p q", "r s")]
    )
    (leak,) = (
        with_leaks(create_documents_df(spark, [(1, "a b c d e f g h")]), benchmark_df)
        .first()
        .leaks
    )
    common_idf = math.log(3 / 2.5)
    rare_idf = math.log(3 / 1.5)
    assert tuple(leak) == (
        None,
        0,
        pytest.approx((common_idf + 7 * rare_idf) / (common_idf + 9 * rare_idf)),
        8,
        2,
        8,
        0,
        0,
    )


def test_empty_inputs(spark):
    assert_rows_equal(
        select_leaked_item_ids(
            with_leaks(
                create_documents_df(spark, [(1, "a b c d")]),
                create_benchmark_df(spark, []),
            )
        ),
        [(1, [])],
    )
    assert (
        with_leaks(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, "a b c d", None)]),
        ).count()
        == 0
    )
