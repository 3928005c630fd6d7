from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.exact_dedup import find_exact_duplicates, without_white_space
from tests.comparing import assert_matches_reference_sql, assert_rows_equal
from tests.llm.corpora import create_documents_df

LONG_TEXT = "long " * 200_000


def test_query_matches_reference_sql(spark, medium):
    assert_matches_reference_sql(
        queries.exact_dedup(spark, medium), "exact_duplicates", medium
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [
        (5, "ab"),
        (3, "ab"),
        (4, "ba"),
        (1, "cd"),
        (2, "a b"),
        (7, LONG_TEXT),
        (6, LONG_TEXT),
        (8, LONG_TEXT + "!!"),
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows), digest=lambda content: F.lit(b"same")
    )
    groups = {5: (3, 2), 3: (3, 2), 7: (6, 2), 6: (6, 2)}
    expected = [
        (doc_id, *groups.get(doc_id, (doc_id, 1)), doc_id not in (5, 7))
        for doc_id, _ in rows
    ]
    assert_rows_equal(result_df, expected)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "xy"),
        (5, "xy"),
        (5, "xy"),
        (6, "x\u00a0y"),
        (None, "z"),
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows), without_white_space, prefer=F.length("text")
    )
    expected_blank = [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)]
    expected_tied = [(None, 5, 3, False), (5, 5, 3, True), (5, 5, 3, True)]
    assert_rows_equal(
        result_df,
        [*expected_blank, *expected_tied, (6, 6, 1, True), (None, None, 1, True)],
    )


def test_empty_input(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).count() == 0
