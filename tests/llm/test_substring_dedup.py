from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tallyhouse.llm.suffix_array import build_suffix_array
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    read_parquet_rows,
)


def brute_force_substring_dedup(rows, length):
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), len(
            re.findall(b"\1+", removal_mask)
        ), deduplicated


def results(deduplicated_df):
    return deduplicated_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 5))
def test_suffixes_are_sorted(symbols, repeats):
    symbols *= repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_query_matches_brute_force(spark, small):
    expected = brute_force_substring_dedup(
        read_parquet_rows(small, "documents", "doc_id", "text"), 100
    )
    expected_hashed = [
        (*counts, hashlib.sha256(deduplicated).hexdigest())
        for *counts, deduplicated in expected
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, small), expected_hashed)


@pytest.mark.parametrize(
    "length, group_bytes", [(100, 1 << 18), (100, 400), (13, 1 << 18)]
)
def test_duplicates_near_length_threshold_match_brute_force(spark, length, group_bytes):
    rng = random.Random(length)
    base_text = generate_random_text(rng, 120, "abé€")
    long_text = generate_random_text(rng, 40_000)
    passages = [
        generate_random_text(rng, 40)[:size]
        for size in (length - 1, length, length + 1, 2 * length)
    ]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 6)) for _ in range(30)),
        *(
            f"{generate_random_text(rng, rng.randint(0, 30))}{rng.choice(passages)}{generate_random_text(rng, rng.randint(0, 30))}"
            for _ in range(80)
        ),
        *("".join(rng.choices("ab", [30, 1], k=400)) for _ in range(10)),
        *(
            "z" * length,
            "y" * (length + 1),
            "xy" * 500,
            passages[3][:60],
            passages[3][60:],
        ),
        *(*EDGE_CASE_TEXTS, long_text, apply_random_edits(rng, long_text, 20)),
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    deduplicated_df = remove_repeated_substrings(
        create_documents_df(spark, rows), length, group_bytes
    )
    assert_rows_equal(
        results(deduplicated_df), brute_force_substring_dedup(rows, length)
    )


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    rows = [(None, "0123456789!"), (9, "0123456789"), (9, "0123456789"), (9, "other")]
    unchanged_row = (9, 10, 0, 0, b"0123456789")
    expected = [
        (None, 11, 10, 1, b"!"),
        unchanged_row,
        unchanged_row,
        (9, 5, 0, 0, b"other"),
    ]
    assert_rows_equal(
        results(remove_repeated_substrings(create_documents_df(spark, rows), 8)),
        expected,
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).count() == 0
