from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import mix64, sizes_to_offsets
from tallyhouse.llm.census import MAX_COUNT, aggregate_bucket_counts
from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tallyhouse.llm.prefixes import TokenSets, generate_signatures
from tallyhouse.llm.workspace import workspace
from tests.comparing import assert_matches_reference_sql, assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_text,
    table,
)


def build_shingle_sets(texts, shingle_size):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    return [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]


def all_links(shingle_sets, percent):
    for a, b in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            yield a, b, intersection_size, union_size


def brute_force_clusters(texts, shingle_size, percent):
    shingle_sets, cluster_ids = build_shingle_sets(texts, shingle_size), list(
        range(len(texts))
    )
    for a, b, _, _ in all_links(shingle_sets, percent):
        min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    return [
        (doc_id, len(shingles), cluster_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicates(rng):
    """Generate texts of varying length with chains of edited copies above and below the similarity threshold."""
    texts = []
    for length in (3, 6, 9, 14, 20, 35, 35, 70, 130, 260):
        variants = [generate_random_text(rng, length)]
        for _ in range(24):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + length // 30)
                )
            )
        texts += variants
    return rng.sample(texts, len(texts))


def test_query_matches_reference_sql(spark, medium):
    assert_matches_reference_sql(
        queries.jaccard_join(spark, medium), "near_duplicate_groups", medium
    )


@pytest.mark.parametrize("words, percent", [(5, 80), (1, 45)])
def test_clusters_match_brute_force_with_frequency_classes(spark, words, percent):
    rng = random.Random(percent)
    long_text = generate_random_text(rng, 30_000)
    # These two Thue-Morse words collide under every polynomial hash modulo 2 ** 64.
    colliding_words = [
        "".join(pair[bin(i).count("1") % 2] for i in range(2048))
        for pair in ("ab", "ba")
    ]
    texts = [
        *generate_near_duplicates(rng),
        *EDGE_CASE_TEXTS,
        "",
        *colliding_words,
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    result_df = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), words, percent, (3, 12), tile=4
    )
    assert_rows_equal(result_df, brute_force_clusters(texts, words, percent))


def test_similar_pairs_are_unique_and_exclude_exact_duplicates(spark):
    rng = random.Random(3)
    long_text = generate_random_text(rng, 30_000)
    texts = [
        *generate_near_duplicates(rng),
        *EDGE_CASE_TEXTS,
        "",
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    shingle_sets = build_shingle_sets(texts, 5)
    edges = list(all_links(shingle_sets, 80))
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    degrees = Counter(node for a, b, _, _ in edges for node in (a, b))

    members_df, pairs_df = find_similar_pairs(
        create_documents_df(spark, enumerate(texts)), frequent_from=(3, 12), tile=4
    )
    assert_rows_equal(
        members_df,
        [
            (doc_id, len(shingles), canonical_ids[doc_id], degrees[doc_id])
            for doc_id, shingles in enumerate(shingle_sets)
        ],
    )
    assert_rows_equal(
        pairs_df,
        [
            (a, b, *sizes)
            for a, b, *sizes in edges
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )


def test_similar_pairs_count_duplicate_rows_once_and_sort_null_ids_last(spark):
    rows = [
        (None, "a b c d e"),
        (4, "a b c d"),
        (4, "a b c d"),
        (7, "d c b a"),
        (8, None),
    ]
    members_df, pairs_df = find_similar_pairs(create_documents_df(spark, rows), words=1)
    assert_rows_equal(
        members_df,
        [(None, 5, None, 2), (4, 4, 4, 2), (4, 4, 4, 2), (7, 4, 4, 2), (8, 0, 8, 0)],
    )
    assert_rows_equal(pairs_df, [(4, None, 4, 5)])


@pytest.mark.parametrize("percent", [45, 80, 100])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(percent):
    rng = random.Random(percent)
    token_lists = [
        sorted(rng.sample(range(size + 3), size))
        for size in range(1, 50)
        for _ in range(3)
    ]
    flat_tokens = np.concatenate(token_lists)
    sizes = np.array([len(tokens) for tokens in token_lists])
    token_sets = TokenSets(
        sizes,
        sizes_to_offsets(sizes),
        mix64(flat_tokens),
        1 + (flat_tokens > 0) + (flat_tokens > 5),
    )
    signatures = defaultdict(dict)
    for arrays in generate_signatures(token_sets, percent, top_class=3):
        for signature, set_id, overlap_bound, is_leading in zip(
            *(values.tolist() for values in arrays)
        ):
            signatures[set_id][signature] = overlap_bound, is_leading
    for a, b in combinations(range(len(token_lists)), 2):
        min_overlap = percent * (sizes[a] + sizes[b]) / (100 + percent)
        if len({*token_lists[a]} & {*token_lists[b]}) >= min_overlap:
            shared = [
                (signatures[a][key], signatures[b][key])
                for key in signatures[a].keys() & signatures[b].keys()
            ]
            assert any(
                is_leading and min(bound_a, bound_b) >= min_overlap
                for (bound_a, is_leading), (bound_b, _) in shared
            )


def test_bucket_counts_are_correct_when_frequent_keys_are_emitted_early():
    batches = [
        np.array([[block] * 3, [7, 8, 100 + block], [5000, 1, 1]])
        for block in range(20)
    ]
    totals = np.hstack(list(aggregate_bucket_counts(iter(batches), limit=6)))
    expected = [
        (block, *entry)
        for block in range(20)
        for entry in ((7, MAX_COUNT), (8, 20), (100 + block, 1))
    ]
    assert sorted(map(tuple, totals.T.tolist())) == expected


def test_connected_components_of_shuffled_chain(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges_df = table(
        spark, [*zip(chain, chain[1:]), (50, 51), (51, 50), (60, 60)], "a long, b long"
    )
    with workspace(spark) as checkpoint:
        assert_rows_equal(
            find_connected_components(edges_df, checkpoint),
            [(51, 50), *((node, 0) for node in range(1, 40))],
        )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (4, "A  b"),
        (4, "A  b"),
        (4, "c"),
        (None, "d"),
        (None, "e"),
        (5, None),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "row"),
        [(*row, "clash") for row in rows[2:]],
    )


def test_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0
    assert [
        df.count() for df in find_similar_pairs(create_documents_df(spark, []))
    ] == [0, 0]
