"""Test that the operators for large, skewed data exactly match naive implementations."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import similarity
from tallyhouse.operators.graph import resolve_link_chains, with_connected_component
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.keys import (
    add_surrogate_key,
    add_surrogate_key_by_counts,
    add_surrogate_key_after_max,
)
from tallyhouse.operators.similarity import (
    HOT_BLOCK_THRESHOLD,
    generate_candidate_pairs,
    find_fuzzy_matches,
)
from tallyhouse.runtime import BROADCAST_THRESHOLD_KEY, session_settings
from tests.comparing import assert_rows_equal, to_tuples
from tests.measuring import stages_run

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a third of the rows share a hot key and another third have a null key."""
    key = F.when(F.col("id") < 3000, 7).when(
        F.col("id") < 6000, F.pmod("id", F.lit(400))
    )
    return spark.range(9000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", ["1m", "20k", "-1"], ids=["whole table", "entries in use", "salted"]
)
def test_all_lookup_strategies_match_plain_join(spark, lopsided, how, limit):
    lookup_df = spark.range(-9000, 500).selectExpr("int(id / 2) AS key", "id AS value")
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert_rows_equal(
            join_lookup(lopsided, lookup_df, ["key"], how),
            lopsided.join(lookup_df, "key", how),
        )


def test_salted_join_spreads_hot_keys_across_partitions(spark, lopsided):
    lookup_df = spark.range(400).selectExpr("id AS key", "id AS value")
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1", **NO_COALESCE_CONF}):
        assert get_max_partition_size(lopsided.join(lookup_df, "key", "left")) > 3000
        assert (
            get_max_partition_size(join_lookup(lopsided, lookup_df, ["key"], "left"))
            < 2 * 9000 / 8
        )


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_contiguous_for_any_partitioning(
    spark, lopsided, partitions
):
    with session_settings(spark, NO_COALESCE_CONF):
        keyed_df = add_surrogate_key(
            lopsided.repartition(partitions), ["key", "id"], name="n"
        )
    sorted_rows = sorted(
        to_tuples(lopsided), key=lambda row: (-1 if row[1] is None else row[1], row[0])
    )
    assert_rows_equal(keyed_df, [(n, *row) for n, row in enumerate(sorted_rows, 1)])


@pytest.mark.parametrize("sampled", ["false", "id = 5", "key IS NULL", "true"])
def test_surrogate_key_by_counts_is_independent_of_sample(lopsided, sampled):
    keyed_df = add_surrogate_key_by_counts(
        lopsided, ["key", "id"], lopsided.filter(sampled), name="n"
    )
    sorted_rows = sorted(
        to_tuples(lopsided), key=lambda row: (-1 if row[1] is None else row[1], row[0])
    )
    assert_rows_equal(keyed_df, [(n, *row) for n, row in enumerate(sorted_rows, 1)])


def test_surrogate_key_by_counts_spreads_hot_keys_across_partitions(spark, lopsided):
    with session_settings(spark, NO_COALESCE_CONF):
        keyed_df = add_surrogate_key_by_counts(
            lopsided, ["key", "id"], lopsided, name="n"
        )
        assert get_max_partition_size(keyed_df.filter("n > 0")) < 2 * 9000 / 8


@pytest.mark.parametrize(
    "stored, first", [([], 1), ([None], 1), ([3, 40, None], 41), ([-9], -8)]
)
def test_surrogate_keys_continue_after_existing_max(spark, stored, first):
    existing_df = spark.createDataFrame(list(zip(stored)), "id bigint")
    keyed_df = add_surrogate_key_after_max(
        spark.createDataFrame(["b", "a"], "string"), ["value"], existing_df
    )
    assert_rows_equal(keyed_df, [(first, "a"), (first + 1, "b")])


@pytest.fixture
def samples():
    rng = random.Random(1)
    edge_case_values = [0.0, -0.0, 1e-300, -1e308, 1e308, 0.5, 0.5, 0.5000001, -3.0]
    return {
        "one": [4.0],
        "far apart": [1.0, 1000.0],
        "ties": [2.0] * 50 + [1.0],
        "odd": rng.choices(edge_case_values, k=41),
        "dense": [rng.gauss(0.7, 0.001) for _ in range(600)],
    }


def create_samples_df(spark, samples):
    return spark.createDataFrame(
        [(g, v) for g, values in samples.items() for v in values], ["g", "v"]
    )


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    cyclic_links = [
        (-1, -1),
        (-2, -3),
        (-3, -4),
        (-4, -2),
        *[(node, node + 1) for node in range(-40, -4)],
    ]
    expected = [(node, 300, 300 - node) for node, _ in chain] + [
        (node, None, None) for node, _ in cyclic_links
    ]
    assert_rows_equal(
        resolve_link_chains(
            spark.createDataFrame(chain + cyclic_links, ["node", "next"])
        ),
        expected,
    )


def test_connected_components_of_path_star_and_isolated_nodes(spark):
    nodes = random.Random(3).sample(range(400), 400)
    path = nodes[:250]
    star = nodes[250:390]
    isolated = nodes[390:]
    edges = [*zip(path, path[1:]), *[(max(star), leaf) for leaf in star]]
    components_df = with_connected_component(
        spark.range(400), "id", spark.createDataFrame(edges, ["a", "b"]), "root"
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(group))
            for group in [path, star, *zip(isolated)]
            for node in group
        ],
    )


@pytest.mark.parametrize("length", [0, 1, 2, 3, 7, 30, 65, 200])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(spark, length):
    rng, alphabet = random.Random(length), "AAÉ 😀"
    base = rng.choices(alphabet, k=length)

    def create_variants_df(column_name):
        texts = set()
        for _ in range(60):
            chars = list(base)
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(chars) + 1)
                chars[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.add("".join(chars))
        return spark.createDataFrame(list(zip(sorted(texts))), [column_name])

    texts_df = create_variants_df("text")
    targets_df = create_variants_df("target")
    all_pairs_df = texts_df.join(targets_df).withColumn(
        "distance", F.levenshtein("text", "target")
    )
    assert_rows_equal(
        find_fuzzy_matches(texts_df, "text", targets_df, "target"),
        all_pairs_df.filter("distance <= 2"),
    )


@pytest.mark.parametrize("opening", ["", "ENSEMBLE POUR "])
def test_hot_blocks_avoid_all_pairs_comparison(spark, opening):
    rng = random.Random(len(opening))

    def create_labels_df(column_name):
        labels = {
            opening + "".join(rng.choices("ABCD", k=rng.choice([1, 4, 5, 6, 6, 6, 7])))
            for _ in range(300)
        }
        return spark.createDataFrame(list(zip(sorted(labels))), [column_name])

    def get_top_three(pairs_df):
        sorted_pairs = sorted(
            (text, distance, target) for text, target, distance in to_tuples(pairs_df)
        )
        return [
            pair
            for i, pair in enumerate(sorted_pairs)
            if i < 3 or sorted_pairs[i - 3][0] != pair[0]
        ]

    texts_df = create_labels_df("text")
    targets_df = create_labels_df("target")
    candidate_pairs_df = generate_candidate_pairs(
        texts_df, "text", targets_df, "target", nearest=3
    ).distinct()
    assert (
        candidate_pairs_df.groupBy("_key", "text")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= HOT_BLOCK_THRESHOLD
    )
    expected_df = (
        texts_df.join(targets_df)
        .withColumn("distance", F.levenshtein("text", "target"))
        .filter("distance <= 2")
    )
    assert_rows_equal(
        find_fuzzy_matches(texts_df, "text", targets_df, "target"), expected_df
    )
    assert get_top_three(
        find_fuzzy_matches(texts_df, "text", targets_df, "target", nearest=3)
    ) == get_top_three(expected_df)


def create_similar_labels_df(spark, column_name, count):
    rng = random.Random(column_name)
    labels = {
        "ENSEMBLE POUR " + "".join(rng.choices("ABCÉ", k=rng.choice([5, 6, 6, 7])))
        for _ in range(count)
    }
    return spark.createDataFrame(list(zip(sorted(labels))), [column_name])


def test_hot_block_subkeys_are_not_shuffled(spark):
    texts_df = create_similar_labels_df(spark, "text", 20)
    targets_df = create_similar_labels_df(spark, "target", 2000)
    with stages_run(spark) as stages:
        assert find_fuzzy_matches(
            texts_df, "text", targets_df, "target", nearest=3
        ).collect()
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages) < 20 * targets_df.count()
    )


@pytest.mark.parametrize("huge", [20_000, 200], ids=["in one task", "shared out"])
def test_finds_nearest_matches_for_any_block_size(spark, monkeypatch, huge):
    monkeypatch.setattr(similarity, "HUGE_CROWD", huge)
    texts_df = create_similar_labels_df(spark, "text", 40)
    targets_df = create_similar_labels_df(spark, "target", 1500)
    targets_df = targets_df.withColumn("id", F.hash("target"))
    matches_df = (
        texts_df.join(targets_df)
        .withColumn("distance", F.levenshtein("text", "target"))
        .filter("distance <= 2")
    )
    ranked_df = matches_df.withColumn(
        "place", F.expr("rank() OVER (PARTITION BY text ORDER BY distance, target)")
    )
    assert_rows_equal(
        find_fuzzy_matches(texts_df, "text", targets_df, "target", 3),
        ranked_df.filter("place <= 3").drop("place"),
    )
