from __future__ import annotations

import math
import random
import statistics
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    MAX_MATRIX_CELLS,
    ShardLayout,
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, read_parquet_rows


def expected_shard_positions(num_rows, num_shards):
    return [(index % num_shards, index // num_shards) for index in range(num_rows)]


def test_query_assigns_each_document_exactly_once(spark, medium):
    sharded = queries.sharding(spark, medium).toArrow()
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_parquet_rows(medium, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in texts
    ]
    assert_rows_equal(sharded.drop_columns(["shard", "slot"]), expected)
    assert_rows_equal(
        sharded.select(["shard", "slot"]), expected_shard_positions(len(texts), 8)
    )


def test_checksums_are_computed_after_shuffle(spark, small, monkeypatch):
    def shuffle_and_append_marker(df, shards):
        return shuffle_into_shards(df, shards).withColumn(
            "text", F.concat("text", F.lit("!"))
        )

    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle_and_append_marker)
    texts = [
        (doc_id, f"{text}!".encode())
        for doc_id, text in read_parquet_rows(small, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in texts]
    assert_rows_equal(
        queries.sharding(spark, small).select("doc_id", "size", "text_crc32"), expected
    )


def test_samples_follow_hypergeometric_distribution():
    rng, trials = random.Random(1), 20_000
    counts = Counter(sample_hypergeometric(rng, 7, 5, 6) for _ in range(trials))
    for successes in range(7):
        probability = (
            math.comb(7, successes) * math.comb(5, 6 - successes) / math.comb(12, 6)
        )
        assert counts[successes] / trials == pytest.approx(probability, abs=0.01)
    assert sample_hypergeometric(rng, 10**12, 3 * 10**12, 10**6) == pytest.approx(
        250_000, abs=3000
    )


def test_communication_matrix_has_exact_row_and_column_sums():
    sent = [0, 17, 1, 400, 82]
    received = [167, 167, 166, 0]
    matrix = sample_communication_matrix(sent, received, seed=3)
    assert [sum(row) for row in matrix] == sent
    assert [sum(column) for column in zip(*matrix)] == received


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def get_assignments(num_partitions, seed):
        df = spark.range(0, 4000, 1, num_partitions)
        return sorted(to_tuples(shuffle_into_shards(df, 4, "id", seed, min_blocks=16)))

    baseline = get_assignments(1, seed=0)
    reseeded = get_assignments(1, seed=1)
    assert baseline == get_assignments(7, seed=0)
    ids, shards, slots = zip(*baseline)
    for a, b in (
        (ids, shards),
        (ids, slots),
        (shards, [shard for _, shard, _ in reseeded]),
    ):
        assert abs(statistics.correlation(a, b)) < 0.06


@pytest.mark.parametrize("shards", [1, 8, 65_536, 1_000_000])
def test_block_size_is_bounded_for_any_shard_count(shards):
    layout = ShardLayout(rows=40 * 10**9, shards=shards, min_blocks=1024)
    assert layout.rows / layout.blocks < 1_000_000
    assert layout.blocks * layout.bundles <= MAX_MATRIX_CELLS
    assert layout.bundle_offsets()[-1] == layout.rows


def test_shard_and_slot_supports_64_bit_positions(spark):
    layout = ShardLayout(rows=40 * 10**9 + 3, shards=1000, min_blocks=1)
    boundaries_df = spark.range(1).selectExpr(
        f"explode(array(0, 120000002, 120000003, {layout.rows - 1})) AS position"
    )
    assignments_df = boundaries_df.select(*layout.shard_and_slot("position")).toDF(
        "shard", "slot"
    )
    assert_rows_equal(
        assignments_df, [(0, 0), (2, 40_000_000), (3, 0), (999, 39_999_999)]
    )


@pytest.mark.parametrize("shards", [37, 5_000_000])
def test_bundled_shards_are_balanced_and_shuffled(spark, shards):
    sharded = shuffle_into_shards(
        spark.range(4000), shards, "id", min_blocks=64
    ).toArrow()
    assert_rows_equal(
        sharded.select(["shard", "slot"]), expected_shard_positions(4000, shards)
    )
    assert (
        abs(
            statistics.correlation(
                sharded["id"].to_pylist(), sharded["shard"].to_pylist()
            )
        )
        < 0.06
    )


def test_skewed_key_is_distributed_evenly(spark):
    sharded = shuffle_into_shards(
        spark.range(3000).selectExpr("id", "if(id < 1000, null, id) AS doc_id"), 4
    ).toArrow()
    assert_rows_equal(
        sharded.select(["shard", "slot"]), expected_shard_positions(3000, 4)
    )
    assert (
        min(
            Counter(
                shard for _, key, shard, _ in to_tuples(sharded) if key is None
            ).values()
        )
        > 200
    )


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (None, None),
        (3, "one"),
        (9, "x" * 10**6),
    ]
    sharded_df = shuffle_into_shards(create_documents_df(spark, rows), 5)
    write_shards(sharded_df, str(tmp_path / "shards"), file_rows=2)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        written_df.select("doc_id", "text", "block"), [(*row, "clash") for row in rows]
    )
    assert_rows_equal(
        written_df.select("shard", "slot"), expected_shard_positions(len(rows), 5)
    )


def test_empty_input(spark):
    assert shuffle_into_shards(create_documents_df(spark, []), 8).count() == 0
