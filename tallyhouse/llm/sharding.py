"""Uniform random shuffle into shards of exact sizes (Gustedt, 2003).

Rows are hashed into blocks. A communication matrix, which holds the number of rows each block sends
to each shard, is sampled from the distribution induced by a uniform permutation. Each block is then
permuted and split by those counts, the rows are exchanged, and each shard is permuted again.

The matrix size is capped, so with many shards one column per shard would force a few huge blocks.
In that case adjacent shards share a column. Such a *bundle* is permuted as a whole and then split
into its shards, which preserves uniformity.

All randomness is derived from the seed and the data, so task retries are deterministic.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import INT_MAX
from tallyhouse.llm.expressions import nested_literal
from tallyhouse.operators.columns import column
from tallyhouse.runtime import get_shuffle_partitions

# Maximum number of cells in the communication matrix and the slot offsets, both of which are broadcast.
MAX_MATRIX_CELLS = 1 << 20
MAX_BUNDLES = 16
_BLOCK_ROWS = 100_000
_RANDOM_SKEW_ALLOWANCE = 50
_NEGLIGIBLE_PROBABILITY = 1e-18


@dataclass(frozen=True)
class ShardLayout:
    """Shard boundaries in the global shuffled order, and the number of blocks and bundles to use."""

    rows: int
    shards: int
    min_blocks: int

    @property
    def bundles(self) -> int:
        return min(self.shards, MAX_BUNDLES)

    @property
    def blocks(self) -> int:
        return min(
            max(self.min_blocks, self.rows // _BLOCK_ROWS),
            MAX_MATRIX_CELLS // self.bundles,
        )

    def bundle_offsets(self) -> list[int]:
        """Return the start offset of each bundle, followed by the end offset of the last one."""
        base_size, remainder = divmod(self.rows, self.shards)
        first_shards = (
            self.shards * bundle // self.bundles for bundle in range(self.bundles + 1)
        )
        return [shard * base_size + min(shard, remainder) for shard in first_shards]

    def shard_and_slot(self, position_col: str) -> tuple[Column, Column]:
        """Map a zero-based global position to its shard and its slot within that shard."""
        base_size, remainder = divmod(self.rows, self.shards)
        shard = F.when(
            F.col(position_col) < remainder * (base_size + 1),
            F.expr(f"{position_col} div {base_size + 1}"),
        )
        shard = shard.otherwise(
            F.expr(f"({position_col} - {remainder}) div {max(base_size, 1)}")
        )
        return shard.cast("int"), F.col(position_col) - shard * base_size - F.least(
            shard, F.lit(remainder)
        )


def sample_hypergeometric(
    rng: random.Random, n_good: int, n_bad: int, n_draws: int
) -> int:
    """Sample the number of good items in `n_draws` draws without replacement, for any population size."""
    mode = (n_draws + 1) * (n_good + 1) // (n_good + n_bad + 2)
    weights = {mode: 1.0}

    def pmf_ratio(k: int) -> float:
        return (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))

    high = low = mode
    while high < min(n_good, n_draws) and weights[high] > _NEGLIGIBLE_PROBABILITY:
        weights[high + 1], high = weights[high] * pmf_ratio(high), high + 1
    while low > max(0, n_draws - n_bad) and weights[low] > _NEGLIGIBLE_PROBABILITY:
        weights[low - 1], low = weights[low] / pmf_ratio(low - 1), low - 1
    return rng.choices(list(weights), list(weights.values()))[0]


def sample_communication_matrix(
    row_sums: Sequence[int], column_sums: Sequence[int], seed: int
) -> list[list[int]]:
    """Sample a matrix of block-to-shard counts with the given row and column sums."""
    rng = random.Random(seed)
    capacities = list(column_sums)
    matrix = []
    for unassigned in row_sums:
        row, remaining_capacity = [], sum(capacities)
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            row.append(
                sample_hypergeometric(rng, capacity, remaining_capacity, unassigned)
            )
            capacities[shard], unassigned = capacity - row[-1], unassigned - row[-1]
        matrix.append(row)
    return matrix


def _assign_blocks(
    df: DataFrame, key_col: str, num_blocks: int, seed: int
) -> tuple[DataFrame, list[int]]:
    """Assign each `row` a `block` and a random sort key `order`, and also return the block sizes.

    The key is hashed first, because counting then reads only that column. If null or duplicate
    keys skew the block sizes, the whole row is hashed instead.
    """
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    for hash_input in (column(key_col), row_hash):
        assigned_df = df.select(
            F.struct("*").alias("row"),
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit("block"), hash_input), F.lit(num_blocks)
            )
            .cast("int")
            .alias("block"),
            F.xxhash64(F.lit(seed), F.lit("order"), hash_input).alias("order"),
            row_hash.alias("content"),
        )
        counts = dict(assigned_df.groupBy("block").count().collect())
        block_sizes = [counts.get(block, 0) for block in range(num_blocks)]
        if (
            max(block_sizes)
            <= 2 * sum(block_sizes) / num_blocks + _RANDOM_SKEW_ALLOWANCE
        ):
            break
    return assigned_df, block_sizes


def _compute_rank_boundaries(
    spark: SparkSession, block_sizes: Sequence[int], offsets: Sequence[int], seed: int
) -> DataFrame:
    """Return each `block` with its cumulative matrix row as `cuts`: the last rank sent to each bundle."""
    matrix = sample_communication_matrix(
        block_sizes, [end - start for start, end in pairwise(offsets)], seed
    )
    boundaries = nested_literal(
        [list(accumulate(row)) for row in matrix], "array<array<int>>"
    )
    return spark.range(0, 1, 1, 1).select(
        F.posexplode(boundaries).alias("block", "cuts")
    )


def _destination_columns(num_pieces: int, seed: int) -> list[Column]:
    """Map a row's `block` and `rank` to its destination. Bundles are permuted in random partitions (pieces)."""
    random_key = F.xxhash64(F.lit(seed), "block", "rank")
    bundle = F.size(F.filter("cuts", lambda boundary: boundary < F.col("rank")))
    return [
        bundle.alias("bundle"),
        F.pmod(random_key, F.lit(num_pieces)).alias("piece"),
        random_key.alias("draw"),
    ]


def _compute_piece_offsets(
    boundaries_df: DataFrame, destination_cols: list[Column], offsets: Sequence[int]
) -> DataFrame:
    """Compute each piece's start offset (`before`) in the shuffled order, using only the matrix."""
    nonempty_df = boundaries_df.filter("element_at(cuts, -1) > 0").repartition(
        get_shuffle_partitions(boundaries_df.sparkSession), "block"
    )
    ranks_df = nonempty_df.withColumn(
        "rank", F.expr("explode(sequence(1, element_at(cuts, -1)))")
    )
    offset_in_bundle = F.sum("count").over(
        Window.partitionBy("bundle").orderBy("piece")
    ) - F.col("count")
    piece_offset = (
        nested_literal(offsets, "array<bigint>")[F.col("bundle")] + offset_in_bundle
    )
    counts_df = ranks_df.select(*destination_cols).groupBy("bundle", "piece").count()
    return counts_df.select("bundle", "piece", piece_offset.alias("before"))


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    key_col: str = "doc_id",
    seed: int = 0,
    min_blocks: int = 1024,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both zero-based and contiguous.

    Shard sizes differ by at most one, with the larger shards first. The result depends on the seed
    and `key_col`, not on the input partitioning; duplicate texts are shuffled like any other rows.
    Tasks sort only blocks and pieces, which stay small regardless of the number of shards.

    Rows with null or duplicate keys are shuffled too, with ties broken by their other columns.
    Text content is unrestricted. Existing `shard` or `slot` columns are overwritten, and empty
    input gives empty output. The input is read more than once and must be deterministic.
    """
    if not 1 <= shards <= INT_MAX:
        raise ValueError(f"shards must lie between 1 and {INT_MAX}")
    layout = ShardLayout(df.count(), shards, min_blocks)
    assigned_df, block_sizes = _assign_blocks(df, key_col, layout.blocks, seed)
    offsets = layout.bundle_offsets()
    destination_cols = _destination_columns(
        math.ceil(layout.blocks / layout.bundles), seed
    )
    boundaries_df = _compute_rank_boundaries(
        df.sparkSession, block_sizes, offsets, seed
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy("block").orderBy("order", "content")
    )
    rank_in_piece = F.row_number().over(
        Window.partitionBy("bundle", "piece").orderBy("draw", "block", "rank")
    )
    shard, slot = layout.shard_and_slot("position")
    return (
        assigned_df.withColumn("rank", rank_in_block)
        .join(F.broadcast(boundaries_df), "block")
        .select("row", "block", "rank", *destination_cols)
        .withColumn("place", rank_in_piece)
        .join(
            F.broadcast(
                _compute_piece_offsets(boundaries_df, destination_cols, offsets)
            ),
            ["bundle", "piece"],
        )
        .withColumn("position", F.expr("before + place - 1"))
        .select(
            F.col("row").withField("shard", shard).withField("slot", slot).alias("row")
        )
        .select("row.*")
    )


def write_shards(
    sharded_df: DataFrame, output_path: str, file_rows: int = _BLOCK_ROWS
) -> None:
    """Write Parquet to the new directory `output_path`, with one file per `shard=S/part=P`, sorted by slot."""
    parts_df = sharded_df.withColumn("part", F.expr(f"slot div {file_rows}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_path)
