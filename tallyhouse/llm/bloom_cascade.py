"""A cascade of Bloom filters that is exact on a known universe of keys (Larisch et al., 2017).

The first level holds the member keys. The second holds the first level's false positives from the
rest of the universe, the third holds the member keys that pass the second, and so on until a
level has no false positives. A key is a member if it passes an odd number of consecutive levels,
starting from the first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import nested_literal
from tallyhouse.llm.workspace import workspace


class CascadeTooLargeError(ValueError):
    """Raised when the filters would exceed the size limit."""


def _bit_positions(key: Column, depth: int, num_hashes: int, words: int) -> Column:
    # Seed the hash with the level instead of appending it, so two keys do not collide at every level.
    return F.transform(
        F.sequence(F.lit(1), F.lit(num_hashes)),
        lambda hash_index: F.pmod(
            F.xxhash64(F.lit(depth), hash_index, key), F.lit(64 * words)
        ),
    )


@dataclass(frozen=True)
class BloomFilter:
    depth: int
    probes: int
    words: list[int]

    def passes(self, key: Column) -> Column:
        words = nested_literal(self.words, "array<bigint>")
        return F.forall(
            _bit_positions(key, self.depth, self.probes, len(self.words)),
            lambda bit: F.bit_get(words[F.shiftright(bit, 6)], (bit % 64).cast("int"))
            == 1,
        )


@dataclass(frozen=True)
class BloomCascade:
    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Test membership without a join. False positives occur only for keys outside the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member


def estimate_filter_bytes(num_keys: int, rate: float) -> int:
    """Estimate the size in bytes of a filter with `num_keys` keys and false positive rate `rate`."""
    return math.ceil(num_keys * -math.log2(rate) / math.log(2) / 8)


def build_bloom_filter(
    keys_df: DataFrame, num_keys: int, size_bytes: int, depth: int = 0
) -> BloomFilter:
    """Build a filter of `size_bytes` bytes from the `num_keys` values in the `key` column."""
    num_words = max(math.ceil(size_bytes / 8), 1)
    num_hashes = max(round(8 * size_bytes * math.log(2) / max(num_keys, 1)), 1)
    bits_df = keys_df.select(
        F.explode(_bit_positions(F.col("key"), depth, num_hashes, num_words)).alias(
            "bit"
        )
    )
    words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    words_by_index = dict(words_df.collect())
    return BloomFilter(
        depth, num_hashes, [words_by_index.get(i, 0) for i in range(num_words)]
    )


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, max_bytes: int, rate: float = 1 / 64
) -> BloomCascade:
    """Build a cascade from two DataFrames with a `key` column. Nulls and duplicates are ignored.

    `rate` is the false positive rate per level. The first level lowers it until it has about as
    many false positives as keys, so the size scales with the member set rather than the universe.
    Raises `CascadeTooLargeError` before collecting more than `max_bytes`.
    """
    universe_df = universe_df.select("key").dropna()
    with workspace(members_df.sparkSession) as materialize:
        included_df, excluded_df, levels = (
            materialize(members_df.select("key").dropna().distinct()),
            universe_df,
            [],
        )
        while num_keys := included_df.count():
            size_bytes = estimate_filter_bytes(
                num_keys,
                rate if levels else min(rate, num_keys / max(universe_df.count(), 1)),
            )
            if size_bytes > max_bytes:
                raise CascadeTooLargeError(
                    f"Level {len(levels)} needs {size_bytes} bytes, and {max_bytes} are left"
                )
            level = build_bloom_filter(included_df, num_keys, size_bytes, len(levels))
            false_positives_df = excluded_df.filter(level.passes(F.col("key")))
            if not levels:
                false_positives_df = false_positives_df.distinct().join(
                    included_df, "key", "left_anti"
                )
            included_df, excluded_df = materialize(false_positives_df), included_df
            levels.append(level)
            max_bytes -= size_bytes
    return BloomCascade(levels)
