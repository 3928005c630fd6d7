"""Prefix filtering with token combinations for set similarity joins (Wang et al., 2016).

The tokens of every set are sorted in one global order, rarest first, and partitioned into groups.
A group of class k is indexed by all its k-token combinations: rare tokens individually, frequent
ones in pairs or triples, which are far more selective. A group of n tokens still shares a
combination unless more than n - k of them are missing from the other set, so its *coverage* is
n - k + 1. A prefix is extended until its coverage exceeds the number of tokens a similar set can
be missing. Two similar sets are then guaranteed to share a combination.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)


@dataclass(frozen=True)
class TokenSets:
    """A batch of token sets. `sizes` counts all tokens; `tokens` holds only those shared with another set, in order."""

    sizes: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    classes: np.ndarray


def assign_token_classes(
    doc_frequencies: np.ndarray, frequent_from: Sequence[int]
) -> np.ndarray:
    """Return each token's class k (its combination size) based on its document frequency."""
    return 1 + np.searchsorted(frequent_from, doc_frequencies, "right")


def _size_tier(sizes: np.ndarray) -> np.ndarray:
    """Round sizes down to a power of two."""
    return np.int64(1) << (np.frexp(sizes)[1] - 1)


def _hash_combinations(
    tokens: np.ndarray, ranks: np.ndarray, last_indices: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Hash every combination of a token at `last_indices` with k - 1 earlier tokens in its group.

    Returns the hashes and the index of each combination's last token.
    """
    hashes = mix64(tokens[last_indices])
    first_indices = last_indices
    for _ in range(k - 1):
        num_choices = ranks[first_indices]
        last_indices = np.repeat(last_indices, num_choices)
        first_indices = concat_ranges(first_indices - num_choices, num_choices)
        hashes = mix64(np.repeat(hashes, num_choices) + tokens[first_indices])
    return hashes, last_indices


def _generate_tier_signatures(
    sets: TokenSets,
    tiers: np.ndarray,
    is_active: np.ndarray,
    percent: int,
    top_class: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield signatures for the active sets, partitioning each set's tokens into groups according to its tier."""
    set_ids = offsets_to_segment_ids(sets.offsets)
    # More groups mean fewer combinations, but the first k - 1 tokens of each group add no coverage. Use the
    # most groups that leave the tier's smallest set enough coverage. With zero, tokens are indexed individually.
    num_groups = ((-(-percent * tiers // 100) - 1) // max(sum(range(top_class)), 1))[
        set_ids
    ]
    k = np.where(num_groups > 0, sets.classes, 1)
    bucket = np.where(
        k > 1, (sets.tokens >> np.uint64(33)).astype(np.int64) * num_groups >> 31, 0
    )
    group_keys = (set_ids * (top_class + 1) + k) << 31 | bucket

    order = np.argsort(group_keys, kind="stable")
    group_sizes = np.diff(run_offsets(group_keys[order]))
    ranks = concat_ranges(np.zeros_like(group_sizes), group_sizes)
    adds_coverage = np.empty(len(order), bool)
    adds_coverage[order] = ranks >= k[order] - 1

    # A signature is only needed for candidates with no earlier match, so the preceding coverage bounds the overlap.
    coverage = sizes_to_offsets(adds_coverage)
    max_overlap = np.diff(sets.offsets)[set_ids] - (
        coverage[:-1] - coverage[sets.offsets[set_ids]]
    )
    in_prefix = (
        adds_coverage
        & is_active[set_ids]
        & (100 * max_overlap >= percent * sets.sizes[set_ids])
    )
    for combination_size in range(1, top_class + 1):
        end_indices = np.flatnonzero((in_prefix & (k == combination_size))[order])
        hashes, last_indices = _hash_combinations(
            sets.tokens[order], ranks, end_indices, combination_size
        )
        signature_set_ids = set_ids[order[last_indices]]
        yield mix64(
            hashes + tiers[signature_set_ids].astype(np.uint64)
        ), signature_set_ids, max_overlap[order[last_indices]]


def generate_signatures(
    sets: TokenSets, percent: int, top_class: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (signatures, set_ids, max_overlap, in_index_prefix) arrays for a Jaccard threshold of `percent`.

    Two similar sets share a signature that is in the smaller set's index prefix and whose `max_overlap`
    is at least the required overlap in both sets. Both must be partitioned the same way, so a pair is
    matched in the smaller set's tier; each set also emits signatures for the lower tiers that could
    contain a similar set.
    """
    own_tiers = _size_tier(sets.sizes)
    min_tiers = _size_tier(-(-percent * sets.sizes // 100))
    tiers = own_tiers
    while (is_active := tiers >= min_tiers).any():
        for signatures, set_ids, max_overlap in _generate_tier_signatures(
            sets, tiers, is_active, percent, top_class
        ):
            # The index prefix only has to match sets of equal or larger size, so use the equal-size overlap bound.
            in_index_prefix = (tiers == own_tiers)[set_ids] & (
                (100 + percent) * max_overlap >= 2 * percent * sets.sizes[set_ids]
            )
            yield signatures, set_ids, max_overlap, in_index_prefix
        tiers = tiers // 2
