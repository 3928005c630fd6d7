"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

# Three symbol ranks must fit into one 64-bit sort key.
MAX_SYMBOLS = 3_000_000


def _sort_sample_suffixes(text: np.ndarray, size: int, base: int) -> np.ndarray:
    """Return the positions not divisible by three, sorted by their suffixes."""
    # Where needed, a sentinel position past the end separates the mod-1 half from the mod-2 half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = (text[sample] * base + text[sample + 1]) * base + text[sample + 2]
    order = np.argsort(triples)
    triple_ranks = np.empty_like(sample)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    return sample[
        (
            order
            if triple_ranks[order[-1]] == len(sample)
            else build_suffix_array(triple_ranks)
        )
    ]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols must be small positive integers."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"Cannot sort more than {MAX_SYMBOLS} suffixes at once")
    if size < 3:
        return np.array(
            sorted(range(size), key=lambda start: symbols[start:].tolist()), np.int64
        )
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = int(text.max()) + 1

    sample = _sort_sample_suffixes(text, size, base)
    sample = sample[sample < size]
    num_ranks = len(sample) + 1
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, num_ranks)

    def pair_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] * num_ranks + rank[positions + 1]

    def triple_key(positions: np.ndarray) -> np.ndarray:
        return (text[positions] * base + text[positions + 1]) * num_ranks + rank[
            positions + 2
        ]

    # Advancing a non-sample and a sample suffix by one or two symbols gives two already ranked suffixes.
    non_sample = np.arange(0, size, 3)
    non_sample = non_sample[np.argsort(pair_key(non_sample))]
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + np.searchsorted(pair_key(sample[is_mod1]), pair_key(non_sample))
        + np.searchsorted(triple_key(sample[~is_mod1]), triple_key(non_sample))
    )
    merged = np.full(size, -1)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def covering_shifts(length: int) -> list[int]:
    """Return the offsets of eight-byte reads that cover exactly `length` bytes. Requires `length` >= 8."""
    return [*range(0, length - 8, 8), length - 8]


def same_prefix_as_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first `length` bytes match those of the previous entry."""
    words = uint64_windows(data)
    matching_idx = np.arange(1, len(suffixes))
    for shift in covering_shifts(length):
        matching_idx = matching_idx[
            words[suffixes[matching_idx] + shift]
            == words[suffixes[matching_idx - 1] + shift]
        ]
    is_match = np.zeros(len(suffixes), bool)
    is_match[matching_idx] = True
    return is_match
