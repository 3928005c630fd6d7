"""An inverted index with block-max WAND search (Ding and Suel, 2011), vectorized across queries.

Blocks are item id ranges, aligned across all posting lists (Dimopoulos et al., 2013).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import concat_ranges, run_offsets

# Upper bounds and scores are summed in different orders, so allow for floating-point rounding error.
_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and item, with one entry for each non-empty (term, block) pair."""

    terms: np.ndarray
    term_max: np.ndarray
    # Each key is term index * `blocks` + block index. The array ends with a sentinel key.
    entry_keys: np.ndarray
    entry_max: np.ndarray
    entry_offsets: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_items: int
    blocks: int

    @classmethod
    def of(
        cls, terms: np.ndarray, items: np.ndarray, weights: np.ndarray, block_items: int
    ) -> BlockMaxIndex:
        """Build an index from one or more postings. Item ids are zero-based."""
        order = np.lexsort((items, terms))
        unique_terms, term_ids = np.unique(terms[order], return_inverse=True)
        items, weights, num_blocks = (
            items[order],
            weights[order],
            int(items.max()) // block_items + 1,
        )
        keys = term_ids * num_blocks + items // block_items
        entry_offsets = run_offsets(keys)
        return cls(
            terms=unique_terms,
            term_max=np.maximum.reduceat(weights, run_offsets(term_ids)[:-1]),
            entry_keys=np.append(
                keys[entry_offsets[:-1]], len(unique_terms) * num_blocks
            ),
            entry_max=np.maximum.reduceat(weights, entry_offsets[:-1]),
            entry_offsets=entry_offsets,
            items=items,
            weights=weights,
            block_items=block_items,
            blocks=num_blocks,
        )

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, block: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return the first block where each cursor's query can reach `min_score`.

        Cursors must be sorted by query and block.
        """
        query_offsets = run_offsets(query)
        cumulative_bounds = np.concatenate([[0], np.cumsum(self.term_max[term])])
        pivot = np.maximum(
            np.searchsorted(
                cumulative_bounds, cumulative_bounds[query_offsets[:-1]] + min_score
            )
            - 1,
            query_offsets[:-1],
        )
        return np.repeat(
            np.where(
                pivot < query_offsets[1:], np.append(block, 0)[pivot], self.blocks
            ),
            np.diff(query_offsets),
        )

    def _scores(
        self, query: np.ndarray, entry: np.ndarray, num_queries: int
    ) -> np.ndarray:
        """Return, per query, the score of each item in the block that its entries point to."""
        starts = self.entry_offsets[entry]
        sizes = self.entry_offsets[entry + 1] - starts
        postings = concat_ranges(starts, sizes)
        base_offsets = (query - self.entry_keys[entry] % self.blocks) * self.block_items
        flat_idx = np.repeat(base_offsets, sizes) + self.items[postings]
        return np.bincount(
            flat_idx, self.weights[postings], num_queries * self.block_items
        ).reshape(num_queries, -1)

    def search(
        self, query: np.ndarray, term: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return every (query, item, score) with score >= `threshold`, given distinct (query, term) id pairs.

        Each iteration processes one block per query. Per-term upper bounds determine a pivot block
        before which no item can qualify, and the cursors skip to it. The pivot block is scored only
        if its block-max upper bound also reaches the threshold.
        """
        results = [(query[:0], query[:0], np.zeros(0))]
        num_queries = int(query.max(initial=0)) + 1
        min_score = threshold - _FLOAT_TOLERANCE
        entry = np.searchsorted(
            self.entry_keys, np.arange(len(self.terms)) * self.blocks
        )[term]
        while len(entry):
            block = self.entry_keys[entry] - term * self.blocks
            order = np.argsort(query * self.blocks + block, kind="stable")
            query = query[order]
            term = term[order]
            entry = entry[order]
            block = block[order]
            pivot = self._pivots(query, term, block, min_score)
            pivot_keys = term * self.blocks + pivot
            is_before_pivot = block < pivot
            entry[is_before_pivot] = np.searchsorted(
                self.entry_keys, pivot_keys[is_before_pivot]
            )
            at_pivot = np.flatnonzero(
                (self.entry_keys[entry] == pivot_keys) & (pivot < self.blocks)
            )

            is_candidate = (
                np.bincount(
                    query[at_pivot], self.entry_max[entry[at_pivot]], num_queries
                )
                >= min_score
            )
            to_score = at_pivot[is_candidate[query[at_pivot]]]
            scores = self._scores(query[to_score], entry[to_score], num_queries)
            hit_query, hit_offset = np.nonzero(scores >= threshold)
            results.append(
                (
                    hit_query,
                    pivot[np.searchsorted(query, hit_query)] * self.block_items
                    + hit_offset,
                    scores[hit_query, hit_offset],
                )
            )

            entry[at_pivot] += 1
            is_active = self.entry_keys[entry] < (term + 1) * self.blocks
            query = query[is_active]
            term = term[is_active]
            entry = entry[is_active]
        return tuple(np.concatenate(parts) for parts in zip(*results))
