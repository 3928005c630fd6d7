"""Interpolated Kneser-Ney models of characters, stored in sorted arrays of hashes.

A gram is `ORDER` symbols of 16 bits in one number, with the predicted symbol in the lowest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.workspace import Materializer

NGRAM_ORDER = 4
SYMBOL_BITS = 16


def _suffixes(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64(2 ** (SYMBOL_BITS * order) - 1)


def _contexts(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(SYMBOL_BITS)


@dataclass(frozen=True)
class HashLookup:
    """Numbers looked up by binary search for the hash of their key."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> HashLookup:
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default)
        places = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[places] == hashes, self.values[places], default)


@dataclass(frozen=True)
class Level:
    """For one order, each gram's discounted share, and what each context leaves to the order below."""

    shares: HashLookup
    leftovers: HashLookup


def _estimate_discount(once: int | Column, twice: int | Column) -> float | Column:
    """What each count gives up to the order below, from the numbers of grams seen `once` and `twice`."""
    return (once + 1) / (once + 2 * twice + 3)


def fit_levels(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """A model, lowest order first, from the counts of one or more distinct grams."""
    levels = []
    for order in range(NGRAM_ORDER, 0, -1):
        contexts, context, followers = np.unique(
            _contexts(grams), return_inverse=True, return_counts=True
        )
        totals = np.bincount(context, counts)
        discount = _estimate_discount((counts == 1).sum(), (counts == 2).sum())
        shares = (counts - discount) / totals[context]
        leftovers = discount * followers / totals
        levels.append(
            Level(HashLookup.of(grams, shares), HashLookup.of(contexts, leftovers))
        )
        # A shorter gram counts once for each different symbol that it follows.
        grams, counts = np.unique(_suffixes(grams, order - 1), return_counts=True)
    return levels[::-1]


def fit_model_entries(
    counts: DataFrame, model: list[str], stash: Materializer
) -> DataFrame:
    """The numbers of `fit_levels` as (`model`, part, key, value) rows, for any number of grams.

    `counts` has the `model` columns, `gram` and a positive `count`. `part` is the order for the share
    of a gram, and minus the order for the leftover of a context.
    """
    parts = []
    count = F.col("count")
    context = F.shiftrightunsigned("gram", SYMBOL_BITS)
    for order in range(NGRAM_ORDER, 0, -1):
        discount = _estimate_discount(
            F.count_if(count == 1), F.count_if(count == 2)
        ).alias("discount")
        grams = counts.withColumn("context", context)
        totals = grams.groupBy(*model, "context").agg(
            F.sum(count).alias("total"), F.count("*").alias("followers")
        )
        contexts = totals.join(F.broadcast(counts.groupBy(*model).agg(discount)), model)
        shares = grams.join(contexts, [*model, "context"])
        parts += [
            shares.selectExpr(
                *model,
                f"{order} AS part",
                "gram AS key",
                "float((count - discount) / total) AS value",
            ),
            contexts.selectExpr(
                *model, f"{-order}", "context", "float(discount * followers / total)"
            ),
        ]
        if order > 1:
            suffix = (
                F.col("gram")
                .bitwiseAND(2 ** (SYMBOL_BITS * (order - 1)) - 1)
                .alias("gram")
            )
            counts = stash(counts.groupBy(*model, suffix).count())
    return reduce(DataFrame.union, parts)


def iter_required_entries(grams: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part of `fit_entries`, with the distinct keys that `surprisals` looks up in it for these grams."""
    for order in range(NGRAM_ORDER, 0, -1):
        grams = np.unique(_suffixes(grams, order))
        yield order, grams.view(np.int64)
        yield -order, np.unique(_contexts(grams)).view(np.int64)


def levels_from_entries(entries: pa.Table) -> list[Level]:
    """A model from some or all of its rows in `fit_entries`."""

    def numbers(part: int) -> HashLookup:
        rows = entries.filter(pc.field("part") == part)
        return HashLookup.of(
            rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy()
        )

    return [
        Level(numbers(order), numbers(-order)) for order in range(1, NGRAM_ORDER + 1)
    ]


def compute_surprisals(models: list[list[Level]], grams: np.ndarray) -> np.ndarray:
    """Per model and gram, the bits that the last symbol costs after the others."""
    chances = np.full((len(models), len(grams)), 2.0**-SYMBOL_BITS)
    for order in range(1, NGRAM_ORDER + 1):
        suffixes = _suffixes(grams, order)
        whole, gram = np.unique(mix64(suffixes), return_inverse=True)
        before, context = np.unique(mix64(_contexts(suffixes)), return_inverse=True)
        for chance, levels in zip(chances, models):
            chance *= levels[order - 1].leftovers.get(before, 1.0)[context]
            chance += levels[order - 1].shares.get(whole, 0.0)[gram]
    return -np.log2(chances)
