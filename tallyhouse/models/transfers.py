"""Estimate vote transfers between election rounds using only station-level results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.votes import read_presidential_votes
from tallyhouse.operators.joins import SkewAwareLookup
from tallyhouse.plans.lines import STATION_KEY
from tallyhouse.storage.scratch import materialize

_VOTE_COLUMNS = ("tour", "candidat_id", "nb_voix")
_PRODUCTS_SCHEMA = (
    "annee int, tour_a int, id_a bigint, tour_b int, id_b bigint, product double"
)
_RATES_SCHEMA = "annee int, to_id bigint, from_id array<bigint>, rate array<double>"


def bounded_least_squares(gram: np.ndarray, moment: np.ndarray) -> np.ndarray:
    """Return the x in [0, 1] that minimises |Ax - y|, given `gram` = A'A and `moment` = A'y.

    Uses an active-set method based on Stark and Parker: free the bound variable with the steepest
    feasible descent, solve for all free variables, and stop at a bound if that solution is infeasible.
    """
    x = np.zeros(len(moment))
    is_free = np.zeros(len(moment), dtype=bool)
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    scaled_gram = gram / np.outer(scale, scale)
    tolerance = 1e-12 * np.abs(moment / scale).max()
    for _ in range(20 * len(x)):
        neg_gradient = (moment - gram @ x) / scale
        kkt_violation = np.where(
            is_free, 0, np.where(x == 0, neg_gradient, -neg_gradient)
        )
        if kkt_violation.max() <= tolerance:
            break
        is_free[kkt_violation.argmax()] = True
        while is_free.any():
            neg_gradient = (moment - gram @ x) / scale
            step = np.zeros(len(x))
            step[is_free] = (
                np.linalg.lstsq(
                    scaled_gram[np.ix_(is_free, is_free)], neg_gradient[is_free]
                )[0]
                / scale[is_free]
            )
            step_limits = np.divide(
                (step > 0) - x, step, out=np.full(len(x), np.inf), where=step != 0
            )
            blocking_index = step_limits.argmin()
            x = np.clip(x + min(step_limits[blocking_index], 1) * step, 0, 1)
            if step_limits[blocking_index] >= 1:
                break
            x[blocking_index], is_free[blocking_index] = step[blocking_index] > 0, False
    return x


def _compute_partial_products(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Yield a partial Gram matrix of votes per batch and year, indexed by (round, candidate)."""
    for batch in batches:
        for year, stations in batch.groupby("annee"):
            row_indices = np.repeat(np.arange(len(stations)), stations["tour"].map(len))
            rounds, candidate_ids, votes = (
                np.concatenate(stations[name].values) for name in _VOTE_COLUMNS
            )
            column_indices, keys = pd.MultiIndex.from_arrays(
                [rounds, candidate_ids]
            ).factorize()
            matrix = np.zeros((len(stations), len(keys)))
            np.add.at(matrix, (row_indices, column_indices), votes)
            keys = np.array(list(keys))
            products = matrix.T @ matrix
            # Always keep the diagonal so that candidates with zero votes still get rates.
            a, b = np.nonzero(products + np.eye(len(keys)))
            output_columns = [
                np.full(len(a), year),
                *keys[a].T,
                *keys[b].T,
                products[a, b],
            ]
            yield pd.DataFrame(dict(enumerate(output_columns)))


def _solve_year(sums: pd.DataFrame) -> pd.DataFrame:
    """Return one row per finalist with the transfer rates from all first-round candidates."""
    products = sums.pivot(
        index=["tour_a", "id_a"], columns=["tour_b", "id_b"], values="product"
    ).fillna(0)
    first_round, second_round = (
        [key for key in products.index if key[0] == round_no] for round_no in (1, 2)
    )
    gram = products.loc[first_round, first_round].to_numpy()
    from_ids = [candidate_id for _, candidate_id in first_round]
    rates = [
        bounded_least_squares(gram, products.loc[first_round, key].to_numpy())
        for key in second_round
    ]
    return pd.DataFrame(
        [
            (sums["annee"].iat[0], to_id, from_ids, rate)
            for (_, to_id), rate in zip(second_round, rates)
        ]
    )


def _residual() -> Column:
    """Return a station's actual minus predicted votes for `to_id`."""
    rates = F.map_from_arrays("from_id", "rate")

    def accumulate(acc: Column, cell: Column) -> Column:
        is_finalist = (cell["candidat_id"] == F.col("to_id")).cast("double")
        weight = F.when(cell["tour"] == 1, -rates[cell["candidat_id"]]).otherwise(
            is_finalist
        )
        return acc + weight * cell["nb_voix"]

    return F.aggregate("cells", F.lit(0.0), accumulate)


def estimate_transfer_rates(votes: DataFrame) -> DataFrame:
    """Fit the rates in [0, 1] that best predict each finalist's station votes from the first round.

    Each task reduces its stations to a Gram matrix with one row and column per (round, candidate).
    The solver receives only their sum, whose size is independent of the number of stations. RMSE is
    computed from station residuals, since deriving a small error from the sums would lose precision.
    """
    stations = materialize(
        votes.where("tour IN (1, 2)")
        .groupBy("annee", *STATION_KEY)
        .agg(F.collect_list(F.struct(*_VOTE_COLUMNS)).alias("cells"))
        .where("array_contains(cells.tour, 1) AND array_contains(cells.tour, 2)")
        .drop(*STATION_KEY)
    )
    rates = (
        stations.select("annee", *[f"cells.{name}" for name in _VOTE_COLUMNS])
        .mapInPandas(_compute_partial_products, _PRODUCTS_SCHEMA)
        .groupBy("annee", "tour_a", "id_a", "tour_b", "id_b")
        .agg(F.sum("product").alias("product"))
        .groupBy("annee")
        .applyInPandas(_solve_year, _RATES_SCHEMA)
    )
    rate_lookup = SkewAwareLookup(rates, ["annee"])
    errors = (
        rate_lookup.join(stations)
        .groupBy("annee", "to_id")
        .agg(
            F.count("*").alias("n_stations"),
            F.sqrt(F.avg(_residual() ** 2)).alias("rmse"),
        )
    )
    pairs = rate_lookup.table.select(
        "annee", "to_id", F.inline(F.arrays_zip("from_id", "rate"))
    )
    return pairs.join(errors, ["annee", "to_id"]).select(
        "annee", "to_id", "from_id", "n_stations", "rate", "rmse"
    )


def vote_transfer_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the share of each first-round candidate's voters that went to each presidential finalist."""
    return estimate_transfer_rates(read_presidential_votes(spark, source))
