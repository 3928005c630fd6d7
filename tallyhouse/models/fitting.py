"""Linear models from sufficient statistics: Spark aggregates a small matrix and NumPy solves it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.storage.store import TableStore

_log = logging.getLogger(__name__)

EVALUATION_TABLE = "evaluation"

# A correlation matrix with an eigenvalue below this is treated as numerically singular.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least-squares fit. If it is not unique, `slopes` come from the minimum-norm solution."""

    intercept: float
    slopes: list[float]
    r_squared: float | None
    is_unique: bool


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a set of columns."""

    n: int
    means: np.ndarray
    covariance: np.ndarray

    def regress_last(self) -> LeastSquaresFit:
        """Regress the last column on the others, standardising them so the fit is scale-invariant."""
        stddev = np.sqrt(np.diag(self.covariance)[:-1])
        stddev[stddev == 0] = 1
        correlation = self.covariance[:-1, :-1] / np.outer(stddev, stddev)
        cov_xy = self.covariance[:-1, -1]
        var_y = self.covariance[-1, -1]
        scaled_slopes, _, rank, _ = np.linalg.lstsq(
            correlation, cov_xy / stddev, rcond=_SINGULARITY_TOLERANCE
        )
        slopes = scaled_slopes / stddev
        return LeastSquaresFit(
            intercept=float(self.means[-1] - slopes @ self.means[:-1]),
            slopes=slopes.tolist(),
            r_squared=float(slopes @ cov_xy / var_y) if var_y else None,
            is_unique=bool(rank == len(slopes)),
        )


def compute_moments(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> dict[Any, Moments]:
    """Return the moments of null-free `columns`, keyed by low-cardinality `by`, or by None if ungrouped."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    group_stats = df.groupBy(F.col(by) if by else F.lit(None).cast("int")).agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*[F.max(name) > F.min(name) for name in columns]),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]),
    )
    moments_by_group = {}
    for group, n, means, has_variance, covariances in group_stats.collect():
        matrix = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, covariances):
            matrix[i, j] = matrix[j, i] = (
                value if has_variance[i] and has_variance[j] else 0
            )
        moments_by_group[group] = Moments(n, np.array(means), matrix)
    return moments_by_group


def dot(columns: Sequence[str], weights: Sequence[float]) -> Column:
    return sum(F.col(name) * float(weight) for name, weight in zip(columns, weights))


def create_parameter_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of model parameters from local rows."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def report_evaluation(
    store: TableStore,
    holdout_df: DataFrame,
    metric: str,
    model_score: Column,
    baseline_score: Column,
) -> None:
    """Aggregate the model and baseline scores on the holdout set, log them and write `evaluation`."""
    scores = holdout_df.select(
        F.lit(metric).alias("metric"),
        model_score.alias("model"),
        baseline_score.alias("baseline"),
    )
    _log.info(
        "%s: model %s, baseline %s", *store.replace(EVALUATION_TABLE, scores).first()
    )


def mean_absolute_error(predicted: Column | str, actual: str = "actual") -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return F.avg(F.abs(F.try_subtract(predicted, actual)))
