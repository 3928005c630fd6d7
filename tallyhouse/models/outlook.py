"""Forecast each town's bloc shares at the next presidential election.

A share has three components: the bloc's mean level across towns, the town's historical lean
(its deviation from that level), and the effect of changes in the town's indicators relative to
other towns. That effect is fitted per bloc with a within-town regression. The data cannot predict
the national swing in the forecast year, so the level is the mean of past elections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.features import read_indicator_values, read_features
from tallyhouse.analytics.votes import unpivot_bloc_shares
from tallyhouse.models.fitting import (
    dot,
    mean_absolute_error,
    compute_moments,
    report_evaluation,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.indicators import MEASURES
from tallyhouse.runtime import run_concurrently
from tallyhouse.storage.scratch import materialize, materialize_with_metrics
from tallyhouse.storage.store import TableStore

TERM_YEARS = 5
TREND_YEARS = 5

# A bloc's fitted effects are shrunk by half when estimated from this many town results.
SHRINKAGE_PRIOR_CASES = 1000

_DELTA_COLUMNS = tuple(f"move_{name}" for name in MEASURES)


def projected_indicators(readings: DataFrame, year: int) -> DataFrame:
    """Linearly extrapolate each town's recent indicator values to the quarter before `year`."""
    recent = readings.filter(F.col("annee").between(year - TREND_YEARS, year - 1))
    quarter_offset = (F.col("annee") - year) * 4 + F.col("trimestre")
    projections = []
    for name in MEASURES:
        value = F.when(F.col("measure") == name, F.col("value"))
        projections.append(
            F.coalesce(F.regr_intercept(value, quarter_offset), F.avg(value)).alias(
                name
            )
        )
    return recent.groupBy("ville", F.lit(year).alias("annee")).agg(*projections)


def _center_by_group(
    rows: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Subtract the group mean from each of `columns`."""
    means = rows.groupBy(*group_keys).agg(
        *[F.avg(name).alias(f"mean_{name}") for name in columns]
    )
    centered = {name: F.col(name) - F.col(f"mean_{name}") for name in columns}
    return (
        join_lookup(rows, means, group_keys).withColumns(centered).select(*rows.columns)
    )


def compute_historical_leans(features: DataFrame) -> DataFrame:
    """Return shares by town, year and bloc, with `lean` and the indicators centered per year and bloc."""
    shares = unpivot_bloc_shares(features, "ville", "annee", *MEASURES).withColumn(
        "lean", F.col("share")
    )
    return _center_by_group(shares, ["annee", "bloc"], ["lean", *MEASURES])


def _deltas_from_baseline(columns: Sequence[str]) -> dict[str, Column]:
    """Build each column's difference from the town's historical mean, or 0 if either is null."""
    return {
        f"move_{name}": F.coalesce(F.col(name) - F.col(f"usual_{name}"), F.lit(0.0))
        for name in columns
    }


def _indicator_lean_adjustment(history: DataFrame) -> Column:
    """Estimate the change in a town's lean associated with the changes in its indicators."""
    town_bloc_window = Window.partitionBy("ville", "bloc")
    columns = [*MEASURES, "lean"]
    with_baselines = history.withColumns(
        {f"usual_{name}": F.avg(name).over(town_bloc_window) for name in columns}
    )
    adjustment = F.lit(0.0)
    for bloc, moments in compute_moments(
        with_baselines.withColumns(_deltas_from_baseline(columns)),
        [*_DELTA_COLUMNS, "move_lean"],
        by="bloc",
    ).items():
        shrinkage_factor = moments.n / (moments.n + SHRINKAGE_PRIOR_CASES)
        fitted = dot(_DELTA_COLUMNS, moments.regress_last().slopes)
        adjustment = F.when(F.col("bloc") == bloc, shrinkage_factor * fitted).otherwise(
            adjustment
        )
    return adjustment


def forecast_shares(history: DataFrame, indicators: DataFrame, year: int) -> DataFrame:
    """Forecast shares in `year` from `compute_historical_leans` output and that year's centered `indicators`."""
    baselines = history.groupBy("ville", "bloc").agg(
        F.max_by("share", "annee").alias("last_share"),
        *[F.avg(name).alias(f"usual_{name}") for name in [*MEASURES, "lean"]],
    )
    levels = history.groupBy("bloc").agg(F.avg("share").alias("level"))
    expected = (
        F.col("level") + F.col("usual_lean") + _indicator_lean_adjustment(history)
    )
    share = F.try_divide(
        "expected", F.sum("expected").over(Window.partitionBy("ville"))
    )
    return (
        join_lookup(baselines, levels, ["bloc"])
        .join(indicators.select("ville", *MEASURES), "ville", "left")
        .withColumns(_deltas_from_baseline(MEASURES))
        .withColumn("expected", F.greatest(expected, F.lit(0.0)))
        .select(
            "ville",
            F.lit(year).alias("annee"),
            "bloc",
            "last_share",
            share.alias("forecast_share"),
        )
    )


def _forecast_from_history(
    history: DataFrame, readings: DataFrame, year: int
) -> DataFrame:
    """Forecast `year` using only earlier elections and indicator readings."""
    projected = _center_by_group(
        materialize(projected_indicators(readings, year)), ["annee"], MEASURES
    )
    return forecast_shares(history.filter(F.col("annee") < year), projected, year)


def _run_backtest(
    history: DataFrame, readings: DataFrame, year: int, store: TableStore
) -> None:
    holdout_df = history.filter(F.col("annee") == year)
    forecast = _forecast_from_history(history, readings, year)
    evaluation_df = forecast.join(
        holdout_df.selectExpr("ville", "bloc", "share AS actual"), ["ville", "bloc"]
    )
    errors = mean_absolute_error("forecast_share"), mean_absolute_error("last_share")
    report_evaluation(store, evaluation_df, "mean absolute error", *errors)


def forecast_next_election(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Forecast each town's first-round bloc shares one term after the latest election.

    The `evaluation` table holds a backtest on the latest election, including the indicator
    projections, against a naive baseline that repeats each town's previous result.
    """
    features, metrics = materialize_with_metrics(
        read_features(spark, source), latest=F.max("annee")
    )
    history = materialize(compute_historical_leans(features))
    latest_year = metrics["latest"] or 0
    readings = read_indicator_values(spark, source)
    _, forecast = run_concurrently(
        spark,
        lambda: _run_backtest(
            history, readings, latest_year, TableStore(spark, target)
        ),
        lambda: _forecast_from_history(history, readings, latest_year + TERM_YEARS),
    )
    return forecast
