"""Forecast unemployment four quarters ahead using per-zone seasonality and a damped local trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite
from tallyhouse.functions.periods import to_quarter_index
from tallyhouse.models.fitting import mean_absolute_error, report_evaluation
from tallyhouse.plans.indicators import UNEMPLOYMENT, unemployment_rates
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import TableStore

HOLDOUT_YEAR = 2025
MIN_HISTORY = 8

# An observation's weight in the trend fit is multiplied by DECAY for each quarter of age,
# and the trend's slope by DAMPING for each quarter of the forecast horizon.
DECAY = 0.75
DAMPING = 0.9

_QUARTERS = (1, 2, 3, 4)


def _pivot_by_quarter(value: Column) -> Column:
    return F.array(
        *[
            F.max(F.when(F.col("num_trimestre") == quarter, value))
            for quarter in _QUARTERS
        ]
    )


def _fit_zone_models(rates: DataFrame, year: int) -> DataFrame:
    """Fit each zone's seasonality, level and slope on data before `year`, and attach that year's actuals."""
    train_rate = F.col("known")
    quarter_index = to_quarter_index(F.col("annee"), F.col("num_trimestre"))
    zone_window = Window.partitionBy("ville")
    zone_year_window = Window.partitionBy("ville", "annee")
    is_complete_year = F.count(train_rate).over(zone_year_window) == len(_QUARTERS)
    seasonal_effect = F.avg("swing").over(Window.partitionBy("ville", "num_trimestre"))
    history = (
        rates.repartition("ville")
        .withColumn("known", F.when(F.col("annee") < year, F.col(UNEMPLOYMENT)))
        .withColumn(
            "swing",
            F.when(
                is_complete_year, train_rate - F.avg(train_rate).over(zone_year_window)
            ),
        )
        .withColumn("season", F.coalesce(seasonal_effect, F.lit(0.0)))
        .withColumn(
            "last_at",
            F.max(F.when(train_rate.isNotNull(), quarter_index)).over(zone_window),
        )
    )
    time = F.when(train_rate.isNotNull(), quarter_index - F.col("last_at"))
    adjusted_rate = train_rate - F.col("season")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(value * DECAY**-time), F.sum(DECAY**-time))

    slope = F.try_divide(
        weighted_mean(time * adjusted_rate)
        - weighted_mean(time) * weighted_mean(adjusted_rate),
        weighted_mean(time**2) - weighted_mean(time) ** 2,
    )
    return history.groupBy("ville", "last_at").agg(
        F.count(train_rate).alias("n_known"),
        F.max_by(train_rate, time).alias("last_known"),
        slope.alias("slope"),
        (weighted_mean(adjusted_rate) - slope * weighted_mean(time)).alias("level"),
        _pivot_by_quarter(F.col("season")).alias("seasons"),
        _pivot_by_quarter(F.when(F.col("annee") == year, F.col(UNEMPLOYMENT))).alias(
            "actuals"
        ),
    )


def forecast_year(rates: DataFrame, year: int) -> DataFrame:
    """Forecast the four quarters of `year` for each zone with enough history, using only earlier rates."""
    zone_models = _fit_zone_models(rates, year).filter(F.col("n_known") >= MIN_HISTORY)
    horizon = to_quarter_index(year, F.col("index") + 1) - F.col("last_at")
    damped_trend = F.col("slope") * DAMPING * (1 - DAMPING**horizon) / (1 - DAMPING)
    forecast = (
        F.col("level")
        + damped_trend
        + F.coalesce(F.get("seasons", "index"), F.lit(0.0))
    )
    return zone_models.select(
        "*", F.posexplode("actuals").alias("index", "actual")
    ).select(
        "ville",
        (F.col("index") + 1).alias("num_trimestre"),
        "actual",
        "last_known",
        # Round for reproducibility: the last digits depend on floating-point summation order.
        F.coalesce(finite(F.round(forecast, 6)), "last_known").alias("forecast"),
    )


def forecast_unemployment(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Forecast each zone's unemployment for `year`, including the actual rates where available.

    The `evaluation` table compares the error with a naive baseline that repeats the last known rate.
    """
    rates = unemployment_rates(read_table(spark, source, "unemployment_wide"))
    forecasts = materialize(forecast_year(rates, year))
    errors = mean_absolute_error("forecast"), mean_absolute_error("last_known")
    report_evaluation(
        TableStore(spark, target), forecasts, "mean absolute error", *errors
    )
    return forecasts
