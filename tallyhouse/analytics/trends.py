"""Time series and cross-town statistics for the quarterly indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import snap_to_zero
from tallyhouse.functions.periods import (
    to_quarter_index,
    quarter_from_index,
    year_from_index,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import from_the_top, with_rank
from tallyhouse.plans.indicators import (
    UNEMPLOYMENT,
    known_values,
    read_series,
    union_series,
    unemployment_rates,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize

POVERTY_MEASURE = "taux_pauvrete"
POVERTY_YEAR_RANGE = (2003, 2026)


def indicator_trends(spark: SparkSession, source: str) -> DataFrame:
    """Return each zone's unemployment with its year-over-year change, four-quarter moving average and rank.

    The windows use range frames over calendar quarters, so a missing quarter does not widen them.
    """
    rates = materialize(
        unemployment_rates(read_table(spark, source, "unemployment_wide"))
    )
    ranked = with_rank(
        rates, ["annee", "num_trimestre"], UNEMPLOYMENT, "rank", from_the_top
    )
    zone_window = Window.partitionBy("ville").orderBy(
        to_quarter_index(F.col("annee"), F.col("num_trimestre"))
    )
    prior_year_rate = F.max(UNEMPLOYMENT).over(zone_window.rangeBetween(-4, -4))
    return ranked.select(
        *rates.columns,
        (F.col(UNEMPLOYMENT) - prior_year_rate).alias("year_change"),
        F.avg(UNEMPLOYMENT).over(zone_window.rangeBetween(-3, 0)).alias("moving_mean"),
        "rank",
    )


def indicator_gap_fill(
    spark: SparkSession,
    source: str,
    measure: str = POVERTY_MEASURE,
    years: tuple[int, int] = POVERTY_YEAR_RANGE,
) -> DataFrame:
    """Gap-fill each town's quarterly series (poverty by default) over `years`, labelling each value's source.

    Gaps are linearly interpolated and the last value is forward-filled. Quarters before the first
    observation stay null.
    """
    first_quarter = to_quarter_index(years[0], 1)
    last_quarter = to_quarter_index(years[1], 4)
    series = union_series(read_series(spark, source, measure)).filter(
        F.col("annee").between(*years)
    )
    observed = known_values(series).withColumn(
        "at", to_quarter_index(F.col("annee"), F.col("trimestre"))
    )
    town_window = Window.partitionBy("ville").orderBy("at")
    observed_at, value, next_at, quarter = map(
        F.col, ["at", "value", "next_at", "quarter"]
    )
    # Each observation covers the interval up to the next one; the first also covers all earlier quarters.
    intervals = observed.select(
        "*",
        F.when(F.lag("at").over(town_window).isNull(), first_quarter)
        .otherwise(observed_at)
        .alias("start"),
        F.lead("at").over(town_window).alias("next_at"),
        F.lead("value").over(town_window).alias("next_value"),
    )
    interpolated = value + (F.col("next_value") - value) * (quarter - observed_at) / (
        next_at - observed_at
    )
    filled_value = F.when(quarter == observed_at, value).when(
        quarter > observed_at, F.coalesce(interpolated, value)
    )
    value_source = (
        F.when(quarter < observed_at, "unknown")
        .when(quarter == observed_at, "observed")
        .when(next_at.isNull(), "carried")
        .otherwise("interpolated")
    )
    quarters = F.explode(
        F.sequence("start", F.coalesce(next_at - 1, F.lit(last_quarter)))
    )
    return intervals.withColumn("quarter", quarters).select(
        "ville",
        year_from_index(quarter).alias("annee"),
        quarter_from_index(quarter).alias("trimestre"),
        filled_value.alias(measure),
        value_source.alias("source"),
    )


def indicator_zscores(spark: SparkSession, source: str) -> DataFrame:
    """Compute z-scores and min-max scaled values of crime, poverty and income across towns, per quarter."""
    values = materialize(known_values(union_series(read_series(spark, source))))
    group_keys = ["measure", "annee", "trimestre"]
    stats = values.groupBy(*group_keys).agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("deviation"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    return join_lookup(values, stats.filter(high > low), group_keys, "left").select(
        "measure",
        "ville",
        "annee",
        "trimestre",
        "value",
        snap_to_zero(F.try_divide(value - F.col("mean"), "deviation")).alias("zscore"),
        ((value - low) / (high - low)).alias("scaled"),
    )
