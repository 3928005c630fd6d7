"""Quarterly indicators: crime, poverty and income left-joined to an unemployment spine."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite
from tallyhouse.functions.periods import TABLE_PERIOD_PATTERN, TABLE_PERIOD_MARKER
from tallyhouse.operators import reshape
from tallyhouse.operators.columns import rename_columns
from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.operators.joins import join_left_composite
from tallyhouse.operators.keys import add_surrogate_key_by_counts
from tallyhouse.operators.rows import (
    dedupe_rows,
    drop_null_keys,
    filter_equals,
    union_batches,
)
from tallyhouse.plans.schema import INDICATORS
from tallyhouse.runtime import run_concurrently, repartition_by_row_count
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import TableStore

_log = logging.getLogger(__name__)

UNEMPLOYMENT = "taux_chomage"

# Source table of each long-format series, keyed by the name of its value column.
SERIES_TABLES = {
    "taux_criminalite": "crime_rates",
    "taux_pauvrete": "poverty_rates",
    "revenu_median": "median_incomes",
}
MEASURES = (UNEMPLOYMENT, *SERIES_TABLES)
TOWN_QUARTER_KEY = ("ville", "annee", "num_trimestre")
SERIES_KEY = ("ville", "measure", "annee", "trimestre")
DEFAULT_ZONE = "Métravelle"

_ID_ORDER = (
    "annee",
    "num_trimestre",
    "ville",
    "taux_chomage",
    "revenu_median",
    "taux_pauvrete",
    "taux_criminalite",
)


def unpivot_unemployment(wide_df: DataFrame, distinct: bool = False) -> DataFrame:
    """Unpivot to one row per zone row and quarter, matching quarter columns by name. NaN becomes null."""
    id_cols = ["ze2020", "libze2020"]
    return reshape.unpivot_periods(
        wide_df,
        id_cols,
        UNEMPLOYMENT,
        TABLE_PERIOD_PATTERN,
        TABLE_PERIOD_MARKER,
        distinct,
    )


def _select_town_rates(long_df: DataFrame) -> DataFrame:
    return long_df.selectExpr(
        "libze2020 AS ville", "annee", "num_trimestre", UNEMPLOYMENT
    )


def unemployment_rates(wide_df: DataFrame) -> DataFrame:
    """Return the maximum finite rate per town and quarter, omitting those without one."""
    rates = _select_town_rates(unpivot_unemployment(wide_df)).withColumn(
        UNEMPLOYMENT, finite(F.col(UNEMPLOYMENT))
    )
    return (
        rates.dropna()
        .groupBy(*TOWN_QUARTER_KEY)
        .agg(F.max(UNEMPLOYMENT).alias(UNEMPLOYMENT))
    )


def read_series(
    spark: SparkSession, source: str, *measures: str
) -> dict[str, DataFrame]:
    """Read the source tables of the given long-format series (all by default), keyed by measure."""
    return {
        measure: read_table(spark, source, SERIES_TABLES[measure])
        for measure in measures or SERIES_TABLES
    }


def union_series(series: Mapping[str, DataFrame]) -> DataFrame:
    """Union the series into (ville, measure, annee, trimestre, value) rows."""
    return union_batches(
        df.withColumn("measure", F.lit(measure)).select(
            *SERIES_KEY, F.col(measure).cast("double").alias("value")
        )
        for measure, df in series.items()
    )


def has_valid_key() -> Column:
    """Check that a series row has a town, a year and a quarter between 1 and 4."""
    has_town_and_year = F.col("ville").isNotNull() & F.col("annee").isNotNull()
    return (
        has_town_and_year
        & F.col("trimestre").isNotNull()
        & F.col("trimestre").between(1, 4)
    )


def known_values(series_df: DataFrame) -> DataFrame:
    """Return the maximum finite value per valid key, omitting keys without one."""
    valid = series_df.filter(has_valid_key() & finite(F.col("value")).isNotNull())
    return valid.groupBy(*SERIES_KEY).agg(F.max("value").alias("value"))


def _filter_by_zone(df: DataFrame, zone: str | None) -> DataFrame:
    """Keep the rows for the town `zone`, or all rows with a non-null town if `zone` is None."""
    return (
        drop_null_keys(df, ["ville"])
        if zone is None
        else filter_equals(df, "ville", zone)
    )


def _join_series_with_size(
    spine: DataFrame, series: Mapping[str, DataFrame], zone: str | None
) -> tuple[DataFrame, int]:
    """Return the result of `join_series`, joined in tasks of bounded size, and its estimated row count."""
    renamed = (
        rename_columns(df, {"trimestre": "num_trimestre"}) for df in series.values()
    )
    tables = [_filter_by_zone(table, zone) for table in (spine, *renamed)]
    row_counts = run_concurrently(
        spine.sparkSession, *[table.count for table in tables]
    )
    # Size partitions by the total row count, since each task holds a partition of every table at once.
    spine_df, *series_dfs = (
        repartition_by_row_count(table, sum(row_counts), *TOWN_QUARTER_KEY)
        for table in tables
    )
    return (
        join_left_composite(spine_df, map(dedupe_rows, series_dfs), TOWN_QUARTER_KEY),
        row_counts[0],
    )


def join_series(
    spine: DataFrame, series: Mapping[str, DataFrame], zone: str | None = None
) -> DataFrame:
    """Left-join the series to the unemployment spine on town and quarter.

    Exact duplicates in a series are removed. Conflicting rows fan out the join, so that the conflict
    stays visible. If `zone` is given, only that town is read.
    """
    return _join_series_with_size(spine, series, zone)[0]


def indicator_table(
    spine: DataFrame, series: Mapping[str, DataFrame], zone: str | None = None
) -> DataFrame:
    """Return the result of `join_series` in the warehouse schema, with ids ordered by quarter and town."""
    joined, row_count = _join_series_with_size(spine, series, zone)
    # The spine alone is enough to choose range boundaries for the ids, so the sample skips the joins.
    sample = conform_to_schema(_filter_by_zone(spine, zone), joined.schema)
    return conform_to_schema(
        add_surrogate_key_by_counts(joined, _ID_ORDER, sample, size=row_count),
        INDICATORS.columns,
    )


def _read_spine(spark: SparkSession, source: str) -> DataFrame:
    return _select_town_rates(
        unpivot_unemployment(
            read_table(spark, source, "unemployment_wide"), distinct=True
        )
    )


def aligned_indicators(
    spark: SparkSession, source: str, zone: str | None = None
) -> DataFrame:
    """Join the four source series for each town and quarter in the unemployment data."""
    return join_series(_read_spine(spark, source), read_series(spark, source), zone)


def build_indicators_from_source(
    spark: SparkSession, source: str, zone: str | None = None
) -> DataFrame:
    """Build the `indicator_table` from the source series. It is not materialized, so write it before reuse."""
    return indicator_table(_read_spine(spark, source), read_series(spark, source), zone)


def unpivot_periods(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the wide unemployment table for all zones into a quarterly series, one row per cell."""
    return unpivot_unemployment(read_table(spark, source, "unemployment_wide"))


def build_indicator_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the four quarterly indicators for every town with an employment zone."""
    table = TableStore(spark, target).replace(
        INDICATORS.name, build_indicators_from_source(spark, source)
    )
    _log.info("Wrote %d rows to %s", table.count(), INDICATORS.name)
    return table


def build_zone_indicators(
    spark: SparkSession, source: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Build the indicator table for a single employment zone, without the town column."""
    return build_indicators_from_source(spark, source, zone).drop("ville")
