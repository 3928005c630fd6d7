"""Gap and conflict checks for the quarterly series joined into the indicator table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite
from tallyhouse.functions.periods import (
    to_quarter_index,
    quarter_from_index,
    year_from_index,
)
from tallyhouse.operators.rows import nans_to_nulls
from tallyhouse.plans.indicators import (
    SERIES_TABLES,
    SERIES_KEY,
    has_valid_key,
    read_series,
    union_series,
)
from tallyhouse.sources.tables import read_table

# Inclusive year range of the unemployment series, the spine to which the other series are joined.
SPINE_YEARS = (2003, 2025)


def _read_zones(spark: SparkSession, source: str) -> DataFrame:
    wide = read_table(spark, source, "unemployment_wide")
    return wide.selectExpr("libze2020 AS ville").dropna().distinct()


def indicator_gaps(
    spark: SparkSession, source: str, years: tuple[int, int] = SPINE_YEARS
) -> DataFrame:
    """Find ranges of consecutive missing quarters per zone and measure (crime, poverty or income)."""
    is_valid = (
        has_valid_key()
        & F.col("annee").between(*years)
        & finite(F.col("value")).isNotNull()
    )
    # The set size is bounded by the number of quarters in `years`, regardless of a town's row count.
    quarters = F.collect_set(
        to_quarter_index(F.col("annee"), F.col("trimestre"))
    ).alias("covered")
    valid_rows = union_series(read_series(spark, source)).filter(is_valid)
    coverage = valid_rows.groupBy("ville", "measure").agg(quarters)
    sentinels = F.lit(
        [to_quarter_index(years[0], 1) - 1, to_quarter_index(years[1], 4) + 1]
    )
    gap_start = F.col("col") + 1
    gap_end = F.get("posts", F.col("pos") + 1) - 1
    return (
        _read_zones(spark, source)
        .withColumn("measure", F.explode(F.lit(list(SERIES_TABLES))))
        .join(coverage, ["ville", "measure"], "left")
        .withColumn(
            "posts", F.sort_array(F.concat(sentinels, F.coalesce("covered", F.array())))
        )
        .select("ville", "measure", "posts", F.posexplode("posts"))
        .filter(gap_start <= gap_end)
        .select(
            "ville",
            "measure",
            year_from_index(gap_start).alias("from_annee"),
            quarter_from_index(gap_start).alias("from_trimestre"),
            year_from_index(gap_end).alias("to_annee"),
            quarter_from_index(gap_end).alias("to_trimestre"),
            (gap_end - gap_start + 1).alias("n_quarters"),
        )
    )


def indicator_join_audit(
    spark: SparkSession, source: str, years: tuple[int, int] = SPINE_YEARS
) -> DataFrame:
    """Count the series rows that match, are dropped or fan out in the quarterly join, by measure, year and outcome."""
    key_counts = (
        nans_to_nulls(union_series(read_series(spark, source)))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count_distinct(F.struct("value")).alias("n_rows"),
            F.count("*").alias("n_all"),
        )
    )
    outcome = (
        F.when(~has_valid_key(), "bad_key")
        .when(F.col("has_zone").isNull(), "unknown_town")
        .when(~F.col("annee").between(*years), "outside_span")
        .when(F.col("n_rows") > 1, "conflict")
        .otherwise("joined")
    )
    return (
        key_counts.join(
            _read_zones(spark, source).withColumn("has_zone", F.lit(True)),
            "ville",
            "left",
        )
        .groupBy("measure", "annee", outcome.alias("outcome"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.col("n_all") - F.col("n_rows")).alias("n_repeats"),
            F.count_distinct("ville").alias("n_towns"),
        )
    )
