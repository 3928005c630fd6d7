"""Presidential turnout: rollups, income deciles, quantiles and stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import count_below, stratified_sample
from tallyhouse.plans.lines import ROUND_KEY, STATION_KEY, get_latest_lines
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# A quantile's rank error is at most the number of stations divided by this value.
QUANTILE_ACCURACY = 10_000

# Minimum registered voters for medium and large stations, and the sampling interval.
MEDIUM_STATION, LARGE_STATION = 600, 1100
SAMPLE_MODULUS = 20


def station_turnout(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the latest presidential lines, keeping those with a valid `turnout` (0 to 1)."""
    lines = read_table(spark, source, "presidential_lines")
    return (
        get_latest_lines(lines, "inscrits", "votants_urne", *columns)
        .filter("inscrits > 0 AND votants_urne BETWEEN 0 AND inscrits")
        .withColumn("turnout", F.col("votants_urne") / F.col("inscrits"))
    )


def turnout_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up each round's turnout and invalid ballot rate to district, town and national level."""
    stations = station_turnout(spark, source, "circonscription", "exprimes")
    district_keys = [*ROUND_KEY, "ville", "circonscription"]
    sum_aggs = [
        F.sum(name).alias(name)
        for name in ("n_stations", "inscrits", "votants", "exprimes")
    ]
    district_totals = (
        stations.filter("exprimes BETWEEN 0 AND votants_urne")
        .withColumns({"n_stations": F.lit(1), "votants": F.col("votants_urne")})
        .groupBy(*district_keys)
        .agg(*sum_aggs)
    )
    level = F.when(F.grouping("ville") == 1, "nation").when(
        F.grouping("circonscription") == 1, "town"
    )
    rollup = district_totals.groupingSets(
        [district_keys, district_keys[:3], district_keys[:2]], *district_keys
    ).agg(level.otherwise("district").alias("level"), *sum_aggs)
    return rollup.selectExpr(
        *ROUND_KEY,
        "level",
        *district_totals.columns[len(ROUND_KEY) :],
        "votants / inscrits AS turnout",
        "try_divide(votants - exprimes, votants) AS invalid_rate",
    )


def turnout_by_income_decile(spark: SparkSession, source: str) -> DataFrame:
    """Compute turnout by decile of town median income in the year before the election."""
    sum_aggs = [F.sum(name).alias(name) for name in ("inscrits", "votants")]
    stations = station_turnout(spark, source).withColumnRenamed(
        "votants_urne", "votants"
    )
    incomes = (
        read_table(spark, source, "median_incomes")
        .filter("revenu_median IS NOT NULL")
        .groupBy("ville", F.try_add("annee", F.lit(1)).alias("annee"))
        .agg(F.max("revenu_median").alias("income"))
    )
    towns = (
        stations.groupBy("ville", *ROUND_KEY)
        .agg(*sum_aggs)
        .join(incomes, ["ville", "annee"])
    )
    totals_by_income = materialize(
        towns.groupBy(*ROUND_KEY, "income").agg(
            F.count("*").alias("n_towns"), *sum_aggs
        )
    )
    return (
        count_below(totals_by_income, ROUND_KEY, "income", "n_towns")
        .groupBy(
            *ROUND_KEY, F.expr("int(1 + 10 * n_below div n_total)").alias("decile")
        )
        .agg(
            F.sum("n_towns").alias("n_towns"),
            F.min("income").alias("min_income"),
            F.max("income").alias("max_income"),
            *sum_aggs,
        )
        .withColumn("turnout", F.col("votants") / F.col("inscrits"))
    )


def approx_turnout_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate station turnout percentiles, using one mergeable sketch per round."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    round_quantiles = (
        station_turnout(spark, source)
        .groupBy(*ROUND_KEY)
        .agg(
            F.lit(list(PERCENTILES)).alias("percentile"),
            F.count("*").alias("n_stations"),
            F.percentile_approx("turnout", fractions, QUANTILE_ACCURACY).alias(
                "turnout"
            ),
        )
    )
    exploded_pairs = F.inline(F.arrays_zip("percentile", "turnout"))
    return round_quantiles.select(*ROUND_KEY, "n_stations", exploded_pairs).select(
        *round_quantiles.columns
    )


def quick_count_sample(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Sample 1 in 20 stations, stratified by round and size class and weighted to estimate mean turnout."""
    registered_voters = F.col("inscrits")
    size_class = F.when(registered_voters < MEDIUM_STATION, "small").when(
        registered_voters < LARGE_STATION, "medium"
    )
    stations = station_turnout(spark, source).select(
        *ROUND_KEY,
        *STATION_KEY,
        size_class.otherwise("large").alias("size_class"),
        "turnout",
    )
    return stratified_sample(
        stations, [*ROUND_KEY, "size_class"], STATION_KEY, SAMPLE_MODULUS, seed
    )
