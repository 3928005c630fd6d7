"""Model features: each town's presidential results joined with pre-election indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.votes import (
    bloc_share_aggregates,
    read_first_round_bloc_votes,
    top_by_votes,
    unpivot_bloc_shares,
)
from tallyhouse.functions.numbers import finite, snap_to_zero
from tallyhouse.operators.ranking import mean_of_ties, with_rank
from tallyhouse.plans.indicators import (
    MEASURES,
    UNEMPLOYMENT,
    has_valid_key,
    unpivot_unemployment,
    read_series,
    union_series,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import TableStore

# Indicators older than this many calendar years are too stale to use for an election.
LOOKBACK_YEARS = 2


def read_indicator_values(spark: SparkSession, source: str) -> DataFrame:
    """Read all finite values of the four measures as (ville, measure, annee, trimestre, value)."""
    rates = unpivot_unemployment(
        read_table(spark, source, "unemployment_wide")
    ).withColumnsRenamed({"libze2020": "ville", "num_trimestre": "trimestre"})
    indicators = union_series({UNEMPLOYMENT: rates, **read_series(spark, source)})
    return indicators.filter(has_valid_key() & finite(F.col("value")).isNotNull())


def get_lagged_indicators(indicators: DataFrame) -> DataFrame:
    """Return each measure's latest value from the preceding `LOOKBACK_YEARS`, per town and year."""
    observation = F.struct("annee", "trimestre", "value")
    latest_per_year = indicators.groupBy("ville", "annee").agg(
        *[
            F.max(F.when(F.col("measure") == name, observation)).alias(name)
            for name in MEASURES
        ]
    )
    target_years = F.array(
        *[F.try_add("annee", F.lit(n + 1)) for n in range(LOOKBACK_YEARS)]
    )
    return (
        latest_per_year.withColumn("annee", F.explode(target_years))
        .groupBy("ville", "annee")
        .agg(*[F.max(name)["value"].alias(name) for name in MEASURES])
    )


def read_town_results(spark: SparkSession, source: str) -> DataFrame:
    """Return first-round presidential votes, bloc shares and the leading bloc per town and year."""
    grouped_by_bloc = read_first_round_bloc_votes(spark, source).groupBy(
        "ville", "annee", "bloc"
    )
    return (
        grouped_by_bloc.agg(F.sum("nb_voix").alias("nb_voix"))
        .groupBy("ville", "annee")
        .agg(
            F.sum("nb_voix").alias("votes"),
            *bloc_share_aggregates("nb_voix"),
            top_by_votes("bloc", "nb_voix").alias("leading_bloc"),
        )
        .filter("votes > 0")
    )


def read_features(spark: SparkSession, source: str) -> DataFrame:
    """Left join `read_town_results` with the four indicators, null where a town has no recent value."""
    indicators = get_lagged_indicators(read_indicator_values(spark, source))
    return read_town_results(spark, source).join(indicators, ["ville", "annee"], "left")


def election_feature_table(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the feature table. To avoid leakage, all indicators predate the election year."""
    return TableStore(spark, target).replace(
        "election_features", read_features(spark, source)
    )


def _correlation(x: str, y: str) -> Column:
    """Aggregate non-null pairs into a Pearson correlation; null for under three pairs or a constant column."""
    is_defined = (F.count("*") >= 3) & (F.max(x) > F.min(x)) & (F.max(y) > F.min(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_defined, snap_to_zero(coefficient))


def indicator_vote_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between each indicator and bloc share, by year."""
    features = materialize(read_features(spark, source))
    group_keys = ["annee", "bloc", "measure"]
    unpivoted = unpivot_bloc_shares(features, "ville", "annee", *MEASURES).unpivot(
        ["ville", "annee", "bloc", "share"], list(MEASURES), "measure", "value"
    )
    pairs = unpivoted.filter("value IS NOT NULL")
    for column in ("value", "share"):
        pairs = with_rank(pairs, group_keys, column, f"{column}_rank", mean_of_ties)
    correlations = pairs.groupBy(*group_keys).agg(
        F.count("*").alias("n_towns"),
        _correlation("value", "share").alias("pearson"),
        _correlation("value_rank", "share_rank").alias("spearman"),
    )
    return (
        unpivoted.select(*group_keys)
        .distinct()
        .join(correlations, group_keys, "left")
        .fillna({"n_towns": 0})
    )
