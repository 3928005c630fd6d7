"""Polling station models: k-means clustering, PCA of vote shares and turnout prediction."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.turnout import station_turnout
from tallyhouse.analytics.votes import (
    BLOCS,
    SHARE_COLUMNS,
    bloc_share_aggregates,
    read_first_round_bloc_votes,
)
from tallyhouse.models.fitting import (
    dot,
    mean_absolute_error,
    compute_moments,
    report_evaluation,
    create_parameter_df,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.lines import STATION_KEY
from tallyhouse.storage.scratch import materialize, materialize_with_metrics
from tallyhouse.storage.store import TableStore

MIN_PROFILE_VOTES = 50
NUM_CLUSTERS = 6
NUM_COMPONENTS = 2

# Pseudo-counts that shrink a town towards the national mean, and a station towards its town.
TOWN_PRIOR, STATION_PRIOR = 1.0, 0.5

_PROFILE_KEY = ("annee", *STATION_KEY)
_PROFILES_PER_PARTITION = 25_000
_MAX_PARTITIONS = 4096


def build_station_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the six bloc shares per station and presidential first round, dropping low vote counts."""
    votes = read_first_round_bloc_votes(spark, source).filter(
        F.col("bloc").isin(*BLOCS)
    )
    profiles = votes.groupBy(*_PROFILE_KEY).agg(
        F.sum("nb_voix").alias("votes"), *bloc_share_aggregates("nb_voix")
    )
    return profiles.filter(F.col("votes") >= MIN_PROFILE_VOTES).drop("votes")


def cluster_profiles(
    profiles: DataFrame, store: TableStore, seed: int = 0
) -> DataFrame:
    """Return each profile's k-means cluster and centroid distance; write the centroids to `station_types`."""
    profiles, metrics = materialize_with_metrics(profiles, n=F.count("*"))
    # Seeded k-means is deterministic only for the same partitioning and row order,
    # so derive both from the data rather than from the Spark cluster's configuration.
    num_partitions = min(metrics["n"] // _PROFILES_PER_PARTITION + 1, _MAX_PARTITIONS)
    sorted_profiles = profiles.repartition(
        num_partitions, *_PROFILE_KEY
    ).sortWithinPartitions(*_PROFILE_KEY)
    points = sorted_profiles.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    if metrics["n"]:
        # The block solver fails if there are fewer distinct profiles than clusters.
        k_means = KMeans(k=NUM_CLUSTERS, seed=seed, maxIter=100, tol=1e-3, solver="row")
        points = k_means.fit(points).transform(points)
    else:
        points = points.withColumn("prediction", F.lit(0))
    assignments = materialize(
        points.select(*profiles.columns, (F.col("prediction") + 1).alias("cluster"))
    )
    means = [F.avg(share).alias(f"mean_{share}") for share in SHARE_COLUMNS]
    summary = assignments.groupBy("cluster").agg(F.count("*").alias("size"), *means)
    centroids = store.replace("station_types", summary)
    distance = F.sqrt(
        sum((F.col(share) - F.col(f"mean_{share}")) ** 2 for share in SHARE_COLUMNS)
    )
    return join_lookup(assignments, centroids, ["cluster"]).select(
        *_PROFILE_KEY, "cluster", distance.alias("distance")
    )


def cluster_stations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Group the stations into six clusters by their bloc shares in presidential elections."""
    return cluster_profiles(
        build_station_profiles(spark, source), TableStore(spark, target)
    )


def compute_pca_scores(profiles: DataFrame, store: TableStore) -> DataFrame:
    """Score each profile on the first two principal components; write the loadings to `principal_axes`."""
    profiles = materialize(profiles)
    moments = compute_moments(profiles, SHARE_COLUMNS).get(None)
    if moments is None or moments.n <= NUM_COMPONENTS:
        return profiles.selectExpr(
            *_PROFILE_KEY, "0d AS score_1", "0d AS score_2"
        ).limit(0)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
    explained_variance_ratio = eigenvalues[::-1] / (eigenvalues.sum() or 1)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in eigenvectors.T[::-1][:NUM_COMPONENTS]
    ]
    axis_rows = [
        (n + 1, explained_variance_ratio[n], *axis) for n, axis in enumerate(axes)
    ]
    schema = ", ".join(
        ["axis int", "variance_share double", *(f"{s} double" for s in SHARE_COLUMNS)]
    )
    store.replace("principal_axes", create_parameter_df(store.spark, axis_rows, schema))
    scores = [dot(SHARE_COLUMNS, axis) - float(axis @ moments.means) for axis in axes]
    return profiles.select(
        *_PROFILE_KEY,
        *[score.alias(f"score_{n + 1}") for n, score in enumerate(scores)],
    )


def vote_principal_axes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Project every station onto the first two principal components of the bloc shares."""
    return compute_pca_scores(
        build_station_profiles(spark, source), TableStore(spark, target)
    )


def predict_turnout(stations: DataFrame, store: TableStore) -> DataFrame:
    """Predict the last year's turnout as the national trend plus a town and a station effect.

    The effects are mean deviations from each training year's national mean, shrunk where there
    is little history. An unseen station gets its town's effect, and an unseen town gets no effect.
    """
    stations = materialize(stations.select(*STATION_KEY, "annee", "turnout"))
    yearly_stats = stations.groupBy("annee").agg(
        F.round(F.avg("turnout"), 9), F.count("*")
    )
    *train_stats, (holdout_year, _, _) = sorted(yearly_stats.collect()) or [
        (None, None, None)
    ]
    if not train_stats:
        return stations.selectExpr(
            *STATION_KEY, "annee", "0d AS actual", "0d AS predicted"
        ).limit(0)
    years, means, counts = map(list, zip(*train_stats))
    national_level = np.polyfit(
        np.array(years) - holdout_year, means, min(len(years) - 1, 1)
    )[-1]

    deviation = (
        F.col("turnout") - F.map_from_arrays(F.lit(years), F.lit(means))[F.col("annee")]
    )
    station_stats = materialize(
        stations.groupBy(*STATION_KEY).agg(
            F.coalesce(F.sum(deviation), F.lit(0.0)).alias("departures"),
            F.count(deviation).alias("n"),
            F.max(F.when(F.col("annee") == holdout_year, F.col("turnout"))).alias(
                "actual"
            ),
        )
    )
    town_effects = station_stats.groupBy("ville").agg(
        (F.sum("departures") / (F.sum("n") + TOWN_PRIOR)).alias("town")
    )
    effect = (F.col("departures") + STATION_PRIOR * F.col("town")) / (
        F.col("n") + STATION_PRIOR
    )
    predicted = F.round(
        F.least(F.greatest(effect + float(national_level), F.lit(0.0)), F.lit(1.0)), 6
    )
    predictions = join_lookup(
        station_stats.filter("actual IS NOT NULL"), town_effects, ["ville"]
    ).select(
        *STATION_KEY,
        F.lit(holdout_year).alias("annee"),
        "actual",
        predicted.alias("predicted"),
    )
    errors = mean_absolute_error("predicted"), mean_absolute_error(
        F.lit(float(np.average(means, weights=counts)))
    )
    report_evaluation(store, predictions, "mean absolute error", *errors)
    return predictions


def predict_station_turnout(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each station's first-round turnout at the latest election from the earlier ones.

    The `evaluation` table compares the error with a baseline that always predicts the training mean.
    """
    return predict_turnout(
        station_turnout(spark, source).filter("tour = 1"), TableStore(spark, target)
    )
