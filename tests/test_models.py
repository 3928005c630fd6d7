"""Test that the models match NumPy on the full dataset, beat their baselines and avoid data leakage."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.analytics.features import read_features
from tallyhouse.analytics.turnout import station_turnout
from tallyhouse.analytics.votes import SHARE_COLUMNS
from tallyhouse.models import (
    blocs,
    outlook,
    popularity,
    stations,
    transfers,
    unemployment,
)
from tallyhouse.models.fitting import EVALUATION_TABLE
from tallyhouse.plans.indicators import MEASURES, unemployment_rates
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import TableStore
from tests.comparing import assert_rows_equal, to_tuples, run_reference_sql

STATION_KEYS = ["annee", "ville", "code"]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture(scope="module")
def features(spark, medium):
    return materialize(read_features(spark, medium))


def run_definition_as_pandas(name, source):
    return run_reference_sql(name, source).to_pandas()


def read_evaluation_metrics(store):
    return tuple(store.read(EVALUATION_TABLE).first()[1:])


def test_share_regressions_handle_degenerate_inputs(features):
    assert blocs.fit_share_regressions(features.dropna().limit(5)).isEmpty()
    for collinear_col in (F.lit(0.1), F.expr("taux_pauvrete / 3 + 1")):
        assert blocs.fit_share_regressions(
            features.withColumn("taux_chomage", collinear_col)
        ).isEmpty()
    constant_fit_df = blocs.fit_share_regressions(
        features.withColumn("share_val", F.lit(0.1))
    ).where("bloc = 'VAL'")
    assert_rows_equal(
        constant_fit_df.select("coefficient", "r_squared"),
        [(0.1, None), *[(0.0, None)] * 4],
    )


def test_holdout_votes_do_not_leak_into_bloc_predictions(features, store):
    perturbed_cols = {
        share: F.when(F.col("annee") == 2022, 0.9).otherwise(F.col(share))
        for share in SHARE_COLUMNS
    }
    perturbed_cols["leading_bloc"] = F.expr("if(annee = 2022, 'NEW', leading_bloc)")
    expected_df = blocs.leading_bloc_predictions(features, store)
    actual_df = blocs.leading_bloc_predictions(
        features.withColumns(perturbed_cols), store
    )
    assert_rows_equal(actual_df.drop("actual_bloc"), expected_df.drop("actual_bloc"))


def test_bloc_predictions_handle_degenerate_training_data(features, store):
    assert blocs.leading_bloc_predictions(
        features.where("annee = 2022"), store
    ).isEmpty()
    degenerate_cols = {name: F.lit(None).cast("double") for name in MEASURES} | {
        "leading_bloc": F.lit("VAL")
    }
    predictions_df = blocs.leading_bloc_predictions(
        features.where("annee > 2012").withColumns(degenerate_cols), store
    )
    assert to_tuples(
        predictions_df.select("predicted_bloc", "probability").distinct()
    ) == [("VAL", 1.0)]


def test_station_turnout_model_beats_baseline(spark, medium, store):
    predictions = stations.predict_station_turnout(spark, medium, store.root).toPandas()
    first_round = run_definition_as_pandas("station_turnout", medium).query("tour == 1")
    holdout = first_round.query("annee == 2022")
    assert_rows_equal(
        predictions[[*STATION_KEYS, "actual"]].values,
        holdout[[*STATION_KEYS, "turnout"]].values,
    )
    mae = (predictions.predicted - predictions.actual).abs().mean()
    baseline_mae = (
        (first_round.query("annee < 2022").turnout.mean() - predictions.actual)
        .abs()
        .mean()
    )
    assert mae <= 0.7 * baseline_mae and predictions.predicted.between(0, 1).all()
    assert read_evaluation_metrics(store) == pytest.approx((mae, baseline_mae))


def test_holdout_turnout_does_not_leak_into_predictions(spark, hostile, store):
    turnout_df = station_turnout(spark, hostile).where("tour = 1")
    perturbed_df = turnout_df.withColumn(
        "turnout", F.expr("if(annee = 2022, 0.01, turnout)")
    )
    expected_df, actual_df = (
        stations.predict_turnout(df, store).drop("actual")
        for df in (turnout_df, perturbed_df)
    )
    assert (
        expected_df.where("predicted BETWEEN 0 AND 1").count()
        == turnout_df.where("annee = 2022").count()
        > 0
    )
    assert_rows_equal(actual_df, expected_df)
    assert stations.predict_turnout(turnout_df.where("annee = 2022"), store).isEmpty()


def test_identical_profiles_yield_one_cluster_and_zero_pca_scores(spark, small, store):
    profiles_df = stations.build_station_profiles(spark, small).withColumns(
        dict.fromkeys(SHARE_COLUMNS, F.lit(1 / 6))
    )
    assert (
        stations.cluster_profiles(profiles_df, store)
        .select("cluster")
        .distinct()
        .count()
        == 1
    )
    assert (
        stations.compute_pca_scores(profiles_df, store)
        .where("abs(score_1) + abs(score_2) > 1e-9")
        .isEmpty()
    )
    assert stations.compute_pca_scores(profiles_df.limit(2), store).isEmpty()


def test_fewer_distinct_profiles_than_clusters(spark, small, store):
    profiles_df = stations.build_station_profiles(spark, small).withColumns(
        dict.fromkeys(SHARE_COLUMNS, F.col("annee") / 1e4)
    )
    clusters_df = stations.cluster_profiles(profiles_df, store)
    assert (
        clusters_df.select("cluster").distinct().count() == 3
        and clusters_df.where("distance > 1e-9").isEmpty()
    )


def brute_force_min_error(votes, target):
    errors = []
    for fixed_rates in map(np.array, product([0, 1, np.nan], repeat=votes.shape[1])):
        free_mask = np.isnan(fixed_rates)
        rates = np.nan_to_num(fixed_rates)
        rates[free_mask] = np.linalg.lstsq(votes[:, free_mask], target - votes @ rates)[
            0
        ].clip(0, 1)
        errors.append(np.linalg.norm(votes @ rates - target))
    return min(errors)


@pytest.mark.parametrize("n_stations", [1, 3, 40])
def test_bounded_least_squares_finds_optimum(n_stations):
    rng = np.random.default_rng(n_stations)
    for _ in range(40):
        base_votes = rng.integers(0, 50, (n_stations, 5)) * rng.choice(
            [0, 1, 1, 1, 1000], 5
        )
        votes = base_votes[:, rng.integers(0, 5, 5)].astype(float)
        target = (
            votes @ rng.uniform(-0.5, 1.5, 5) + rng.normal(0, 5, n_stations)
        ).clip(0)
        rates = transfers.bounded_least_squares(votes.T @ votes, votes.T @ target)
        assert ((rates >= 0) & (rates <= 1)).all()
        assert (
            np.linalg.norm(votes @ rates - target)
            <= brute_force_min_error(votes, target) + 1e-6
        )


def test_unemployment_forecast_beats_baseline(spark, medium, store):
    forecasts = (
        unemployment.forecast_unemployment(spark, medium, store.root)
        .toPandas()
        .dropna()
    )
    mae, baseline_mae = (
        (forecasts[name] - forecasts.actual).abs().mean()
        for name in ("forecast", "last_known")
    )
    assert len(forecasts) >= 100 and mae <= 0.8 * baseline_mae
    assert read_evaluation_metrics(store) == pytest.approx((mae, baseline_mae))


def test_zones_with_enough_history_get_four_finite_forecasts(spark, source):
    expected = []
    for town, rates in run_definition_as_pandas("unemployment_rates", source).groupby(
        "ville"
    ):
        series = rates.set_index(["annee", "num_trimestre"]).taux_chomage.sort_index()
        if len(history := series.loc[:2024]) >= 8:
            expected += [
                (town, quarter, series.get((2025, quarter)), history.iloc[-1])
                for quarter in (1, 2, 3, 4)
            ]
    forecasts_df = unemployment.forecast_unemployment(spark, source)
    assert_rows_equal(forecasts_df.drop("forecast"), expected)
    assert np.isfinite(forecasts_df.toPandas().forecast).all()


def test_holdout_rates_do_not_leak_into_forecasts(spark, small):
    rates_df = unemployment_rates(read_table(spark, small, "unemployment_wide"))
    expected_df = unemployment.forecast_year(rates_df, 2025)
    actual_df = unemployment.forecast_year(rates_df.where("annee < 2025"), 2025)
    assert_rows_equal(actual_df.drop("actual"), expected_df.drop("actual"))


def test_election_backtest_beats_last_result_baseline(spark, medium, store):
    outlook.forecast_next_election(spark, medium, store.root)
    error, baseline_error = read_evaluation_metrics(store)
    assert error < baseline_error


def test_indicator_projection_extrapolates_recent_linear_trend(spark):
    trend_rows = [
        ("Aix", MEASURES[0], 2022 + step // 4, 1 + step % 4, 5 + step / 2)
        for step in range(12)
    ]
    out_of_window_rows = [("Aix", MEASURES[0], year, 1, 99.0) for year in (2021, 2027)]
    observations = [
        *trend_rows,
        *out_of_window_rows,
        ("Aix", MEASURES[1], 2023, 2, 7.0),
    ]
    df = spark.createDataFrame(
        observations,
        "ville string, measure string, annee int, trimestre int, value double",
    )
    # 2026 Q4 is 19 quarters after 2022 Q1, so the trend reaches 5 + 19 * 0.5 = 14.5.
    assert_rows_equal(
        outlook.projected_indicators(df, 2027), [("Aix", 2027, 14.5, 7.0, None, None)]
    )


def test_backtest_also_uses_projected_indicators(spark, small, monkeypatch):
    years = []
    original_fn = outlook.projected_indicators
    monkeypatch.setattr(
        outlook,
        "projected_indicators",
        lambda df, year: years.append(year) or original_fn(df, year),
    )
    outlook.forecast_next_election(spark, small)
    assert sorted(years) == [2022, 2027]


def test_popularity_matches_manual_calculation(spark):
    included = [
        (1, 2017, 1, 10, 100),
        (1, 2017, 1, 50, 200),
        (1, 2022, 1, 50, 100),
        (2, 2012, 1, 0, 40),
    ]
    excluded = [(1, 2022, 2, 99, 100), (1, 2022, 1, 101, 100), (3, 2022, 1, 0, 0)]
    schema = "candidat_id long, annee int, tour int, nb_voix long, exprimes int"
    # The weighted mean of shares 0.2 (weight 0.5) and 0.5 (weight 1) is 0.6 / 1.5 = 0.4.
    assert_rows_equal(
        popularity.compute_popularity(
            spark.createDataFrame(included + excluded, schema)
        ),
        [(1, 0.4), (2, 0.0)],
    )
