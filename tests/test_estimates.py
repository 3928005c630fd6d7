"""Test that approximate aggregates and samples stay within their error bounds."""

from __future__ import annotations

import numpy as np

from tallyhouse.analytics import coverage, turnout
from tests.comparing import to_tuples, run_reference_sql

ROUND_KEYS = ["annee", "tour"]


def test_approx_quantiles_are_within_rank_tolerance(spark, source):
    exact = (
        run_reference_sql("station_turnout", source)
        .to_pandas()
        .groupby(ROUND_KEYS)
        .turnout
    )
    approx = (
        turnout.approx_turnout_quantiles(spark, source)
        .toPandas()
        .sort_values("percentile")
    )
    assert len(approx) == exact.ngroups * len(turnout.PERCENTILES)
    for key, estimates in approx.groupby(ROUND_KEYS):
        values = np.sort(exact.get_group(key))
        target_ranks = len(values) * estimates.percentile / 100
        tolerance = 0.005 * len(values) + 1
        assert (estimates.n_stations == len(values)).all() and estimates.turnout.isin(
            values
        ).all()
        assert estimates.turnout.is_monotonic_increasing
        assert (
            values.searchsorted(estimates.turnout, "left") + 1
            <= target_ranks + tolerance
        ).all()
        assert (
            values.searchsorted(estimates.turnout, "right") >= target_ranks - tolerance
        ).all()


def test_distinct_counts_are_within_five_percent(spark, source):
    exact = {
        year: counts
        for year, *counts in to_tuples(
            run_reference_sql("exact_distinct_counts", source)
        )
    }
    approx = {
        year: counts
        for year, *counts in to_tuples(coverage.approx_distinct_counts(spark, source))
    }
    assert approx.keys() == exact.keys()
    for year, (n_rows, *counts) in exact.items():
        assert approx[year][0] == n_rows
        assert all(
            abs(estimate - count) <= max(0.05 * count, 2)
            for estimate, count in zip(approx[year][1:], counts)
        )


def test_stratified_sample_meets_quotas_and_estimates_mean(spark, source):
    stations = run_reference_sql("station_turnout", source).to_pandas()
    size_bins = np.digitize(stations.inscrits, [600, 1100])
    stations["size_class"] = np.array(["small", "medium", "large"])[size_bins]
    sample = turnout.quick_count_sample(spark, source).toPandas()
    assert len(sample.drop_duplicates().merge(stations)) == len(sample)

    strata = [*ROUND_KEYS, "size_class"]
    assert (
        sample.groupby(strata).size().equals(-(-stations.groupby(strata).size() // 20))
    )
    assert np.allclose(
        sample.groupby(strata).weight.sum(), stations.groupby(strata).size()
    )
    for key, round_sample in sample.groupby(ROUND_KEYS):
        population = stations.groupby(ROUND_KEYS).get_group(key).turnout
        error = abs(
            np.average(round_sample.turnout, weights=round_sample.weight)
            - population.mean()
        )
        assert error <= 5 * population.std(ddof=0) / np.sqrt(len(round_sample)) + 1e-12
