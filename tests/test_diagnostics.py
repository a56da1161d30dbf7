"""Tests for residual trends, sampling, approximate statistics and figure tables."""

import numpy as np
import pytest

from hourline.operators.frames import LookupTable
from hourline.operators.residuals import compute_residual_stats, scatter_sample
from hourline.plans import diagnostics, exploration
from hourline.plans.evaluation import read_forecast_pairs
from hourline.schema import VARIABLES
from hourline.workspace import materialize
from tests.brute_force import lowess
from tests.support import assert_frames_equal, fetched, run_sql_definition


def compute_lowess_trends(data_dir, passes):
    by_forecaster = run_sql_definition("forecast_pairs", data_dir).groupby("forecaster")
    return by_forecaster.apply(lowess, passes, include_groups=False).reset_index(
        level=0
    )


def assert_near_quantile(estimate, values, probability):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.005) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.005) * len(values) - 1


def test_residual_trend(spark, data_dir):
    assert_frames_equal(
        diagnostics.residual_trend(spark, data_dir),
        compute_lowess_trends(data_dir, 0),
        1e-6,
    )


def test_robust_residual_trend(spark, data_dir):
    expected = compute_lowess_trends(data_dir, 3).drop(columns="bandwidth")
    assert_frames_equal(
        diagnostics.residual_trend_robust(spark, data_dir), expected, 1e-6
    )


def test_sample_is_uniform_and_has_exact_size(spark, larger_sample):
    pairs = run_sql_definition("forecast_pairs", larger_sample)
    sample = fetched(
        diagnostics.residual_scatter_sample(spark, larger_sample, size=2000)
    )
    assert len(sample.drop_duplicates().merge(pairs)) == len(sample)
    for forecaster, population in pairs.groupby("forecaster"):
        forecaster_sample = sample[sample.forecaster == forecaster]
        assert len(forecaster_sample) == min(len(population), 2000)
        for column in ("predicted", "residual", "ts", "city"):
            ecdfs = (
                np.searchsorted(np.sort(pdf[column]), population[column], side="right")
                / len(pdf)
                for pdf in (forecaster_sample, population)
            )
            assert abs(np.subtract(*ecdfs)).max() <= 0.04


def test_smaller_sample_is_subset_of_larger_sample(spark, awkward):
    small_df, large_df = (
        diagnostics.residual_scatter_sample(spark, awkward, n) for n in (20, 900)
    )
    assert small_df.exceptAll(large_df).isEmpty()


def test_sampling_retries_when_hash_threshold_is_too_low(spark, awkward):
    pairs_df = materialize(read_forecast_pairs(spark, awkward))
    retried_df = scatter_sample(
        pairs_df, LookupTable.of(compute_residual_stats(pairs_df)), 20, oversampling=0.5
    )
    assert_frames_equal(
        retried_df, diagnostics.residual_scatter_sample(spark, awkward, 20)
    )


def test_error_bands(spark, data_dir):
    pairs = run_sql_definition("forecast_pairs", data_dir)
    residuals_by_level = pairs.groupby(
        ["forecaster", 10 * np.floor(pairs.predicted / 10)]
    ).residual
    bands = diagnostics.approx_error_bands(spark, data_dir).collect()
    assert len(bands) == residuals_by_level.ngroups
    for band in bands:
        residuals = residuals_by_level.get_group((band.forecaster, band.level_low))
        assert band.n_samples == len(residuals)
        for estimate, probability in (
            (band.q05, 0.05),
            (band.q50, 0.5),
            (band.q95, 0.95),
        ):
            assert_near_quantile(estimate, residuals, probability)


def test_variable_profile(spark, data_dir):
    by_city = run_sql_definition("current_readings", data_dir).groupby("city")
    profiles = exploration.approx_variable_profile(spark, data_dir).collect()
    assert len(profiles) == by_city.ngroups * len(VARIABLES)
    for row in profiles:
        column = by_city.get_group(row.city)[row.variable]
        values = column.dropna()
        assert (row.n_values, row.n_missing) == (len(values), column.isna().sum())
        if values.empty:
            assert row[4:] == (None, None, None, None, None, 0)
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.1, abs=2)
        for estimate, probability in ((row.q01, 0.01), (row.q50, 0.5), (row.q99, 0.99)):
            assert_near_quantile(estimate, values, probability)


def test_figure_tables_overwrite_previous_run(spark, sample, awkward, tmp_path):
    out_dir = f"{tmp_path}/not/there/yet"
    diagnostics.figure_tables(spark, awkward, out_dir)
    manifest = diagnostics.figure_tables(spark, sample, out_dir).collect()
    assert sorted(row.figure for row in manifest) == [1, 2, 2, 3, 3, 4, 5, 6, 7]
    for name, _, n_rows in manifest:
        expected = (
            compute_lowess_trends(sample, 0)
            if name == "residual_trend"
            else run_sql_definition(name, sample)
        )
        assert n_rows == len(expected)
        assert_frames_equal(
            spark.read.parquet(f"{out_dir}/figures/{name}"), expected, 1e-6
        )
