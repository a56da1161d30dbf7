"""Test point-in-time replay and model promotion against row-by-row reference implementations."""

import shutil

import numpy as np
import pandas as pd
import pytest

from hourline.config import FeatureConfig
from hourline.operators import crowding
from hourline.operators.calendar import Calendar
from hourline.operators.replay import build_point_in_time_features
from hourline.operators.versions import hourly_readings
from hourline.plans import promotion, scoring
from hourline.plans.experiments import ALPHAS
from hourline.sources.model_store import load_model
from hourline.sources.tables import read_table
from tests import brute_force
from tests.brute_force import FEATURES, KEYS, fit_ridge, rms, split_by_time
from tests.support import (
    assert_frames_equal,
    at,
    fetched,
    run_sql,
    run_sql_definition,
    write_landed_table,
)


def test_live_forecast_uses_only_readings_available_at_forecast_time(
    spark, awkward, tmp_path
):
    replayed = fetched(scoring.replay_live_forecasts(spark, awkward))
    hindsight = replayed.rename(columns={"predicted_hindsight": "predicted"}).iloc[
        :, :6
    ]
    assert_frames_equal(
        hindsight,
        run_sql_definition("score_saved_model", awkward).drop(columns="alert"),
    )
    alerts = replayed.dropna(subset="predicted_live").filter(like="predicted") >= 35.4
    assert (
        replayed.alert_differs.dropna().tolist() == (alerts.sum(axis=1) == 1).tolist()
    )

    for name in ("cities", "saved_models", "model_terms"):
        shutil.copy(f"{awkward}/{name}.parquet", tmp_path)
    for hour in map(at, (168, 196, 226, 290, 336)):
        as_of_filter = f"ts < '{hour}' AND fetched_at <= '{hour}'"
        snapshot = run_sql(f"FROM observations WHERE {as_of_filter}", awkward)
        snapshot.to_parquet(tmp_path / "observations.parquet")
        expected = run_sql_definition("score_saved_model", str(tmp_path)).query(
            "ts == @hour"
        )
        live = replayed.query("ts == @hour").rename(
            columns={"predicted_live": "predicted"}
        )
        assert len(expected) > 0
        assert_frames_equal(
            live[[*KEYS, "predicted"]].dropna(), expected[[*KEYS, "predicted"]]
        )


def test_replay_is_independent_of_block_size(spark, awkward):
    readings_df = hourly_readings(read_table(spark, awkward, "observations"))
    cities_df = read_table(spark, awkward, "cities")
    config = FeatureConfig((1, 30), (3,))
    single_block_df, multi_block_df = (
        build_point_in_time_features(
            readings_df, Calendar.of(cities_df, block_hours), config, FEATURES
        )
        for block_hours in (2400, 24)
    )
    assert_frames_equal(multi_block_df, single_block_df)


@pytest.mark.parametrize("block_hours", [2400, 24])
@pytest.mark.parametrize("crowded_rows", [crowding.CROWDED_ROWS, 3])
def test_replay_handles_version_edge_cases_with_and_without_skew(
    spark, tmp_path, monkeypatch, crowded_rows, block_hours
):
    monkeypatch.setattr(crowding, "CROWDED_ROWS", crowded_rows)
    # Synthetic reading versions: (reading_id, site_id, hour, fetched_at, pm2_5).
    versions = [
        *[(1, 1, 0, at(0.5), 10.0)] * 3,
        (2, 1, 0, at(2.5), 15.0),  # superseded within the hour
        (4, 1, 0, at(3), 20.0),
        (3, 1, 0, at(4), 25.0),  # out of order: arrives after its correction
        (None, 1, 3, at(3.5), 30.0),
        (5, 1, 4, None, 40.0),
        (6, 1, 4, at(7), None),  # retracts the previous value
        *[(7, None, 22, at(22.5), 50.0)] * 2,
        (None, 2, 23, at(23.5), 60.0),
        (8, 3, 0, at(25), 70.0),  # arrives after the calendar ends
    ]
    rows = [
        dict(
            reading_id=reading_id,
            city="a",
            site_id=site_id,
            ts=at(hour),
            fetched_at=fetched_at,
            pm2_5=value,
        )
        for reading_id, site_id, hour, fetched_at, value in versions
    ]
    write_landed_table(tmp_path, "observations", [*rows, rows[0] | {"city": None}, {}])
    dates = {"start_date": at(0).date(), "end_date": at(24).date()}
    write_landed_table(tmp_path, "cities", [{"city": "a"} | dates])

    readings_df = hourly_readings(read_table(spark, str(tmp_path), "observations"))
    calendar = Calendar.of(read_table(spark, str(tmp_path), "cities"), block_hours)
    live_df = build_point_in_time_features(
        readings_df, calendar, FeatureConfig((1,), (3,)), ["pm25_lag_1"]
    )
    expected_lags = [10.0, 10.0, 20.0, 20.0, 40.0, 40.0, *[20.0] * 18]
    # Blocks are joined by key, so a series with a null site_id is replayed only when unsplit.
    null_site_rows = (
        [] if calendar.blocks.hours else [(None, at(hour), 50.0) for hour in (23, 24)]
    )
    assert live_df.orderBy("site_id", "ts").select(
        "site_id", "ts", "pm25_lag_1"
    ).collect() == [
        *null_site_rows,
        *((1, at(hour), value) for hour, value in enumerate(expected_lags, start=1)),
        (2, at(24), None),
    ]


def compute_rmse_and_recall(pdf, predicted):
    is_unhealthy = pdf.pm2_5.round(6) >= 35.4
    return rms(predicted - pdf.pm2_5), (is_unhealthy & (predicted >= 35.4)).sum() / (
        is_unhealthy.sum() + 1e-8
    )


def test_promotion_deploys_better_challenger_once_and_rejects_worse(
    spark, awkward, tmp_path
):
    design_pdf, terms = brute_force.design(awkward)
    train, *holdouts = split_by_time(design_pdf)
    best_alpha = min(
        ALPHAS, key=lambda alpha: fit_ridge(train, terms, alpha).rmse(holdouts[0])
    )
    retrained_model = fit_ridge(train, terms, best_alpha)
    incumbent_forecasts = run_sql_definition("score_saved_model", awkward)
    incumbent_metrics = [
        compute_rmse_and_recall(scored, scored.predicted)
        for scored in (split[KEYS].merge(incumbent_forecasts) for split in holdouts)
    ]
    challenger_metrics = [
        compute_rmse_and_recall(split, split.pm2_5 + retrained_model.errors(split))
        for split in holdouts
    ]

    out_dir = str(tmp_path)
    model_dir = f"{tmp_path}/model"
    for _ in range(2):
        incumbent, challenger = promotion.retrain_and_promote(
            spark, awkward, out_dir
        ).collect()
        assert tuple(incumbent) == pytest.approx(
            ("incumbent", 2, 0.5, *np.ravel(incumbent_metrics), False)
        )
        assert tuple(challenger) == pytest.approx(
            ("challenger", None, best_alpha, *np.ravel(challenger_metrics), True)
        )
    n_stored, n_initial = (
        len(run_sql("FROM saved_models", directory))
        for directory in (model_dir, awkward)
    )
    assert n_stored == n_initial + 1
    metadata_files = tmp_path.glob("model/saved_models.parquet/*.parquet")
    assert len({tuple(pd.read_parquet(file)) for file in metadata_files}) == 1
    assert len(pd.read_parquet(f"{model_dir}/decisions.parquet")) == 1

    decisions_df = promotion.retrain_and_promote(
        spark, awkward, out_dir, model_dir=model_dir, alphas=[1e3]
    )
    assert [row.deployed for row in decisions_df.collect()] == [True, False]
    assert load_model(spark, model_dir).alpha == best_alpha
    forecasts = pd.read_parquet(f"{out_dir}/test_forecasts")
    assert compute_rmse_and_recall(forecasts, forecasts.predicted) == pytest.approx(
        challenger_metrics[1]
    )
