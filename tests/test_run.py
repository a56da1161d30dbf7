"""End-to-end pipeline tests covering API responses, the cache and the CLI."""

import shutil

import pandas as pd
import pytest

from hourline import cli
from hourline.operators.frames import create_local_dataframe
from hourline.plans import run
from hourline.schema import SERIES_SCHEMA
from hourline.sources.csv_cache import CacheMissError
from hourline.sources.model_store import load_model
from tests import brute_force
from tests.brute_force import KEYS, fit_ridge, rms, split_by_time
from tests.support import assert_frames_equal, fetched, run_sql, run_sql_definition


def read_city_report(out_dir):
    (report_path,) = out_dir.glob("reports/city_metrics/*.csv")
    return pd.read_csv(report_path).set_index("city")


@pytest.fixture(scope="module")
def finished(spark, larger_sample, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("run")
    return out_dir, fetched(
        run.forecast_run_from_responses(spark, larger_sample, str(out_dir))
    )


def test_run_forecasts_test_split_with_rmse_close_to_exact_ridge(
    finished, larger_sample
):
    _, forecasts = finished
    design_pdf, terms = brute_force.design(larger_sample, "ingest_responses")
    train, _, test = split_by_time(design_pdf)
    previous_pm25 = pd.concat([train, test]).groupby(KEYS[:2]).pm2_5.shift()
    expected = test[[*KEYS, "pm2_5"]].assign(baseline=previous_pm25.fillna(test.pm2_5))
    assert_frames_equal(forecasts.drop(columns="predicted"), expected)
    rmse = rms(forecasts.predicted - forecasts.pm2_5)
    assert 0.85 <= rmse / fit_ridge(train, terms).rmse(test) <= 1.1


def test_run_writes_reports_consistent_with_forecasts(finished):
    out_dir, forecasts = finished
    errors = forecasts.predicted - forecasts.pm2_5
    rmse_by_city = errors.groupby(forecasts.city).apply(rms)
    assert read_city_report(out_dir).rmse.to_dict() == pytest.approx(
        rmse_by_city.to_dict()
    )
    (summary_path,) = out_dir.glob("reports/summary/*.txt")
    assert f"{rms(errors):.4f}" in summary_path.read_text(encoding="utf-8")
    assert len(list(out_dir.glob("figures/*/_SUCCESS"))) == 9


def test_restart_does_not_require_api_responses(
    spark, finished, larger_sample, tmp_path
):
    out_dir, forecasts = finished
    shutil.copy(f"{larger_sample}/cities.parquet", tmp_path)
    assert_frames_equal(run.run_forecast(spark, str(tmp_path), str(out_dir)), forecasts)


def test_run_from_cache_table(spark, larger_sample, tmp_path):
    metrics = fetched(run.forecast_run_from_cache(spark, larger_sample, str(tmp_path)))
    design_pdf, terms = brute_force.design(larger_sample, "load_cached_series")
    train, _, test = split_by_time(design_pdf)
    unhealthy_by_city = (100 * (test.pm2_5 >= 35.4)).groupby(test.city)
    expected = unhealthy_by_city.agg(n_samples="size", pct_bad="mean").reset_index()
    assert_frames_equal(metrics[expected.columns], expected)
    assert_frames_equal(
        read_city_report(tmp_path).reset_index()[metrics.columns], metrics
    )

    overall_rmse = (metrics.rmse**2 @ metrics.n_samples / len(test)) ** 0.5
    assert 0.85 <= overall_rmse / fit_ridge(train, terms, alpha=0.5).rmse(test) <= 1.1
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert (saved_model.alpha, saved_model.learning_rate) == (0.5, 0.005)


def test_cache_miss_error_reports_missing_series(spark, sample, tmp_path):
    requested_df = create_local_dataframe(spark, [("velmora", 404)], SERIES_SCHEMA)
    with pytest.raises(CacheMissError, match="velmora/404"):
        run.run_forecast(
            spark, sample, str(tmp_path), skip_fetch=True, requested=requested_df
        )


def test_cli_reruns_from_cache_dir(spark, finished, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    config_path = tmp_path / "run.toml"
    config_path.write_text("[features]\nlag_hours = [1, 24]\nrolling_hours = []\n")
    options = [
        "--cache-dir",
        f"{finished[0]}/cache",
        "--config",
        str(config_path),
        "--alpha",
        "0",
    ]
    assert cli.main([str(tmp_path), f"{tmp_path}/out", *options]) == 0
    assert "RMSE (model)" in capsys.readouterr().out
    model = load_model(spark, f"{tmp_path}/out/model")
    lag_features = {name for name in model.terms if name.startswith("pm25_")}
    assert (model.alpha, lag_features) == (
        0,
        {"pm25_lag_1", "pm25_lag_24", "pm25_delta_1_24"},
    )


def test_cli_reports_cities_missing_from_cache(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(CacheMissError, match="1 cities.*: empty"):
        cli.main([awkward, str(tmp_path), "--skip-fetch"])
    assert not (tmp_path / "model").exists()


def test_run_from_files_matches_run_from_table(
    spark, finished, larger_sample, tmp_path
):
    successful_responses = run_sql(
        "FROM api_responses WHERE http_status = 200 AND body NOTNULL", larger_sample
    )
    for row in successful_responses.itertuples():
        partition_dir = (
            tmp_path / f"in/city={row.city}/site_id={row.site_id}/feed={row.feed}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{row.response_id}.json").write_bytes(row.body.encode())
    (tmp_path / "in/retry-2.json").touch()
    (summary,) = run.summarise_folder_run(
        spark, larger_sample, f"{tmp_path}/in"
    ).collect()

    n_valid = (
        run_sql_definition("validate_responses", larger_sample).status == "ok"
    ).sum()
    split_sizes = map(
        len, split_by_time(brute_force.design(larger_sample, "ingest_responses")[0])
    )
    n_files = len(successful_responses) + 1
    n_hours = len(run_sql_definition("ingest_responses", larger_sample))
    assert summary[:6] == (n_files, n_files - n_valid, n_hours, *split_sizes)
    errors = finished[1][["predicted", "baseline"]].sub(finished[1].pm2_5, axis=0)
    assert summary[6:8] == pytest.approx(errors.apply(rms).tolist())
