"""Check that every job with a reference SQL definition matches that query's output."""

import pytest

from hourline.plans import (
    alerts,
    cache,
    design,
    diagnostics,
    evaluation,
    exploration,
    features,
    ingest,
    scoring,
    series,
)
from hourline.streaming import forecasts, landing, models, readings
from tests.support import assert_frames_equal, run_sql_definition

BATCH_JOBS = [
    ingest.validate_responses,
    ingest.parse_responses,
    ingest.merge_weather_air,
    ingest.ingest_responses,
    ingest.upsert_responses,
    ingest.plan_refetch,
    cache.load_cached_series,
    cache.audit_cache,
    cache.export_series_csv,
    series.series_quality_report,
    series.complete_series,
    series.carry_fill_series,
    series.list_gaps,
    series.interpolation_error,
    features.build_features,
    features.unfilled_memory_features,
    features.known_at_issue_time,
    features.refresh_features,
    exploration.city_unhealthy_share,
    exploration.pollution_episodes,
    exploration.cycle_profiles,
    exploration.pm25_autocorrelation,
    exploration.persistence_by_horizon,
    design.split_summary,
    design.scaler_statistics,
    design.feature_drift,
    scoring.score_saved_model,
    scoring.explain_alerts,
    scoring.saved_model_gradient,
    scoring.compare_saved_models,
    scoring.learning_curves,
    scoring.top_feature_weights,
    evaluation.evaluation_report,
    evaluation.city_metrics,
    evaluation.classification_report,
    evaluation.baseline_order_effect,
    evaluation.error_breakdown,
    evaluation.compare_forecasters,
    evaluation.reverify_forecasts,
    alerts.alert_cutoff_curve,
    alerts.alert_cutoff_for_recall,
    alerts.episode_warnings,
    alerts.bad_day_detection,
    alerts.worst_missed_alerts,
    diagnostics.residual_summary,
    diagnostics.residual_histogram,
    diagnostics.residual_density_curves,
    diagnostics.actual_predicted_hexbin,
    diagnostics.forecast_tail_alert_zone,
    diagnostics.forecast_tail_all_series,
]
STREAM_JOBS = [
    landing.stream_ingest_responses,
    landing.stream_current_readings,
    readings.stream_fill_gaps,
    readings.stream_city_daily_air,
    models.stream_score_saved_model,
    forecasts.stream_alert_changes,
    forecasts.stream_error_monitor,
    forecasts.stream_verify_forecasts,
]


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_job_matches_sql_definition(spark, data_dir, job):
    expected = run_sql_definition(job.__name__, data_dir)
    assert len(expected) > 0
    assert_frames_equal(job(spark, data_dir), expected)


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_final_result_matches_sql_definition(spark, awkward, job):
    expected = run_sql_definition(job.__name__, awkward)
    assert len(expected) > 0
    assert_frames_equal(job(spark, awkward), expected)
