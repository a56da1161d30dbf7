"""Check that jobs with special handling for empty input still return their usual schema."""

import shutil

import pytest

from hourline.plans import (
    design,
    diagnostics,
    experiments,
    ingest,
    run,
    scoring,
    training,
)
from hourline.schema import TABLE_SCHEMAS
from hourline.streaming import models
from tests.support import write_landed_table


@pytest.fixture(scope="module")
def no_rows(sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in TABLE_SCHEMAS:
        if name in ("cities", "saved_models", "model_terms"):
            shutil.copy(f"{sample}/{name}.parquet", data_dir)
        else:
            write_landed_table(data_dir, name, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        design.preprocess_design,
        training.unhealthy_hour_classifier,
        run.forecast_run_from_responses,
    ],
)
def test_empty_training_set_returns_empty_output_with_same_schema(
    spark, sample, no_rows, job
):
    result = job(spark, no_rows)
    assert result.isEmpty()
    assert result.dtypes == job(spark, sample).dtypes


@pytest.mark.parametrize(
    "job",
    [
        ingest.resume_ingest,
        design.scaler_statistics,
        design.design_gram_matrix,
        training.train_ridge_model,
        training.ridge_descent_history,
        experiments.ridge_alpha_search,
        experiments.multi_horizon_ridge,
        scoring.saved_model_gradient,
        diagnostics.residual_trend,
        models.stream_update_ridge,
    ],
)
def test_empty_input_returns_empty_output(spark, no_rows, job):
    assert job(spark, no_rows).isEmpty()


def test_empty_input_lists_models_with_null_metrics(spark, no_rows):
    comparison = scoring.compare_saved_models(spark, no_rows).collect()
    assert {(row.n_rows, row.rmse, row.bias) for row in comparison} == {(0, None, None)}


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_saved_model,
        scoring.recursive_day_forecast,
        scoring.saved_model_gradient,
    ],
)
def test_model_with_unknown_feature_returns_empty_output(spark, sample, tmp_path, job):
    model_params = {"intercept": 0.0, "target_mean": 1.0, "target_std": 1.0}
    term = {
        "feature": "retired; --",
        "feature_mean": 0.0,
        "feature_std": 1.0,
        "weight": 1.0,
    }
    write_landed_table(tmp_path, "saved_models", [{"model_id": 1, **model_params}])
    write_landed_table(tmp_path, "model_terms", [{"model_id": 1, **term}])
    assert job(spark, sample, model_dir=str(tmp_path)).isEmpty()
