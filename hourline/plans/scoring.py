"""Score, compare and inspect saved models and their training logs.

`model_dir` is the directory containing the model tables; it defaults to `data_dir`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config
from hourline.functions.values import EPSILON, number, meets_threshold
from hourline.models.comparison import compute_model_errors
from hourline.models.explanation import top_feature_contributions
from hourline.models.linear import INTERCEPT, LinearModel
from hourline.models.recursive import forecast_days
from hourline.operators.crowding import count_rows_per_series
from hourline.operators.encoding import CITY_PREFIX, collect_dummy_categories
from hourline.operators.features import (
    completed_features,
    feature_names,
    required_variables,
    is_complete,
)
from hourline.operators.frames import create_local_dataframe
from hourline.operators.model_logs import apply_early_stopping, top_terms_by_weight
from hourline.operators.moments import (
    Moments,
    collect_moments,
    combine_moments,
    total_moments,
)
from hourline.operators.replay import build_point_in_time_features
from hourline.plans.features import build_features
from hourline.schema import MODEL_INPUTS, SERIES_HOUR_KEYS, TARGET
from hourline.sources.model_store import load_model
from hourline.sources.tables import read_readings, read_table
from hourline.workspace import run_concurrently, resolve_output_folder, write_table

SCORED_TABLE = "scored_hours"
REPLAYED_TABLE = "replayed_hours"


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast every hour of every series with the latest saved model and write the forecasts."""
    model = load_model(spark, model_dir or data_dir)
    scored = _compute_predictions(spark, data_dir, config, model).selectExpr(
        *SERIES_HOUR_KEYS,
        f"{model.model_id}L AS model_id",
        TARGET,
        "predicted",
        f"{meets_threshold('predicted', config.threshold)} AS alert",
    )
    return write_table(
        scored, f"{resolve_output_folder(spark, out_dir)}/{SCORED_TABLE}"
    )


def explain_alerts(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    model_dir: str | None = None,
    count: int = 3,
) -> DataFrame:
    """Return the features that increase the forecast most for each hour that raises an alert."""
    model = load_model(spark, model_dir or data_dir)
    scored = _compute_predictions(spark, data_dir, config, model)
    return top_feature_contributions(
        scored.filter(meets_threshold("predicted", config.threshold)), model, count
    )


def replay_live_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare each hour's hindsight forecast with its point-in-time forecast.

    The difference is the look-ahead bias that late readings, corrections and interpolation
    introduce into a backtest.
    """
    model = load_model(spark, model_dir or data_dir)
    model_features = _supported_feature_names(model, config)
    readings, calendar = read_readings(
        spark, data_dir, required_variables(model_features)
    )
    # When series are not split into blocks, both paths check for skew, so share the row counts.
    series_sizes = None if calendar.blocks.hours else count_rows_per_series(readings)
    live = model.predict(
        build_point_in_time_features(
            readings, calendar, config.features, model_features, series_sizes
        ),
        model_features,
    )
    hindsight = _compute_predictions(
        spark, data_dir, config, model, series_sizes
    ).selectExpr(
        *SERIES_HOUR_KEYS,
        f"{model.model_id}L AS model_id",
        TARGET,
        "predicted AS predicted_hindsight",
    )
    alert_exprs = (
        meets_threshold(f"predicted_{mode}", config.threshold)
        for mode in ("hindsight", "live")
    )
    comparison = hindsight.join(
        live.selectExpr(*SERIES_HOUR_KEYS, "predicted AS predicted_live"),
        list(SERIES_HOUR_KEYS),
        "left",
    ).selectExpr("*", f"{' <> '.join(alert_exprs)} AS alert_differs")
    return write_table(
        comparison, f"{resolve_output_folder(spark, out_dir)}/{REPLAYED_TABLE}"
    )


def recursive_day_forecast(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each day recursively from midnight, using the latest model's predictions as lags."""
    model, features = _load_model_and_features(spark, data_dir, config, model_dir)
    return forecast_days(features, model, config.features)


def saved_model_gradient(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the latest model's losses and gradient on the readings; a zero gradient is optimal."""
    schema = (
        "feature string, gradient double, n_rows bigint, mse double, ridge_loss double"
    )
    model, features = _load_model_and_features(spark, data_dir, config, model_dir)
    if not model.is_usable(feature_names(config.features)):
        return create_local_dataframe(spark, [], schema)
    mean, std = model.target.statistics(TARGET)
    residual_expr = (
        f"{model.output()} - ({TARGET} - {number(mean)}) / {number(max(std, EPSILON))}"
    )
    labeled_df = features.filter(f"{TARGET} IS NOT NULL AND {model.has_terms()}")
    moments_by_city = collect_moments(
        labeled_df.selectExpr("*", f"{residual_expr} AS residual"),
        ["city"],
        [*model.columns, "residual"],
    )
    return create_local_dataframe(
        spark, _gradient_rows(model, moments_by_city) if moments_by_city else [], schema
    )


def compare_saved_models(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the error and bias of every saved model on the same hours, for model selection."""
    feature_columns = feature_names(config.features)
    complete_df = _load_features(spark, data_dir, config).filter(
        is_complete(config.features)
    )
    readings, calendar = read_readings(spark, data_dir, ())
    cities = collect_dummy_categories(
        calendar.attach(readings), "city", config.design.max_dummies + 1
    )
    return compute_model_errors(
        read_table(spark, model_dir or data_dir, "saved_models"),
        read_table(spark, model_dir or data_dir, "model_terms"),
        total_moments(complete_df, [*feature_columns, TARGET], cities),
        feature_columns,
    )


def learning_curves(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each logged run's losses up to its early stopping epoch, flagging the best epoch."""
    return apply_early_stopping(
        read_table(spark, data_dir, "epoch_losses"), config.training
    )


def top_feature_weights(
    spark: SparkSession, data_dir: str, count: int = 25
) -> DataFrame:
    """Return the most influential features of every saved model, with their direction."""
    return top_terms_by_weight(read_table(spark, data_dir, "model_terms"), count)


def _supported_feature_names(model: LinearModel, config: Config) -> list[str]:
    return [name for name in feature_names(config.features) if name in model.columns]


def _compute_predictions(
    spark: SparkSession,
    data_dir: str,
    config: Config,
    model: LinearModel,
    series_sizes: DataFrame | None = None,
) -> DataFrame:
    """Predict every hour the model can score, building only the features it uses."""
    model_features = _supported_feature_names(model, config)
    features = build_features(
        spark, data_dir, config, wanted=model_features, sizes=series_sizes
    )
    return model.predict(features, model_features)


def _load_features(spark: SparkSession, data_dir: str, config: Config) -> DataFrame:
    return completed_features(
        *read_readings(spark, data_dir, MODEL_INPUTS), config.features
    )


def _load_model_and_features(
    spark: SparkSession, data_dir: str, config: Config, model_dir: str | None
) -> tuple[LinearModel, DataFrame]:
    return run_concurrently(
        spark,
        lambda: load_model(spark, model_dir or data_dir),
        lambda: _load_features(spark, data_dir, config),
    )


def _gradient_rows(
    model: LinearModel, moments_by_city: dict[tuple, Moments]
) -> list[tuple]:
    """Compute gradients from the moments of the model columns and the residual (last column)."""
    total = combine_moments(moments_by_city.values())
    mean_residual = total.mean[-1]
    # Map each term to its mean and its covariance with the residual.
    term_stats = dict(zip(total.names, zip(total.mean, total.covariance[-1])))
    for (city,), city_moments in moments_by_city.items():
        row_fraction = city_moments.n_rows / total.n_rows
        term_stats[CITY_PREFIX + city] = row_fraction, row_fraction * (
            city_moments.mean[-1] - mean_residual
        )

    gradients = {INTERCEPT: 2 * mean_residual}
    for name, weight in model.terms.items():
        term_mean, covariance = term_stats.get(name, (0.0, 0.0))
        scaler_mean, scaler_std = model.features.statistics(name)
        mean_product = (
            covariance + mean_residual * (term_mean - scaler_mean)
        ) / scaler_std
        gradients[name] = 2 * mean_product + 2 * model.alpha * weight
    mse = total.select(["residual"]).mean_square(np.ones(1))
    return [
        (*entry, total.n_rows, mse, mse + model.penalty) for entry in gradients.items()
    ]
