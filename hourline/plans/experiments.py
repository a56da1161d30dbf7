"""Model experiments: hyperparameter search, feature ablation, forecast horizons and generalisation.

Regardless of how many models it compares, an experiment builds the features once and aggregates
them into moments per split, fold or city. Fits and errors are computed by combining those moments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config
from hourline.functions import metrics
from hourline.functions.clock import to_epoch_hour
from hourline.functions.values import number
from hourline.models.descent import fit_gradient_descent
from hourline.models.linear import select_best_model, fit_ridge, persistence_rmse
from hourline.models.per_series import fit_per_series, predict_per_series
from hourline.operators.design import Design
from hourline.operators.encoding import dummy_names
from hourline.operators.features import (
    completed_features,
    feature_groups,
    feature_names,
    is_complete,
    lead_name,
    nearest_lag_name,
    warm_up_hours,
)
from hourline.operators.frames import aggregate, create_local_dataframe
from hourline.operators.moments import Moments, collect_moments, combine_moments
from hourline.plans.design import read_design
from hourline.plans.training import MODEL_DIR
from hourline.schema import MODEL_INPUTS, SERIES_KEYS, TARGET, double_columns_ddl
from hourline.sources.model_store import save_model
from hourline.sources.tables import read_readings
from hourline.workspace import resolve_output_folder, write_table

SERIES_MODELS_DIR = "series_models"
ALPHAS = (0.001, 0.01, 0.1, 0.5, 1.0, 10.0)

_BASELINE_COMPARISON_SCHEMA = (
    "n_train bigint, n_test bigint, rmse_model double, rmse_baseline double"
)


def ridge_alpha_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Report the RMSE for each ridge alpha and save the model with the lowest validation error."""
    columns_ddl = double_columns_ddl(
        ("alpha", "train_rmse", "val_rmse", "test_rmse", "weight_norm")
    )
    schema = f"{columns_ddl}, chosen boolean"
    splits = read_design(spark, data_dir, config).split_moments()
    if splits["train"] is None:
        return create_local_dataframe(spark, [], schema)
    models = [fit_ridge(splits["train"], alpha) for alpha in alphas]
    best_model = select_best_model(models, splits["val"])
    save_model(
        spark, best_model, f"{resolve_output_folder(spark, out_dir)}/{MODEL_DIR}"
    )
    rows = (
        (
            model.alpha,
            *map(model.rmse, splits.values()),
            np.linalg.norm(model.weights),
            model is best_model,
        )
        for model in models
    )
    return create_local_dataframe(spark, rows, schema)


def descent_grid_search(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    alphas: Sequence[float] = (0.1, 0.5, 1.0),
    learning_rates: Sequence[float] = (0.001, 0.005, 0.01),
) -> DataFrame:
    """Grid search alpha and learning rate using full-batch gradient descent with early stopping."""
    train, val, test = read_design(spark, data_dir, config).split_moments().values()
    rows = []
    for alpha, learning_rate in (
        product(alphas, learning_rates) if train and val else ()
    ):
        model, history = fit_gradient_descent(
            [train], val, config.override(alpha, learning_rate).training
        )
        epoch_stats = (len(history.losses), history.best_epoch)
        rows.append(
            (alpha, learning_rate, *epoch_stats, model.mse(val), model.rmse(test))
        )
    schema = (
        "alpha double, learning_rate double, epochs_run int, best_epoch int, "
        "val_loss double, test_rmse double"
    )
    return create_local_dataframe(spark, rows, schema)


def ridge_per_site(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Train, save and evaluate one model per series, each with its own chronological split."""
    readings, calendar = read_readings(spark, data_dir, MODEL_INPUTS)
    feature_columns = feature_names(config.features)
    features_df = completed_features(readings, calendar, config.features)
    features_df = calendar.attach(features_df.filter(is_complete(config.features)))

    # In a gap-filled series, the complete rows are exactly the hours after the warm-up period.
    start_hour = f"(first_hour + {warm_up_hours(config.features)})"
    train_ratio = config.design.train_ratio
    val_ratio = config.design.val_ratio
    train_end, test_start = (
        f"({start_hour} + floor((last_hour - {start_hour} + 1) * {number(ratio)}))"
        for ratio in (train_ratio, train_ratio + val_ratio)
    )
    train_df = features_df.filter(f"{to_epoch_hour('ts')} < {train_end}")
    models_df = write_table(
        fit_per_series(train_df, feature_columns, config.training.alpha),
        f"{resolve_output_folder(spark, out_dir)}/{SERIES_MODELS_DIR}",
    )
    test_df = features_df.filter(f"{to_epoch_hour('ts')} >= {test_start}")
    errors_df = aggregate(
        predict_per_series(test_df, models_df, feature_columns),
        SERIES_KEYS,
        "count(*) AS n_test",
        f"{metrics.rmse(f'predicted - {TARGET}')} AS rmse_model",
        f"{metrics.mae(f'predicted - {TARGET}')} AS mae_model",
        f"{metrics.rmse(f'{nearest_lag_name(config.features)} - {TARGET}')} AS rmse_baseline",
    )
    train_counts_df = models_df.select(*SERIES_KEYS, "n_train")
    return train_counts_df.join(errors_df, list(SERIES_KEYS), "left").fillna(
        {"n_test": 0}
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    n_folds: int = 5,
) -> DataFrame:
    """Run an expanding-window backtest over the later half of the rows, in equal consecutive folds."""
    design = Design.of_readings(
        *read_readings(spark, data_dir, MODEL_INPUTS),
        config,
        positions=lambda n: [
            n * (n_folds + k) // (2 * n_folds) for k in range(n_folds)
        ],
    )
    fold_expr = design.timeline.segment([str(k) for k in range(n_folds + 1)])
    folds_df = design.rows.selectExpr("*", f"{fold_expr} AS part")
    fold_moments = collect_moments(folds_df, ["part"], design.columns, design.cities)
    rows = []
    for fold in range(1, n_folds + 1):
        train = combine_moments(
            fold_moments.get((prior_fold,)) for prior_fold in range(fold)
        )
        if train and train.n_rows >= 2:
            rows.append(
                (
                    fold,
                    *_compare_with_baseline(train, fold_moments.get((fold,)), config),
                )
            )
    return create_local_dataframe(
        spark, rows, f"fold int, {_BASELINE_COMPARISON_SCHEMA}"
    )


def leave_one_city_out(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each city's test RMSE between a model trained without it and one trained on all cities."""
    design = read_design(spark, data_dir, config)
    group_moments = collect_moments(
        design.split_rows().filter("split <> 'val'"), ["split", "city"], design.columns
    )
    train_by_city, test_by_city = (
        {
            city: group_moments[split, city]
            for split, city in sorted(group_moments)
            if split == split_name
        }
        for split_name in ("train", "test")
    )
    alpha = config.training.alpha
    pooled_model = (
        fit_ridge(combine_moments(train_by_city.values()), alpha)
        if train_by_city
        else None
    )
    rows = []
    for city, held_out in test_by_city.items():
        train = combine_moments(
            moments
            for train_city, moments in train_by_city.items()
            if train_city != city
        )
        if train and train.n_rows >= 2:
            errors = (
                fit_ridge(train, alpha).rmse(held_out),
                pooled_model.rmse(held_out),
            )
            rows.append((city, train.n_rows, held_out.n_rows, *errors))
    schema = "city string, n_train bigint, n_test bigint, rmse_unseen double, rmse_pooled double"
    return create_local_dataframe(spark, rows, schema)


def feature_group_ablation(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Measure each feature group's contribution by reporting the RMSE of a model fitted without it."""
    design = read_design(spark, data_dir, config)
    groups = feature_groups(config.features)
    groups["weather"] = groups.pop("measured") + groups.pop("derived")
    groups.update(city=dummy_names(design.cities), none=())
    train, val, test = design.split_moments().values()
    rows = []
    for group, dropped_features in groups.items() if train else ():
        ablated_train = train.select(
            [name for name in train.names if name not in dropped_features]
        )
        model = fit_ridge(ablated_train, config.training.alpha)
        rows.append((group, len(model.weights), model.rmse(val), model.rmse(test)))
    schema = "dropped string, n_features int, val_rmse double, test_rmse double"
    return create_local_dataframe(spark, rows, schema)


def multi_horizon_ridge(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    horizons: Sequence[int] = (1, 3, 6, 12, 24),
) -> DataFrame:
    """Fit one ridge model per forecast horizon and compare it with the persistence baseline.

    Examples whose label falls in another split are excluded to prevent leakage.
    """
    leads = sorted({hours - 1 for hours in horizons})
    design = Design.of_readings(
        *read_readings(spark, data_dir, MODEL_INPUTS), config, leads=leads
    )
    labels = {lead + 1: lead_name(lead) for lead in leads}
    label_in_split_flags = (
        f"int({lead_name(lead)} IS NOT NULL AND ts + INTERVAL {lead} HOURS < split_end)"
        for lead in leads
    )
    # A row is valid for the `reach` shortest horizons, so each horizon's moments are the sum of
    # the groups with at least that reach.
    labelled_df = (
        design.split_rows()
        .selectExpr("*", f"{design.timeline.segment_end()} AS split_end")
        .selectExpr("*", f"{' + '.join(label_in_split_flags)} AS reach")
    )
    group_moments = collect_moments(
        labelled_df.fillna(0.0, list(labels.values())),
        ["split", "reach"],
        [*design.columns, *labels.values()],
        design.cities,
    )
    feature_columns = (*design.features, *dummy_names(design.cities))

    def get_moments(split: str, min_reach: int, label: str) -> Moments | None:
        combined = combine_moments(
            m
            for (s, reach), m in group_moments.items()
            if s == split and reach >= min_reach
        )
        return combined and replace(
            combined.select([*feature_columns, label]), names=(*feature_columns, TARGET)
        )

    rows = []
    for reach, (hours, label) in enumerate(labels.items(), start=1):
        if train := get_moments("train", reach, label):
            test = get_moments("test", reach, label)
            all_train = get_moments("train", 0, TARGET)
            rows.append(
                (
                    hours,
                    *_compare_with_baseline(train, test, config, scale_by=all_train),
                )
            )
    return create_local_dataframe(
        spark, rows, f"horizon_hours int, {_BASELINE_COMPARISON_SCHEMA}"
    )


def _compare_with_baseline(
    train: Moments,
    test: Moments | None,
    config: Config,
    scale_by: Moments | None = None,
) -> tuple:
    model = fit_ridge(train, config.training.alpha, scale_by)
    baseline_rmse = persistence_rmse(test, nearest_lag_name(config.features))
    return train.n_rows, test.n_rows if test else 0, model.rmse(test), baseline_rmse
