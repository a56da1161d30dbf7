"""Train models on the design matrix and save them for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config, TrainingConfig
from hourline.functions.values import number, meets_threshold_rounded
from hourline.models.descent import TrainingHistory, batch_count, fit_gradient_descent
from hourline.models.linear import LinearModel, fit_ridge
from hourline.models.logistic import fit_logistic, probability
from hourline.operators.design import Design
from hourline.operators.features import nearest_lag_name
from hourline.operators.frames import create_local_dataframe
from hourline.operators.moments import collect_moments, combine_moments
from hourline.operators.ranking import Buckets, values_at_position
from hourline.plans.design import read_design
from hourline.schema import SERIES_HOUR_KEYS, SERIES_HOUR_SCHEMA, TARGET
from hourline.sources.model_store import save_model
from hourline.workspace import resolve_output_folder, materialize

MODEL_DIR = "model"
CLASSIFIER_DIR = "classifier"

_WEIGHTS_SCHEMA = "feature string, weight double"
_VAL_BATCH_ID = -1


def train_ridge_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    alpha: float | None = None,
    learning_rate: float | None = None,
) -> DataFrame:
    """Train by mini-batch gradient descent with early stopping; save the model and its losses."""
    schema = f"{_WEIGHTS_SCHEMA}, best_epoch int, val_mse double"
    config = config.override(alpha, learning_rate)
    fit_result = train_in_batches(read_design(spark, data_dir, config), config.training)
    if fit_result is None:
        return create_local_dataframe(spark, [], schema)
    model, history = fit_result
    save_model(
        spark, model, f"{resolve_output_folder(spark, out_dir)}/{MODEL_DIR}", history
    )
    _, val_mse = history.losses[history.best_epoch]
    rows = ((*term, history.best_epoch, val_mse) for term in model.weight_rows())
    return create_local_dataframe(spark, rows, schema)


def train_in_batches(
    design: Design, config: TrainingConfig
) -> tuple[LinearModel, TrainingHistory] | None:
    """Assign training rows to mini-batches by a seeded hash and run gradient descent.

    Return None if there are no training rows. Test rows are excluded. If there are no validation
    rows, early stopping monitors the training rows instead.
    """
    n_batches = batch_count(design.timeline.positions[0], config)
    hash_bucket_expr = (
        f"pmod(xxhash64({config.seed}L, {', '.join(SERIES_HOUR_KEYS)}), {n_batches})"
    )
    batch_expr = design.timeline.segment([hash_bucket_expr, str(_VAL_BATCH_ID), "NULL"])
    batched_df = design.rows.filter(design.timeline.before(1)).selectExpr(
        "*", f"{batch_expr} AS batch"
    )
    moments_by_batch = collect_moments(
        batched_df, ["batch"], design.columns, design.cities
    )
    val_moments = moments_by_batch.pop((_VAL_BATCH_ID,), None)
    batches = [moments_by_batch[key] for key in sorted(moments_by_batch)]
    if not batches:
        return None
    return fit_gradient_descent(
        batches,
        val_moments or combine_moments(batches),
        config,
        random_start=True,
        stabilise=True,
    )


def ridge_exact_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit ridge regression in closed form and save the model."""
    train_moments = read_design(spark, data_dir, config).train_moments()
    if train_moments is None:
        return create_local_dataframe(spark, [], _WEIGHTS_SCHEMA)
    model = fit_ridge(train_moments, config.training.alpha)
    save_model(spark, model, f"{resolve_output_folder(spark, out_dir)}/{MODEL_DIR}")
    return create_local_dataframe(spark, model.weight_rows(), _WEIGHTS_SCHEMA)


def ridge_descent_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the training and validation loss per epoch of full-batch gradient descent.

    Weights are initialized to zero. The model from the best epoch is saved.
    """
    schema = "epoch int, train_loss double, val_loss double, is_best boolean"
    train_moments, val_moments, _ = (
        read_design(spark, data_dir, config).split_moments().values()
    )
    if train_moments is None or val_moments is None:
        return create_local_dataframe(spark, [], schema)
    model, history = fit_gradient_descent([train_moments], val_moments, config.training)
    save_model(
        spark, model, f"{resolve_output_folder(spark, out_dir)}/{MODEL_DIR}", history
    )
    rows = (
        (epoch, *losses, epoch == history.best_epoch)
        for epoch, losses in enumerate(history.losses)
    )
    return create_local_dataframe(spark, rows, schema)


def weighted_ridge_fit(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Fit closed-form ridge, weighting rows by inverse lagged PM2.5 because errors grow with it."""
    design = read_design(spark, data_dir, config)
    # The scalers are fitted on unweighted rows, so compute both sets of moments in one pass.
    weight_expr = f"1 / greatest({nearest_lag_name(config.features)}, 1)"
    stacked_df = design.train_rows().selectExpr(
        "*", f"stack(2, 'plain', 1D, 'weighted', {weight_expr}) AS (way, importance)"
    )
    grouped_moments = collect_moments(
        stacked_df, ["way"], design.columns, design.cities, "importance"
    )
    if not grouped_moments:
        return create_local_dataframe(spark, [], _WEIGHTS_SCHEMA)
    moments_by_weighting = {
        weighting: moments for (weighting,), moments in grouped_moments.items()
    }
    model = fit_ridge(
        moments_by_weighting["weighted"],
        config.training.alpha,
        scale_by=moments_by_weighting["plain"],
    )
    return create_local_dataframe(spark, model.weight_rows(), _WEIGHTS_SCHEMA)


def unhealthy_hour_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    recall_percent: int = 95,
) -> DataFrame:
    """Train a logistic classifier for unhealthy hours and score the validation and test rows.

    False negatives are the costliest errors, so the cutoff is the highest that still achieves
    `recall_percent` recall on the validation set. It is saved with the model, which outputs
    log odds.
    """
    design = read_design(spark, data_dir, config)
    label_expr = f"{meets_threshold_rounded(TARGET, config.threshold)} AS is_bad"
    labeled_df = materialize(
        design.split_rows().selectExpr(
            *SERIES_HOUR_KEYS, "split", label_expr, *design.features
        )
    )
    train_df = labeled_df.filter("split = 'train'")
    trusted_features = [nearest_lag_name(config.features)]
    model = fit_logistic(
        train_df, "is_bad", design.features, design.cities, trusted_features
    )
    if model is None:
        columns_ddl = "split string, is_bad boolean, probability double, cutoff double, alert boolean"
        return create_local_dataframe(spark, [], f"{SERIES_HOUR_SCHEMA}, {columns_ddl}")

    scored = materialize(
        labeled_df.filter("split <> 'train'").selectExpr(
            *SERIES_HOUR_KEYS,
            "split",
            "is_bad",
            f"{probability(model.output())} AS probability",
        )
    )
    cutoff = _cutoff_for_recall(
        scored.filter("split = 'val' AND is_bad"), recall_percent
    )
    save_model(
        spark,
        model,
        f"{resolve_output_folder(spark, out_dir)}/{CLASSIFIER_DIR}",
        cutoff=cutoff,
    )
    return scored.selectExpr(
        "*", f"{number(cutoff)} AS cutoff", f"probability >= {number(cutoff)} AS alert"
    )


def _cutoff_for_recall(positives_df: DataFrame, recall_percent: int) -> float:
    min_true_positives = f"({recall_percent} * n + 99) DIV 100"
    buckets = Buckets.of(positives_df, "probability")
    cutoff_rows = values_at_position(
        positives_df, ["split"], "probability", f"n - {min_true_positives}", buckets
    ).collect()
    return cutoff_rows[0].lower if cutoff_rows else 0.5
