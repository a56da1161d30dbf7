"""Logistic regression by Newton's method, as iteratively reweighted least squares (IRLS).

Each iteration is a weighted ridge fit and costs one pass over the data. A few iterations are
enough, whereas a first-order solver would scan the data dozens of times.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from hourline.functions.values import number
from hourline.models.linear import LinearModel, fit_scalers, solve_ridge, standardise
from hourline.models.scaler import Scaler
from hourline.operators.moments import total_moments
from hourline.schema import TARGET

_LOG_ODDS_SCALER = Scaler((TARGET,), np.zeros(1), np.ones(1))
# The L2 penalty is this value divided by the row count, with a floor to handle collinearity.
_PRIOR_STRENGTH = 20.0
_MIN_ALPHA = 1e-5
_TRUSTED_PENALTY_FACTOR = 0.0025
# Stop once a step is expected to lower the mean log loss by less than this.
_CONVERGENCE_TOLERANCE = 2e-3
_MIN_VARIANCE = 1e-6


def probability(log_odds: str) -> str:
    """Return a SQL expression that converts log odds to a probability."""
    return f"(1 / (1 + exp(-{log_odds})))"


def fit_logistic(
    df: DataFrame,
    label: str,
    columns: Sequence[str],
    cities: Sequence[str] = (),
    trusted: Collection[str] = (),
    max_steps: int = 100,
) -> LinearModel | None:
    """Fit a model that predicts the log odds of the boolean `label`; return None for empty input.

    The penalty decreases with the row count and is much weaker for the `trusted` columns. On
    small datasets the model therefore relies on those columns and avoids overfitting the others.
    Raises `ArithmeticError` if the fit has not converged after `max_steps` iterations.
    """
    labelled_df = df.selectExpr("city", *columns, f"{label} AS {TARGET}")
    moments = total_moments(labelled_df, [TARGET, *columns], cities)
    if moments is None:
        return None
    feature_scaler, _ = fit_scalers(moments)
    non_constant = moments.select(feature_scaler.names).varies
    alpha = max(_PRIOR_STRENGTH / moments.n_rows, _MIN_ALPHA)
    alphas = alpha * np.array(
        [_TRUSTED_PENALTY_FACTOR if c in trusted else 1.0 for c in feature_scaler.names]
    )
    model = LinearModel(
        feature_scaler,
        _LOG_ODDS_SCALER,
        np.zeros(len(feature_scaler.names)),
        0.0,
        alpha,
    )

    # At p = 0.5 every row has weight 0.25 and working response +/-2, so step one needs no extra pass.
    initial_target_scaler = Scaler((TARGET,), np.array([0.5]), np.array([0.25]))
    scaled_moments = standardise(moments, feature_scaler, initial_target_scaler)
    mean_weight = 0.25
    for _ in range(max_steps):
        weights, intercept = solve_ridge(
            scaled_moments, 2 * alphas / mean_weight, non_constant
        )
        step = np.append(weights - model.weights, 0.0), intercept - model.intercept
        model = replace(model, weights=weights, intercept=intercept)
        if scaled_moments.mean_square(*step) * mean_weight / 2 < _CONVERGENCE_TOLERANCE:
            return model
        irls_df = _build_irls_problem(labelled_df, model)
        weighted_moments = total_moments(
            irls_df, [TARGET, *columns], cities, "variance"
        )
        scaled_moments = standardise(weighted_moments, feature_scaler, _LOG_ODDS_SCALER)
        mean_weight = weighted_moments.mass / weighted_moments.n_rows
    raise ArithmeticError(f"The logistic fit has not converged after {max_steps} steps")


def _build_irls_problem(labelled_df: DataFrame, model: LinearModel) -> DataFrame:
    """Build the least-squares approximation of the log loss at `model`, weighted by `variance`."""
    min_variance = number(_MIN_VARIANCE)
    return (
        labelled_df.selectExpr("*", f"{model.output()} AS log_odds")
        .selectExpr("*", "(1 + tanh(log_odds / 2)) / 2 AS chance")
        .selectExpr("*", f"greatest(chance * (1 - chance), {min_variance}) AS variance")
        .selectExpr(
            f"* EXCEPT ({TARGET})",
            f"log_odds + (double({TARGET}) - chance) / variance AS {TARGET}",
        )
    )
