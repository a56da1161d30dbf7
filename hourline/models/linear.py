"""Linear model on standardised features, with a closed-form ridge regression solver."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from hourline.functions.values import number, text, sum_terms
from hourline.models.scaler import Scaler
from hourline.operators.encoding import CITY_PREFIX
from hourline.operators.moments import Moments
from hourline.schema import TARGET

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Linear model that predicts the scaled target as `intercept + sum(weight * scaled feature)`.

    A term named `city_<key>` is a dummy variable for that city; any other term refers to a column.
    """

    features: Scaler
    target: Scaler
    weights: np.ndarray
    intercept: float
    alpha: float
    learning_rate: float = 0.0
    model_id: int = 0

    @property
    def terms(self) -> dict[str, float]:
        """Mapping from feature name to weight."""
        return dict(zip(self.features.names, self.weights.tolist()))

    @property
    def columns(self) -> list[str]:
        """Names of the feature columns, excluding city dummies."""
        return [
            name for name in self.features.names if not name.startswith(CITY_PREFIX)
        ]

    @property
    def penalty(self) -> float:
        """The ridge (L2) penalty, excluding the intercept."""
        return self.alpha * float(self.weights @ self.weights)

    def weight_rows(self) -> list[tuple[str, float]]:
        """Return a `(name, weight)` pair for each feature, followed by the intercept."""
        return [*self.terms.items(), (INTERCEPT, self.intercept)]

    def is_usable(self, available_columns: Collection[str]) -> bool:
        """Return whether all parameters are finite and all required columns are available."""
        scaler_stats = (
            self.features.mean,
            self.features.std,
            self.target.mean,
            self.target.std,
        )
        params = np.concatenate([self.weights, [self.intercept], *scaler_stats])
        return bool(np.isfinite(params).all()) and set(self.columns) <= set(
            available_columns
        )

    def has_terms(self) -> str:
        """Return a SQL predicate that is true when every feature column is non-null."""
        return " AND ".join(f"{name} IS NOT NULL" for name in self.columns) or "true"

    def output(self, without: Collection[str] = ()) -> str:
        """Return a SQL expression for the scaled prediction, omitting the columns in `without`.

        The expression is null if any included column is null.
        """
        term_exprs = [self._level_of_city()]
        weights = self.terms
        for name in self.columns:
            if name not in without:
                mean, std = self.features.statistics(name)
                term_exprs.append(
                    f"({name} - {number(mean)}) * {number(weights[name] / std)}"
                )
        return sum_terms(term_exprs)

    def prediction(self) -> str:
        """Return a SQL expression for the prediction in the target's original units."""
        return self.target.unscaled(TARGET, self.output())

    def predict(self, df: DataFrame, available_columns: Collection[str]) -> DataFrame:
        """Add `predicted`, dropping rows with null features. An unusable model returns no rows."""
        if not self.is_usable(available_columns):
            return df.filter("false").selectExpr(
                "*", "CAST(NULL AS DOUBLE) AS predicted"
            )
        return df.filter(self.has_terms()).selectExpr(
            "*", f"{self.prediction()} AS predicted"
        )

    def mse(self, moments: Moments | None) -> float | None:
        """Return the mean squared error in scaled units, or None if there is no data."""
        if moments is None:
            return None
        scaled = standardise(moments, self.features, self.target)
        return scaled.mean_square(np.append(self.weights, -1.0), self.intercept)

    def rmse(self, moments: Moments | None) -> float | None:
        """Return the root mean squared error in original units, or None if there is no data."""
        return (
            None
            if moments is None
            else math.sqrt(self.mse(moments)) * float(self.target.std[0])
        )

    def _level_of_city(self) -> str:
        """Return a SQL expression for the per-city intercept: the intercept plus all dummy terms."""
        base_intercept, city_offsets = self.intercept, {}
        for name, weight in self.terms.items():
            if name.startswith(CITY_PREFIX):
                mean, std = self.features.statistics(name)
                base_intercept -= weight * mean / std
                city_offsets[name.removeprefix(CITY_PREFIX)] = weight / std
        if not city_offsets:
            return number(base_intercept)
        map_entries = ", ".join(
            f"{text(city)}, {number(base_intercept + offset)}"
            for city, offset in city_offsets.items()
        )
        return f"coalesce(try_element_at(map({map_entries}), city), {number(base_intercept)})"


def fit_scalers(moments: Moments) -> tuple[Scaler, Scaler]:
    """Fit the feature and target scalers. Every column except the target is a feature."""
    feature_names = [name for name in moments.names if name != TARGET]
    return Scaler.of(moments.select(feature_names)), Scaler.of(moments.select([TARGET]))


def standardise(
    moments: Moments, feature_scaler: Scaler, target_scaler: Scaler
) -> Moments:
    """Return the moments of the scaled features, with the scaled target as the last column."""
    return moments.select([*feature_scaler.names, TARGET]).scaled(
        np.append(feature_scaler.mean, target_scaler.mean),
        np.append(feature_scaler.std, target_scaler.std),
    )


def solve_ridge(
    moments: Moments, alpha: float | np.ndarray, free: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise `MSE + sum(alpha * weight**2)`.

    The last column is the target, and features outside the `free` mask get a weight of 0. Some
    features are collinear, so without a penalty this returns the minimum-norm solution.
    """
    covariance = moments.covariance
    free_indices = np.flatnonzero(free)
    weights = np.zeros(len(free))
    regularised_cov = (covariance[:-1, :-1] + alpha * np.eye(len(free)))[
        np.ix_(free_indices, free_indices)
    ]
    if np.all(alpha):
        weights[free_indices] = np.linalg.solve(
            regularised_cov, covariance[free_indices, -1]
        )
    else:
        weights[free_indices] = np.linalg.lstsq(
            regularised_cov, covariance[free_indices, -1], rcond=1e-12
        )[0]
    return weights, float(moments.mean[-1] - weights @ moments.mean[:-1])


def fit_ridge(
    moments: Moments, alpha: float, scale_by: Moments | None = None
) -> LinearModel:
    """Fit a ridge model in closed form, with scalers fitted on `scale_by` (default: `moments`).

    Constant features get a weight of exactly 0, since their near-zero standard deviation would
    amplify any later change in value.
    """
    feature_scaler, target_scaler = fit_scalers(scale_by or moments)
    free = moments.select(feature_scaler.names).varies
    weights, intercept = solve_ridge(
        standardise(moments, feature_scaler, target_scaler), alpha, free
    )
    return LinearModel(feature_scaler, target_scaler, weights, intercept, alpha)


def select_best_model(
    models: Iterable[LinearModel], moments: Moments | None
) -> LinearModel:
    """Return the model with the lowest RMSE, breaking ties by the largest `alpha`."""
    return min(models, key=lambda model: (model.rmse(moments) or 0.0, -model.alpha))


def persistence_rmse(moments: Moments | None, lag_column: str) -> float | None:
    """Return the RMSE of using `lag_column` as the forecast, or None if there is no data."""
    if moments is None:
        return None
    return math.sqrt(
        moments.select([lag_column, TARGET]).mean_square(np.array([1.0, -1.0]))
    )
