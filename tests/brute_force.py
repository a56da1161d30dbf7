"""Single-node reference implementations of the models and statistics, to verify the Spark jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from hourline.config import FeatureConfig
from hourline.definitions import load_sql_definition
from hourline.operators.features import feature_names
from tests.support import run_sql

FEATURES = list(feature_names(FeatureConfig()))
KEYS = ["city", "site_id", "ts"]


@cache
def design(
    data_dir: str, source: str = "complete_series"
) -> tuple[pd.DataFrame, list[str]]:
    """Return the unscaled, time-ordered design matrix with a `split` column, and its term names."""
    query = f"WITH hourly AS ({load_sql_definition(source)}) FROM ({load_sql_definition('hourly_features')})"
    df = run_sql(query, data_dir)
    cities = sorted(set(df.city) - {"velmora"})
    df = df.assign(
        **{f"city_{city}": (df.city == city).astype(float) for city in cities}
    )
    df = df.dropna(subset=[*FEATURES, "pm2_5"])
    df = df.sort_values(["ts", "city", "site_id"], ignore_index=True)
    split_conditions = [df.index < int(len(df) * 0.7), df.index < int(len(df) * 0.85)]
    df["split"] = np.select(split_conditions, ["train", "val"], "test")
    return df, FEATURES + [f"city_{city}" for city in cities]


def split_by_time(df: pd.DataFrame) -> list[pd.DataFrame]:
    """Return the train, validation and test splits."""
    return [df[df.split == name] for name in ("train", "val", "test")]


def statistics(train: pd.DataFrame | pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return the means and sample standard deviations, with the latter floored at 1e-8."""
    values = train.to_numpy(float)
    offsets = values - values[0]
    return values[0] + offsets.mean(axis=0), np.maximum(
        offsets.std(axis=0, ddof=1), 1e-8
    )


def scaled(
    df: pd.DataFrame, train: pd.DataFrame, columns: list[str] | str
) -> np.ndarray:
    """Standardize `columns` using the mean and standard deviation of the training set."""
    mean, std = statistics(train[columns])
    return (df[columns].to_numpy(float) - mean) / std


def rms(errors: np.ndarray | pd.Series) -> float:
    """Return the root mean square of `errors`."""
    return float(np.sqrt(np.mean(np.square(errors))))


@dataclass
class Model:
    """Linear model whose terms are standardized using the statistics of `basis`."""

    basis: pd.DataFrame
    terms: list[str]
    weights: np.ndarray
    intercept: float

    def residuals(self, df: pd.DataFrame) -> np.ndarray:
        predictions = scaled(df, self.basis, self.terms) @ self.weights + self.intercept
        return predictions - scaled(df, self.basis, "pm2_5")

    def errors(self, df: pd.DataFrame) -> np.ndarray:
        return self.residuals(df) * statistics(self.basis.pm2_5)[1]

    def rmse(self, df: pd.DataFrame) -> float:
        return rms(self.errors(df)) if len(df) else np.nan

    def loss(self, df: pd.DataFrame, alpha: float = 0.0) -> float:
        return rms(self.residuals(df)) ** 2 + alpha * self.weights @ self.weights

    def table(self) -> pd.DataFrame:
        weights = [*self.weights, self.intercept]
        return pd.DataFrame({"feature": [*self.terms, "intercept"], "weight": weights})


def fit_ridge(
    train: pd.DataFrame,
    terms: list[str],
    alpha: float = 1.0,
    importance: np.ndarray | None = None,
    basis: pd.DataFrame | None = None,
) -> Model:
    """Fit ridge regression by least squares, augmented with one L2 penalty row per weight."""
    basis = train if basis is None else basis
    importance = np.ones(len(train)) if importance is None else importance
    sqrt_weights = np.sqrt(importance / importance.sum())
    weighted_x = (
        np.c_[scaled(train, basis, terms), np.ones(len(train))] * sqrt_weights[:, None]
    )
    augmented_x = np.r_[weighted_x, np.sqrt(alpha) * np.eye(len(terms), len(terms) + 1)]
    augmented_y = np.r_[
        scaled(train, basis, "pm2_5") * sqrt_weights, np.zeros(len(terms))
    ]
    coefficients = np.linalg.lstsq(augmented_x, augmented_y)[0] * weighted_x.any(axis=0)
    return Model(basis, terms, coefficients[:-1], coefficients[-1])


def fit_gradient_descent(
    train: pd.DataFrame, val: pd.DataFrame, terms: list[str], alpha: float, rate: float
) -> tuple[Model, pd.DataFrame]:
    """Run full-batch gradient descent from zero weights; return the best model and loss history."""
    x = scaled(train, train, terms)
    y = scaled(train, train, "pm2_5")
    val_x = scaled(val, train, terms)
    val_y = scaled(val, train, "pm2_5")
    iterates = [(np.zeros(len(terms)), 0.0)]
    losses = []
    best_epoch = 0
    while len(losses) < min(2000, best_epoch + 31):
        w, b = iterates[-1]
        r = x @ w + b - y
        w = w - 2 * rate * (r @ x / len(r) + alpha * w)
        b = b - 2 * rate * r.mean()
        iterates.append((w, b))
        losses.append(
            (rms(x @ w + b - y) ** 2 + alpha * w @ w, rms(val_x @ w + b - val_y) ** 2)
        )
        if losses[-1][1] < losses[best_epoch][1] - 1e-6:
            best_epoch = len(losses) - 1
    history = pd.DataFrame(losses, columns=["train_loss", "val_loss"]).reset_index(
        names="epoch"
    )
    return Model(train, terms, *iterates[best_epoch + 1]), history.assign(
        is_best=history.epoch == best_epoch
    )


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive (unhealthy) row outranks a negative."""
    n_pos = is_positive.sum()
    return (
        (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~is_positive).sum()
    )


def lowess(df: pd.DataFrame, n_iter: int) -> pd.DataFrame:
    """Fit LOWESS to one forecaster's residuals at 100 knots, with `n_iter` reweighting passes."""
    predicted = df.predicted.to_numpy()
    residual = df.residual.to_numpy()
    knots = np.linspace(predicted.min(), predicted.max(), 100)
    bandwidths = [np.quantile(abs(predicted - x), 0.2) for x in knots]

    def fit_local(
        x: float, bandwidth: float, robust_weights: np.ndarray, fallback: float
    ) -> float:
        in_window = (abs(predicted - x) < bandwidth) & (robust_weights > 0)
        if not in_window.any():
            return fallback
        p, r = predicted[in_window], residual[in_window]
        w = robust_weights[in_window] * (1 - (abs(p - x) / bandwidth) ** 3) ** 3
        p_mean = np.average(p, weights=w)
        r_mean = np.average(r, weights=w)
        if p.min() == p.max():
            return r_mean
        return r_mean + (x - p_mean) * (w @ ((p - p_mean) * (r - r_mean))) / (
            w @ (p - p_mean) ** 2
        )

    trend = [
        fit_local(x, h, np.ones(len(df)), np.nan) for x, h in zip(knots, bandwidths)
    ]
    for _ in range(n_iter):
        errors = abs(residual - np.interp(predicted, knots, trend))
        scale = 6 * np.median(errors)
        if np.isnan(trend).any() or scale < 1e-9:
            break
        robust_weights = np.where(errors < scale, (1 - (errors / scale) ** 2) ** 2, 0)
        trend = [
            fit_local(x, h, robust_weights, prev)
            for x, h, prev in zip(knots, bandwidths, trend)
        ]
    return pd.DataFrame(
        {"knot": range(100), "x": knots, "bandwidth": bandwidths, "trend": trend}
    )
