"""Standardisation to mean 0 and sample standard deviation 1."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hourline.functions.values import EPSILON, quote_identifier, number
from hourline.operators.moments import Moments, total_moments


class NotFittedError(RuntimeError):
    """Raised when a scaler is used before it has been fitted or loaded."""


@dataclass(frozen=True)
class Scaler:
    """Per-column means and standard deviations. `Scaler(names)` creates an unfitted scaler."""

    names: tuple[str, ...]
    mean: np.ndarray | None = None
    std: np.ndarray | None = None
    n_rows: int = 0

    @classmethod
    def of(cls, moments: Moments) -> Scaler:
        """Build a scaler from moments. Constant columns get a std of `EPSILON` instead of 0."""
        std = np.maximum(moments.sample_std, EPSILON)
        return cls(moments.names, moments.mean, std, moments.n_rows)

    def fit(self, df: DataFrame) -> Scaler:
        """Return a fitted scaler, ignoring rows with a missing value in any of its columns."""
        columns = [quote_identifier(name) for name in self.names]
        moments = total_moments(df.dropna(subset=columns), columns)
        if moments is None:
            raise ValueError("A scaler cannot be fitted without rows")
        fitted = Scaler.of(moments)
        return Scaler(tuple(self.names), fitted.mean, fitted.std, fitted.n_rows)

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns and leave all others unchanged."""
        return df.withColumns(
            {c: expr(self.scaled(c, quote_identifier(c))) for c in self.names}
        )

    def fit_transform(self, df: DataFrame) -> tuple[Scaler, DataFrame]:
        """Fit to `df` and return the fitted scaler with the scaled DataFrame."""
        fitted = self.fit(df)
        return fitted, fitted.transform(df)

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Convert the fitted columns back to their original units."""
        return df.withColumns(
            {c: expr(self.unscaled(c, quote_identifier(c))) for c in self.names}
        )

    def scaled(self, name: str, value: str) -> str:
        """Return a SQL expression that scales `value` with the statistics of column `name`."""
        mean, std = self.statistics(name)
        return f"(({value} - {number(mean)}) / {number(std)})"

    def unscaled(self, name: str, value: str) -> str:
        """Return a SQL expression for the inverse of `scaled`."""
        mean, std = self.statistics(name)
        return f"({value} * {number(std)} + {number(mean)})"

    def statistics(self, name: str) -> tuple[float, float]:
        """Return the mean and standard deviation of a column."""
        return self._by_name[name]

    @cached_property
    def _by_name(self) -> dict[str, tuple[float, float]]:
        if self.mean is None or self.std is None:
            raise NotFittedError("Fit or load the scaler before using it")
        return dict(zip(self.names, zip(self.mean.tolist(), self.std.tolist())))
