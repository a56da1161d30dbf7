"""Configuration and defaults for a forecasting run."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, replace

# Unhealthy PM2.5 threshold (inclusive) in micrograms per cubic meter: the US EPA 24-hour standard.
UNHEALTHY_PM25 = 35.4

# A reading is late if it arrives more than this many hours after its event time.
LATE_ARRIVAL_HOURS = 48


@dataclass(frozen=True)
class FeatureConfig:
    """Lags and rolling window sizes for the PM2.5 features. Both are sorted and deduplicated."""

    lag_hours: tuple[int, ...] = (1, 2, 3, 6, 12, 24, 48, 72, 168)
    rolling_hours: tuple[int, ...] = (3, 6, 12, 24)

    def __post_init__(self) -> None:
        if not self.lag_hours:
            raise ValueError("lag_hours must name at least one lag")
        for name in ("lag_hours", "rolling_hours"):
            hours = tuple(sorted(set(getattr(self, name))))
            if not all(isinstance(hour, int) and hour >= 1 for hour in hours):
                raise ValueError(
                    f"{name} must be whole hours of at least 1, not {hours}"
                )
            object.__setattr__(self, name, hours)


@dataclass(frozen=True)
class DesignConfig:
    """Train/validation split ratios and the reference city for dummy encoding.

    The model is solved in memory, which grows quadratically with the number of terms. Having more
    than `max_dummies` cities is therefore an error; raise the limit if the machine allows it.
    """

    train_ratio: float = 0.70
    val_ratio: float = 0.15
    reference_city: str = "velmora"
    max_dummies: int = 2_000

    def __post_init__(self) -> None:
        if (
            min(self.train_ratio, self.val_ratio) < 0
            or self.train_ratio + self.val_ratio > 1
        ):
            raise ValueError(
                "train_ratio and val_ratio must be shares that add up to at most 1"
            )


@dataclass(frozen=True)
class TrainingConfig:
    """Ridge penalty, gradient descent schedule and early stopping settings.

    A mini-batch has `batch_size` rows, plus another `batch_size` for every `batch_growth_rows`
    training rows.
    """

    alpha: float = 1.0
    learning_rate: float = 0.01
    max_epochs: int = 2000
    batch_size: int = 512
    patience: int = 30
    tolerance: float = 1e-6
    seed: int = 42
    batch_growth_rows: int = 32_768

    def __post_init__(self) -> None:
        if min(self.alpha, self.tolerance) < 0:
            raise ValueError("alpha and tolerance must not be negative")
        counts = (
            self.max_epochs,
            self.batch_size,
            self.batch_growth_rows,
            self.patience,
        )
        if min(self.learning_rate, *counts) <= 0:
            raise ValueError(
                "learning_rate and the counts of epochs and rows must be positive"
            )


@dataclass(frozen=True)
class Config:
    """Top-level configuration for a run."""

    features: FeatureConfig = FeatureConfig()
    design: DesignConfig = DesignConfig()
    training: TrainingConfig = TrainingConfig()
    threshold: float = UNHEALTHY_PM25

    @classmethod
    def from_toml(cls, path: str) -> Config:
        """Load settings from a TOML file, using defaults for any that are omitted."""
        with open(path, "rb") as file:
            settings = tomllib.load(file)
        return cls(
            features=FeatureConfig(**settings.pop("features", {})),
            design=DesignConfig(**settings.pop("design", {})),
            training=TrainingConfig(**settings.pop("training", {})),
            **settings,
        )

    def override(
        self, alpha: float | None = None, learning_rate: float | None = None
    ) -> Config:
        """Return a copy with the given training settings. An alpha of 0 is a valid override."""
        candidates = {"alpha": alpha, "learning_rate": learning_rate}
        overrides = {
            name: float(value)
            for name, value in candidates.items()
            if value is not None
        }
        return replace(self, training=replace(self.training, **overrides))


DEFAULT_CONFIG = Config()
