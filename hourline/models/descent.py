"""Ridge regression by gradient descent with early stopping.

Batch gradients and the training and validation losses are computed exactly from moments. The data
is therefore scanned only once, and the cost of an epoch does not depend on the rows per batch.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hourline.config import TrainingConfig
from hourline.models.linear import LinearModel, fit_scalers, standardise
from hourline.operators.moments import Moments, combine_moments

_INIT_WEIGHT_STD = 0.01

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingHistory:
    """Per-epoch training loss (including the L2 penalty) and validation loss (excluding it).

    `batch_rows` is the mean number of rows per batch.
    """

    losses: tuple[tuple[float, float], ...]
    best_epoch: int
    batch_rows: float


def batch_count(n_train: int, config: TrainingConfig) -> int:
    """Return the number of mini-batches, which plateaus as the training set grows."""
    batch_rows = config.batch_size * (1 + n_train / config.batch_growth_rows)
    return max(math.ceil(n_train / batch_rows), 1)


def fit_gradient_descent(
    batches: Sequence[Moments],
    val: Moments,
    config: TrainingConfig,
    random_start: bool = False,
    stabilise: bool = False,
) -> tuple[LinearModel, TrainingHistory]:
    """Train on per-batch moments, shuffled each epoch, and keep the best epoch's weights.

    An epoch becomes the best if it improves on the best validation loss by more than the tolerance.
    Training stops after `patience` consecutive epochs without improvement. Weights are initialised
    to 0, or to small random values with `random_start`; constant features stay at 0 either way.
    With `stabilise`, the learning rate is capped for all batches so that none overshoots, as a
    batch containing an extreme outlier would.
    """
    unscaled = combine_moments(batches)
    feature_scaler, target_scaler = fit_scalers(unscaled)
    train = standardise(unscaled, feature_scaler, target_scaler)
    val = standardise(val, feature_scaler, target_scaler)
    trainable = np.append(True, unscaled.select(feature_scaler.names).varies)
    gradient_terms = [
        _gradient_coefficients(
            standardise(b, feature_scaler, target_scaler), trainable, config.alpha
        )
        for b in batches
    ]
    lr = (
        _stable_learning_rate(gradient_terms, config.learning_rate)
        if stabilise
        else config.learning_rate
    )
    updates = [
        (np.eye(len(trainable)) - lr * hessian, lr * offset)
        for hessian, offset in gradient_terms
    ]

    rng = np.random.default_rng(config.seed)
    params = np.zeros(len(trainable))
    if random_start:
        params[1:] = (
            rng.normal(0.0, _INIT_WEIGHT_STD, len(feature_scaler.names)) * trainable[1:]
        )

    losses: list[tuple[float, float]] = []
    best_epoch, best_params = 0, params
    with np.errstate(over="ignore", invalid="ignore"):
        while (
            len(losses) < config.max_epochs
            and len(losses) <= best_epoch + config.patience
        ):
            for batch_index in rng.permutation(len(updates)):
                update_matrix, offset = updates[batch_index]
                params = update_matrix @ params + offset
            intercept, weights = params[0], params[1:]
            residual_coefficients = np.append(weights, -1.0)
            penalty = config.alpha * float(weights @ weights)
            val_loss = val.mean_square(residual_coefficients, intercept)
            if not losses or val_loss < losses[best_epoch][1] - config.tolerance:
                best_epoch, best_params = len(losses), params
            losses.append(
                (
                    train.mean_square(residual_coefficients, intercept) + penalty,
                    val_loss,
                )
            )

    if not losses[-1][0] <= 2 * losses[0][0]:
        log.warning("Descent diverged at rate %g; keeping epoch %d", lr, best_epoch)
    elif len(losses) <= best_epoch + config.patience:
        log.warning(
            "Descent was still improving when it reached %d epochs", config.max_epochs
        )
    model = LinearModel(
        feature_scaler,
        target_scaler,
        best_params[1:],
        float(best_params[0]),
        config.alpha,
        lr,
    )
    return model, TrainingHistory(
        tuple(losses), best_epoch, unscaled.n_rows / len(batches)
    )


def _gradient_coefficients(
    batch: Moments, trainable: np.ndarray, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return `(hessian, offset)` for a standardised batch.

    The gradient is `hessian @ (intercept, weights) - offset`, and is 0 for non-trainable parameters.
    """
    means = np.append(1.0, batch.mean)
    second_moments = np.outer(means, means)
    second_moments[1:, 1:] += batch.covariance
    half_hessian = second_moments[:-1, :-1] + np.diag(
        [0.0] + [alpha] * (len(trainable) - 1)
    )
    return (
        2 * half_hessian * np.outer(trainable, trainable),
        2 * second_moments[:-1, -1] * trainable,
    )


def _stable_learning_rate(
    gradient_terms: Sequence[tuple[np.ndarray, np.ndarray]], requested_lr: float
) -> float:
    max_eigenvalue = max(
        np.linalg.eigvalsh(hessian)[-1] for hessian, _ in gradient_terms
    )
    if requested_lr * max_eigenvalue <= 1:
        return requested_lr
    log.warning(
        "A rate of %g would overshoot on these rows; using %g",
        requested_lr,
        1 / max_eigenvalue,
    )
    return float(1 / max_eigenvalue)
