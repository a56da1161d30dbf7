"""Forecast a whole day from midnight, feeding each prediction into the next hour's lag features.

The exogenous part of a prediction, which does not depend on PM2.5, is a plain SQL expression.
Only that part and the actual values are passed to the 24-step recursion, which is vectorised
across all days in a block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hourline.config import FeatureConfig
from hourline.models.linear import LinearModel
from hourline.operators.blocks import (
    DEFAULT_BLOCKS,
    Blocks,
    ColumnArrays,
    hours_to_timestamps,
)
from hourline.operators.features import (
    feature_groups,
    feature_names,
    look_back_hours,
    pm25_history_features,
)
from hourline.schema import SERIES_KEYS, SERIES_HOUR_KEYS, TARGET

_HOURS_PER_DAY = 24


def forecast_days(
    features_df: DataFrame,
    model: LinearModel,
    config: FeatureConfig,
    blocks: Blocks = DEFAULT_BLOCKS,
) -> DataFrame:
    """Return one row per hour that the model can forecast. Blocks must span whole days.

    A day's forecast stops before the first hour that is missing one of the model's terms.
    """
    groups = feature_groups(config)
    look_back = look_back_hours(config)
    if model.is_usable(feature_names(config)):
        exogenous_expr = model.output(
            without={*groups["lags"], *groups["deltas"], *groups["rolling"]}
        )
    else:
        exogenous_expr = "0D"
        features_df = features_df.filter("false")

    def forecast_block(block: ColumnArrays) -> ColumnArrays:
        midnights = (
            np.unique(block["hour"][block["own"]] // _HOURS_PER_DAY) * _HOURS_PER_DAY
        )
        hours = midnights + np.arange(-look_back, _HOURS_PER_DAY)[:, None]
        actual = _values_at_hours(block, TARGET, hours)
        predicted = _predict_recursively(
            model,
            config,
            actual[:look_back],
            _values_at_hours(block, "given", hours[look_back:]),
        )
        is_valid = np.logical_and.accumulate(~np.isnan(predicted))
        return {
            "ts": hours_to_timestamps(hours[look_back:][is_valid]),
            "lead_hours": hours[look_back:][is_valid] % _HOURS_PER_DAY + 1,
            "predicted": predicted[is_valid],
            TARGET: actual[look_back:][is_valid],
        }

    blocked_df = blocks.overlap(
        features_df.selectExpr(*SERIES_HOUR_KEYS, TARGET, f"{exogenous_expr} AS given"),
        look_back,
    )
    schema = f"ts timestamp_ntz, lead_hours int, predicted double, {TARGET} double"
    return blocks.map(
        blocked_df, SERIES_KEYS, ["given", TARGET], forecast_block, schema
    )


def _values_at_hours(block: ColumnArrays, column: str, hours: np.ndarray) -> np.ndarray:
    """Look up a column's values at the given hours, with NaN where the block has no row."""
    indices = np.minimum(np.searchsorted(block["hour"], hours), len(block["hour"]) - 1)
    return np.where(block["hour"][indices] == hours, block[column][indices], np.nan)


def _predict_recursively(
    model: LinearModel,
    config: FeatureConfig,
    history: np.ndarray,
    exogenous: np.ndarray,
) -> np.ndarray:
    """Predict the hours that follow `history`. All arrays have shape (hours, days)."""
    weights = model.terms
    target_mean, target_std = model.target.statistics(TARGET)
    levels = list(history)
    for output in exogenous:
        for name, value in pm25_history_features(
            lambda lag: levels[-lag], config
        ).items():
            if name in weights:
                mean, std = model.features.statistics(name)
                output = output + (value - mean) * (weights[name] / std)
        levels.append(output * target_std + target_mean)
    return np.array(levels[len(history) :])
