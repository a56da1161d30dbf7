"""Build the model's features: weather, calendar, and recent pressure and PM2.5 history.

To prevent target leakage, no feature uses PM2.5 from the current hour or later.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from hourline.config import FeatureConfig
from hourline.functions.features import calendar_features, weather_features
from hourline.operators.blocks import (
    DEFAULT_BLOCKS,
    Blocks,
    ColumnArrays,
    hours_to_timestamps,
)
from hourline.operators.calendar import Calendar
from hourline.operators.filling import (
    BlockSpan,
    interpolate_column,
    map_calendar_blocks,
)
from hourline.operators.frames import alias_expressions
from hourline.schema import (
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    TARGET,
    VARIABLES,
    WEATHER_VARIABLES,
    double_columns_ddl,
)

# Wind direction wraps from 360 to 0 degrees, so it is only used through `wind_u` and `wind_v`.
MEASURED_FEATURES = tuple(
    name for name in WEATHER_VARIABLES if name != "wind_direction_10m"
)
PRESSURE_LAGS = {"pressure_lag1": 1, "pressure_lag2": 2}
_PRESSURE_FEATURES = (*PRESSURE_LAGS, "pressure_delta")


def lag_name(hours: int) -> str:
    """Return the feature name for PM2.5 lagged by `hours`."""
    return f"pm25_lag_{hours}"


def lead_name(hours: int) -> str:
    """Return the label name for PM2.5 `hours` ahead. Leads are never used as features."""
    return f"pm25_lead_{hours}"


def nearest_lag_name(config: FeatureConfig) -> str:
    """Return the feature name for the most recent PM2.5 lag."""
    return lag_name(config.lag_hours[0])


def delta_name(shorter_lag: int, longer_lag: int) -> str:
    """Return the feature name for the PM2.5 difference between two lags."""
    return f"pm25_delta_{shorter_lag}_{longer_lag}"


def rolling_name(statistic: str, hours: int) -> str:
    """Return the feature name for the rolling `mean` or `std` of PM2.5 over the preceding `hours`."""
    return f"pm25_roll_{statistic}_{hours}h"


def feature_groups(config: FeatureConfig) -> dict[str, tuple[str, ...]]:
    """Return the feature names by group, in column order."""
    return {
        "measured": MEASURED_FEATURES,
        "calendar": tuple(calendar_features()),
        "derived": tuple(weather_features()),
        "pressure": _PRESSURE_FEATURES,
        "lags": tuple(map(lag_name, config.lag_hours)),
        "deltas": tuple(delta_name(*pair) for pair in pairwise(config.lag_hours)),
        "rolling": tuple(
            rolling_name(statistic, hours)
            for hours in config.rolling_hours
            for statistic in ("mean", "std")
        ),
    }


def feature_names(config: FeatureConfig) -> tuple[str, ...]:
    """Return all feature names in column order (49 with the default configuration)."""
    return tuple(name for group in feature_groups(config).values() for name in group)


def history_feature_names(config: FeatureConfig) -> tuple[str, ...]:
    """Return the names of the features that depend on earlier hours."""
    groups = feature_groups(config)
    return (*groups["pressure"], *groups["lags"], *groups["deltas"], *groups["rolling"])


def required_variables(wanted: Collection[str]) -> tuple[str, ...]:
    """Return the input variables needed to build the `wanted` features, plus PM2.5."""
    feature_exprs = weather_features() | dict.fromkeys(
        _PRESSURE_FEATURES, "surface_pressure"
    )
    combined_sql = " ".join(feature_exprs.get(name, name) for name in wanted)
    return (*(name for name in WEATHER_VARIABLES if name in combined_sql), TARGET)


def warm_up_hours(config: FeatureConfig) -> int:
    """Return the hours of history a gap-free series needs before all features are non-null."""
    return max(*config.lag_hours, *PRESSURE_LAGS.values())


def look_back_hours(config: FeatureConfig) -> int:
    """Return the longest lookback of any feature, in hours."""
    return max([warm_up_hours(config), *config.rolling_hours])


def is_complete(config: FeatureConfig) -> str:
    """Return a SQL predicate for rows with PM2.5 and all features. Implied null checks are omitted."""
    required_columns = [
        TARGET,
        *MEASURED_FEATURES,
        "wind_u",
        *PRESSURE_LAGS,
        *map(lag_name, config.lag_hours),
        *(rolling_name("mean", hours) for hours in config.rolling_hours[:1]),
    ]
    return " AND ".join(f"{name} IS NOT NULL" for name in required_columns)


def add_history_features(
    hourly_df: DataFrame, config: FeatureConfig, blocks: Blocks = DEFAULT_BLOCKS
) -> DataFrame:
    """Return the keys, variables and history features, given one row per series and hour.

    Gaps are not filled: a missing hour produces a null lag and is skipped by rolling statistics.
    """
    variables = _variable_columns(hourly_df)
    return blocks.map(
        blocks.overlap(hourly_df, back=look_back_hours(config)),
        SERIES_KEYS,
        variables,
        lambda block: _compute_history_features(block, config),
        history_features_schema(variables, config),
    )


def add_features(
    hourly_df: DataFrame, config: FeatureConfig, blocks: Blocks = DEFAULT_BLOCKS
) -> DataFrame:
    """Return the keys, air quality variables and all features, given one row per series and hour."""
    return with_row_features(
        add_history_features(hourly_df, config, blocks),
        _variable_columns(hourly_df),
        config,
    )


def completed_features(
    readings: DataFrame,
    calendar: Calendar,
    config: FeatureConfig,
    series: DataFrame | None = None,
    leads: Sequence[int] = (),
    wanted: Collection[str] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Interpolate each series and compute the output of `add_features` in the same shuffle.

    Adds one label per entry in `leads`. For `series` and `sizes`, see `map_calendar_blocks`.
    `wanted` selects a subset of features, so the readings only need its `required_variables`.
    """
    variables = _variable_columns(readings)
    lookback = look_back_hours(config)
    lookahead = max(leads, default=0)

    def interpolate_and_featurize(block: ColumnArrays, span: BlockSpan) -> ColumnArrays:
        hours = span.hours(lookback, lookahead)
        filled = {name: interpolate_column(block, name, hours) for name in variables}
        in_block = (span.from_hour <= hours) & (hours <= span.to_hour)
        return _compute_history_features(
            {"hour": hours, "own": in_block, **filled}, config, leads
        )

    passthrough_columns = [*variables, *map(lead_name, leads)]
    schema = history_features_schema(passthrough_columns, config, wanted)
    history_df = map_calendar_blocks(
        readings,
        calendar,
        variables,
        interpolate_and_featurize,
        schema,
        series,
        lookback,
        lookahead,
        sizes,
    )
    return with_row_features(history_df, passthrough_columns, config, wanted)


def with_lags(
    hourly_df: DataFrame, lag_hours: Sequence[int], blocks: Blocks = DEFAULT_BLOCKS
) -> DataFrame:
    """Add only the `hour` number and the PM2.5 lags, using one window. Series may have gaps."""
    lag_exprs = {
        lag_name(hours): f"max({TARGET}) "
        + blocks.window(
            SERIES_KEYS,
            "hour",
            f"RANGE BETWEEN {hours} PRECEDING AND {hours} PRECEDING",
        )
        for hours in lag_hours
    }
    overlapped_df = blocks.overlap(hourly_df, back=max(lag_hours))
    return (
        overlapped_df.selectExpr("*", *alias_expressions(lag_exprs))
        .filter("own")
        .drop("own", "block")
    )


def pm25_history_features(
    get_lag: Callable[[int], np.ndarray], config: FeatureConfig
) -> ColumnArrays:
    """Compute lags, deltas and rolling statistics. `get_lag(n)` returns PM2.5 `n` hours earlier."""
    features = {lag_name(hours): get_lag(hours) for hours in config.lag_hours}
    for shorter_lag, longer_lag in pairwise(config.lag_hours):
        features[delta_name(shorter_lag, longer_lag)] = (
            features[lag_name(shorter_lag)] - features[lag_name(longer_lag)]
        )
    window_values = np.array(
        [get_lag(1 + offset) for offset in range(max(config.rolling_hours, default=0))]
    )
    is_valid = ~np.isnan(window_values)
    window_values[~is_valid] = 0.0
    for hours in config.rolling_hours:
        count = is_valid[:hours].sum(axis=0)
        mean = window_values[:hours].sum(axis=0) / np.where(count > 0, count, np.nan)
        sum_squares = sum(
            np.square(window_values[offset] - mean) * is_valid[offset]
            for offset in range(hours)
        )
        variance = np.where(count > 1, sum_squares / np.maximum(count - 1, 1), 0.0)
        features[rolling_name("mean", hours)] = mean
        features[rolling_name("std", hours)] = np.sqrt(variance)
    return features


def pressure_history_features(get_lag: Callable[[int], np.ndarray]) -> ColumnArrays:
    """Compute pressure lags and their delta. `get_lag(n)` returns the pressure `n` hours earlier."""
    lag1, lag2 = map(get_lag, PRESSURE_LAGS.values())
    return dict(zip(_PRESSURE_FEATURES, (lag1, lag2, lag1 - lag2)))


def history_features_schema(
    passthrough_columns: Sequence[str],
    config: FeatureConfig,
    wanted: Collection[str] | None = None,
) -> str:
    """Return the DDL schema of a block's output: `ts`, passthrough columns and history features."""
    names = (
        name
        for name in history_feature_names(config)
        if wanted is None or name in wanted
    )
    return f"ts timestamp_ntz NOT NULL, {double_columns_ddl([*passthrough_columns, *names])}"


def with_row_features(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    config: FeatureConfig,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Derive calendar and weather features for `history_features_schema` rows and order the columns."""
    feature_exprs = calendar_features() | weather_features()
    names = (name for name in feature_names(config) if wanted is None or name in wanted)
    return df.selectExpr(
        *SERIES_HOUR_KEYS,
        *(name for name in passthrough_columns if name not in WEATHER_VARIABLES),
        *(
            f"{feature_exprs[name]} AS {name}" if name in feature_exprs else name
            for name in names
        ),
    )


def _compute_history_features(
    block: ColumnArrays, config: FeatureConfig, leads: Sequence[int] = ()
) -> ColumnArrays:
    """Return the block's rows, excluding the overlap, with history features and lead labels."""
    lookback = look_back_hours(config)
    lookahead = max(leads, default=0)
    offsets = block["hour"] - block["hour"][:1] + lookback
    output_offsets = offsets[block["own"]]

    def make_lag_getter(name: str) -> Callable[[int], np.ndarray]:
        values_by_hour = np.full(offsets.max(initial=0) + lookahead + 1, np.nan)
        values_by_hour[offsets] = block[name]
        return lambda hours: values_by_hour[output_offsets - hours]

    get_pm25_lag = make_lag_getter(TARGET)
    output = {name: values[block["own"]] for name, values in block.items()}
    output.update(
        {lead_name(hours): get_pm25_lag(-hours) for hours in leads},
        ts=hours_to_timestamps(output["hour"]),
    )
    if "surface_pressure" in block:
        output.update(pressure_history_features(make_lag_getter("surface_pressure")))
    return output | pm25_history_features(get_pm25_lag, config)


def _variable_columns(df: DataFrame) -> list[str]:
    return [name for name in VARIABLES if name in df.columns]
