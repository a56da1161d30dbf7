"""Deduplicate redelivered and corrected records, keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourline.functions.clock import is_whole_hour
from hourline.functions.values import finite_or_null, is_finite
from hourline.operators.frames import aggregate
from hourline.schema import FORECAST_HOUR_KEYS, SERIES_HOUR_KEYS, TARGET, VARIABLES

_MAX_NARROW_COLUMNS = 4


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the highest-version row for each key, preserving nulls.

    Rows with the same key and version must be exact duplicates. This uses an aggregation, so
    duplicates and corrections are combined map-side before the shuffle.
    """
    if len(columns) <= _MAX_NARROW_COLUMNS:
        return aggregate(
            df, keys, *(f"max_by({c}, {version_col}) AS {c}" for c in columns)
        )
    # Pack wide rows into a struct so the version is shuffled once rather than once per column. Spark
    # uses sort-based aggregation for structs, which is fastest with the most granular key first.
    packed_df = aggregate(
        df, keys[::-1], f"max_by(struct({', '.join(columns)}), {version_col}) AS row"
    )
    return packed_df.selectExpr(*keys, "row.*")


def hourly_readings(
    observations: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return readings taken exactly on the hour, replacing non-finite values with null."""
    return observations.filter(is_whole_hour("ts")).selectExpr(
        *SERIES_HOUR_KEYS,
        "reading_id",
        "fetched_at",
        *(f"{finite_or_null(name)} AS {name}" for name in variables),
    )


def invalid_time_readings(observations: DataFrame) -> DataFrame:
    """Return readings with a null or off-hour timestamp, with `reason` set to `no_time` or `off_hour`."""
    return observations.filter(f"{is_whole_hour('ts')} IS NOT TRUE").selectExpr(
        "*", "IF(ts IS NULL, 'no_time', 'off_hour') AS reason"
    )


def current_readings(
    observations: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return the latest reading for each series and hour. It fully replaces earlier readings."""
    return get_latest_records(
        hourly_readings(observations, variables),
        SERIES_HOUR_KEYS,
        "reading_id",
        variables,
    )


def measured_bitmask(readings: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return `measured`, a bitmask of the latest reading's non-null variables, per series and hour."""
    bitmask_expr = " + ".join(
        f"IF({name} IS NULL, 0, {1 << i})" for i, name in enumerate(variables)
    )
    bitmask_df = readings.selectExpr(
        *SERIES_HOUR_KEYS, "reading_id", f"{bitmask_expr} AS measured"
    )
    return get_latest_records(bitmask_df, SERIES_HOUR_KEYS, "reading_id", ["measured"])


def measured_pm25(observations: DataFrame) -> DataFrame:
    """Return the latest readings that have a non-null PM2.5 value."""
    return current_readings(observations, [TARGET]).filter(f"{TARGET} IS NOT NULL")


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per forecaster, series and hour, if its prediction is finite."""
    latest_df = get_latest_records(
        forecasts, FORECAST_HOUR_KEYS, "forecast_id", [TARGET, "predicted"]
    )
    return latest_df.filter(is_finite("predicted"))


def forecast_pairs(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecasts that have a finite actual value to evaluate against."""
    return latest_forecasts(forecasts).filter(is_finite(TARGET))
