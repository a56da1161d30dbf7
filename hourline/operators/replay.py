"""Point-in-time features, computed for each hour from only the readings available by then.

Each version of a reading has a validity interval, from its arrival until a correction supersedes
it. Gap-filling a series as of a given hour is then a lookup of the nearest versions valid at that
hour, which avoids rebuilding the series for every hour.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import DataFrame

from hourline.config import FeatureConfig
from hourline.functions.clock import to_epoch_hour, is_whole_hour
from hourline.operators.blocks import Blocks, ColumnArrays, hours_to_timestamps
from hourline.operators.calendar import ON_CALENDAR, Calendar
from hourline.operators.crowding import split_skewed_keys
from hourline.operators.features import (
    required_variables,
    look_back_hours,
    history_features_schema,
    pm25_history_features,
    pressure_history_features,
    with_row_features,
)
from hourline.operators.frames import aggregate
from hourline.operators.versions import get_latest_records
from hourline.schema import SERIES_KEYS, TARGET

_CALENDAR_BOUND_COLUMNS = ("first_hour", "last_hour")


def build_point_in_time_features(
    readings_df: DataFrame,
    calendar: Calendar,
    config: FeatureConfig,
    feature_names: Collection[str],
    row_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Build the requested features for each calendar hour by which an earlier reading had arrived.

    Gaps between known values are interpolated, and the last known value is forward-filled.
    Pass `row_counts_df` to avoid a scan. It holds the readings' `n_rows` per series, and per
    `block` if series are split into blocks.
    """
    variables = required_variables(feature_names)
    blocks = calendar.blocks

    def compute_block_features(block: ColumnArrays) -> ColumnArrays:
        first_hour, last_hour = (
            int(block[column][0]) for column in _CALENDAR_BOUND_COLUMNS
        )
        start_hour = int(block["known_from"].min())
        if blocks.hours:
            block_start = int(block["block"][0]) * blocks.hours
            start_hour = max(start_hour, block_start)
            last_hour = min(last_hour, block_start + blocks.hours - 1)
        as_of_hours = np.arange(start_hour, last_hour + 1)
        histories = {
            name: _PointInTimeHistory(block, name, as_of_hours, first_hour)
            for name in variables
        }
        features = {name: history(0) for name, history in histories.items()} | {
            "ts": hours_to_timestamps(as_of_hours)
        }
        if "surface_pressure" in histories:
            features.update(pressure_history_features(histories["surface_pressure"]))
        return features | pm25_history_features(histories[TARGET], config)

    versions_df = _build_version_history(
        readings_df, calendar, variables, row_counts_df
    )
    replicated_df = _replicate_to_blocks(
        versions_df, variables, blocks, look_back_hours(config)
    )
    columns = [
        "block",
        *_CALENDAR_BOUND_COLUMNS,
        "known_from",
        "known_until",
        *variables,
    ]
    schema = history_features_schema(variables, config, feature_names)
    history_features_df = blocks.map(
        replicated_df, SERIES_KEYS, columns, compute_block_features, schema
    )
    return with_row_features(history_features_df, variables, config, feature_names)


def _build_version_history(
    readings_df: DataFrame,
    calendar: Calendar,
    variables: Sequence[str],
    row_counts_df: DataFrame | None,
) -> DataFrame:
    """Return the versions that are ever current, each valid for [`known_from`, `known_until`).

    Readings that predate the calendar or have no id get null values and only mark their series as
    existing. Readings are shuffled once, by series and `block`, and resolved within each task.
    Skewed blocks are first deduplicated across all tasks, so the task that owns such a block
    receives only versions that are ever current.
    """
    hour_expr = f"greatest({to_epoch_hour('ts')}, first_hour - 1)"
    arrival_hour = (
        f"{to_epoch_hour('fetched_at')} + IF({is_whole_hour('fetched_at')}, 0, 1)"
    )
    is_usable = f"{ON_CALENDAR} AND reading_id IS NOT NULL"
    versions_df = calendar.attach(readings_df).selectExpr(
        *(*SERIES_KEYS, *_CALENDAR_BOUND_COLUMNS, "reading_id"),
        f"{hour_expr} AS hour",
        f"greatest({hour_expr} + 1, {arrival_hour}) AS known_from",
        *(f"IF({is_usable}, {name}, NULL) AS {name}" for name in variables),
    )
    block_expr = calendar.blocks.number("greatest(hour, first_hour)")
    available_df = versions_df.filter("known_from <= last_hour").selectExpr(
        "*", f"{block_expr} AS block"
    )

    # Match the key order of `Blocks.map` so that it and the window share a single sort.
    partition_cols = calendar.blocks.partition(SERIES_KEYS[::-1])
    if row_counts_df is None:
        row_counts_df = aggregate(available_df, partition_cols, "count(*) AS n_rows")
    skewed_df, non_skewed_df = split_skewed_keys(
        available_df, row_counts_df, partition_cols
    )
    dedup_keys = [*SERIES_KEYS, *_CALENDAR_BOUND_COLUMNS, "block", "hour", "known_from"]
    deduplicated_df = get_latest_records(
        skewed_df, dedup_keys, "reading_id", ["reading_id", *variables]
    )
    pruned_df = _drop_never_current_versions(deduplicated_df, partition_cols).drop(
        "known_until"
    )
    return _drop_never_current_versions(
        non_skewed_df.unionByName(pruned_df).repartition(*partition_cols),
        partition_cols,
    )


def _drop_never_current_versions(
    versions_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add `known_until`, then drop duplicates and versions already superseded on arrival."""
    superseded_at = (
        f"min(known_from) OVER (PARTITION BY {', '.join(partition_cols)}, hour ORDER BY reading_id DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    intervals_df = versions_df.selectExpr(
        "*", f"coalesce({superseded_at}, last_hour + 1) AS known_until"
    )
    return intervals_df.filter("known_from < known_until")


def _replicate_to_blocks(
    versions_df: DataFrame, variables: Sequence[str], blocks: Blocks, max_look_back: int
) -> DataFrame:
    """Replicate each version from its own `block` to the later blocks that may depend on it.

    A version is no longer needed once every variable has a value in a later block that has
    arrived, is never superseded, and is older than the longest feature look-back.
    """
    if not blocks.hours:
        return versions_df
    finalized_at = f"IF(known_until > last_hour, greatest(known_from, hour + {max_look_back}), NULL)"
    per_block_df = aggregate(
        versions_df,
        [*SERIES_KEYS, "block", "last_hour"],
        *(
            f"min(IF({name} IS NULL, NULL, {finalized_at})) AS {name}"
            for name in variables
        ),
    )
    later_blocks_window = (
        f"OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY block DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    expiry_exprs = ", ".join(
        f"least(min({name}) {later_blocks_window}, last_hour)" for name in variables
    )
    expiry_df = per_block_df.selectExpr(
        *SERIES_KEYS, "block", f"array_max(array({expiry_exprs})) AS needed_until"
    )
    return versions_df.join(expiry_df, [*SERIES_KEYS, "block"]).selectExpr(
        "* EXCEPT (block)",
        f"explode(sequence(block, {blocks.number('needed_until')})) AS block",
    )


class _PointInTimeHistory:
    """Lagged values of one variable, gap-filled using only the data known at each as-of hour."""

    def __init__(
        self, block: ColumnArrays, name: str, as_of_hours: np.ndarray, first_hour: int
    ) -> None:
        has_value = ~np.isnan(block[name])
        known_from = block["known_from"][has_value]
        known_until = block["known_until"][has_value]
        self._hours = block["hour"][has_value]
        self._values = block[name][has_value]
        self._now = as_of_hours
        self._first_hour = first_hour
        self._backward = _VersionSearch(known_from, known_until)
        self._forward = _VersionSearch(known_from[::-1], known_until[::-1])

    def __call__(self, lag: int) -> np.ndarray:
        target_hours = self._now - lag
        last_idx = len(self._hours) - 1
        prev_idx = self._backward(
            self._hours.searchsorted(target_hours, "right") - 1, self._now
        )
        next_idx = last_idx - self._forward(
            last_idx - self._hours.searchsorted(target_hours), self._now
        )
        prev_idx, next_idx = np.where(prev_idx < 0, next_idx, prev_idx), np.where(
            next_idx > last_idx, prev_idx, next_idx
        )
        # If neither side has a valid version, both indices point to the appended NaN sentinel.
        hours = np.append(self._hours, 0)
        values = np.append(self._values, np.nan)
        slope = (values[next_idx] - values[prev_idx]) / np.maximum(
            hours[next_idx] - hours[prev_idx], 1
        )
        interpolated = values[prev_idx] + slope * (target_hours - hours[prev_idx])
        return np.where(target_hours < self._first_hour, np.nan, interpolated)


class _VersionSearch:
    """Find the last version at or before an index that is valid at a given hour, or -1 if none is.

    Uses a sparse table to skip ranges of 1, 2, 4, ... versions that either have not arrived yet
    or are all superseded.
    """

    def __init__(self, known_from: np.ndarray, known_until: np.ndarray) -> None:
        self._levels = [(1, known_from, known_until)]
        while (width := self._levels[-1][0]) < len(known_from):
            known_from = np.append(
                known_from[:width], np.minimum(known_from[width:], known_from[:-width])
            )
            known_until = np.append(
                known_until[:width],
                np.maximum(known_until[width:], known_until[:-width]),
            )
            self._levels.append((2 * width, known_from, known_until))

    def __call__(self, indices: np.ndarray, as_of_hours: np.ndarray) -> np.ndarray:
        def filter_skippable(
            queries: np.ndarray, known_from: np.ndarray, known_until: np.ndarray
        ) -> np.ndarray:
            queries = queries[indices[queries] >= 0]
            return queries[
                (known_from[indices[queries]] > as_of_hours[queries])
                | (known_until[indices[queries]] <= as_of_hours[queries])
            ]

        pending = np.arange(len(indices))
        while len(pending := filter_skippable(pending, *self._levels[0][1:])):
            for width, *bounds in reversed(self._levels):
                indices[filter_skippable(pending, *bounds)] -= width
        return np.maximum(indices, -1)
