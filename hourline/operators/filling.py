"""Resample series to a gap-free hourly grid and fill missing values.

Readings have a whole-hour `ts`. Readings aligned to a calendar may have several versions per series
and hour if they have a `reading_id`; the highest ID is kept. The calendar is not joined hour by
hour: each block generates its own hours, so only observed rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from hourline.functions.clock import from_epoch_hour
from hourline.operators.blocks import (
    DEFAULT_BLOCKS,
    Blocks,
    ColumnArrays,
    block_boundary_values,
    hours_to_timestamps,
)
from hourline.operators.calendar import ON_CALENDAR, Calendar
from hourline.operators.crowding import count_rows_per_series, deduplicate_skewed_series
from hourline.operators.versions import get_latest_records
from hourline.schema import SERIES_KEYS, SERIES_HOUR_KEYS, VARIABLES, double_columns_ddl


class BlockSpan(NamedTuple):
    """The calendar bounds of a series and the range of hours that one block outputs."""

    first_hour: int
    last_hour: int
    from_hour: int
    to_hour: int

    def hours(self, lookback: int = 0, lookahead: int = 0) -> np.ndarray:
        """Return the block's hours plus the lookback and lookahead, clipped to the calendar."""
        start_hour = max(self.from_hour - lookback, self.first_hour)
        return np.arange(start_hour, min(self.to_hour + lookahead, self.last_hour) + 1)


def interpolate(
    readings: DataFrame,
    calendar: Calendar,
    columns: Sequence[str] = VARIABLES,
    series: DataFrame | None = None,
) -> DataFrame:
    """Return one row per series and calendar hour, with gaps linearly interpolated over time.

    Hours before a column's first value or after its last take that value. `observed` indicates
    whether the hour had an input row. For `series`, see `map_calendar_blocks`.
    """

    def interpolate_block(block: ColumnArrays, span: BlockSpan) -> ColumnArrays:
        hours = span.hours()
        filled = {name: interpolate_column(block, name, hours) for name in columns}
        return {
            "ts": hours_to_timestamps(hours),
            **filled,
            "observed": np.isin(hours, block["hour"]),
        }

    schema = f"ts timestamp_ntz, {double_columns_ddl(columns)}, observed boolean"
    return map_calendar_blocks(
        readings, calendar, columns, interpolate_block, schema, series
    )


def carry(
    readings: DataFrame,
    calendar: Calendar,
    columns: Sequence[str] = VARIABLES,
    forward: bool = True,
    backward: bool = True,
) -> DataFrame:
    """Return one row per series and calendar hour, forward-filled and then backward-filled.

    `<column>_age_hours` is the time since the value was measured; it is negative if backward-filled.
    """

    def fill_block(block: ColumnArrays, span: BlockSpan) -> ColumnArrays:
        hours = span.hours()
        filled = {"ts": hours_to_timestamps(hours)}
        for name in columns:
            known_hours, values = get_known_values(block, name)
            source_idx = np.searchsorted(known_hours, hours, side="right") - 1
            if not forward:
                source_idx[~np.isin(hours, known_hours)] = -1
            if backward:
                source_idx = np.where(
                    source_idx < 0, np.searchsorted(known_hours, hours), source_idx
                )
            # An index before the first value or after the last one selects the appended NaN.
            filled[name] = np.append(values, np.nan)[source_idx]
            filled[f"{name}_age_hours"] = (
                hours - np.append(known_hours, np.nan)[source_idx]
            )
        return filled

    age_columns_ddl = ", ".join(f"{name}_age_hours bigint" for name in columns)
    schema = f"ts timestamp_ntz, {double_columns_ddl(columns)}, {age_columns_ddl}"
    return map_calendar_blocks(readings, calendar, columns, fill_block, schema)


def gaps(
    readings: DataFrame, calendar: Calendar, columns: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return one row per series, column and maximal run of calendar hours with no value."""

    def find_block_gaps(block: ColumnArrays, span: BlockSpan) -> ColumnArrays:
        column_gaps = []
        for name in columns:
            boundaries = np.r_[
                span.first_hour - 1,
                get_known_values(block, name)[0],
                span.last_hour + 1,
            ]
            starts = boundaries[:-1] + 1
            ends = boundaries[1:] - 1
            starts_in_block = (
                (starts <= ends) & (span.from_hour <= starts) & (starts <= span.to_hour)
            )
            column_gaps.append(
                (
                    np.full(starts_in_block.sum(), name),
                    starts[starts_in_block],
                    ends[starts_in_block],
                )
            )
        variable, starts, ends = map(np.concatenate, zip(*column_gaps))
        edge_flags = {
            "leads": starts == span.first_hour,
            "trails": ends == span.last_hour,
        }
        return {"variable": variable, "opening": starts, "closing": ends, **edge_flags}

    schema = (
        "variable string, opening bigint, closing bigint, leads boolean, trails boolean"
    )
    return map_calendar_blocks(
        readings, calendar, columns, find_block_gaps, schema
    ).selectExpr(
        *SERIES_KEYS,
        "variable",
        f"{from_epoch_hour('opening')} AS gap_start",
        f"{from_epoch_hour('closing')} AS gap_end",
        "closing - opening + 1 AS n_hours",
        "IF(leads, IF(trails, 'whole', 'leading'), IF(trails, 'trailing', 'inner')) AS kind",
    )


def compute_holdout_errors(
    readings: DataFrame,
    columns: Sequence[str] = VARIABLES,
    blocks: Blocks = DEFAULT_BLOCKS,
) -> DataFrame:
    """Compute leave-one-out imputation errors for values that have a neighbour on both sides.

    Returns one row per block and column, with the count and the summed absolute and squared errors
    of the `linear` and `carry` (forward-fill) estimates. No calendar is applied.
    """
    error_columns = (
        "absolute_linear",
        "squared_linear",
        "absolute_carry",
        "squared_carry",
    )

    def compute_block_errors(block: ColumnArrays) -> ColumnArrays:
        records = []
        for name in columns:
            known_hours, values = get_known_values(block, name)
            holdout_idx = 1 + np.flatnonzero(block["own"][~np.isnan(block[name])][1:-1])
            prev_idx = holdout_idx - 1
            next_idx = holdout_idx + 1
            fraction = (known_hours[holdout_idx] - known_hours[prev_idx]) / (
                known_hours[next_idx] - known_hours[prev_idx]
            )
            ffill_err = values[prev_idx] - values[holdout_idx]
            linear_err = ffill_err + (values[next_idx] - values[prev_idx]) * fraction
            totals = (
                abs(linear_err).sum(),
                linear_err @ linear_err,
                abs(ffill_err).sum(),
                ffill_err @ ffill_err,
            )
            records.append((name, len(holdout_idx), *totals))
        return dict(
            zip(("variable", "n_tested", *error_columns), map(np.array, zip(*records)))
        )

    blocked_df = blocks.overlap(readings.selectExpr(*SERIES_KEYS, "ts", *columns)).drop(
        "ts"
    )
    if blocks.hours:
        boundary_df = block_boundary_values(blocked_df, SERIES_KEYS, "hour", columns)
        blocked_df = blocked_df.unionByName(boundary_df.selectExpr("*", "false AS own"))
    schema = f"variable string, n_tested bigint, {double_columns_ddl(error_columns)}"
    return blocks.map(blocked_df, SERIES_KEYS, columns, compute_block_errors, schema)


def get_known_values(block: ColumnArrays, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hours and values of a column's non-NaN entries."""
    is_valid = ~np.isnan(block[name])
    return block["hour"][is_valid], block[name][is_valid]


def interpolate_column(block: ColumnArrays, name: str, hours: np.ndarray) -> np.ndarray:
    """Linearly interpolate a column at the given hours. Returns all NaN if it has no values."""
    known_hours, values = get_known_values(block, name)
    return (
        np.interp(hours, known_hours, values)
        if len(known_hours)
        else np.full(len(hours), np.nan)
    )


def map_calendar_blocks(
    readings: DataFrame,
    calendar: Calendar,
    columns: Sequence[str],
    func: Callable[[ColumnArrays, BlockSpan], ColumnArrays],
    schema: str,
    series: DataFrame | None = None,
    lookback: int = 0,
    lookahead: int = 0,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run `Blocks.map` over every block of each series' calendar, including blocks with no readings.

    Each block receives the rows needed to fill its own hours plus `lookback` and `lookahead` hours;
    readings outside the calendar are ignored. The series default to those in the readings. `series`
    (one row per series) can add others, and can limit their range to `from_hour` through `to_hour`.
    Pass a precomputed `count_rows_per_series` of the readings as `sizes` to avoid a scan.
    """
    blocks = calendar.blocks
    version_col = "reading_id" if "reading_id" in readings.columns else None
    if version_col and blocks.hours:
        readings = get_latest_records(readings, SERIES_HOUR_KEYS, version_col, columns)
        version_col = None
    observed_series = readings.select(*SERIES_KEYS).distinct()
    if version_col:
        observed_series = count_rows_per_series(readings) if sizes is None else sizes
        readings = deduplicate_skewed_series(readings, observed_series, columns)

    first_block = blocks.number("first_hour")
    last_block = blocks.number("last_hour")
    in_calendar_df = (
        blocks.overlap(calendar.attach(readings), lookback, lookahead)
        .filter(f"{ON_CALENDAR} AND block BETWEEN {first_block} AND {last_block}")
        .selectExpr(
            *SERIES_KEYS, "block", "hour", *columns, *filter(None, [version_col])
        )
    )
    spans_df = _build_span_rows(observed_series if series is None else series, calendar)
    blocked_df = in_calendar_df.unionByName(spans_df, allowMissingColumns=True)
    if blocks.hours:
        # Adjacent blocks already have the overlap rows, so they need the nearest value beyond them.
        before_filter = f"hour < (block + 1) * {blocks.hours} - {lookback}"
        after_filter = f"hour >= block * {blocks.hours} + {lookahead}"
        boundary_df = block_boundary_values(
            blocked_df, SERIES_KEYS, "hour", columns, before_filter, after_filter
        )
        blocked_df = blocked_df.unionByName(boundary_df, allowMissingColumns=True)

    def process_block(block: ColumnArrays) -> ColumnArrays:
        return func(
            block, BlockSpan(*(int(block[name][-1]) for name in BlockSpan._fields))
        )

    return blocks.map(
        blocked_df,
        SERIES_KEYS,
        [*BlockSpan._fields, *columns],
        process_block,
        schema,
        version_col,
    )


def _build_span_rows(series: DataFrame, calendar: Calendar) -> DataFrame:
    """Build one `BlockSpan` row per block. Its `hour` is past the calendar's end, so it sorts last."""
    blocks = calendar.blocks
    bounds = [("first_hour", "last_hour")]
    if "from_hour" in series.columns:
        bounds.append(("from_hour", "to_hour"))
    if blocks.hours:
        bounds.append((f"block * {blocks.hours}", f"(block + 1) * {blocks.hours} - 1"))
    starts, ends = zip(*bounds)
    block_numbers = (
        f"sequence({blocks.number('first_hour')}, {blocks.number('last_hour')})"
    )
    exploded_df = calendar.attach(series).selectExpr(
        "*", f"explode({block_numbers}) AS block"
    )
    return exploded_df.selectExpr(
        *SERIES_KEYS,
        "block",
        "last_hour + 1 AS hour",
        "first_hour",
        "last_hour",
        f"array_max(array({', '.join(starts)})) AS from_hour",
        f"array_min(array({', '.join(ends)})) AS to_hour",
    )
