"""Split rows chronologically by position, without a global sort or row numbering.

Rows are ordered by `ts`, `city` and `site_id`. Row counts per hour and city locate the boundary
row at each split position. Every row is then assigned to a segment by comparing its sort key
with the boundary keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from hourline.functions.clock import to_epoch_hour, from_epoch_hour
from hourline.functions.values import text
from hourline.operators.frames import LookupTable, aggregate
from hourline.operators.ranking import Buckets, values_at_position
from hourline.schema import SERIES_KEYS
from hourline.workspace import materialize

SPLITS = ("train", "val", "test")

_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59'"

PositionsFn = Callable[[int], Sequence[int]]


class RowKey(NamedTuple):
    """A row's chronological sort key."""

    hour: int
    city: str
    site_id: int


@dataclass(frozen=True)
class Timeline:
    """Split boundaries: the sort key of the row at each position, or None past the last row."""

    n_rows: int
    cities: tuple[str, ...]
    positions: tuple[int, ...]
    cuts: tuple[RowKey | None, ...]

    @classmethod
    def of(cls, spans_df: DataFrame, positions_fn: PositionsFn) -> Timeline:
        """Find the boundaries at the positions that `positions_fn` returns for the row count.

        A span represents one row of a series per hour from `first_hour` through `last_hour`.
        A span with null hours contributes no rows, but its city is still included in `cities`.
        """
        deltas_expr = "stack(2, first_hour, 1, last_hour + 1, -1) AS (hour, step)"
        deltas_df = spans_df.selectExpr(*SERIES_KEYS, deltas_expr)
        net_deltas_df = aggregate(
            deltas_df, [*SERIES_KEYS, "hour"], "sum(step) AS step"
        )
        deltas = LookupTable.of_growing(
            net_deltas_df.where("step <> 0 OR hour IS NULL")
        )
        counts = (
            _DistributedRowCounts(deltas.rows)
            if deltas.fetched is None
            else _LocalRowCounts(deltas.fetched)
        )
        positions = tuple(positions_fn(counts.n_rows))
        return cls(
            counts.n_rows,
            counts.cities,
            positions,
            tuple(map(counts.key_at, positions)),
        )

    def cut_time(self, boundary_idx: int) -> str:
        """Return SQL for the first timestamp at which a row's series is at or past the boundary."""
        if self.cuts[boundary_idx] is None:
            return _MAX_TIMESTAMP
        hour, city, site_id = self.cuts[boundary_idx]
        is_earlier_series = (
            f"city < {text(city)} OR city = {text(city)} AND site_id < {site_id}L"
        )
        return f"IF({is_earlier_series}, {from_epoch_hour(hour + 1)}, {from_epoch_hour(hour)})"

    def before(self, boundary_idx: int) -> str:
        """Return a SQL predicate that is true for rows before the given boundary."""
        return f"ts < {self.cut_time(boundary_idx)}"

    def segment(self, label_exprs: Sequence[str]) -> str:
        """Return a CASE expression that maps each row to its segment's label expression."""
        cases = (
            f"WHEN {self.before(i)} THEN {label_exprs[i]}"
            for i in range(len(self.cuts))
        )
        return f"CASE {' '.join(cases)} ELSE {label_exprs[len(self.cuts)]} END"

    def segment_end(self) -> str:
        """Return SQL for the exclusive end timestamp of the row's segment within its series."""
        return self.segment(
            [*map(self.cut_time, range(len(self.cuts))), _MAX_TIMESTAMP]
        )

    def split(self) -> str:
        """Return SQL that labels each row `train`, `val` or `test`. Assumes two boundaries."""
        return self.segment([f"'{name}'" for name in SPLITS])


def split_positions(train_ratio: float, val_ratio: float) -> PositionsFn:
    """Return a function mapping a row count to the start positions of the val and test splits."""
    return lambda n: [int(n * train_ratio), int(n * (train_ratio + val_ratio))]


def row_spans(rows: DataFrame, condition: str = "true") -> DataFrame:
    """Convert hourly rows to one-hour spans. Rows failing the condition get null hours."""
    hour_expr = f"IF({condition}, {to_epoch_hour('ts')}, NULL)"
    return rows.selectExpr(
        *SERIES_KEYS, f"{hour_expr} AS first_hour", f"{hour_expr} AS last_hour"
    )


class _LocalRowCounts:
    """Delta-encoded hourly row counts, held on the driver for a small number of series."""

    def __init__(self, deltas: pa.Table) -> None:
        self.cities = tuple(sorted(deltas["city"].unique().to_pylist()))
        self.steps: pd.DataFrame = deltas.drop_null().to_pandas()
        rows_per_hour = self.steps.groupby("hour")["step"].sum().cumsum()
        self.hours = rows_per_hour.index.to_numpy()
        self.per_hour = rows_per_hour.to_numpy()
        self.before = np.append(0, np.cumsum(np.diff(self.hours) * self.per_hour[:-1]))
        self.n_rows = int(self.before[-1])

    def key_at(self, position: int) -> RowKey | None:
        if position >= self.n_rows:
            return None
        interval_idx = np.searchsorted(self.before, position, side="right") - 1
        hour_offset, rank = divmod(
            position - self.before[interval_idx], self.per_hour[interval_idx]
        )
        hour = int(self.hours[interval_idx] + hour_offset)
        series_counts = (
            self.steps[self.steps["hour"] <= hour]
            .groupby(list(SERIES_KEYS))["step"]
            .sum()
        )
        city, site_id = series_counts[series_counts > 0].index[rank]
        return RowKey(hour, city, int(site_id))


class _DistributedRowCounts:
    """Hourly row counts for any number of series, with hour, city and site resolved in Spark."""

    def __init__(self, deltas_df: DataFrame) -> None:
        self.steps = deltas_df
        self.cities = tuple(
            sorted(row.city for row in deltas_df.select("city").distinct().collect())
        )
        intervals_df = aggregate(
            deltas_df.dropna(), ["hour"], "sum(step) AS step"
        ).selectExpr(
            "hour",
            "sum(step) OVER (ORDER BY hour) AS per_hour",
            "coalesce(lead(hour) OVER (ORDER BY hour) - hour, 0) AS hours",
        )
        self.levels = materialize(
            intervals_df.selectExpr("*", "per_hour * hours AS size")
        )
        self.n_rows = self.levels.selectExpr("coalesce(sum(size), 0)").first()[0]

    def key_at(self, position: int) -> RowKey | None:
        if position >= self.n_rows:
            return None
        interval = _find_group_at_position(self.levels, "hour", position)
        hour_offset, rank = divmod(interval.rank, interval.per_hour)
        hour = interval.hour + hour_offset
        deltas_df = self.steps.where(f"hour <= {hour}")
        city_row = _find_group_at_position(
            aggregate(deltas_df, ["city"], "sum(step) AS size"), "city", rank
        )
        city_deltas_df = deltas_df.where(f"city = {text(city_row.city)}")
        active_sites_df = aggregate(
            city_deltas_df, SERIES_KEYS, "sum(step) AS step"
        ).where("step > 0")
        buckets = Buckets.of(city_deltas_df, "site_id")
        site_df = values_at_position(
            active_sites_df, ["city"], "site_id", f"{city_row.rank}L", buckets
        )
        return RowKey(hour, city_row.city, site_df.first().lower)


def _find_group_at_position(
    group_sizes_df: DataFrame, order_col: str, position: int
) -> Row:
    """Return the group containing `position` by cumulative `size`, with the `rank` within it."""
    offset_expr = f"sum(size) OVER (ORDER BY {order_col}) - size"
    ranked_df = group_sizes_df.selectExpr("*", f"{position}L - ({offset_expr}) AS rank")
    return ranked_df.where("rank >= 0 AND rank < size").first()
