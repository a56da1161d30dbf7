"""Partition long series into time blocks, so that no task or window holds more than one at once.

Data crosses block boundaries in two ways. Rows within a bounded number of hours are replicated
into neighbouring blocks (`Blocks.overlap`). Values at an unbounded distance are propagated
through a summary with one row per block (`block_boundary_values`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourline.functions.clock import to_epoch_hour, period_index
from hourline.functions.values import double_array
from hourline.operators.frames import aggregate

# 128 weeks. A block of full feature rows takes about 10 MB.
BLOCK_HOURS = 21_504

# One block in columnar form. Nulls are represented as NaN.
ColumnArrays = dict[str, np.ndarray]

_BOUNDARY_DIRECTIONS = {"before": ("max", "ASC"), "after": ("min", "DESC")}


@dataclass(frozen=True)
class Blocks:
    """Time partitioning scheme. `hours` is the block length, or None if each series fits in one."""

    hours: int | None = BLOCK_HOURS

    @classmethod
    def for_span(cls, max_span_hours: int, block_hours: int = BLOCK_HOURS) -> Blocks:
        """Choose blocks for a known series length. Short series are not split, saving shuffles."""
        return cls(None if max_span_hours <= block_hours else block_hours)

    @classmethod
    def for_rows(cls, df: DataFrame) -> Blocks:
        """Call `for_span` with the inclusive range from the minimum to the maximum `ts`."""
        (hours,) = df.selectExpr(
            f"{to_epoch_hour('max(ts)')} - {to_epoch_hour('min(ts)')}"
        ).first()
        return cls.for_span((hours or 0) + 1)

    def number(self, hour: str) -> str:
        """Return a SQL expression for the index of the block that contains an epoch hour."""
        return period_index(hour, self.hours) if self.hours else "0L"

    def partition(self, keys: Sequence[str]) -> list[str]:
        """Return the partition columns that identify one block of one series."""
        return [*keys, "block"] if self.hours else list(keys)

    def window(self, keys: Sequence[str], order_by: str, frame: str = "") -> str:
        """Return an `OVER` clause partitioned by series and block."""
        return f"OVER (PARTITION BY {', '.join(self.partition(keys))} ORDER BY {order_by} {frame})"

    def overlap(self, df: DataFrame, back: int = 0, ahead: int = 0) -> DataFrame:
        """Add the epoch `hour` and the `block` index of each row's `ts`.

        Each block also gets copies of the rows up to `back` hours before it and `ahead` hours
        after it, with `own` set to false.
        """
        with_hour_df = df.selectExpr("*", f"{to_epoch_hour('ts')} AS hour")
        if not (self.hours and (back or ahead)):
            return with_hour_df.selectExpr(
                "*", f"{self.number('hour')} AS block", "true AS own"
            )
        block_range = f"sequence({self.number(f'hour - {ahead}')}, {self.number(f'hour + {back}')})"
        replicated_df = with_hour_df.selectExpr("*", f"explode({block_range}) AS block")
        return replicated_df.selectExpr("*", f"block = {self.number('hour')} AS own")

    def map(
        self,
        df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        func: Callable[[ColumnArrays], ColumnArrays],
        schema: str,
        version: str | None = None,
    ) -> DataFrame:
        """Apply `func` to each block and return its output rows with the block's keys.

        `func` receives `hour`, `columns` as doubles, and `own` if present, all sorted by hour. If
        a `version` column is given, each hour is first deduplicated to its highest version.

        Use this for computations over many columns. Spark's window operator evaluates every
        frame of every column row by row, which is several times slower.
        """
        output_schema = StructType(
            [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
        )
        arrow_schema = to_arrow_schema(output_schema)
        sort_columns = [name for name in ("hour", version, "own") if name in df.columns]

        def process_block(block: pa.Table) -> pa.Table:
            indices = pc.sort_indices(
                block, [(name, "ascending") for name in sort_columns]
            ).to_numpy()
            if version:
                indices = indices[
                    np.diff(block["hour"].to_numpy()[indices], append=np.inf) > 0
                ]
            values = (
                pc.list_flatten(block["numbers"]).to_numpy().reshape(-1, len(columns))
            )
            inputs = dict(zip(columns, values[indices].T.copy()))
            result = func(
                inputs
                | {name: block[name].to_numpy()[indices] for name in sort_columns}
            )
            output_arrays = [
                pa.array(result[field.name], field.type, from_pandas=True)
                for field in list(arrow_schema)[len(keys) :]
            ]
            key_arrays = [
                pa.repeat(block[key][0], len(output_arrays[0])) for key in keys
            ]
            return pa.table([*key_arrays, *output_arrays], schema=arrow_schema)

        # Grouping triggers a sort, which is fastest with the most granular key first. Spark also
        # converts one array column to Arrow much faster than the equivalent separate columns.
        partition_columns = self.partition(keys[::-1])
        packed_df = df.selectExpr(
            *partition_columns, *sort_columns, f"{double_array(columns)} AS numbers"
        )
        return packed_df.groupBy(*partition_columns).applyInArrow(
            process_block, output_schema
        )


DEFAULT_BLOCKS = Blocks()
# For data that is not necessarily hourly, such as a forecast log.
WEEK_BLOCKS = Blocks(7 * 24)


def hours_to_timestamps(hours: np.ndarray) -> np.ndarray:
    """Convert epoch hours to wall-clock timestamps."""
    return (hours * 3_600_000_000).astype("datetime64[us]")


def block_boundary_values(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    columns: Sequence[str],
    before: str | None = "true",
    after: str | None = "true",
) -> DataFrame:
    """For each block and column, find the nearest non-null value in earlier and in later blocks.

    Each value is returned as a row of that block, with its original time and nulls in the other
    columns, so it can be processed like any other row. `before` and `after` are SQL predicates
    that select the eligible rows on each side; None skips that side.
    """
    boundary_aggs, carry_exprs = [], []
    for side, predicate in {"before": before, "after": after}.items():
        agg_func, direction = _BOUNDARY_DIRECTIONS[side]
        window = (
            f"OVER (PARTITION BY {', '.join(keys)} ORDER BY block {direction} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        for name in columns if predicate else ():
            eligible_time = (
                f"IF({name} IS NOT NULL AND {predicate}, {time_column}, NULL)"
            )
            boundary_aggs += [
                f"{agg_func}({eligible_time}) AS {name}_{side}_at",
                f"{agg_func}_by({name}, {eligible_time}) AS {name}_{side}",
            ]
            carry_exprs.append(
                f"struct('{name}' AS name, last({name}_{side}, true) {window} AS value, "
                f"last({name}_{side}_at, true) {window} AS {time_column})"
            )
    return (
        aggregate(df, [*keys, "block"], *boundary_aggs)
        .selectExpr(*keys, "block", f"array({', '.join(carry_exprs)}) AS carried")
        .selectExpr(*keys, "block", "inline(carried)")
        .where("value IS NOT NULL")
        .selectExpr(
            *keys,
            "block",
            time_column,
            *(f"IF(name = '{c}', value, NULL) AS {c}" for c in columns),
        )
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], column: str, blocks: Blocks = DEFAULT_BLOCKS
) -> DataFrame:
    """Add `previous`, the prior row's value of the non-null `column`, regardless of time gaps."""
    if not blocks.hours:
        return df.selectExpr(
            "*", f"lag({column}) {blocks.window(keys, 'ts')} AS previous"
        )
    return lag_across_blocks(blocks.overlap(df), keys, "ts", column).select(
        *df.columns, "previous"
    )


def lag_across_blocks(
    df: DataFrame, keys: Sequence[str], order_by: str, column: str
) -> DataFrame:
    """Like `with_previous_value`, for input whose existing `block` increases with `order_by`."""
    boundary_df = block_boundary_values(df, keys, order_by, [column], after=None)
    padded_df = df.unionByName(
        boundary_df.selectExpr("*", "true AS lent"), allowMissingColumns=True
    )
    window = f"OVER (PARTITION BY {', '.join(keys)}, block ORDER BY {order_by})"
    lagged_df = padded_df.selectExpr("*", f"lag({column}) {window} AS previous")
    return lagged_df.where("lent IS NULL").drop("lent")
