"""Streaming jobs that derive tables from readings and update them for late data and corrections."""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hourline.config import LATE_ARRIVAL_HOURS
from hourline.functions.clock import (
    is_late_arrival,
    to_epoch_hour,
    period_index,
    period_start,
)
from hourline.functions.values import meets_threshold, meets_threshold_rounded
from hourline.operators.blocks import Blocks, ColumnArrays, hours_to_timestamps
from hourline.operators.filling import interpolate_column, get_known_values
from hourline.operators.frames import aggregate
from hourline.operators.scope import HourRanges
from hourline.operators.versions import hourly_readings, get_latest_records
from hourline.schema import (
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    SERIES_HOUR_SCHEMA,
    TABLE_SCHEMAS,
    TARGET,
    double_columns_ddl,
)
from hourline.sources.keyed_table import UNBOUNDED_PERIOD_HOURS, KeyedTable
from hourline.streaming.jobs import StreamJob
from hourline.workspace import run_concurrently


class ReadingsJob(StreamJob):
    """Base class for jobs that derive a table from the latest readings of `variables`."""

    inputs = ("observations",)
    variables: tuple[str, ...] = (TARGET,)

    @cached_property
    def readings(self) -> KeyedTable:
        """Readings versioned by `reading_id`, so upserts do not need to read existing rows."""
        schema = f"{SERIES_HOUR_SCHEMA}, reading_id bigint, {double_columns_ddl(self.variables)}"
        return self.table("readings", schema, SERIES_HOUR_KEYS, version="reading_id")

    def store(
        self, batch_df: DataFrame, batch_id: int, keys: tuple[str, ...] = SERIES_KEYS
    ) -> HourRanges:
        """Upsert the batch's on-the-hour readings and return the affected hour ranges per key."""
        hourly_df = hourly_readings(batch_df, self.variables)
        latest_df = get_latest_records(
            hourly_df, SERIES_HOUR_KEYS, "reading_id", self.readings.values
        )
        _, affected_ranges = run_concurrently(
            self.spark,
            lambda: self.readings.upsert(latest_df, batch_id, gather=False),
            lambda: HourRanges.of(hourly_df, keys, self.period_hours),
        )
        return affected_ranges

    def measured(self, scope: HourRanges) -> DataFrame:
        """Return the latest readings in `scope` that have a non-null PM2.5 value."""
        return (
            self.readings.read(scope).filter(f"{TARGET} IS NOT NULL").drop("reading_id")
        )


class GapFiller(ReadingsJob):
    """Interpolate missing PM2.5 values between each series' first and last measured hour.

    Gaps can be arbitrarily long, so each period's first and last values are kept in a state table.
    These give the extent and interpolation endpoints of the gaps adjacent to a changed period.
    """

    @cached_property
    def edges(self) -> KeyedTable:
        schema = (
            f"{SERIES_HOUR_SCHEMA}, ends array<struct<hour: bigint, {TARGET}: double>>"
        )
        return self.table(
            "period_edges",
            schema,
            SERIES_HOUR_KEYS,
            period_hours=UNBOUNDED_PERIOD_HOURS,
        )

    @cached_property
    def filled(self) -> KeyedTable:
        schema = f"{SERIES_HOUR_SCHEMA}, {TARGET} double, gap_hours bigint"
        return self.table("filled", schema, SERIES_HOUR_KEYS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_ranges = self.store(batch_df, batch_id).aligned(self.period_hours)
        first_point, last_point = (
            f"struct({agg_func}(hour) AS hour, {agg_func}_by({TARGET}, hour) AS {TARGET})"
            for agg_func in ("min", "max")
        )
        edges_df = aggregate(
            self.measured(affected_ranges).selectExpr(
                "*", f"{to_epoch_hour('ts')} AS hour"
            ),
            [*SERIES_KEYS, f"{period_start('hour', self.period_hours)} AS ts"],
            f"array({first_point}, {last_point}) AS ends",
        )
        self.edges.revise(edges_df, affected_ranges, batch_id)

        endpoints_df = self.edges.read_keys(affected_ranges).selectExpr(
            *SERIES_KEYS, "inline(ends)"
        )
        endpoints_df = endpoints_df.selectExpr(
            "*", f"{period_index('hour', self.period_hours)} AS period"
        )
        scope = self._with_adjoining_gaps(affected_ranges, endpoints_df)
        self.filled.revise(self._fill(scope, endpoints_df), scope, batch_id)

    def result(self) -> DataFrame:
        return self.filled.read()

    def _with_adjoining_gaps(
        self, affected_ranges: HourRanges, endpoints_df: DataFrame
    ) -> HourRanges:
        expanded_df = _add_boundary_values(affected_ranges, endpoints_df).selectExpr(
            *SERIES_KEYS,
            "coalesce(before.hour, from_hour) AS from_hour",
            "coalesce(after.hour, to_hour) AS to_hour",
        )
        return HourRanges.of_ranges(expanded_df, SERIES_KEYS, self.period_hours)

    def _fill(self, scope: HourRanges, endpoints_df: DataFrame) -> DataFrame:
        blocks = Blocks(self.period_hours)

        def interpolate_block(block: ColumnArrays) -> ColumnArrays:
            measured_hours, _ = get_known_values(block, TARGET)
            hours = np.arange(blocks.hours) + int(block["block"][0]) * blocks.hours
            prev_idx = np.searchsorted(measured_hours, hours, side="right") - 1
            next_idx = np.searchsorted(measured_hours, hours)
            in_bounds = (prev_idx >= 0) & (next_idx < len(measured_hours))
            span_hours = (
                measured_hours[next_idx[in_bounds]]
                - measured_hours[prev_idx[in_bounds]]
            )
            return {
                "ts": hours_to_timestamps(hours[in_bounds]),
                TARGET: interpolate_column(block, TARGET, hours[in_bounds]),
                "gap_hours": np.maximum(span_hours - 1, 0),
            }

        boundary_df = _add_boundary_values(scope, endpoints_df).selectExpr(
            *SERIES_KEYS,
            "period AS block",
            "inline(array_compact(array(before, after)))",
        )
        points_df = boundary_df.unionByName(
            blocks.overlap(self.measured(scope)).select(*boundary_df.columns)
        )
        schema = f"ts timestamp_ntz, {TARGET} double, gap_hours bigint"
        return scope.keep(
            blocks.map(
                points_df, SERIES_KEYS, ["block", TARGET], interpolate_block, schema
            )
        )


class DailyAir(ReadingsJob):
    """Maintain daily PM2.5 aggregates per city, routing late readings to a separate table."""

    @cached_property
    def too_late(self) -> KeyedTable:
        return self.table("too_late", TABLE_SCHEMAS["observations"], ("reading_id",))

    @cached_property
    def days(self) -> KeyedTable:
        schema = (
            "city string, obs_date date, n_readings bigint, n_bad bigint, "
            "mean_pm2_5 double, max_pm2_5 double, exceeded boolean"
        )
        day_start_expr = "CAST(obs_date AS TIMESTAMP_NTZ)"
        return self.table("days", schema, ("city", "obs_date"), time=day_start_expr)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = is_late_arrival("ts", "fetched_at", LATE_ARRIVAL_HOURS)
        run_concurrently(
            self.spark,
            lambda: self._update_days(batch_df.filter(f"NOT {is_late}"), batch_id),
            lambda: self.too_late.upsert(
                hourly_readings(batch_df.filter(is_late)), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.days.read()

    def _update_days(self, on_time_df: DataFrame, batch_id: int) -> None:
        scope = self.store(on_time_df, batch_id, keys=("city",)).aligned(24)
        threshold = self.config.threshold
        daily_df = aggregate(
            self.measured(scope),
            ["city", "CAST(ts AS DATE) AS obs_date"],
            "count(*) AS n_readings",
            f"count_if({meets_threshold(TARGET, threshold)}) AS n_bad",
            f"avg({TARGET}) AS mean_pm2_5",
            f"max({TARGET}) AS max_pm2_5",
            f"{meets_threshold_rounded(f'avg({TARGET})', threshold)} AS exceeded",
        )
        self.days.revise(daily_df, scope, batch_id)


def stream_fill_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `GapFiller` from the landed readings and return the gap-filled PM2.5 series."""
    return GapFiller(spark, out_dir).backfill(data_dir)


def stream_city_daily_air(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `DailyAir` from the landed readings and return daily city aggregates."""
    return DailyAir(spark, out_dir).backfill(data_dir)


def _add_boundary_values(scope: HourRanges, endpoints_df: DataFrame) -> DataFrame:
    """Split the scope's ranges by period and add the nearest value `before` and `after` each."""
    preceding_window, following_window = (
        f"OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY period {direction} "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        for direction in ("ASC", "DESC")
    )
    points_df = endpoints_df.selectExpr(
        *SERIES_KEYS, "period", f"struct(hour, {TARGET}) AS point"
    )
    return (
        points_df.unionByName(scope.by_period(), allowMissingColumns=True)
        .selectExpr(
            "*",
            f"max(point) {preceding_window} AS before",
            f"min(point) {following_window} AS after",
        )
        .filter("point IS NULL")
    )
