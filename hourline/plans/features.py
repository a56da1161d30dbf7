"""Build the feature table, update it incrementally, and audit it for leakage."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config, FeatureConfig
from hourline.functions.clock import to_epoch_hour, period_start, seconds_between
from hourline.functions.values import number
from hourline.operators.as_of import join_readings_as_of
from hourline.operators.blocks import Blocks
from hourline.operators.calendar import ON_CALENDAR, Calendar
from hourline.operators.features import (
    add_history_features,
    completed_features,
    feature_names,
    required_variables,
    look_back_hours,
)
from hourline.operators.frames import LookupTable, aggregate
from hourline.operators.scope import HourRanges
from hourline.operators.versions import (
    current_readings,
    hourly_readings,
    measured_bitmask,
)
from hourline.schema import (
    AIR_VARIABLES,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    SERIES_HOUR_SCHEMA,
    SERIES_SCHEMA,
    TARGET,
    VARIABLES,
)
from hourline.sources.keyed_table import UNBOUNDED_PERIOD_HOURS, KeyedTable
from hourline.sources.tables import read_readings, read_table
from hourline.workspace import resolve_output_folder, materialize

REFRESH_HOURS = 168

# Changes within this tolerance are stored but not reported.
_CHANGE_TOLERANCE = 1e-6
_REPORTED_COLUMNS = (TARGET, "pm25_lag_1", "pm25_lag_168", "pm25_roll_mean_24h")


def build_features(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    series: str = "true",
    wanted: Collection[str] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Build weather, calendar, pressure, lag and rolling features for every series and hour.

    The `series` predicate (on `city` and `site_id`) and the `wanted` features are pushed down to
    the scan, unlike a filter or projection on the result. For `sizes`, see `map_calendar_blocks`.
    """
    variables = VARIABLES if wanted is None else required_variables(wanted)
    readings, calendar = read_readings(spark, data_dir, variables)
    return completed_features(
        readings.filter(series), calendar, config.features, wanted=wanted, sizes=sizes
    )


def unfilled_memory_features(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Build lag, difference and rolling features from measured values only.

    An interpolated value depends on the next measurement, so features built on gap-filled
    series can leak future data. Skipping interpolation avoids that leakage.
    """
    observations = read_table(spark, data_dir, "observations")
    readings = current_readings(observations, ["surface_pressure", TARGET])
    return add_history_features(readings, config.features).drop("surface_pressure")


def known_at_issue_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each forecast to the latest reading that had arrived by its issue time."""
    readings = hourly_readings(read_table(spark, data_dir, "observations"), [TARGET])
    forecasts = read_table(spark, data_dir, "forecasts")
    return join_readings_as_of(
        forecasts, readings, Blocks.for_rows(readings)
    ).selectExpr(
        "forecast_id",
        "ts",
        "reading_id",
        "known_ts",
        "known_pm2_5",
        f"CAST({seconds_between('known_ts', 'ts')} AS DOUBLE) / 3600 AS age_hours",
        "corrected_later",
    )


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Incrementally refresh the feature table in `out_dir` and return the changed hours.

    A new table is first backfilled as of one week before the latest fetch. Later runs detect new
    data by comparing checksums of the applied readings per series and period.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    readings, calendar = read_readings(spark, data_dir)
    table = open_feature_table(spark, out_dir, config.features)
    schema = f"{SERIES_SCHEMA}, start timestamp_ntz, n_readings bigint, checksum bigint"
    keys = (*SERIES_KEYS, "start")
    checksum_table = KeyedTable(
        spark,
        f"{out_dir}/applied",
        schema,
        keys,
        "start",
        period_hours=UNBOUNDED_PERIOD_HOURS,
    )

    start_expr = period_start(to_epoch_hour("ts"), table.period_hours)
    with_period = readings.selectExpr("*", f"{start_expr} AS start")
    checksums = aggregate(
        with_period, keys, "count(*) AS n_readings", "sum(hash(reading_id)) AS checksum"
    )
    changed_periods = materialize(checksums.subtract(checksum_table.read()))
    if table.next_batch():
        new_readings = with_period.join(changed_periods, list(keys), "left_semi")
    else:
        before_cutoff = _before_last_week_predicate(
            read_table(spark, data_dir, "observations")
        )
        initial_features = completed_features(
            readings.filter(before_cutoff), calendar, config.features
        )
        table.upsert(initial_features, 0, gather=False)
        new_readings = readings.filter(f"NOT {before_cutoff}")
    batch = table.next_batch()
    changes = update_feature_table(
        table, readings, new_readings, calendar, config.features, batch
    )
    checksum_table.upsert(changed_periods, checksum_table.next_batch())
    return changes.select(
        *SERIES_HOUR_KEYS,
        "action",
        *(c for c in _REPORTED_COLUMNS if c in table.columns),
    )


def open_feature_table(
    spark: SparkSession, out_dir: str, config: FeatureConfig
) -> KeyedTable:
    """Open the table that stores the output of `build_features`."""
    columns_ddl = ", ".join(
        f"{name} {'int' if name == 'is_weekend' else 'double'}"
        for name in (*AIR_VARIABLES, *feature_names(config))
    )
    return KeyedTable(
        spark,
        f"{out_dir}/features",
        f"{SERIES_HOUR_SCHEMA}, {columns_ddl}",
        SERIES_HOUR_KEYS,
    )


def update_feature_table(
    table: KeyedTable,
    readings: DataFrame,
    new_readings: DataFrame,
    calendar: Calendar,
    config: FeatureConfig,
    batch: int,
) -> DataFrame:
    """Upsert changed features; return the rows inserted or changed beyond the tolerance.

    Both inputs are `hourly_readings`, and `readings` must include `new_readings`. Features are
    recomputed, compared and written only for the hours that `new_readings` can affect, using only
    the readings those hours depend on. Each returned row includes its `action`.
    """
    epoch_hour = to_epoch_hour("ts")
    hour_bounds = aggregate(
        new_readings,
        SERIES_KEYS,
        f"min({epoch_hour}) AS from_hour",
        f"max({epoch_hour}) AS to_hour",
    )
    changed_ranges = HourRanges.of_ranges(hour_bounds, SERIES_KEYS, table.period_hours)
    measured = materialize(
        _measured_hours(changed_ranges.keep_keys(readings), calendar)
    )
    lookback = look_back_hours(config)
    scope = _extend_to_measured_hours(changed_ranges, measured, calendar).widened(
        ahead=lookback
    )
    input_scope = _extend_to_measured_hours(
        scope.widened(back=lookback), measured, calendar
    )

    with_ranges = readings.join(input_scope.origin.joinable(), list(SERIES_KEYS))
    input_readings = with_ranges.filter(
        f"{epoch_hour} BETWEEN from_hour AND to_hour"
    ).select(*readings.columns)
    recomputed = completed_features(
        input_readings, calendar, config, series=scope.ranges
    )
    values_expr = f"array({', '.join(table.values)})"
    stored = table.read(scope, before=batch).selectExpr(
        *SERIES_HOUR_KEYS, f"{values_expr} AS stored"
    )
    value_changed = (
        f"coalesce(abs(new - old) > {number(_CHANGE_TOLERANCE)}, NOT new <=> old)"
    )
    any_changed = (
        f"array_max(zip_with({values_expr}, stored, (new, old) -> {value_changed}))"
    )
    changes = materialize(
        recomputed.join(stored, list(SERIES_HOUR_KEYS), "left")
        .filter(f"NOT {values_expr} <=> stored")
        .selectExpr(
            *table.columns,
            f"CASE WHEN stored IS NULL THEN 'inserted' WHEN {any_changed} THEN 'updated' END AS action",
        )
    )
    table.upsert(changes, batch)
    return changes.filter("action IS NOT NULL")


def _before_last_week_predicate(observations: DataFrame) -> str:
    cutoff_expr = f"CAST(max(fetched_at) - INTERVAL {REFRESH_HOURS} HOURS AS STRING)"
    (cutoff,) = observations.selectExpr(cutoff_expr).first()
    return f"fetched_at < TIMESTAMP_NTZ '{cutoff}'" if cutoff else "false"


def _measured_hours(readings: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the `measured_bitmask` of readings on the calendar, by series and epoch `hour`."""
    on_calendar = calendar.attach(measured_bitmask(readings, VARIABLES)).filter(
        ON_CALENDAR
    )
    return on_calendar.selectExpr(
        *SERIES_KEYS, f"{to_epoch_hour('ts')} AS hour", "measured"
    )


def _extend_to_measured_hours(
    scope: HourRanges, measured: DataFrame, calendar: Calendar
) -> HourRanges:
    """Extend each series' single range until every variable has a measurement on both sides.

    Interpolation dependencies of the given range, in either direction, stay within the result.
    """

    def boundary_exprs(agg_func: str, condition: str, default: str) -> str:
        return ", ".join(
            f"{agg_func}(IF({condition} AND getbit(measured, {bit}) = 1, hour, {default}))"
            for bit in range(len(VARIABLES))
        )

    hours = measured.join(scope.origin.joinable(scope.ranges), list(SERIES_KEYS))
    # Union the ranges back in so that series with no reading on their calendar are kept.
    rows = hours.unionByName(scope.ranges, allowMissingColumns=True)
    ranges = aggregate(
        calendar.attach(rows),
        SERIES_KEYS,
        f"least({boundary_exprs('max', 'hour < from_hour', 'first_hour')}) AS from_hour",
        f"greatest({boundary_exprs('min', 'hour > to_hour', 'last_hour')}) AS to_hour",
    )
    return HourRanges.of_ranges(ranges, SERIES_KEYS, scope.period_hours)
