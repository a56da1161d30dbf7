"""Alerts, error monitoring and verification on the streaming forecast log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hourline.config import LATE_ARRIVAL_HOURS
from hourline.functions import metrics
from hourline.functions.clock import (
    is_late_arrival,
    to_epoch_hour,
    from_epoch_hour,
    period_index,
    period_start,
)
from hourline.functions.values import is_finite, meets_threshold
from hourline.operators.crowding import salt_skewed_keys
from hourline.operators.evaluation import FORECASTER_CITY_KEYS, RESIDUAL
from hourline.operators.frames import aggregate
from hourline.operators.scope import HourRanges
from hourline.operators.versions import get_latest_records
from hourline.schema import (
    FORECAST_HOUR_KEYS,
    FORECAST_SERIES_KEYS,
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    SERIES_HOUR_SCHEMA,
    SERIES_SCHEMA,
    TARGET,
)
from hourline.sources.keyed_table import UNBOUNDED_PERIOD_HOURS, KeyedTable
from hourline.streaming.jobs import StreamJob
from hourline.workspace import run_concurrently, materialize

MONITOR_HOURS = 24
MONITOR_STEP_HOURS = 6

_FORECAST_HOUR_SCHEMA = f"forecaster string, {SERIES_HOUR_SCHEMA}"
_SERIES_PERIOD_KEYS = (*FORECAST_SERIES_KEYS, "period_start")


class ForecastsJob(StreamJob):
    """Base class for jobs that derive their output from the latest forecast for each hour."""

    inputs = ("forecasts",)

    @cached_property
    def standing(self) -> KeyedTable:
        """The latest forecasts, versioned by `forecast_id` so upserts need not read stored rows."""
        schema = f"{_FORECAST_HOUR_SCHEMA}, forecast_id bigint, predicted double, {TARGET} double"
        return self.table("standing", schema, FORECAST_HOUR_KEYS, version="forecast_id")

    def store(
        self, batch_df: DataFrame, batch_id: int, keys: tuple[str, ...]
    ) -> HourRanges:
        """Upsert the batch's forecasts and return the hour ranges they cover per key."""
        latest = get_latest_records(
            batch_df, FORECAST_HOUR_KEYS, "forecast_id", self.standing.values
        )
        _, affected_ranges = run_concurrently(
            self.spark,
            lambda: self.standing.upsert(latest, batch_id, gather=False),
            lambda: HourRanges.of(batch_df, keys, self.period_hours),
        )
        return affected_ranges

    def counted(self, scope: HourRanges) -> DataFrame:
        """Read the latest forecasts within `scope`, keeping only finite predictions."""
        return self.standing.read(scope).filter(is_finite("predicted"))


class AlertTracker(ForecastsJob):
    """Track the times at which each site's alert is raised and cleared.

    A period's transitions depend on earlier periods only through its initial alert state and the
    time of the last transition. Both are derived from per-period summaries, so a late forecast
    recomputes only its own period and the later ones for which either value changes.
    """

    @cached_property
    def summaries(self) -> KeyedTable:
        schema = (
            f"forecaster string, {SERIES_SCHEMA}, period_start timestamp_ntz, "
            "first_ts timestamp_ntz, starts_on boolean, ends_on boolean, last_flip timestamp_ntz"
        )
        return self.table(
            "period_summaries",
            schema,
            _SERIES_PERIOD_KEYS,
            time="period_start",
            period_hours=UNBOUNDED_PERIOD_HOURS,
        )

    @cached_property
    def changes(self) -> KeyedTable:
        values_ddl = "transition string, predicted double, previous_ts timestamp_ntz"
        return self.table(
            "changes", f"{_FORECAST_HOUR_SCHEMA}, {values_ddl}", FORECAST_HOUR_KEYS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_ranges = self.store(batch_df, batch_id, FORECAST_SERIES_KEYS).aligned(
            self.period_hours
        )
        summaries = aggregate(
            self._states(affected_ranges),
            _SERIES_PERIOD_KEYS,
            "min(ts) AS first_ts",
            "min_by(is_on, ts) AS starts_on",
            "max_by(is_on, ts) AS ends_on",
            "max(IF(is_on <> was_on, ts, NULL)) AS last_flip",
        )
        self.summaries.revise(summaries, affected_ranges, batch_id)

        old_start_states, new_start_states = (
            _period_start_states(
                self.summaries.read_keys(affected_ranges, before=cutoff_batch_id)
            )
            for cutoff_batch_id in (batch_id, batch_id + 1)
        )
        changed_periods = new_start_states.subtract(old_start_states).selectExpr(
            *FORECAST_SERIES_KEYS, "period_start AS ts"
        )
        affected_hours = changed_periods.unionByName(
            batch_df.select(*FORECAST_HOUR_KEYS)
        )
        scope = HourRanges.of(
            affected_hours, FORECAST_SERIES_KEYS, self.period_hours
        ).aligned(self.period_hours)
        self.changes.revise(
            _find_alert_transitions(self._states(scope), new_start_states),
            scope,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.changes.read()

    def _states(self, scope: HourRanges) -> DataFrame:
        """Return each forecast's alert state and the previous state within its period."""
        states = self.counted(scope).selectExpr(
            "*",
            f"{period_start(to_epoch_hour('ts'), self.period_hours)} AS period_start",
            f"{meets_threshold('predicted', self.config.threshold)} AS is_on",
        )
        return states.selectExpr(
            "*",
            f"lag(is_on) OVER ({_window_spec(_SERIES_PERIOD_KEYS, 'ts')}) AS was_on",
        )


class ErrorMonitor(ForecastsJob):
    """Track each city's forecast errors over 24-hour windows that slide every six hours."""

    @cached_property
    def errors(self) -> KeyedTable:
        schema = (
            "forecaster string, city string, period_start timestamp_ntz, "
            "n_samples bigint, bias double, rmse double, n_missed bigint"
        )
        return self.table(
            "errors",
            schema,
            (*FORECASTER_CITY_KEYS, "period_start"),
            time="period_start",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        window_starts = self.store(batch_df, batch_id, FORECASTER_CITY_KEYS).widened(
            back=MONITOR_HOURS - 1
        )
        labelled_forecasts = self.counted(
            window_starts.widened(ahead=MONITOR_HOURS - 1)
        ).filter(is_finite(TARGET))
        step_totals = aggregate(
            labelled_forecasts,
            [
                *FORECASTER_CITY_KEYS,
                f"{period_index(to_epoch_hour('ts'), MONITOR_STEP_HOURS)} AS step",
            ],
            "count(*) AS n",
            f"sum({RESIDUAL}) AS signed",
            f"sum({metrics.squared(RESIDUAL)}) AS squared",
            f"count_if({metrics.is_false_negative(TARGET, 'predicted', self.config.threshold)}) AS missed",
        )
        window_start_steps = (
            f"sequence(step - {MONITOR_HOURS // MONITOR_STEP_HOURS - 1}, step)"
        )
        errors = aggregate(
            step_totals.selectExpr("*", f"explode({window_start_steps}) AS first_step"),
            [
                *FORECASTER_CITY_KEYS,
                f"{from_epoch_hour(f'first_step * {MONITOR_STEP_HOURS}')} AS period_start",
            ],
            "sum(n) AS n_samples",
            "sum(signed) / sum(n) AS bias",
            "sqrt(sum(squared) / sum(n)) AS rmse",
            "sum(missed) AS n_missed",
        )
        self.errors.revise(
            window_starts.keep(errors, "period_start"), window_starts, batch_id
        )

    def result(self) -> DataFrame:
        return self.errors.read()


class ForecastVerifier(StreamJob):
    """Join forecasts to the readings that arrive within 48 hours, and append each match once.

    New rows are joined to the stored rows for their hour, so the streams may arrive in any order.
    """

    inputs = ("forecasts", "observations")

    @cached_property
    def seen(self) -> KeyedTable:
        """Every forecast and reading with a finite `value`. `forecaster` is null for readings."""
        values_ddl = (
            "is_forecast boolean, id bigint, arrived_at timestamp_ntz, value double"
        )
        return self.table(
            "seen", f"{_FORECAST_HOUR_SCHEMA}, {values_ddl}", ("is_forecast", "id")
        )

    @cached_property
    def matches(self) -> KeyedTable:
        schema = (
            f"forecast_id bigint, reading_id bigint, {_FORECAST_HOUR_SCHEMA}, "
            f"predicted double, {TARGET} double, residual double, outcome string"
        )
        return self.table("matches", schema, ("forecast_id", "reading_id"))

    def combine(self, *streams: DataFrame) -> DataFrame:
        forecasts, readings = streams
        forecast_events = forecasts.selectExpr(
            *FORECAST_HOUR_KEYS,
            "true AS is_forecast",
            "forecast_id",
            "issued_at",
            "predicted",
        )
        reading_events = readings.selectExpr(
            "NULL AS forecaster",
            *SERIES_HOUR_KEYS,
            "false",
            "reading_id",
            "fetched_at",
            TARGET,
        )
        events = forecast_events.union(reading_events).toDF(*self.seen.columns)
        return events.filter(f"ts IS NOT NULL AND {is_finite('value')}")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        stored = self.seen.read(
            HourRanges.of(batch_df, SERIES_KEYS, self.period_hours), before=batch_id
        )
        flagged = batch_df.selectExpr("*", "true AS is_new").union(
            stored.selectExpr("*", "false")
        )
        deduplicated = materialize(
            aggregate(flagged, self.seen.columns, "bool_and(is_new) AS is_new")
        )
        run_concurrently(
            self.spark,
            lambda: self.seen.upsert(deduplicated.filter("is_new"), batch_id),
            lambda: self.matches.upsert(self._new_matches(deduplicated), batch_id),
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _new_matches(self, events: DataFrame) -> DataFrame:
        """Find new matches, joining on series, hour and arrival period, with skewed keys salted."""
        period = period_index(to_epoch_hour("arrived_at"), LATE_ARRIVAL_HOURS)
        forecasts = events.filter("is_forecast").selectExpr(
            *FORECAST_HOUR_KEYS,
            f"explode(array({period}, {period} + 1)) AS period",
            *("id AS forecast_id", "arrived_at AS issued_at", "value AS predicted"),
            "is_new AS is_new_forecast",
        )
        readings = events.filter("NOT is_forecast").selectExpr(
            *SERIES_HOUR_KEYS,
            f"{period} AS period",
            *("id AS reading_id", "arrived_at AS fetched_at", f"value AS {TARGET}"),
            "is_new AS is_new_reading",
        )
        join_keys = [*SERIES_HOUR_KEYS, "period"]
        salted = salt_skewed_keys(forecasts, readings, join_keys, "forecast_id")
        forecasts, readings = (df.withColumnRenamed("salt", "lane") for df in salted)
        readings, forecasts = salt_skewed_keys(
            readings, forecasts, [*join_keys, "lane"], "reading_id"
        )

        is_unhealthy, is_alert = (
            meets_threshold(column, self.config.threshold)
            for column in (TARGET, "predicted")
        )
        outcome = f"IF({is_unhealthy}, IF({is_alert}, 'hit', 'miss'), IF({is_alert}, 'false_alert', 'clear'))"
        return (
            forecasts.join(readings, [*join_keys, "lane", "salt"])
            .filter("(is_new_forecast OR is_new_reading) AND fetched_at >= issued_at")
            .filter(
                f"NOT {is_late_arrival('issued_at', 'fetched_at', LATE_ARRIVAL_HOURS)}"
            )
            .selectExpr("*", f"{RESIDUAL} AS residual", f"{outcome} AS outcome")
        )


def stream_alert_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `AlertTracker` from the landed forecast log and return the alert transitions."""
    return AlertTracker(spark, out_dir).backfill(data_dir)


def stream_error_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `ErrorMonitor` from the landed forecast log and return the sliding-window errors."""
    return ErrorMonitor(spark, out_dir).backfill(data_dir)


def stream_verify_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `ForecastVerifier` from the landed forecasts and readings and return the matches."""
    return ForecastVerifier(spark, out_dir).backfill(data_dir)


def _window_spec(keys: tuple[str, ...], order_by: str) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"


def _period_start_states(summaries: DataFrame) -> DataFrame:
    """Return the alert state and the time of the last transition before each period."""
    series_window = _window_spec(FORECAST_SERIES_KEYS, "period_start")
    over_preceding = (
        f"OVER ({series_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    last_transition = "coalesce(last_flip, IF(starts_on <> on_before, first_ts, NULL))"
    with_previous_state = summaries.selectExpr(
        "*", f"lag(ends_on, 1, false) OVER ({series_window}) AS on_before"
    )
    return with_previous_state.selectExpr(
        *_SERIES_PERIOD_KEYS,
        "on_before",
        f"max({last_transition}) {over_preceding} AS change_before",
    )


def _find_alert_transitions(states: DataFrame, start_states: DataFrame) -> DataFrame:
    previous_ts_in_period = f"lag(ts) OVER ({_window_spec(_SERIES_PERIOD_KEYS, 'ts')})"
    return (
        states.filter("NOT is_on <=> was_on")
        .join(start_states, list(_SERIES_PERIOD_KEYS))
        .filter("is_on <> coalesce(was_on, on_before)")
        .selectExpr(
            *FORECAST_HOUR_KEYS,
            "IF(is_on, 'raised', 'cleared') AS transition",
            "predicted",
            f"coalesce({previous_ts_in_period}, change_before) AS previous_ts",
        )
    )
