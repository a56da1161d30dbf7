"""Validate ingested readings against the calendar and fill gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourline.config import LATE_ARRIVAL_HOURS
from hourline.functions.clock import is_late_arrival, is_whole_hour
from hourline.operators import filling
from hourline.operators.blocks import Blocks
from hourline.operators.calendar import CALENDAR_HOURS, ON_CALENDAR
from hourline.operators.frames import aggregate
from hourline.operators.versions import current_readings, invalid_time_readings
from hourline.schema import SERIES_KEYS, SERIES_HOUR_KEYS, TARGET, VARIABLES
from hourline.sources.tables import read_calendar, read_readings, read_table
from hourline.workspace import resolve_output_folder

INVALID_TIME_TABLE = "untimely_readings"


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's local time to UTC, flagging nonexistent and ambiguous DST times."""
    readings = read_table(spark, data_dir, "observations").select(
        "reading_id", "city", "ts"
    )
    return read_calendar(spark, data_dir).localize(readings.distinct())


def series_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count duplicates, invalid times, corrections, late arrivals and missing hours per series.

    Readings without a valid timestamp are quarantined with the reason.
    """
    observations = read_table(spark, data_dir, "observations")
    calendar = read_calendar(spark, data_dir)
    quarantine_path = f"{resolve_output_folder(spark, out_dir)}/{INVALID_TIME_TABLE}"
    invalid_time_readings(observations).distinct().write.parquet(
        quarantine_path, mode="overwrite"
    )

    is_late = f"{is_late_arrival('ts', 'fetched_at', LATE_ARRIVAL_HOURS)} AS is_late"
    readings = aggregate(
        observations, [*SERIES_HOUR_KEYS, "reading_id", is_late], "count(*) AS copies"
    )
    timestamp_counts = aggregate(
        readings,
        SERIES_HOUR_KEYS,
        "sum(copies) AS copies",
        "count(*) AS readings",
        "count_if(is_late) AS late",
    )
    classified = calendar.attach(timestamp_counts, "left").selectExpr(
        "*",
        f"""CASE WHEN ts IS NULL THEN 'no_time'
                 WHEN NOT {is_whole_hour("ts")} THEN 'off_hour'
                 WHEN {ON_CALENDAR} THEN 'current'
                 ELSE 'outside' END AS class""",
    )
    return aggregate(
        classified,
        SERIES_KEYS,
        "sum(copies) AS n_rows",
        "sum(copies - readings) AS n_repeated",
        *(
            f"sum(IF(class = '{name}', readings, 0)) AS n_{name}"
            for name in ("no_time", "off_hour", "outside")
        ),
        "sum(IF(class = 'current', readings - 1, 0)) AS n_superseded",
        "count_if(class = 'current') AS n_current",
        f"max({CALENDAR_HOURS}) - count_if(class = 'current') AS n_missing_hours",
        "sum(late) AS n_late",
    )


def complete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex every series to its hourly calendar and fill gaps by linear interpolation."""
    return filling.interpolate(*read_readings(spark, data_dir))


def carry_fill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex every series to its calendar, forward-filling gaps and back-filling leading ones."""
    filled = filling.carry(*read_readings(spark, data_dir))
    return filled.selectExpr(*SERIES_HOUR_KEYS, *VARIABLES, f"{TARGET}_age_hours")


def list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every range of missing hours that needs imputation, per series and variable."""
    return filling.gaps(*read_readings(spark, data_dir))


def interpolation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out error of linear interpolation and forward fill on known values."""
    observations = read_table(spark, data_dir, "observations")
    readings = current_readings(observations)
    blocks = Blocks.for_rows(observations)
    return aggregate(
        filling.compute_holdout_errors(readings, VARIABLES, blocks).filter(
            "n_tested > 0"
        ),
        ["city", "variable"],
        "sum(n_tested) AS n_tested",
        "sum(absolute_linear) / sum(n_tested) AS mae_linear",
        "sqrt(sum(squared_linear) / sum(n_tested)) AS rmse_linear",
        "sum(absolute_carry) / sum(n_tested) AS mae_carry",
        "sqrt(sum(squared_carry) / sum(n_tested)) AS rmse_carry",
    )
