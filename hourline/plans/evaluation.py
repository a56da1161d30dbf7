"""Compute error metrics and evaluation reports for logged forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config
from hourline.functions import metrics
from hourline.functions.values import finite_or_null, number, meets_threshold
from hourline.operators.evaluation import (
    FORECASTER_CITY_KEYS,
    RESIDUAL,
    class_report,
    metrics_by_city,
    overall_metrics,
    pairs_with_baseline,
    aggregate_error_stats,
    with_cross_series_baseline,
    with_persistence_baseline,
)
from hourline.operators.frames import LookupTable, aggregate
from hourline.operators.versions import forecast_pairs, measured_pm25, latest_forecasts
from hourline.schema import SERIES_HOUR_KEYS, TARGET
from hourline.sources.reports import format_summary, write_csv_report, write_summary
from hourline.sources.tables import read_table
from hourline.workspace import run_concurrently, resolve_output_folder

CITY_REPORT_PATH = "reports/city_metrics"
SUMMARY_REPORT_PATH = "reports/summary"

# Absolute errors within this tolerance of each other count as a tie.
_TIE_TOLERANCE = 1e-9


def read_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest logged forecasts, each paired with its actual value."""
    return forecast_pairs(read_table(spark, data_dir, "forecasts"))


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Evaluate each forecaster against actuals and the persistence baseline, and write both reports."""
    pairs_df = pairs_with_baseline(read_table(spark, data_dir, "forecasts"))
    return write_reports(
        pairs_df, config.threshold, resolve_output_folder(spark, out_dir)
    )


def write_reports(pairs_df: DataFrame, threshold: float, out_dir: str) -> DataFrame:
    """Write the per-city CSV and the text summary, and return the overall metrics.

    `pairs_df` must have a `baseline` column.
    """
    error_stats_df = LookupTable.of(aggregate_error_stats(pairs_df, threshold)).rows
    overall_df = overall_metrics(error_stats_df)
    summaries = format_summary(overall_df, class_report(error_stats_df), threshold)
    run_concurrently(
        pairs_df.sparkSession,
        lambda: write_csv_report(
            metrics_by_city(error_stats_df),
            f"{out_dir}/{CITY_REPORT_PATH}",
            [*FORECASTER_CITY_KEYS],
        ),
        lambda: write_summary(summaries, f"{out_dir}/{SUMMARY_REPORT_PATH}"),
    )
    return overall_df


def city_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Return error and alert metrics per forecaster and city, and write them as CSV."""
    report_df = metrics_by_city(
        LookupTable.of(
            aggregate_error_stats(
                read_forecast_pairs(spark, data_dir), config.threshold
            )
        ).rows
    )
    write_csv_report(
        report_df,
        f"{resolve_output_folder(spark, out_dir)}/{CITY_REPORT_PATH}",
        [*FORECASTER_CITY_KEYS],
    )
    return report_df


def classification_report(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return precision, recall and F1 for the healthy and unhealthy classes, plus accuracy and averages."""
    return class_report(
        aggregate_error_stats(read_forecast_pairs(spark, data_dir), config.threshold)
    )


def baseline_order_effect(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compare RMSE improvement over the `per_series` and `interleaved` persistence baselines.

    Lagging a time-sorted table by one row is a tempting way to build the baseline, but the previous
    row usually belongs to another site. This shows how much that inflates each forecaster's improvement.
    """
    pairs_df = read_forecast_pairs(spark, data_dir)
    per_series_df, interleaved_df = (
        overall_metrics(
            aggregate_error_stats(baseline_df, config.threshold)
        ).selectExpr(
            "forecaster",
            f"'{row_order}' AS row_order",
            "rmse_baseline",
            "rmse_improvement",
        )
        for row_order, baseline_df in (
            ("per_series", with_persistence_baseline(pairs_df)),
            ("interleaved", with_cross_series_baseline(pairs_df)),
        )
    )
    return per_series_df.unionByName(interleaved_df)


def error_breakdown(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate errors by city, month and hour of day, with all subtotals. A null dimension means "all"."""
    preaggregated_df = aggregate(
        read_forecast_pairs(spark, data_dir),
        [
            *FORECASTER_CITY_KEYS,
            "trunc(CAST(ts AS DATE), 'month') AS month_start",
            "hour(ts) AS hour_of_day",
        ],
        "count(*) AS n",
        f"sum({RESIDUAL}) AS signed",
        f"sum(abs({RESIDUAL})) AS absolute",
        f"sum({metrics.squared(RESIDUAL)}) AS squared",
        f"count_if({metrics.is_false_negative(TARGET, 'predicted', config.threshold)}) AS missed",
    )
    # CUBE expands its input eightfold, so run it on the finest-grain aggregates rather than the raw pairs.
    return spark.sql(
        """SELECT forecaster, city, month_start, hour_of_day,
                  sum(n) AS n_samples,
                  sum(signed) / sum(n) AS bias,
                  sum(absolute) / sum(n) AS mae,
                  sqrt(sum(squared) / sum(n)) AS rmse,
                  sum(missed) AS n_missed
           FROM {cells}
           GROUP BY forecaster, CUBE (city, month_start, hour_of_day)""",
        cells=preaggregated_df,
    )


def compare_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasters pairwise per city, on the site-hours that both covered.

    Reissued forecasts are deduplicated first, so each join key has at most one row per forecaster.
    """
    errors_df = read_forecast_pairs(spark, data_dir).selectExpr(
        *SERIES_HOUR_KEYS, "forecaster", f"abs({RESIDUAL}) AS error"
    )
    joined_df = errors_df.alias("a").join(errors_df.alias("b"), list(SERIES_HOUR_KEYS))
    comparison_df = aggregate(
        joined_df.filter("a.forecaster < b.forecaster"),
        ["a.forecaster AS forecaster_a", "b.forecaster AS forecaster_b", "city"],
        "count(*) AS n_shared",
        f"{metrics.rmse('a.error')} AS rmse_a",
        f"{metrics.rmse('b.error')} AS rmse_b",
        f"{metrics.improvement_pct(metrics.rmse('a.error'), metrics.rmse('b.error'))} AS improvement",
        f"count_if(b.error - a.error > {number(_TIE_TOLERANCE)}) AS wins_a",
        f"count_if(a.error - b.error > {number(_TIE_TOLERANCE)}) AS wins_b",
    )
    return comparison_df.selectExpr("*", "n_shared - wins_a - wins_b AS n_ties")


def reverify_forecasts(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Evaluate forecasts against both the latest corrected readings and the originally logged actuals."""
    forecasts_df = latest_forecasts(
        read_table(spark, data_dir, "forecasts")
    ).selectExpr(
        "forecaster",
        *SERIES_HOUR_KEYS,
        "predicted",
        f"{finite_or_null(TARGET)} AS logged",
    )
    actuals_df = measured_pm25(read_table(spark, data_dir, "observations"))
    class_changed = f"{meets_threshold('logged', config.threshold)} <> {meets_threshold(TARGET, config.threshold)}"
    return aggregate(
        forecasts_df.join(actuals_df, list(SERIES_HOUR_KEYS), "left"),
        FORECASTER_CITY_KEYS,
        "count(*) AS n_forecasts",
        f"count({TARGET}) AS n_verified",
        f"{metrics.rmse(RESIDUAL)} AS rmse_current",
        f"{metrics.rmse('predicted - logged')} AS rmse_logged",
        f"count_if(logged <> {TARGET}) AS n_corrected",
        f"count_if({class_changed}) AS n_class_flips",
    )
