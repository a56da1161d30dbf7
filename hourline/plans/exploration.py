"""Exploratory analysis of each city's air quality, run before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config
from hourline.functions import metrics
from hourline.functions.values import meets_threshold, meets_threshold_rounded
from hourline.operators.autocorrelation import autocorrelation
from hourline.operators.features import lag_name, with_lags
from hourline.operators.filling import interpolate
from hourline.operators.frames import aggregate
from hourline.operators.ranking import Buckets, add_running_aggregates
from hourline.operators.runs import find_runs
from hourline.operators.versions import current_readings, measured_pm25
from hourline.schema import SERIES_KEYS, TARGET, VARIABLES
from hourline.sources.tables import read_readings, read_table

HOURS_PER_WEEK = 168


def city_unhealthy_share(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each city's share of unhealthy hours and worst 24-hour mean, after interpolation."""
    readings, calendar = read_readings(spark, data_dir, [TARGET])
    filled = calendar.blocks.overlap(interpolate(readings, calendar, [TARGET]), back=24)
    window_24h = calendar.blocks.window(
        SERIES_KEYS, "hour", "ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING"
    )
    rolling_mean = (
        f"IF(count({TARGET}) {window_24h} = 24, avg({TARGET}) {window_24h}, NULL)"
    )
    site_stats = aggregate(
        filled.selectExpr("*", f"{rolling_mean} AS day_mean").filter(
            f"own AND {TARGET} IS NOT NULL"
        ),
        SERIES_KEYS,
        "count(*) AS n_hours",
        f"sum({TARGET}) AS total",
        f"count_if({meets_threshold_rounded(TARGET, config.threshold)}) AS n_bad",
        "max(day_mean) AS worst",
    )
    return aggregate(
        site_stats,
        ["city"],
        "count(*) AS n_sites",
        "sum(n_hours) AS n_hours",
        "sum(total) / sum(n_hours) AS mean_pm2_5",
        "sum(n_bad) / sum(n_hours) AS share_bad",
        "max(worst) AS worst_24h_mean",
    )


def pollution_episodes(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find runs of consecutive hours in which mean PM2.5 across a city's sites is unhealthy."""
    city_levels = aggregate(
        measured_pm25(read_table(spark, data_dir, "observations")),
        ["city", "ts"],
        f"avg({TARGET}) AS level",
        f"count_if({meets_threshold(TARGET, config.threshold)}) AS bad_sites",
    )
    aggregations = {
        "total_level": ("sum", "level"),
        "peak_level": ("max", "level"),
        "max_bad_sites": ("max", "bad_sites"),
    }
    episodes = find_runs(
        city_levels,
        ["city"],
        meets_threshold_rounded("level", config.threshold),
        aggregations,
    )
    return episodes.selectExpr(
        "city",
        "start_ts",
        "end_ts",
        "n_hours",
        "total_level / n_hours AS mean_level",
        "peak_level",
        "max_bad_sites",
    )


def cycle_profiles(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each city's PM2.5 mean, exact median and unhealthy share by hour, weekday and month."""
    observations = read_table(spark, data_dir, "observations")
    cycle_slots = measured_pm25(observations).selectExpr(
        "city",
        TARGET,
        "stack(3, 'hour', hour(ts), 'dow', weekday(ts), 'month', month(ts)) AS (cycle_name, slot)",
    )
    keys = ["city", "cycle_name", "slot"]
    value_counts = aggregate(cycle_slots, [*keys, TARGET], "count(*) AS n")
    running_counts = add_running_aggregates(
        value_counts, keys, TARGET, {"n": "sum"}, Buckets.of(observations, TARGET)
    )
    lower_median, upper_median = (
        f"min(IF(2 * n_so_far {op} n_total, {TARGET}, NULL))" for op in (">=", ">")
    )
    return aggregate(
        running_counts,
        keys,
        "sum(n) AS n_readings",
        f"sum(n * {TARGET}) / sum(n) AS mean_pm2_5",
        f"{lower_median} / 2 + {upper_median} / 2 AS median_pm2_5",
        f"sum(IF({meets_threshold(TARGET, config.threshold)}, n, 0)) / sum(n) AS share_bad",
    )


def pm25_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return each city's PM2.5 autocorrelation up to `max_lag` hours, for choosing lag features."""
    readings = measured_pm25(read_table(spark, data_dir, "observations"))
    return autocorrelation(readings, TARGET, max_lag)


def persistence_by_horizon(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Evaluate the persistence baseline, which predicts the lagged value, per city and horizon."""
    horizons = config.features.lag_hours
    lagged = with_lags(
        measured_pm25(read_table(spark, data_dir, "observations")), horizons
    )
    stack_args = ", ".join(f"{hours}, {lag_name(hours)}" for hours in horizons)
    predictions = lagged.selectExpr(
        "city",
        TARGET,
        f"stack({len(horizons)}, {stack_args}) AS (horizon_hours, predicted)",
    )
    is_bad = meets_threshold(TARGET, config.threshold)
    true_positives = (
        f"count_if({is_bad} AND {meets_threshold('predicted', config.threshold)})"
    )
    return aggregate(
        predictions.filter("predicted IS NOT NULL"),
        ["city", "horizon_hours"],
        "count(*) AS n_samples",
        f"{metrics.rmse(f'predicted - {TARGET}')} AS rmse",
        f"{metrics.mae(f'predicted - {TARGET}')} AS mae",
        f"count_if({is_bad}) AS n_bad",
        f"{metrics.smoothed_ratio(true_positives, f'count_if({is_bad})')} AS recall_bad",
    )


def approx_variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each variable per city: nulls, range, and approximate quantiles and distinct count."""

    def profile_expr(name: str) -> str:
        hash_expr = f"IF({name} IS NULL, NULL, xxhash64({name}))"
        return f"""struct(
            '{name}' AS variable,
            count({name}) AS n_values,
            count(*) - count({name}) AS n_missing,
            min({name}) AS min_value,
            max({name}) AS max_value,
            {", ".join(metrics.approx_quantiles(name, (1, 50, 99)))},
            hll_sketch_estimate(hll_sketch_agg({hash_expr})) AS n_distinct)"""

    readings = current_readings(read_table(spark, data_dir, "observations"))
    profiles_expr = f"array({', '.join(map(profile_expr, VARIABLES))}) AS profiles"
    return aggregate(readings, ["city"], profiles_expr).selectExpr(
        "city", "inline(profiles)"
    )
