"""Evaluate logged forecasts as alerts for unhealthy air quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config
from hourline.functions import metrics
from hourline.functions.clock import to_epoch_hour
from hourline.functions.values import meets_threshold, meets_threshold_rounded
from hourline.operators.evaluation import FORECASTER_CITY_KEYS, RESIDUAL
from hourline.operators.frames import aggregate
from hourline.operators.ranking import Buckets, add_running_aggregates
from hourline.operators.runs import find_runs
from hourline.operators.versions import forecast_pairs
from hourline.plans.evaluation import read_forecast_pairs
from hourline.schema import FORECAST_SERIES_KEYS, TARGET
from hourline.sources.tables import read_table


def alert_cutoff_curve(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each forecaster's precision-recall curve, using every predicted value as a cutoff."""
    curve_df = _count_alerts_by_cutoff(
        spark, data_dir, ["forecaster"], config.threshold
    )
    return curve_df.selectExpr(
        "forecaster",
        "cutoff",
        "bad_so_far AS tp",
        "other_so_far AS fp",
        "bad_total - bad_so_far AS fn",
        "other_total - other_so_far AS tn",
        "bad_so_far / (bad_so_far + other_so_far) AS precision",
        f"{metrics.ratio_or_zero('bad_so_far', 'bad_total')} AS recall",
    )


def alert_cutoff_for_recall(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    recall_percent: int = 95,
) -> DataFrame:
    """Find the highest cutoff meeting the target recall, and its false alerts, per forecaster and city."""
    curve_df = _count_alerts_by_cutoff(
        spark, data_dir, FORECASTER_CITY_KEYS, config.threshold
    )
    meets_recall = f"bad_total > 0 AND 100 * bad_so_far >= {recall_percent} * bad_total"
    is_default_alert = meets_threshold("cutoff", config.threshold)
    return aggregate(
        curve_df,
        FORECASTER_CITY_KEYS,
        "sum(bad) AS n_bad",
        f"max(IF({meets_recall}, cutoff, NULL)) AS cutoff",
        f"min(IF({meets_recall}, bad_so_far, NULL)) AS caught",
        f"min(IF({meets_recall}, other_so_far, NULL)) AS false_alerts",
        f"sum(IF({is_default_alert}, bad, 0)) AS caught_default",
        f"sum(IF({is_default_alert}, other, 0)) AS false_alerts_default",
    )


def episode_warnings(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether each unhealthy episode at a site triggered an alert, and with what delay."""
    is_alert = meets_threshold("predicted", config.threshold)
    aggregations = {
        "peak_pm2_5": ("max", TARGET),
        "warned_hours": ("sum", f"IF({is_alert}, 1L, 0L)"),
        "first_warning": ("min", f"IF({is_alert}, ts, NULL)"),
    }
    is_unhealthy = meets_threshold(TARGET, config.threshold)
    return find_runs(
        read_forecast_pairs(spark, data_dir),
        FORECAST_SERIES_KEYS,
        is_unhealthy,
        aggregations,
    ).selectExpr(
        "* EXCEPT (first_warning)",
        f"{to_epoch_hour('first_warning')} - {to_epoch_hour('start_ts')} AS delay_hours",
    )


def bad_day_detection(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute confusion counts for unhealthy days, since the air quality standard is a 24-hour mean."""
    daily_df = aggregate(
        read_forecast_pairs(spark, data_dir),
        [*FORECAST_SERIES_KEYS, "CAST(ts AS DATE)"],
        f"avg({TARGET}) AS {TARGET}",
        "avg(predicted) AS predicted",
    )
    is_unhealthy, is_alert = (
        meets_threshold_rounded(column, config.threshold)
        for column in (TARGET, "predicted")
    )
    counts_df = aggregate(
        daily_df,
        FORECASTER_CITY_KEYS,
        "count(*) AS n_site_days",
        *metrics.confusion_counts(is_unhealthy, is_alert),
        f"{metrics.rmse(RESIDUAL)} AS rmse_daily",
    )
    return counts_df.selectExpr(
        "* EXCEPT (rmse_daily)", f"{metrics.recall()} AS recall_bad", "rmse_daily"
    )


def worst_missed_alerts(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, count: int = 10
) -> DataFrame:
    """Return the `count` most polluted hours without an alert for each forecaster and city.

    Each task selects its local top rows before the shuffle.
    """
    pairs_df = read_forecast_pairs(spark, data_dir)
    window_spec = (
        f"PARTITION BY forecaster, city ORDER BY {TARGET} DESC, predicted, ts, site_id"
    )
    ranked_df = pairs_df.filter(
        metrics.is_false_negative(TARGET, "predicted", config.threshold)
    ).selectExpr(
        *FORECASTER_CITY_KEYS,
        f"row_number() OVER ({window_spec}) AS place",
        "site_id",
        "ts",
        TARGET,
        "predicted",
        f"{TARGET} - predicted AS shortfall",
    )
    return ranked_df.filter(f"place <= {count}")


def _count_alerts_by_cutoff(
    spark: SparkSession, data_dir: str, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Count unhealthy (`bad`) and healthy (`other`) forecast pairs at each predicted value.

    The `_so_far` columns hold cumulative counts at or above that value.
    """
    forecasts_df = read_table(spark, data_dir, "forecasts")
    is_unhealthy = meets_threshold(TARGET, threshold)
    counts_df = aggregate(
        forecast_pairs(forecasts_df),
        [*keys, "predicted AS cutoff"],
        f"count_if({is_unhealthy}) AS bad",
        f"count_if(NOT {is_unhealthy}) AS other",
    )
    buckets = Buckets.of(forecasts_df, "predicted")
    return add_running_aggregates(
        counts_df,
        keys,
        "cutoff",
        {"bad": "sum", "other": "sum"},
        buckets,
        descending=True,
    )
