"""Evaluate forecasts against actual values with regression and alert classification metrics.

`pairs` has one row per `forecaster`, series and `ts`, with finite `predicted` and `pm2_5`. A single
pass aggregates it into error statistics per forecaster and city, from which all reports are derived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hourline.functions import metrics
from hourline.functions.values import meets_threshold
from hourline.operators.blocks import (
    WEEK_BLOCKS,
    Blocks,
    lag_across_blocks,
    with_previous_value,
)
from hourline.operators.crowding import has_skewed_keys
from hourline.operators.frames import aggregate
from hourline.operators.versions import forecast_pairs
from hourline.schema import FORECAST_SERIES_KEYS, TARGET
from hourline.workspace import materialize

RESIDUAL = f"(predicted - {TARGET})"
FORECASTER_CITY_KEYS = ("forecaster", "city")
CLASS_LABELS = ("Good/Moderate", "Unhealthy")
AVERAGE_LABELS = ("accuracy", "macro avg", "weighted avg")

_CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
_SCORE_COLUMNS = ("precision", "recall", "f1")


def with_persistence_baseline(
    df: DataFrame,
    keys: Sequence[str] = FORECAST_SERIES_KEYS,
    blocks: Blocks = WEEK_BLOCKS,
) -> DataFrame:
    """Add a naive `baseline` forecast: the series' previous PM2.5. The first row uses its own value."""
    lagged_df = with_previous_value(df, keys, TARGET, blocks)
    return lagged_df.selectExpr(
        *df.columns, f"coalesce(previous, {TARGET}) AS baseline"
    )


def pairs_with_baseline(forecasts: DataFrame) -> DataFrame:
    """Return a forecast log's pairs with their `baseline`, in one shuffle if no series is skewed."""
    if has_skewed_keys(forecasts, FORECAST_SERIES_KEYS):
        return with_persistence_baseline(forecast_pairs(forecasts))
    partitioned_df = forecasts.repartition(*FORECAST_SERIES_KEYS)
    return with_persistence_baseline(
        forecast_pairs(partitioned_df), blocks=Blocks(None)
    )


def with_cross_series_baseline(pairs: DataFrame) -> DataFrame:
    """Add `baseline`: the PM2.5 of the forecaster's previous row in time order, across all series."""
    keyed_df = pairs.selectExpr("*", "struct(ts, city, site_id) AS place")
    # Range boundaries are resampled on every evaluation, so materialize to keep partition IDs stable.
    partitioned_df = keyed_df.repartitionByRange("forecaster", "place")
    blocked_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS block")
    )
    lagged_df = lag_across_blocks(blocked_df, ["forecaster"], "place", TARGET)
    return lagged_df.selectExpr(
        *pairs.columns, f"coalesce(previous, {TARGET}) AS baseline"
    )


def aggregate_error_stats(pairs: DataFrame, threshold: float) -> DataFrame:
    """Aggregate error sums and counts per forecaster and city, including `baseline` error if present."""
    agg_exprs = [
        "count(*) AS n_samples",
        f"sum({metrics.squared(RESIDUAL)}) AS squared_error",
        f"sum(abs({RESIDUAL})) AS absolute_error",
        f"IF(min({TARGET}) = max({TARGET}), min({TARGET}), avg({TARGET})) AS mean_actual",
        f"var_pop({TARGET}) * count(*) AS squared_spread",
        *metrics.confusion_counts(
            meets_threshold(TARGET, threshold), meets_threshold("predicted", threshold)
        ),
    ]
    if "baseline" in pairs.columns:
        agg_exprs.append(
            f"sum({metrics.squared(f'baseline - {TARGET}')}) AS baseline_error"
        )
    return aggregate(pairs, FORECASTER_CITY_KEYS, *agg_exprs)


def metrics_by_city(error_stats: DataFrame) -> DataFrame:
    """Compute regression and alert metrics per forecaster and city."""
    return error_stats.selectExpr(
        *FORECASTER_CITY_KEYS,
        "sqrt(squared_error / n_samples) AS rmse",
        *_shared_metrics(),
        "n_samples",
        "100 * (tp + fn) / n_samples AS pct_bad",
    )


def overall_metrics(error_stats: DataFrame) -> DataFrame:
    """Compute regression and alert metrics per forecaster, and compare RMSE with the baseline."""
    sum_columns = (
        "n_samples",
        "squared_error",
        "absolute_error",
        "baseline_error",
        *_CONFUSION_COLUMNS,
    )
    window = "OVER (PARTITION BY forecaster)"
    centred_df = error_stats.selectExpr(
        "*", f"mean_actual - min(mean_actual) {window} AS level"
    )
    centred_df = centred_df.selectExpr(
        "*",
        f"level - sum(level * n_samples) {window} / sum(n_samples) {window} AS shift",
    )
    totals_df = aggregate(
        centred_df,
        ["forecaster"],
        *(f"sum({name}) AS {name}" for name in sum_columns),
        "sum(squared_spread + n_samples * shift * shift) AS squared_spread",
    ).selectExpr(
        "*",
        "sqrt(squared_error / n_samples) AS rmse_model",
        "sqrt(baseline_error / n_samples) AS rmse_baseline",
    )
    return totals_df.selectExpr(
        "forecaster",
        "n_samples",
        "rmse_model",
        "rmse_baseline",
        f"{metrics.improvement_pct('rmse_model', 'rmse_baseline')} AS rmse_improvement",
        *_shared_metrics(),
    )


def class_report(error_stats: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and averages, for each forecaster."""
    totals_df = aggregate(
        error_stats,
        ["forecaster"],
        *(f"sum({name}) AS {name}" for name in _CONFUSION_COLUMNS),
    )
    class_scores_df = totals_df.selectExpr(
        "forecaster",
        "tp + fp + fn + tn AS n",
        "tp + tn AS correct",
        f"{_class_scores('tn', 'fn', 'fp')} AS good",
        f"{_class_scores('tp', 'fp', 'fn')} AS bad",
    )
    row_templates = [
        ("good.{0}", "good.support, good.n_correct"),
        ("bad.{0}", "bad.support, bad.n_correct"),
        ("correct / n", "n, correct"),
        ("(good.{0} + bad.{0}) / 2", "n, correct"),
        ("(good.{0} * good.support + bad.{0} * bad.support) / n", "n, correct"),
    ]
    stack_args = ", ".join(
        f"'{label}', {', '.join(map(score_template.format, _SCORE_COLUMNS))}, {count_exprs}"
        for label, (score_template, count_exprs) in zip(
            (*CLASS_LABELS, *AVERAGE_LABELS), row_templates
        )
    )
    return class_scores_df.selectExpr(
        "forecaster",
        f"stack({len(row_templates)}, {stack_args}) AS (label, {', '.join(_SCORE_COLUMNS)}, support, n_correct)",
    )


def _shared_metrics() -> list[str]:
    return [
        f"{metrics.r_squared('squared_error', 'squared_spread')} AS r2",
        "absolute_error / n_samples AS mae",
        f"{metrics.f1()} AS f1_bad",
        f"{metrics.recall()} AS recall_bad",
    ]


def _class_scores(tp: str, fp: str, fn: str) -> str:
    return f"""struct(
        {metrics.ratio_or_zero(tp, f"{tp} + {fp}")} AS precision,
        {metrics.ratio_or_zero(tp, f"{tp} + {fn}")} AS recall,
        {metrics.f1(tp, fp, fn)} AS f1,
        {tp} + {fn} AS support,
        {tp} AS n_correct)"""
