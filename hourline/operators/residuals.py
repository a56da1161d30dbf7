"""Compute the data for residual plots. All plot axes derive from one summary per forecaster."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from hourline.functions.metrics import squared
from hourline.functions.values import grid_point, number, meets_threshold
from hourline.operators.evaluation import RESIDUAL
from hourline.operators.frames import LookupTable, aggregate
from hourline.schema import (
    FORECAST_HOUR_KEYS,
    FORECAST_SERIES_KEYS,
    SERIES_HOUR_KEYS,
    TARGET,
)
from hourline.workspace import materialize

# Kernel truncation radius, in bandwidths. At this distance a Gaussian kernel is below 1e-31 of its
# peak, which is negligible in a double-precision sum that includes nearby residuals.
KERNEL_RADIUS = 12


def compute_residual_stats(pairs_df: DataFrame) -> DataFrame:
    """Compute the pair count, residual moments and min/max of each value per forecaster."""
    value_exprs = {"residual": RESIDUAL, "actual": TARGET, "predicted": "predicted"}
    return aggregate(
        pairs_df,
        ["forecaster"],
        "count(*) AS n_pairs",
        f"avg({RESIDUAL}) AS mean_residual",
        f"stddev_pop({RESIDUAL}) AS std_residual",
        f"skewness({RESIDUAL}) AS skewness",
        f"kurtosis({RESIDUAL}) AS excess_kurtosis",
        *(
            f"{agg_func}({value_exprs[name]}) AS {agg_func}_{name}"
            for name in value_exprs
            for agg_func in ("min", "max")
        ),
    )


def summarise_residuals(stats_df: DataFrame) -> DataFrame:
    """Return residual summary statistics and axis limits covering actual and predicted values."""
    has_variance = "min_residual < max_residual"
    return stats_df.selectExpr(
        "forecaster",
        "n_pairs AS n_samples",
        "mean_residual",
        "std_residual",
        "min_residual",
        "max_residual",
        f"IF({has_variance}, skewness, NULL) AS skewness",
        f"IF({has_variance}, excess_kurtosis, NULL) AS excess_kurtosis",
        "least(min_actual, min_predicted) AS axis_low",
        "greatest(max_actual, max_predicted) AS axis_high",
    )


def compute_histogram(
    pairs_df: DataFrame, stats: LookupTable, num_bins: int = 60
) -> DataFrame:
    """Compute residual counts and densities in equal-width bins, including empty bins."""
    axis_df = stats.rows.selectExpr(
        "forecaster", "n_pairs", *_axis_exprs("residual", num_bins)
    )
    bin_index = f"floor(try_divide({RESIDUAL} - residual_low, residual_step))"
    counts_df = aggregate(
        pairs_df.join(stats.joinable(axis_df), "forecaster"),
        ["forecaster", f"CAST(least({bin_index}, {num_bins - 1}) AS INT) AS bin"],
        "count(*) AS n_samples",
    )
    all_bins_df = axis_df.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin"
    )
    combined_df = all_bins_df.unionByName(counts_df, allowMissingColumns=True)
    histogram_df = aggregate(
        combined_df,
        ["forecaster", "bin"],
        "max(residual_low + bin * residual_step) AS bin_low",
        "max(residual_step) AS width",
        "max(n_pairs) AS n_pairs",
        "coalesce(max(n_samples), 0) AS n_samples",
    )
    return histogram_df.selectExpr(
        "forecaster",
        "bin",
        "bin_low",
        "bin_low + width AS bin_high",
        "n_samples",
        "try_divide(n_samples, width) / n_pairs AS density",
    )


def density_curves(
    pairs_df: DataFrame,
    stats: LookupTable,
    normal_points: int = 300,
    kernel_points: int = 200,
    kernel_reach: float = KERNEL_RADIUS,
) -> DataFrame:
    """Compute the fitted `normal` curve and the Gaussian `kde` (bandwidth by Scott's rule, 1992).

    Each residual contributes to the grid points within `kernel_reach` bandwidths. Pass infinity
    to disable truncation.
    """
    non_constant_df = stats.rows.filter("min_residual < max_residual")

    def grid_x(num_points: int) -> str:
        return grid_point("point_no", "min_residual", "max_residual", num_points)

    normal_df = non_constant_df.selectExpr(
        "*", f"explode(sequence(0, {normal_points - 1})) AS point_no"
    ).selectExpr(
        "forecaster",
        "'normal' AS curve",
        "point_no",
        f"{grid_x(normal_points)} AS x",
        f"{_normal_pdf(grid_x(normal_points), 'mean_residual', 'std_residual')} AS density",
    )

    last_idx = kernel_points - 1
    grid_df = non_constant_df.selectExpr(
        "forecaster",
        "n_pairs",
        "min_residual",
        "max_residual",
        f"(max_residual - min_residual) / {last_idx} AS step",
        "std_residual * sqrt(n_pairs / (n_pairs - 1)) * pow(n_pairs, -0.2D) AS bandwidth",
    )
    radius = f"{number(kernel_reach)} * bandwidth"
    start_point = f"greatest(floor(({RESIDUAL} - min_residual - {radius}) / step), 0)"
    end_point = (
        f"least(ceil(({RESIDUAL} - min_residual + {radius}) / step), {last_idx})"
    )
    kernels_df = (
        pairs_df.join(stats.joinable(grid_df), "forecaster")
        .selectExpr(
            "*", f"explode(sequence(int({start_point}), int({end_point}))) AS point_no"
        )
        .selectExpr(
            "forecaster",
            "point_no",
            f"{_normal_pdf(grid_x(kernel_points), RESIDUAL, 'bandwidth')} / n_pairs AS density",
        )
    )
    all_points_df = grid_df.selectExpr(
        "*", f"explode(sequence(0, {last_idx})) AS point_no"
    ).selectExpr(
        "forecaster", "point_no", "0D AS density", f"{grid_x(kernel_points)} AS x"
    )
    kde_df = aggregate(
        kernels_df.unionByName(all_points_df, allowMissingColumns=True),
        ["forecaster", "'kde' AS curve", "point_no"],
        "max(x) AS x",
        "sum(density) AS density",
    )
    return normal_df.unionByName(kde_df)


def hexbin(pairs_df: DataFrame, stats: LookupTable, grid_size: int = 60) -> DataFrame:
    """Count actual versus predicted values in hexagonal cells (Carr et al., 1987).

    The cell centres form two rectangular grids offset by half a cell, and each pair is assigned
    to the nearest centre. `cell_x` and `cell_y` are in half-cell units.
    """
    axes_df = stats.rows.selectExpr(
        "forecaster",
        *_axis_exprs("actual", grid_size),
        *_axis_exprs("predicted", int(grid_size / math.sqrt(3))),
    )
    scaled_df = pairs_df.join(stats.joinable(axes_df), "forecaster").selectExpr(
        "forecaster",
        f"try_divide({TARGET} - actual_low, actual_step) AS u",
        "try_divide(predicted - predicted_low, predicted_step) AS v",
    )
    corner_template = "floor({} + 0.5D)"
    midpoint_template = "(floor({}) + 0.5D)"

    def squared_distance(centre_template: str) -> str:
        du_squared, dv_squared = (
            squared(f"{axis} - {centre_template.format(axis)}") for axis in "uv"
        )
        return f"{du_squared} + 3 * {dv_squared}"

    def cell_index(axis: str) -> str:
        return f"CAST(2 * IF(at_corner, {corner_template.format(axis)}, {midpoint_template.format(axis)}) AS INT)"

    cells_df = aggregate(
        scaled_df.selectExpr(
            "*",
            f"{squared_distance(corner_template)} < {squared_distance(midpoint_template)} AS at_corner",
        ),
        ["forecaster", f"{cell_index('u')} AS cell_x", f"{cell_index('v')} AS cell_y"],
        "count(*) AS n_samples",
    )
    return cells_df.join(stats.joinable(axes_df), "forecaster").selectExpr(
        "forecaster",
        "cell_x",
        "cell_y",
        "actual_low + cell_x / 2 * actual_step AS centre_actual",
        "predicted_low + cell_y / 2 * predicted_step AS centre_predicted",
        "n_samples",
    )


def series_tail_with_alert_zone(
    pairs_df: DataFrame, threshold: float, hours: int = 720
) -> DataFrame:
    """Return the last `hours` hours of each series with the alert zone columns.

    The zone extends from the threshold up to the larger of the actual and predicted values.
    """
    latest_ts_lookup = LookupTable.of_growing(
        aggregate(pairs_df, FORECAST_SERIES_KEYS, "max(ts) AS latest")
    )
    return (
        pairs_df.join(latest_ts_lookup.joinable(), list(FORECAST_SERIES_KEYS))
        .filter(f"ts > latest - INTERVAL {hours} HOURS")
        .selectExpr(*FORECAST_HOUR_KEYS, *_alert_zone_exprs(threshold))
    )


def global_tail_with_alert_zone(
    pairs_df: DataFrame, threshold: float, num_rows: int = 720
) -> DataFrame:
    """Return each forecaster's latest rows across all series with the alert zone columns.

    Rows are numbered in time order. Each task applies the limit locally, so only its latest rows
    are shuffled.
    """
    latest_first_window = (
        "OVER (PARTITION BY forecaster ORDER BY ts DESC, city DESC, site_id DESC)"
    )
    latest_df = pairs_df.selectExpr(
        "*", f"row_number() {latest_first_window} AS age"
    ).filter(f"age <= {num_rows}")
    row_number_expr = "max(age) OVER (PARTITION BY forecaster) + 1 - age AS place"
    return latest_df.selectExpr(
        "forecaster", row_number_expr, *SERIES_HOUR_KEYS, *_alert_zone_exprs(threshold)
    )


def scatter_sample(
    pairs_df: DataFrame,
    stats: LookupTable,
    sample_size: int = 5000,
    oversampling: float = 2.0,
) -> DataFrame:
    """Take a deterministic, uniform sample per forecaster: the pairs with the lowest key hashes.

    Only pairs below a hash threshold are ranked. On average, `oversampling * sample_size` pairs
    pass it. If any forecaster has too few, sampling is retried with a higher threshold.
    """
    hashed_df = pairs_df.selectExpr(
        "*", f"xxhash64({', '.join(FORECAST_HOUR_KEYS)}) AS lot"
    )
    normalized_hash = f"lot / {number(2.0**64)} + 0.5D"
    candidates_df = materialize(
        hashed_df.join(stats.joinable(), "forecaster")
        .filter(f"{normalized_hash} <= {number(oversampling * sample_size)} / n_pairs")
        .selectExpr(*FORECAST_HOUR_KEYS, "predicted", f"{RESIDUAL} AS residual", "lot")
    )
    counts_df = stats.rows.join(
        candidates_df.groupBy("forecaster").count(), "forecaster", "left"
    )
    if not counts_df.filter(
        f"coalesce(count, 0) < least(n_pairs, {sample_size})"
    ).isEmpty():
        return scatter_sample(pairs_df, stats, sample_size, 4 * oversampling)
    row_number_expr = "row_number() OVER (PARTITION BY forecaster ORDER BY lot, city, site_id, ts) AS place"
    return (
        candidates_df.selectExpr("*", row_number_expr)
        .filter(f"place <= {sample_size}")
        .drop("lot", "place")
    )


def _alert_zone_exprs(threshold: float) -> list[str]:
    max_value = f"greatest({TARGET}, predicted)"
    in_zone = meets_threshold(max_value, threshold)
    return [
        TARGET,
        "predicted",
        f"{in_zone} AS in_zone",
        f"IF({in_zone}, {number(threshold)}, NULL) AS zone_low",
        f"IF({in_zone}, {max_value}, NULL) AS zone_high",
    ]


def _axis_exprs(name: str, num_steps: int) -> list[str]:
    """Build `<name>_low` and `<name>_step` for an axis, padding a zero-width range by +/-0.5."""
    margin = f"IF(min_{name} = max_{name}, 0.5D, 0D)"
    low = f"(min_{name} - {margin})"
    high = f"(max_{name} + {margin})"
    return [f"{low} AS {name}_low", f"({high} - {low}) / {num_steps} AS {name}_step"]


def _normal_pdf(x: str, mean: str, stddev: str) -> str:
    z_squared = squared(f"({x} - {mean}) / {stddev}")
    return f"(exp(-0.5D * {z_squared}) / ({stddev} * {number(math.sqrt(2 * math.pi))}))"
