"""Fit a local linear trend of residual against predicted value (LOWESS; Cleveland, 1979).

The regression is evaluated at a fixed number of knots per forecaster, each using a fixed fraction
of the pairs as its nearest neighbours. Pairs are pre-aggregated by predicted value, and each
bucket of predictions is joined only to the knots whose bandwidth overlaps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourline.functions.metrics import squared
from hourline.functions.values import grid_point, number, linear_interpolate
from hourline.operators.evaluation import RESIDUAL
from hourline.operators.frames import LookupTable, aggregate
from hourline.operators.ranking import Buckets, median, select_at_position
from hourline.workspace import materialize

NUM_KNOTS = 100
NEIGHBOUR_FRACTION = 0.2

_KNOT_KEYS = ("forecaster", "knot")
_OUTLIER_MEDIAN_MULTIPLIER = 6
_MIN_SCALE = 1e-9
# A variance below this fraction of the mean square has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-2


def fit_lowess_trend(pairs_df: DataFrame, robust_iterations: int = 0) -> DataFrame:
    """Return one row per knot with its `trend`, the tricube-weighted linear fit at that knot.

    Each robustness iteration refits with outliers down-weighted. A forecaster's trend is left
    unchanged if it has null values or already fits half of the pairs exactly.
    """
    aggregated_df = materialize(_aggregate_by_prediction(pairs_df, "1D"))
    prediction_buckets = Buckets.of(aggregated_df, "predicted")
    bucketed_df = prediction_buckets.assign(aggregated_df, "predicted")
    histogram_exprs = (
        "sum(copies) AS size",
        "min(predicted) AS low",
        "max(predicted) AS high",
    )
    histogram_df = aggregate(bucketed_df, ["forecaster", "bucket"], *histogram_exprs)
    knots = _fit_knots(
        bucketed_df, histogram_df, _place_knots(bucketed_df, histogram_df)
    )
    bisquare = f"IF(error < scale, {squared('1 - ' + squared('error / scale'))}, 0D)"
    error_buckets = None
    for _ in range(robust_iterations):
        errors_df = _add_trend_errors(pairs_df, knots)
        error_buckets = error_buckets or Buckets.of(errors_df, "error")
        scales = median(errors_df, ["forecaster"], "error", error_buckets).selectExpr(
            "forecaster", f"{_OUTLIER_MEDIAN_MULTIPLIER} * median AS scale"
        )
        scales = LookupTable.of(scales.filter(f"scale >= {number(_MIN_SCALE)}"))
        reweighted_df = _aggregate_by_prediction(
            errors_df.join(scales.joinable(), "forecaster"), bisquare
        )
        knots = _fit_knots(
            prediction_buckets.assign(reweighted_df, "predicted"), histogram_df, knots
        )
    fitted_df = knots.rows.selectExpr("forecaster", "inline(knots)")
    return fitted_df.select(*_KNOT_KEYS, "x", "bandwidth", "trend")


def _place_knots(bucketed_df: DataFrame, histogram_df: DataFrame) -> LookupTable:
    """Return one row per forecaster with a `knots` array holding each knot's `x` and `bandwidth`.

    The bandwidth is an exact quantile of the distances from the knot. The prediction histogram
    bounds that quantile, so each knot only ranks the few buckets at its bandwidth boundary.
    """
    boundary_buckets = LookupTable.of(
        _find_boundary_buckets(histogram_df, NUM_KNOTS, NEIGHBOUR_FRACTION)
    )
    distances_df = (
        bucketed_df.join(boundary_buckets.joinable(), ["forecaster", "bucket"])
        .selectExpr("forecaster", "predicted", "copies", "inline(knots)")
        .selectExpr("*", "abs(predicted - x) AS value")
    )
    bandwidth_expr = (
        "lower + (position - floor(position)) * (upper - lower) AS bandwidth"
    )
    quantile_bounds_df = select_at_position(distances_df, [*_KNOT_KEYS, "x", "centre"])
    return _build_knot_lookup(
        quantile_bounds_df.selectExpr(
            *_KNOT_KEYS, "x", bandwidth_expr, "centre", "double(NULL) AS trend"
        )
    )


def _aggregate_by_prediction(pairs_df: DataFrame, weight_expr: str) -> DataFrame:
    """Aggregate pairs by forecaster and predicted value.

    The result has the row count `copies`, total weight `factor` and weighted mean residual `y`.
    """
    return aggregate(
        pairs_df,
        ["forecaster", "predicted"],
        "count(*) AS copies",
        f"sum({weight_expr}) AS factor",
        f"try_divide(sum({weight_expr} * {RESIDUAL}), sum({weight_expr})) AS y",
    )


def _find_boundary_buckets(
    histogram_df: DataFrame, num_knots: int, neighbour_fraction: float
) -> DataFrame:
    """List, per bucket, the knots whose bandwidth may end in it, with the count of closer pairs."""
    forecaster_window = "OVER (PARTITION BY forecaster)"
    knot_partition = "PARTITION BY forecaster, knot"
    distance_bounds_df = (
        histogram_df.selectExpr(
            "*",
            f"min(low) {forecaster_window} AS lowest",
            f"max(high) {forecaster_window} AS highest",
            f"{number(neighbour_fraction)} * (sum(size) {forecaster_window} - 1) AS position",
        )
        .selectExpr("*", f"explode(sequence(0, {num_knots - 1})) AS knot")
        .selectExpr("*", f"{grid_point('knot', 'lowest', 'highest', num_knots)} AS x")
        .selectExpr(
            "*",
            "greatest(low - x, x - high, 0D) AS near",
            "greatest(high - x, x - low) AS far",
        )
    )
    cumulative_counts_df = distance_bounds_df.selectExpr(
        "*",
        f"sum(size) OVER ({knot_partition} ORDER BY near) AS at_most",
        f"sum(size) OVER ({knot_partition} ORDER BY far) AS at_least",
    )
    bandwidth_bounds_df = cumulative_counts_df.selectExpr(
        "*",
        f"min(IF(at_most > floor(position), near, NULL)) OVER ({knot_partition}) AS shortest",
        f"min(IF(at_least > ceil(position), far, NULL)) OVER ({knot_partition}) AS longest",
        f"min_by(least(greatest(x, low), high), near) OVER ({knot_partition}) AS centre",
    ).selectExpr(
        "*", f"sum(IF(far < shortest, size, 0)) OVER ({knot_partition}) AS skipped"
    )
    return aggregate(
        bandwidth_bounds_df.filter("far >= shortest AND near <= longest"),
        ["forecaster", "bucket"],
        "collect_list(struct(knot, x, centre, position, skipped)) AS knots",
    )


def _build_knot_lookup(knots_df: DataFrame) -> LookupTable:
    knots_array_expr = (
        f"sort_array(collect_list(struct({', '.join(knots_df.columns[1:])}))) AS knots"
    )
    return LookupTable.of(aggregate(knots_df, ["forecaster"], knots_array_expr))


def _fit_knots(
    bucketed_df: DataFrame, histogram_df: DataFrame, knots: LookupTable
) -> LookupTable:
    """Fit each knot to the bucketed output of `_aggregate_by_prediction`.

    A knot with zero total weight keeps its previous trend. Sums are computed relative to each
    knot's `centre` for numerical stability. If any centre is too far from its pairs, the fit is
    repeated once, centred on the weighted means from the first attempt.
    """
    fitted_knots = _fit_around_centres(bucketed_df, histogram_df, knots)
    if fitted_knots.rows.filter("array_contains(knots.is_imprecise, true)").isEmpty():
        return fitted_knots
    return _fit_around_centres(bucketed_df, histogram_df, fitted_knots)


def _fit_around_centres(
    bucketed_df: DataFrame, histogram_df: DataFrame, knots: LookupTable
) -> LookupTable:
    overlapping_knots_expr = (
        "filter(knots, k -> greatest(low - k.x, k.x - high) < k.bandwidth) AS knots"
    )
    bucket_knots_df = histogram_df.join(knots.joinable(), "forecaster")
    knots_by_bucket = LookupTable.of(
        bucket_knots_df.selectExpr("forecaster", "bucket", overlapping_knots_expr)
    )
    tricube = " * ".join(["(1 - reach * reach * reach)"] * 3)
    neighbours_df = (
        bucketed_df.join(knots_by_bucket.joinable(), ["forecaster", "bucket"])
        .selectExpr("* EXCEPT (knots)", "inline(knots)")
        .filter("abs(predicted - x) < bandwidth")
        .selectExpr("*", "try_divide(abs(predicted - x), bandwidth) AS reach")
        .selectExpr("*", "predicted - centre AS d", f"factor * {tricube} AS w")
        .filter("w > 0")
    )
    moments_df = aggregate(
        neighbours_df,
        _KNOT_KEYS,
        "sum(w * d) / sum(w) AS d",
        "sum(w * y) / sum(w) AS y",
        "sum(w * d * d) / sum(w) AS dd",
        "sum(w * d * y) / sum(w) AS dy",
        "min(predicted) < max(predicted) AS varies",
    )
    slope = "IF(varies, coalesce(try_divide(dy - d * y, dd - d * d), 0D), 0D)"
    all_knots_df = knots.rows.selectExpr("forecaster", "inline(knots)")
    return _build_knot_lookup(
        all_knots_df.join(
            knots.joinable(moments_df), list(_KNOT_KEYS), "left"
        ).selectExpr(
            *_KNOT_KEYS,
            "x",
            "bandwidth",
            "centre + coalesce(d, 0D) AS centre",
            f"coalesce(y + {slope} * (x - centre - d), trend) AS trend",
            f"varies AND dd - d * d < {number(_CANCELLATION_THRESHOLD)} * dd AS is_imprecise",
        )
    )


def _add_trend_errors(pairs_df: DataFrame, knots: LookupTable) -> DataFrame:
    """Add `error`, the residual's absolute deviation from the trend interpolated between knots."""
    last_idx = "(size(knots) - 1)"
    relative_position = (
        f"try_divide(predicted - knots[0].x, knots[{last_idx}].x - knots[0].x)"
    )
    complete_trends_df = knots.rows.filter(
        "forall(knots, knot -> knot.trend IS NOT NULL)"
    )
    segmented_df = pairs_df.join(
        knots.joinable(complete_trends_df), "forecaster"
    ).selectExpr(
        "*",
        f"int(least(floor({relative_position} * {last_idx}), {last_idx} - 1)) AS segment",
    )
    left = "knots[segment]"
    right = "knots[segment + 1]"
    interpolated = linear_interpolate(
        "predicted", f"{left}.x", f"{left}.trend", f"{right}.x", f"{right}.trend"
    )
    trend_expr = f"IF({left}.x < {right}.x, {interpolated}, {left}.trend)"
    return segmented_df.selectExpr("*", f"abs({RESIDUAL} - {trend_expr}) AS error")
