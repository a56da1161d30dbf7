"""SQL expressions for regression metrics and alert classification metrics."""

from hourline.functions.values import EPSILON, number, meets_threshold

_EPSILON_SQL = number(EPSILON)


def squared(value: str) -> str:
    """Return the square of the value."""
    return f"(({value}) * ({value}))"


def rmse(error: str) -> str:
    """Return the root mean squared error aggregate, ignoring nulls."""
    return f"sqrt(avg({squared(error)}))"


def mae(error: str) -> str:
    """Return the mean absolute error aggregate, ignoring nulls."""
    return f"avg(abs({error}))"


def approx_quantiles(value: str, percentiles: tuple[int, ...]) -> list[str]:
    """Return quantile aggregates (e.g. `q05`) from one mergeable sketch, within 0.1% rank error."""
    fractions = ", ".join(number(pct / 100) for pct in percentiles)
    sketch = f"approx_percentile({value}, array({fractions}), 1000)"
    return [f"{sketch}[{i}] AS q{pct:02d}" for i, pct in enumerate(percentiles)]


def is_false_negative(actual: str, predicted: str, threshold: float) -> str:
    """Check whether the actual value meets the threshold but the prediction does not."""
    return f"({meets_threshold(actual, threshold)} AND NOT {meets_threshold(predicted, threshold)})"


def confusion_counts(is_unhealthy: str, is_alert: str) -> list[str]:
    """Return the confusion matrix aggregates `tp`, `fp`, `fn` and `tn` for alerts."""
    return [
        f"count_if({is_unhealthy} AND {is_alert}) AS tp",
        f"count_if(NOT {is_unhealthy} AND {is_alert}) AS fp",
        f"count_if({is_unhealthy} AND NOT {is_alert}) AS fn",
        f"count_if(NOT {is_unhealthy} AND NOT {is_alert}) AS tn",
    ]


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Return the ratio with epsilon added to the denominator to avoid division by zero."""
    return f"(({numerator}) / ({denominator} + {_EPSILON_SQL}))"


def r_squared(residual_ss: str, total_ss: str) -> str:
    """Return the coefficient of determination from the residual and total sums of squares."""
    return f"(1 - {smoothed_ratio(residual_ss, total_ss)})"


def improvement_pct(error: str, baseline_error: str) -> str:
    """Return the percentage reduction in error relative to the baseline."""
    return f"(100 * (1 - {smoothed_ratio(error, baseline_error)}))"


def recall(tp: str = "tp", fn: str = "fn") -> str:
    """Return the fraction of unhealthy cases that raised an alert."""
    return smoothed_ratio(tp, f"{tp} + {fn}")


def f1(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    """Return the harmonic mean of precision and recall, or 0 if neither is defined."""
    return ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")
