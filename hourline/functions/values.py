"""SQL literals, predicates and scalar expressions."""

import math
from collections.abc import Iterable

# Avoids division by zero: the minimum standard deviation for scaling, and added to denominators.
EPSILON = 1e-8


def number(value: float) -> str:
    """Format the value as a double literal with no loss of precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def text(value: str) -> str:
    """Format the value as a string literal, hex-encoded so quotes and backslashes are safe."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: str) -> str:
    """Check that the value is neither NaN nor infinite. Null input yields null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def meets_threshold(value: str, threshold: float) -> str:
    """Check whether a measured or forecast value is at least the threshold."""
    return f"({value} >= {number(threshold)})"


def meets_threshold_rounded(value: str, threshold: float) -> str:
    """Check whether a computed value is at least the threshold when rounded to six decimals.

    Floating-point error can leave means and interpolated values just below the threshold. Lowering
    it by half a unit in the sixth decimal place allows for this without per-row decimal rounding.
    """
    return meets_threshold(value, threshold - 5e-7)


def double_array(values: Iterable[str]) -> str:
    """Build an array of doubles from numeric expressions of any type."""
    return f"array({', '.join(f'double({value})' for value in values)})"


def without_codegen(value: str) -> str:
    """Wrap the value in a no-op that excludes its projection from whole-stage codegen.

    Whole-stage codegen would put arithmetic on fifty columns into one method, too large for the JVM
    to compile. A projection containing a lambda is generated separately, and Spark splits that code.
    """
    return f"transform(array({value}), same -> same)[0]"


def sum_terms(terms: Iterable[str]) -> str:
    """Sum many double expressions. The result is null if any term is null."""
    first, *rest = terms
    return f"({' + '.join([without_codegen(first), *rest])})"


def linear_interpolate(x: str, x0: str, y0: str, x1: str, y1: str) -> str:
    """Linearly interpolate at `x` between (`x0`, `y0`) and (`x1`, `y1`). Requires `x0 != x1`."""
    return f"({y0} + ({y1} - {y0}) * ({x} - {x0}) / ({x1} - {x0}))"


def grid_point(index: str, low: str, high: str, num_points: int) -> str:
    """Return point `index` of an evenly spaced grid with exact endpoints `low` and `high`."""
    last_index = num_points - 1
    return f"IF({index} = {last_index}, {high}, {low} + {index} * (({high} - {low}) / {last_index}))"
