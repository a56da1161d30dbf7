"""Dummy (one-hot) encoding for categorical columns such as the city."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from hourline.functions.values import double_array, text

CITY_PREFIX = "city_"


def dummy_categories(
    values: Iterable[str], reference: str | None, most: int
) -> tuple[str, ...]:
    """Return the sorted categories to encode, except the reference, which the intercept covers."""
    categories = tuple(sorted(set(values) - {reference, None}))
    if len(categories) > most:
        raise ValueError(
            f"Over {most} categories need a dummy; raise max_dummies to allow that"
        )
    return categories


def collect_dummy_categories(df: DataFrame, column: str, most: int) -> tuple[str, ...]:
    """Collect a column's distinct non-null values and return their `dummy_categories`."""
    distinct_rows = df.select(column).dropna().distinct().take(most + 1)
    return dummy_categories((row[0] for row in distinct_rows), None, most)


def dummy_names(
    categories: Sequence[str], prefix: str = CITY_PREFIX
) -> tuple[str, ...]:
    """Return the dummy column name for each category."""
    return tuple(prefix + category for category in categories)


def dummy_array(cities: Sequence[str], off: Sequence[str], on: Sequence[str]) -> str:
    """Return a SQL array expression of the dummies: `on` for the row's city, `off` for the rest."""
    if not cities:
        return "CAST(array() AS ARRAY<DOUBLE>)"
    position = (
        f"nvl(int(array_position(array({', '.join(map(text, cities))}), city)), 0)"
    )
    off_array = double_array(off)
    on_array = double_array(on)
    before = f"slice({off_array}, 1, {position} - 1)"
    after = f"slice({off_array}, {position} + 1, {len(cities)})"
    return f"IF({position} = 0, {off_array}, concat({before}, slice({on_array}, {position}, 1), {after}))"
