"""Explain a linear model's forecasts through per-feature contributions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hourline.functions.values import double_array, number, text
from hourline.models.linear import LinearModel
from hourline.operators.encoding import CITY_PREFIX
from hourline.schema import SERIES_HOUR_KEYS, TARGET


def top_feature_contributions(
    predictions: DataFrame, model: LinearModel, top_k: int
) -> DataFrame:
    """Return the `top_k` largest signed contributions for each row from `LinearModel.predict`.

    Contributions are in the target's units, and ties at six decimals are broken by feature name.
    `base_level`, the listed contributions and `other_terms` sum to `predicted`.
    """
    target_mean, target_std = model.target.statistics(TARGET)

    def build_feature_expr(name: str) -> str:
        if name.startswith(CITY_PREFIX):
            return f"city = {text(name.removeprefix(CITY_PREFIX))}"
        return name if name in predictions.columns else "NULL"

    def build_array_expr(values: Iterable[str]) -> str:
        return f"CAST({double_array(values)} AS ARRAY<DOUBLE>)"

    names = (
        f"CAST(array({', '.join(map(text, model.features.names))}) AS ARRAY<STRING>)"
    )
    means = build_array_expr(map(number, model.features.mean))
    slopes = build_array_expr(
        map(number, model.weights / model.features.std * target_std)
    )
    contribution = f"(x - {means}[term]) * {slopes}[term]"
    terms = f"""transform({build_array_expr(map(build_feature_expr, model.features.names))}, (x, term) -> struct(
        -rint({contribution} * 1e6) AS rank, {names}[term] AS feature,
        x AS feature_value, {contribution} AS contribution))"""
    other_contributions = f"slice(terms.contribution, {top_k + 1}, size(terms))"
    return (
        predictions.selectExpr(
            *SERIES_HOUR_KEYS, "predicted", f"sort_array({terms}) AS terms"
        )
        .selectExpr(
            "*",
            f"aggregate({other_contributions}, 0D, (sum, part) -> sum + part) AS other_terms",
        )
        .selectExpr("*", f"posexplode(slice(terms, 1, {top_k})) AS (place, reason)")
        .selectExpr(
            *SERIES_HOUR_KEYS,
            "place + 1 AS place",
            *(
                "reason.feature",
                "reason.feature_value",
                "reason.contribution",
                "predicted",
            ),
            f"{number(model.intercept * target_std + target_mean)} AS base_level",
            "other_terms",
        )
    )
