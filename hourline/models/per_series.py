"""Per-series ridge models, fitted on the executors and stored as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourline.functions.values import sum_terms
from hourline.models.linear import fit_ridge
from hourline.operators.moments import Moments, partial_moments, combine_moments
from hourline.schema import SERIES_KEYS, SERIES_SCHEMA, TARGET

SERIES_MODEL_SCHEMA = (
    f"{SERIES_SCHEMA}, n_train bigint, alpha double, intercept double, target_mean double, "
    "target_std double, features array<string>, feature_means array<double>, "
    "feature_stds array<double>, weights array<double>"
)


def fit_per_series(
    train_df: DataFrame, features: Sequence[str], alpha: float
) -> DataFrame:
    """Fit an exact ridge model, with its own scalers, for each series with at least two rows."""
    columns = (*features, TARGET)
    output_schema = StructType.fromDDL(SERIES_MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(output_schema)

    def fit_series(partials: pa.Table) -> pa.Table:
        moments = combine_moments(
            Moments.from_bytes(columns, blob)
            for blob in partials["moments"].to_pylist()
        )
        if moments.n_rows < 2:
            return arrow_schema.empty_table()
        model = fit_ridge(moments, alpha)
        values = (
            *(partials[key][0].as_py() for key in SERIES_KEYS),
            moments.n_rows,
            alpha,
            model.intercept,
            *model.target.statistics(TARGET),
            model.features.names,
            model.features.mean,
            model.features.std,
            model.weights,
        )
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, values))], arrow_schema
        )

    return (
        partial_moments(train_df, SERIES_KEYS, columns)
        .groupBy(*SERIES_KEYS)
        .applyInArrow(fit_series, output_schema)
    )


def predict_per_series(
    df: DataFrame, models_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a `predicted` column using each series' model. Series without a model are dropped."""
    terms = sum_terms(
        f"({name} - feature_means[{i}]) * slopes[{i}]"
        for i, name in enumerate(features)
    )
    slopes_expr = (
        "zip_with(weights, feature_stds, (weight, std) -> weight / std) AS slopes"
    )
    return df.join(
        models_df.selectExpr("*", slopes_expr), list(SERIES_KEYS)
    ).selectExpr(
        *df.columns, f"(intercept + {terms}) * target_std + target_mean AS predicted"
    )
