"""Evaluate any number of saved models on one dataset without computing per-row predictions.

A linear model's bias follows from the column means and its error variance from the covariance
matrix, so the cost is O(rows + terms) rather than O(rows * models).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from hourline.functions.values import EPSILON, is_finite, number, text
from hourline.operators.encoding import CITY_PREFIX
from hourline.operators.frames import aggregate
from hourline.operators.moments import Moments
from hourline.schema import TARGET


def compute_model_errors(
    saved_models: DataFrame,
    model_terms: DataFrame,
    moments: Moments | None,
    features: Sequence[str],
) -> DataFrame:
    """Return each model's `usable` flag, and its `rmse` and `bias` in original units.

    `moments` must cover the features, the target and a dummy variable for every city in the data.
    """
    n_rows = moments.n_rows if moments else 0
    moments = moments or Moments.of([TARGET], np.zeros((1, 1)))
    covariance = moments.covariance
    target_index = moments.names.index(TARGET)

    @arrow_udf("double")
    def error_variance(slopes: pa.Array, target_std: pa.Array) -> pa.Array:
        model_index = pc.list_parent_indices(slopes).to_numpy()
        feature_index, slope = (
            field.to_numpy() for field in slopes.flatten().flatten()
        )
        coefficients = np.zeros((len(slopes), len(covariance)))
        coefficients[model_index, feature_index] = (
            slope * target_std.to_numpy()[model_index]
        )
        coefficients[:, target_index] = -1.0
        return pa.array(
            np.maximum((coefficients @ covariance * coefficients).sum(axis=1), 0.0)
        )

    all_finite = _all_finite("intercept", "target_mean", "target_std")
    slopes = expr("IF(usable AND n_terms > 0, slopes, array())")
    models = (
        saved_models.join(
            _aggregate_terms(model_terms, moments, features), "model_id", "left"
        )
        .selectExpr("*", f"{all_finite} AND sound_terms IS NOT FALSE AS usable")
        .withColumn("variance", error_variance(slopes, "target_std"))
    )
    mean_prediction = "(intercept + coalesce(level, 0D)) * target_std + target_mean"
    bias = f"IF(usable AND {n_rows} > 0, {mean_prediction} - {number(moments.mean[target_index])}, NULL)"
    return models.selectExpr("*", f"{bias} AS bias").selectExpr(
        "model_id",
        "coalesce(n_terms, 0) AS n_terms",
        "usable",
        f"{n_rows}L AS n_rows",
        "sqrt(variance + bias * bias) AS rmse",
        "bias",
    )


def _aggregate_terms(
    model_terms: DataFrame, moments: Moments, features: Sequence[str]
) -> DataFrame:
    """Return each model's mean term contribution (`level`) and the `slopes` of terms in `moments`."""
    names = ", ".join(map(text, moments.names))
    means = ", ".join(map(number, moments.mean))
    indexed_terms = model_terms.selectExpr(
        "*",
        f"int(array_position(array({names}), feature) - 1) AS place",
        f"weight / greatest(feature_std, {number(EPSILON)}) AS slope",
    )
    is_known_feature = f"feature IN ({', '.join(map(text, features))}) OR startswith(feature, '{CITY_PREFIX}')"
    all_finite = _all_finite("weight", "feature_mean", "feature_std")
    return aggregate(
        indexed_terms,
        ["model_id"],
        "count(*) AS n_terms",
        f"bool_and(({is_known_feature}) AND {all_finite}) AS sound_terms",
        f"sum(slope * (coalesce(get(array({means}), place), 0D) - feature_mean)) AS level",
        "collect_list(IF(place >= 0, struct(place, slope), NULL)) AS slopes",
    )


def _all_finite(*columns: str) -> str:
    return " AND ".join(map(is_finite, columns))
