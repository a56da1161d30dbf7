"""Encode, split and standardise the features, and inspect the resulting design matrix."""

from __future__ import annotations

from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config
from hourline.functions.values import without_codegen, meets_threshold_rounded
from hourline.models.linear import INTERCEPT, fit_scalers
from hourline.models.scaler import Scaler
from hourline.operators.design import Design, target_with_splits
from hourline.operators.encoding import dummy_array, dummy_names
from hourline.operators.frames import aggregate, create_local_dataframe
from hourline.operators.moments import Moments
from hourline.schema import (
    MODEL_INPUTS,
    SERIES_HOUR_KEYS,
    SERIES_HOUR_SCHEMA,
    TARGET,
    double_columns_ddl,
)
from hourline.sources.model_store import load_scaler, save_scaler
from hourline.sources.tables import read_readings
from hourline.workspace import run_concurrently, resolve_output_folder

SCALER_FOLDERS = {"features": "feature_scaler", "target": "target_scaler"}


def read_design(spark: SparkSession, data_dir: str, config: Config) -> Design:
    """Build the design matrix from the readings in `data_dir`."""
    return Design.of_readings(*read_readings(spark, data_dir, MODEL_INPUTS), config)


def preprocess_design(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Split the complete rows chronologically and standardise them using training statistics only."""
    design = Design.stored(*read_readings(spark, data_dir, MODEL_INPUTS), config)
    train_moments = design.through("train").train_moments()
    if train_moments is None:
        columns_ddl = double_columns_ddl((TARGET, "target", *design.features))
        schema = f"{SERIES_HOUR_SCHEMA}, split string, {columns_ddl}, city_dummies array<double>"
        return create_local_dataframe(spark, [], schema)
    _save_scalers(spark, train_moments, resolve_output_folder(spark, out_dir))

    scaler = Scaler.of(train_moments)
    scaled_zeros, scaled_ones = (
        [scaler.scaled(name, bit) for name in dummy_names(design.cities)]
        for bit in "01"
    )
    return design.split_rows().selectExpr(
        *SERIES_HOUR_KEYS,
        "split",
        TARGET,
        f"{without_codegen(scaler.scaled(TARGET, TARGET))} AS target",
        *(f"{scaler.scaled(name, name)} AS {name}" for name in design.features),
        f"{dummy_array(design.cities, scaled_zeros, scaled_ones)} AS city_dummies",
    )


def split_summary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Summarise row count, time range and PM2.5 per split and city to reveal underrepresented cities."""
    return aggregate(
        target_with_splits(*read_readings(spark, data_dir, MODEL_INPUTS), config),
        ["split", "city"],
        "count(*) AS n_rows",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        f"avg({TARGET}) AS mean_pm2_5",
        f"avg(int({meets_threshold_rounded(TARGET, config.threshold)})) AS share_bad",
    )


def scaler_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit and save the feature and target scalers, then reload them and return their statistics."""
    schema = "feature string, scaler string, n_train bigint, mean double, std double"
    train_moments = read_design(spark, data_dir, config).train_moments()
    if train_moments is None:
        return create_local_dataframe(spark, [], schema)
    out_dir = resolve_output_folder(spark, out_dir)
    _save_scalers(spark, train_moments, out_dir)
    scalers = {
        kind: load_scaler(spark, f"{out_dir}/{subdir}")
        for kind, subdir in SCALER_FOLDERS.items()
    }
    rows = (
        (name, kind, scaler.n_rows, *scaler.statistics(name))
        for kind, scaler in scalers.items()
        for name in scaler.names
    )
    return create_local_dataframe(spark, rows, schema)


def feature_drift(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Measure feature and target drift per split, as z-scores relative to the training split."""
    design = read_design(spark, data_dir, config)
    rows = []
    for split, scaled_moments in _scale_split_moments(design).items():
        moments = scaled_moments.select(design.columns)
        std = moments.sample_std if moments.n_rows > 1 else [None] * len(moments.names)
        for name, *statistics in zip(
            _term_names(moments), moments.mean, std, moments.low, moments.high
        ):
            rows.append((split, name, moments.n_rows, *statistics))
    stats_ddl = double_columns_ddl(("mean_z", "std_z", "min_z", "max_z"))
    return create_local_dataframe(
        spark, rows, f"split string, feature string, n_rows bigint, {stats_ddl}"
    )


def design_gram_matrix(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each split's Gram matrix (mean pairwise products of scaled terms) to reveal collinearity."""
    rows = []
    for split, scaled_moments in _scale_split_moments(
        read_design(spark, data_dir, config)
    ).items():
        means = np.append(scaled_moments.mean, 1.0)
        gram_matrix = np.pad(scaled_moments.covariance, (0, 1)) + np.outer(means, means)
        terms = sorted(
            (name, index)
            for index, name in enumerate([*_term_names(scaled_moments), INTERCEPT])
        )
        rows += [
            (split, term_a, term_b, scaled_moments.n_rows, gram_matrix[i, j])
            for (term_a, i), (term_b, j) in combinations_with_replacement(terms, 2)
        ]
    schema = (
        "split string, term_a string, term_b string, n_rows bigint, mean_product double"
    )
    return create_local_dataframe(spark, rows, schema)


def _save_scalers(spark: SparkSession, train_moments: Moments, out_dir: str) -> None:
    outputs = zip(fit_scalers(train_moments), SCALER_FOLDERS.values())
    run_concurrently(
        spark,
        *(
            partial(save_scaler, spark, s, f"{out_dir}/{subdir}")
            for s, subdir in outputs
        ),
    )


def _scale_split_moments(design: Design) -> dict[str, Moments]:
    splits = design.split_moments()
    if splits["train"] is None:
        return {}
    scaler = Scaler.of(splits["train"])
    return {
        name: moments.scaled(scaler.mean, scaler.std)
        for name, moments in splits.items()
        if moments
    }


def _term_names(moments: Moments) -> list[str]:
    return ["target" if name == TARGET else name for name in moments.names]
