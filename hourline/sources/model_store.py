"""Save and load models and scalers as Parquet tables.

A model directory contains `saved_models` (intercept, hyperparameters and target scaler),
`model_terms` (weights and feature scaler) and `epoch_losses`, so scoring jobs can read it like any
other data directory. If it also contains `decisions`, the latest one identifies the deployed model.
"""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from hourline.functions.values import EPSILON
from hourline.models.descent import TrainingHistory
from hourline.models.linear import LinearModel
from hourline.models.scaler import Scaler
from hourline.operators.frames import create_local_dataframe
from hourline.schema import TABLE_SCHEMAS, TARGET
from hourline.sources.tables import read_table, table_path
from hourline.workspace import run_concurrently, exists

SCALER_SCHEMA = "position int, feature string, n_train bigint, mean double, std double"
DECISIONS_TABLE = "decisions"
DECISION_SCHEMA = (
    "deployed_id bigint, incumbent_id bigint, challenger_id bigint, "
    "incumbent_val_rmse double, incumbent_val_recall double, "
    "challenger_val_rmse double, challenger_val_recall double, decided_at timestamp_ntz"
)

_TRAINING_METADATA_DDL = ", best_epoch int, batch_rows double, cutoff double"
_STORED_SCHEMAS = TABLE_SCHEMAS | {
    "saved_models": TABLE_SCHEMAS["saved_models"] + _TRAINING_METADATA_DDL
}


class ModelNotFoundError(LookupError):
    """Raised when the requested model is not in the model directory."""


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Save a fitted scaler, preserving its column order."""
    rows = [
        (position, name, scaler.n_rows, *scaler.statistics(name))
        for position, name in enumerate(scaler.names)
    ]
    _write(create_local_dataframe(spark, rows, SCALER_SCHEMA), path, "overwrite")


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load a fitted scaler written by `save_scaler`."""
    rows = sorted(spark.read.schema(SCALER_SCHEMA).parquet(path).collect())
    _, names, counts, mean, std = zip(*rows)
    return Scaler(names, np.array(mean), np.array(std), counts[0])


def build_model_tables(
    spark: SparkSession,
    model: LinearModel,
    history: TrainingHistory | None = None,
    cutoff: float | None = None,
) -> dict[str, DataFrame]:
    """Serialize a model to DataFrames, keyed by table name."""
    term_rows = [
        (model.model_id, name, *model.features.statistics(name), weight)
        for name, weight in model.terms.items()
    ]
    metadata_row = (
        model.model_id,
        _now(),
        model.alpha,
        model.learning_rate,
        model.intercept,
        *model.target.statistics(TARGET),
        history.best_epoch if history else None,
        history.batch_rows if history else None,
        cutoff,
    )
    tables = {
        "model_terms": create_local_dataframe(
            spark, term_rows, TABLE_SCHEMAS["model_terms"]
        ),
        "saved_models": create_local_dataframe(
            spark, [metadata_row], _STORED_SCHEMAS["saved_models"]
        ),
    }
    if history:
        loss_rows = [
            (model.model_id, epoch, *losses)
            for epoch, losses in enumerate(history.losses)
        ]
        tables["epoch_losses"] = create_local_dataframe(
            spark, loss_rows, TABLE_SCHEMAS["epoch_losses"]
        )
    return tables


def save_model(
    spark: SparkSession,
    model: LinearModel,
    folder: str,
    history: TrainingHistory | None = None,
    cutoff: float | None = None,
    model_id: int | None = None,
) -> LinearModel:
    """Save a model as the latest in `folder` and return it with its `model_id` set.

    The `saved_models` row is written last, so any model listed there is complete. An ID is
    generated unless one is given; saving with a given ID is idempotent and only writes to tables
    that do not contain it yet.
    """
    is_new = model_id is None
    model = replace(model, model_id=time.time_ns() // 1000 if is_new else model_id)

    def append_if_missing(name: str, df: DataFrame) -> None:
        if (
            is_new
            or _read_stored_table(spark, folder, name)
            .filter(f"model_id = {model_id}L")
            .isEmpty()
        ):
            _write(df, table_path(folder, name), "append")

    tables = build_model_tables(spark, model, history, cutoff)
    metadata_df = tables.pop("saved_models")
    run_concurrently(
        spark, *(partial(append_if_missing, *table) for table in tables.items())
    )
    append_if_missing("saved_models", metadata_df)
    return model


def copy_models(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Copy the models in `source_dir` that are not already in `target_dir`."""
    for name in ("model_terms", "saved_models"):
        existing_ids = (
            _read_stored_table(spark, target_dir, name).select("model_id").distinct()
        )
        missing_df = _read_stored_table(spark, source_dir, name).join(
            existing_ids, "model_id", "left_anti"
        )
        if not missing_df.isEmpty():
            missing_df.write.parquet(table_path(target_dir, name), mode="append")


def record_decision(
    spark: SparkSession, folder: str, *decision: int | float | None
) -> None:
    """Append a `DECISION_SCHEMA` row, unless the latest decision has the same model IDs."""
    last_decision = _read_last_decision(spark, folder)
    if last_decision is None or last_decision[:3] != decision[:3]:
        decision_df = create_local_dataframe(
            spark, [(*decision, _now())], DECISION_SCHEMA
        )
        _write(decision_df, table_path(folder, DECISIONS_TABLE), "append")


def load_model(
    spark: SparkSession, folder: str, model_id: int | None = None
) -> LinearModel:
    """Load a model and its scalers. Defaults to the deployed model, or else the latest saved."""
    if model_id is None and (decision := _read_last_decision(spark, folder)):
        model_id = decision.deployed_id
    metadata_row = None
    if exists(spark, table_path(folder, "saved_models")):
        models = read_table(spark, folder, "saved_models")
        if model_id is not None:
            models = models.filter(models.model_id == model_id)
        metadata_row = models.orderBy(["saved_at", "model_id"], ascending=False).first()
    if metadata_row is None:
        model_label = "model" if model_id is None else f"model {model_id}"
        raise ModelNotFoundError(
            f"No {model_label} is saved in {folder}; train one first"
        )

    all_terms = read_table(spark, folder, "model_terms")
    terms = (
        all_terms.filter(all_terms.model_id == metadata_row.model_id)
        .toArrow()
        .sort_by("feature")
    )
    return LinearModel(
        features=Scaler(
            tuple(terms["feature"].to_pylist()),
            terms["feature_mean"].to_numpy(),
            _floor_std(terms["feature_std"].to_numpy()),
        ),
        target=Scaler(
            (TARGET,),
            np.array([metadata_row.target_mean]),
            np.array([metadata_row.target_std]),
        ),
        weights=terms["weight"].to_numpy(),
        intercept=metadata_row.intercept,
        alpha=metadata_row.alpha,
        learning_rate=metadata_row.learning_rate,
        model_id=metadata_row.model_id,
    )


def _read_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if exists(spark, table_path(folder, name)):
        return spark.read.schema(_STORED_SCHEMAS[name]).parquet(
            table_path(folder, name)
        )
    return create_local_dataframe(spark, [], _STORED_SCHEMAS[name])


def _read_last_decision(spark: SparkSession, folder: str) -> Row | None:
    path = table_path(folder, DECISIONS_TABLE)
    if not exists(spark, path):
        return None
    decisions = spark.read.schema(DECISION_SCHEMA).parquet(path)
    return decisions.orderBy("decided_at", ascending=False).first()


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _floor_std(std: np.ndarray) -> np.ndarray:
    return np.where(np.isfinite(std), np.maximum(std, EPSILON), std)


def _write(small_df: DataFrame, path: str, mode: str) -> None:
    small_df.coalesce(1).write.parquet(path, mode=mode)
