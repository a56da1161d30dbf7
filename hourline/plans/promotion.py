"""Scheduled retraining: tune a new model and promote it only if it outperforms the deployed one."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config
from hourline.functions import metrics
from hourline.functions.values import meets_threshold_rounded
from hourline.models.linear import LinearModel, select_best_model, fit_ridge
from hourline.operators.design import Design
from hourline.operators.frames import (
    aggregate,
    create_local_dataframe,
    alias_expressions,
)
from hourline.plans.experiments import ALPHAS
from hourline.plans.run import TEST_FORECASTS_TABLE
from hourline.plans.training import MODEL_DIR
from hourline.schema import MODEL_INPUTS, SERIES_HOUR_KEYS, TARGET, double_columns_ddl
from hourline.sources.model_store import (
    ModelNotFoundError,
    copy_models,
    load_model,
    record_decision,
    save_model,
)
from hourline.sources.tables import read_readings
from hourline.workspace import run_concurrently, resolve_output_folder, write_table


class _ModelScores(NamedTuple):
    val_rmse: float | None = None
    val_recall: float | None = None
    test_rmse: float | None = None
    test_recall: float | None = None

    def beats(self, other: _ModelScores) -> bool:
        return other.val_rmse is None or (
            self.val_rmse < other.val_rmse and self.val_recall >= other.val_recall
        )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    model_dir: str | None = None,
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Compare a newly tuned `challenger` with the `incumbent` in `model_dir` on the validation split.

    The challenger is promoted if it has lower RMSE and no worse recall on unhealthy hours, or if
    the incumbent is missing or unusable. The models and the decision are saved to the `model` store
    in `out_dir`, from which scoring loads the deployed model. Rerunning on the same input adds
    nothing to the store.
    """
    numeric_ddl = double_columns_ddl(("alpha", *_ModelScores._fields))
    schema = f"role string, model_id bigint, {numeric_ddl}, deployed boolean"
    design = Design.stored(*read_readings(spark, data_dir, MODEL_INPUTS), config)
    train_moments, val_moments, _ = design.through("val").split_moments().values()
    if train_moments is None or val_moments is None:
        return create_local_dataframe(spark, [], schema)

    out_dir, model_dir = resolve_output_folder(spark, out_dir), model_dir or data_dir
    store_dir = f"{out_dir}/{MODEL_DIR}"
    challenger = select_best_model(
        (fit_ridge(train_moments, alpha) for alpha in alphas), val_moments
    )
    try:
        incumbent = load_model(spark, model_dir)
        incumbent_id, incumbent_alpha = incumbent.model_id, incumbent.alpha
    except ModelNotFoundError:
        incumbent = incumbent_id = incumbent_alpha = None
    models = {"incumbent": incumbent, "challenger": challenger}
    (incumbent_scores, challenger_scores), _ = run_concurrently(
        spark,
        lambda: _evaluate_models(models, design, config.threshold),
        lambda: copy_models(spark, model_dir, store_dir),
    )
    promoted = challenger_scores.beats(incumbent_scores)
    challenger_id = save_model(
        spark, challenger, store_dir, model_id=_model_fingerprint(challenger)
    ).model_id
    deployed_id = challenger_id if promoted else incumbent_id
    record_decision(
        spark,
        store_dir,
        deployed_id,
        incumbent_id,
        challenger_id,
        *incumbent_scores[:2],
        *challenger_scores[:2],
    )

    test_rows = design.after("val").rows
    forecasts = load_model(spark, store_dir).predict(test_rows, design.features)
    columns = (*SERIES_HOUR_KEYS, f"{deployed_id}L AS model_id", TARGET, "predicted")
    write_table(forecasts.selectExpr(*columns), f"{out_dir}/{TEST_FORECASTS_TABLE}")
    rows = [
        ("incumbent", incumbent_id, incumbent_alpha, *incumbent_scores, not promoted),
        ("challenger", None, challenger.alpha, *challenger_scores, promoted),
    ]
    return create_local_dataframe(spark, rows, schema)


def _evaluate_models(
    models: dict[str, LinearModel | None], design: Design, threshold: float
) -> list[_ModelScores]:
    """Return the models' scores in input order, using one pass over the validation and test rows."""
    prediction_exprs = {
        role: model.prediction()
        for role, model in models.items()
        if model is not None and model.is_usable(design.features)
    }
    scored = (
        design.after("train")
        .split_rows()
        .selectExpr("split", TARGET, *alias_expressions(prediction_exprs))
    )
    metric_exprs = {
        role: _error_and_recall_expr(role, threshold) for role in prediction_exprs
    }
    metric_rows = (
        aggregate(scored, ["split"], *alias_expressions(metric_exprs)).collect()
        if metric_exprs
        else []
    )
    scores = {
        (row.split, role): row[role] for row in metric_rows for role in metric_exprs
    }
    return [
        (
            _ModelScores(*scores["val", role], *scores.get(("test", role), (None, 0.0)))
            if role in metric_exprs
            else _ModelScores()
        )
        for role in models
    ]


def _error_and_recall_expr(prediction_col: str, threshold: float) -> str:
    """Return an aggregate expression for a struct of RMSE and recall, ignoring null predictions."""
    is_bad, predicted_bad = (
        meets_threshold_rounded(column, threshold)
        for column in (TARGET, prediction_col)
    )
    recall = metrics.smoothed_ratio(
        f"count_if({is_bad} AND {predicted_bad})",
        f"count_if({is_bad} AND {prediction_col} IS NOT NULL)",
    )
    return f"struct({metrics.rmse(f'{prediction_col} - {TARGET}')}, {recall})"


def _model_fingerprint(model: LinearModel) -> int:
    """Hash a model to an ID that is stable across refits on the same rows.

    Values are rounded first because floating-point noise can change their last digits.
    """
    values = np.r_[
        model.weights, model.target.mean, model.target.std, model.features.n_rows
    ]
    content = repr(
        (model.alpha, model.features.names, (values.round(5) + 0.0).tolist())
    )
    return int.from_bytes(hashlib.sha256(content.encode()).digest()[:7])
