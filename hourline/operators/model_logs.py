"""Analyse training artifacts (loss logs and weights) for any number of models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourline.config import TrainingConfig
from hourline.functions.values import finite_or_null, is_finite, number
from hourline.operators.frames import aggregate
from hourline.workspace import materialize

# Early stopping is sequential, so each log is scanned in chunks spanning this many epoch numbers.
EPOCHS_PER_CHUNK = 65_536

_INITIAL_STATE = (
    "struct(CAST(NULL AS DOUBLE) AS best_loss, CAST(NULL AS BIGINT) AS best_epoch, "
    "0 AS waited, CAST(NULL AS BIGINT) AS stop_epoch)"
)


def apply_early_stopping(
    epoch_losses: DataFrame,
    config: TrainingConfig,
    epochs_per_chunk: int = EPOCHS_PER_CHUNK,
) -> DataFrame:
    """Return each model's losses up to its early-stopping epoch, with the best epoch flagged.

    An improvement below the tolerance does not update the best loss, so a running minimum cannot
    replace a sequential scan. Each iteration scans one chunk for every model that has not stopped
    and still has epochs left.
    """
    losses_df = aggregate(
        epoch_losses,
        ["model_id", "epoch"],
        *(
            f"max({finite_or_null(name)}) AS {name}"
            for name in ("train_loss", "val_loss")
        ),
    )
    state_df = aggregate(
        epoch_losses,
        ["model_id"],
        "min(epoch) AS resume_at",
        f"{_INITIAL_STATE} AS state",
    )
    is_active = "resume_at IS NOT NULL AND state.stop_epoch IS NULL"
    while True:
        state_df = materialize(
            _scan_epoch_chunk(losses_df, state_df, is_active, config, epochs_per_chunk)
        )
        if state_df.filter(is_active).isEmpty():
            break
    return (
        losses_df.join(state_df, "model_id")
        .filter("state.stop_epoch IS NULL OR epoch <= state.stop_epoch")
        .selectExpr(
            "model_id",
            "epoch + 1 AS epoch_no",
            "train_loss",
            "val_loss",
            "epoch <=> state.best_epoch AS is_best",
            "epoch <=> state.stop_epoch AS is_stop",
        )
    )


def top_terms_by_weight(model_terms: DataFrame, top_n: int = 25) -> DataFrame:
    """Return each model's top terms by absolute weight. Each task applies the limit locally first."""
    ranked_df = model_terms.filter(is_finite("weight")).selectExpr(
        "model_id",
        "row_number() OVER (PARTITION BY model_id ORDER BY abs(weight) DESC, feature) AS place",
        "feature",
        "weight",
        "weight > 0 AS raises_pm2_5",
    )
    return ranked_df.filter(f"place <= {top_n}")


def _scan_epoch_chunk(
    losses_df: DataFrame,
    state_df: DataFrame,
    is_active: str,
    config: TrainingConfig,
    epochs_per_chunk: int,
) -> DataFrame:
    in_chunk = f"epoch - resume_at < {epochs_per_chunk}"
    chunks_df = aggregate(
        losses_df.join(state_df.filter(is_active), "model_id").filter(
            "epoch >= resume_at"
        ),
        ["model_id"],
        f"sort_array(collect_list(IF({in_chunk}, struct(epoch, val_loss), NULL))) AS leg",
        f"min(IF({in_chunk}, NULL, epoch)) AS resume_at",
    )
    loss_threshold = (
        f"coalesce(so_far.best_loss - {number(config.tolerance)}, double('inf'))"
    )
    update_expr = f"""CASE
        WHEN so_far.stop_epoch IS NOT NULL THEN so_far
        WHEN logged.val_loss < {loss_threshold}
        THEN struct(logged.val_loss AS best_loss, logged.epoch AS best_epoch,
                    0 AS waited, so_far.stop_epoch AS stop_epoch)
        ELSE struct(so_far.best_loss AS best_loss, so_far.best_epoch AS best_epoch,
                    so_far.waited + 1 AS waited,
                    IF(so_far.waited + 1 < {config.patience}, NULL, logged.epoch) AS stop_epoch)
        END"""
    return (
        state_df.drop("resume_at")
        .join(chunks_df, "model_id", "left")
        .selectExpr(
            "model_id",
            "resume_at",
            f"coalesce(aggregate(leg, state, (so_far, logged) -> {update_expr}), state) AS state",
        )
    )
