"""End-to-end pipeline: ingest, features, design matrix, training, evaluation and figure tables."""

from __future__ import annotations

import logging
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config
from hourline.models.linear import LinearModel
from hourline.operators.design import Design
from hourline.operators.evaluation import (
    metrics_by_city,
    overall_metrics,
    aggregate_error_stats,
    with_persistence_baseline,
)
from hourline.operators.frames import aggregate, create_local_dataframe
from hourline.plans.cache import CACHE_DIR, load_folder, load_lines
from hourline.plans.diagnostics import write_figure_tables
from hourline.plans.evaluation import write_reports
from hourline.plans.ingest import REJECTED_TABLE, ingest, is_ingested, read_responses
from hourline.plans.training import MODEL_DIR, train_in_batches
from hourline.schema import (
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    SERIES_HOUR_SCHEMA,
    TARGET,
    double_columns_ddl,
)
from hourline.sources.csv_cache import read_cache
from hourline.sources.model_store import build_model_tables, save_model
from hourline.sources.tables import read_calendar, read_table
from hourline.workspace import run_concurrently, resolve_output_folder, write_table

TEST_FORECASTS_TABLE = "test_forecasts"

_FORECASTER_EXPR = "'ridge' AS forecaster"
_RESULT_COLUMNS = (TARGET, "baseline", "predicted")
_COUNT_COLUMNS = ("n_files", "n_rejected", "n_hours", "n_train", "n_val", "n_test")
_METRIC_COLUMNS = (
    "rmse_model",
    "rmse_baseline",
    "rmse_improvement",
    "r2",
    "mae",
    "f1_bad",
    "recall_bad",
)

log = logging.getLogger(__name__)


def forecast_run_from_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline on raw responses with default settings and return the test forecasts."""
    return run_forecast(spark, data_dir, resolve_output_folder(spark, out_dir))


def forecast_run_from_cache(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha: float = 0.5,
    learning_rate: float = 0.005,
) -> DataFrame:
    """Rerun from cached files with a lower alpha and learning rate; return test metrics per city."""
    out_dir = resolve_output_folder(spark, out_dir)
    forecasts = run_forecast(
        spark,
        data_dir,
        out_dir,
        skip_fetch=True,
        alpha=alpha,
        learning_rate=learning_rate,
    )
    predictions = forecasts.selectExpr(_FORECASTER_EXPR, "*")
    return metrics_by_city(
        aggregate_error_stats(predictions, DEFAULT_CONFIG.threshold)
    ).select(
        "city", "n_samples", "pct_bad", "rmse", "r2", "mae", "f1_bad", "recall_bad"
    )


def summarise_folder_run(
    spark: SparkSession,
    data_dir: str,
    responses_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the pipeline on a folder of response files; return one row of counts and test metrics."""
    out_dir = resolve_output_folder(spark, out_dir)
    calendar = read_calendar(spark, data_dir)
    validated = ingest(
        read_responses(spark, data_dir, responses_dir), calendar, out_dir
    )
    hourly = read_cache(spark, f"{out_dir}/{CACHE_DIR}")
    design = Design.of_hourly(hourly, config, calendar.blocks)
    predictions = _train_and_report(design, config, out_dir).selectExpr(
        _FORECASTER_EXPR, "*"
    )
    *counts, scores = run_concurrently(
        spark,
        validated.count,
        spark.read.parquet(f"{out_dir}/{REJECTED_TABLE}").count,
        hourly.count,
        overall_metrics(aggregate_error_stats(predictions, config.threshold))
        .select(*_METRIC_COLUMNS)
        .first,
    )
    split_bounds = (0, *design.timeline.positions, design.timeline.n_rows)
    split_sizes = (end - start for start, end in pairwise(split_bounds))
    row = (*counts, *split_sizes, *(scores or [None] * len(_METRIC_COLUMNS)))
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return create_local_dataframe(
        spark, [row], f"{counts_ddl}, {double_columns_ddl(_METRIC_COLUMNS)}"
    )


def run_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    config: Config = DEFAULT_CONFIG,
    *,
    alpha: float | None = None,
    learning_rate: float | None = None,
    skip_fetch: bool = False,
    refetch: bool = False,
    cache_dir: str | None = None,
    requested: DataFrame | None = None,
    cities: DataFrame | None = None,
    responses_dir: str | None = None,
) -> DataFrame:
    """Train a model, forecast the test period, and save the model, reports and figure tables.

    By default, raw responses are read from `responses_dir` (or from the table if it is unset) and
    ingested into a cache in `out_dir`. If that cache is already complete, for example after an
    interrupted run, the responses are not read unless `refetch` is set.

    With `skip_fetch`, series are loaded from an existing cache: `cache_dir` if given, otherwise the
    `cache_lines` table. `requested` filters the series to load. Every requested series and every
    city in `cities` must have a cache file.
    """
    config = config.override(alpha, learning_rate)
    if not skip_fetch:
        design = _design_from_responses(
            spark, data_dir, responses_dir, out_dir, config, refetch
        )
    elif cache_dir:
        design = Design.of_hourly(
            load_folder(spark, cache_dir, out_dir, requested, cities), config
        )
    else:
        lines = read_table(spark, data_dir, "cache_lines")
        design = Design.of_hourly(load_lines(lines, out_dir, requested, cities), config)
    return _train_and_report(design, config, out_dir)


def _train_and_report(design: Design, config: Config, out_dir: str) -> DataFrame:
    spark = design.rows.sparkSession
    log.info(
        "%d complete rows, cut at %s", design.timeline.n_rows, design.timeline.positions
    )

    training_result = train_in_batches(design, config.training)
    if training_result is None:
        log.warning("No row is left to train on")
        return create_local_dataframe(
            spark, [], f"{SERIES_HOUR_SCHEMA}, {double_columns_ddl(_RESULT_COLUMNS)}"
        )
    model, history = training_result
    log.info(
        "Trained for %d epochs; the best was %d",
        len(history.losses),
        history.best_epoch,
    )

    model, predictions = run_concurrently(
        spark,
        lambda: save_model(spark, model, f"{out_dir}/{MODEL_DIR}", history),
        lambda: write_table(
            _forecast_test_split(design, model), f"{out_dir}/{TEST_FORECASTS_TABLE}"
        ),
    )
    tables = build_model_tables(spark, model, history)
    losses = tables["epoch_losses"]
    terms = tables["model_terms"]
    run_concurrently(
        spark,
        lambda: write_reports(predictions, config.threshold, out_dir),
        lambda: write_figure_tables(predictions, losses, terms, config, out_dir),
    )
    log.info("Model, forecasts, reports and figure tables are in %s", out_dir)
    return predictions.drop("forecaster")


def _design_from_responses(
    spark: SparkSession,
    data_dir: str,
    responses_dir: str | None,
    out_dir: str,
    config: Config,
    refetch: bool,
) -> Design:
    calendar = read_calendar(spark, data_dir)
    cache_path = f"{out_dir}/{CACHE_DIR}"
    if refetch or not is_ingested(spark, out_dir):
        ingest(read_responses(spark, data_dir, responses_dir), calendar, out_dir)
    else:
        log.info("Resuming from the cache in %s", cache_path)
    return Design.of_hourly(read_cache(spark, cache_path), config, calendar.blocks)


def _forecast_test_split(design: Design, model: LinearModel) -> DataFrame:
    """Return the test rows with the model prediction and the persistence baseline.

    The baseline is seeded with each series' last training row.
    """
    last_row_exprs = ("max(ts) AS ts", f"max_by({TARGET}, ts) AS {TARGET}")
    last_train_rows = aggregate(design.train_rows(), SERIES_KEYS, *last_row_exprs)
    scored = design.rows.filter(f"NOT {design.timeline.before(1)}").selectExpr(
        _FORECASTER_EXPR,
        *SERIES_HOUR_KEYS,
        TARGET,
        f"{model.prediction()} AS predicted",
    )
    seeded = scored.unionByName(last_train_rows, allowMissingColumns=True)
    with_baseline = with_persistence_baseline(seeded, SERIES_KEYS, design.blocks)
    return with_baseline.filter("forecaster IS NOT NULL").select(
        "forecaster", *SERIES_HOUR_KEYS, *_RESULT_COLUMNS
    )
