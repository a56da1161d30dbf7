"""Compute the source tables for the diagnostic figures. This module does no plotting."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hourline.config import DEFAULT_CONFIG, Config
from hourline.functions.metrics import approx_quantiles
from hourline.operators import residuals, trend
from hourline.operators.evaluation import (
    RESIDUAL,
    metrics_by_city,
    aggregate_error_stats,
)
from hourline.operators.frames import LookupTable, aggregate, create_local_dataframe
from hourline.operators.model_logs import apply_early_stopping, top_terms_by_weight
from hourline.plans.evaluation import read_forecast_pairs
from hourline.sources.tables import read_table
from hourline.workspace import (
    run_concurrently,
    resolve_output_folder,
    materialize,
    write_table,
)

FIGURES_DIR = "figures"


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the centre, spread, skewness and tails of each forecaster's residuals."""
    return residuals.summarise_residuals(
        residuals.compute_residual_stats(read_forecast_pairs(spark, data_dir))
    )


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Compute a density histogram of each forecaster's residuals."""
    return residuals.compute_histogram(*_read_pairs_and_stats(spark, data_dir), bins)


def residual_density_curves(
    spark: SparkSession, data_dir: str, kernel_reach: float = residuals.KERNEL_RADIUS
) -> DataFrame:
    """Compute the residuals' kernel density estimate and fitted normal curve to check normality."""
    return residuals.density_curves(
        *_read_pairs_and_stats(spark, data_dir), kernel_reach=kernel_reach
    )


def actual_predicted_hexbin(
    spark: SparkSession, data_dir: str, grid_size: int = 60
) -> DataFrame:
    """Bin actual vs. predicted values into hexagons to show bias without plotting every point."""
    return residuals.hexbin(*_read_pairs_and_stats(spark, data_dir), grid_size)


def forecast_tail_alert_zone(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    hours: int = 720,
) -> DataFrame:
    """Return the last `hours` hours of actual and predicted values per series, with the alert zone."""
    pairs_df = materialize(read_forecast_pairs(spark, data_dir))
    return residuals.series_tail_with_alert_zone(pairs_df, config.threshold, hours)


def forecast_tail_all_series(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG, rows: int = 720
) -> DataFrame:
    """Return the last `rows` actual and predicted values across all series, with the alert zone."""
    return residuals.global_tail_with_alert_zone(
        read_forecast_pairs(spark, data_dir), config.threshold, rows
    )


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOWESS trend of residuals against predictions to show bias at low or high forecasts."""
    return trend.fit_lowess_trend(materialize(read_forecast_pairs(spark, data_dir)))


def residual_trend_robust(
    spark: SparkSession, data_dir: str, iterations: int = 3
) -> DataFrame:
    """Fit a robust LOWESS residual trend, downweighting outliers such as pollution spikes."""
    return trend.fit_lowess_trend(
        materialize(read_forecast_pairs(spark, data_dir)), iterations
    ).drop("bandwidth")


def residual_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 5000
) -> DataFrame:
    """Return a deterministic uniform sample of each forecaster's residuals, small enough to plot."""
    return residuals.scatter_sample(*_read_pairs_and_stats(spark, data_dir), size)


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error bands as approximate residual quantiles per 10 µg/m³ prediction bin."""
    # `floor` returns a 64-bit integer, and doubles that would overflow it are already whole numbers.
    bin_index = (
        "IF(abs(predicted) < 1e18, double(floor(predicted / 10)), predicted / 10)"
    )
    return aggregate(
        read_forecast_pairs(spark, data_dir),
        ["forecaster", f"10 * {bin_index} AS level_low"],
        "count(*) AS n_samples",
        *approx_quantiles(RESIDUAL, (5, 50, 95)),
    )


def figure_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the nine source tables for the seven figures and return each table's row count."""
    return write_figure_tables(
        materialize(read_forecast_pairs(spark, data_dir)),
        read_table(spark, data_dir, "epoch_losses"),
        read_table(spark, data_dir, "model_terms"),
        config,
        resolve_output_folder(spark, out_dir),
    )


def write_figure_tables(
    pairs_df: DataFrame,
    epoch_losses: DataFrame,
    model_terms: DataFrame,
    config: Config,
    out_dir: str,
) -> DataFrame:
    """Write the figure tables concurrently. Materialize `pairs_df` first, as it is read several times."""
    spark = pairs_df.sparkSession
    threshold = config.threshold
    residual_stats = LookupTable.of(residuals.compute_residual_stats(pairs_df))
    table_specs = {
        "learning_curves": (
            1,
            lambda: apply_early_stopping(epoch_losses, config.training),
        ),
        "residual_histogram": (
            2,
            lambda: residuals.compute_histogram(pairs_df, residual_stats),
        ),
        "residual_density_curves": (
            2,
            lambda: residuals.density_curves(pairs_df, residual_stats),
        ),
        "actual_predicted_hexbin": (
            3,
            lambda: residuals.hexbin(pairs_df, residual_stats),
        ),
        "residual_summary": (
            3,
            lambda: residuals.summarise_residuals(residual_stats.rows),
        ),
        "top_feature_weights": (4, lambda: top_terms_by_weight(model_terms)),
        "forecast_tail_alert_zone": (
            5,
            lambda: residuals.series_tail_with_alert_zone(pairs_df, threshold),
        ),
        "residual_trend": (6, lambda: trend.fit_lowess_trend(pairs_df)),
        "city_metrics": (
            7,
            lambda: metrics_by_city(aggregate_error_stats(pairs_df, threshold)),
        ),
    }

    def write_and_count(
        name: str, figure: int, build_df: Callable[[], DataFrame]
    ) -> tuple[str, int, int]:
        return (
            name,
            figure,
            write_table(build_df(), f"{out_dir}/{FIGURES_DIR}/{name}").count(),
        )

    results = run_concurrently(
        spark,
        *(partial(write_and_count, name, *spec) for name, spec in table_specs.items()),
    )
    return create_local_dataframe(
        spark, results, "table_name string, figure int, n_rows bigint"
    )


def _read_pairs_and_stats(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, LookupTable]:
    pairs_df = materialize(read_forecast_pairs(spark, data_dir))
    return pairs_df, LookupTable.of(residuals.compute_residual_stats(pairs_df))
