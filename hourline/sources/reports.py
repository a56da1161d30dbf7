"""Human-readable reports: a CSV table and a plain-text summary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourline.functions.values import text
from hourline.operators.evaluation import AVERAGE_LABELS, CLASS_LABELS
from hourline.operators.frames import aggregate

_SEPARATOR_LINE = "=" * 60
_HEADLINE_METRICS = (
    ("RMSE (model)", "%.4f µg/m³", "rmse_model"),
    ("RMSE (baseline)", "%.4f µg/m³", "rmse_baseline"),
    ("RMSE improvement", "%.2f%%", "rmse_improvement"),
    ("R²", "%.4f", "r2"),
    ("MAE", "%.4f µg/m³", "mae"),
    ("F1 (unhealthy)", "%.4f", "f1_bad"),
    ("Recall (unhealthy)", "%.4f", "recall_bad"),
)


def write_csv_report(report: DataFrame, path: str, sort_columns: list[str]) -> None:
    """Write an aggregated table as UTF-8 CSV with a header, in a single file unless it is large."""
    rebalanced = report.hint("rebalance").sortWithinPartitions(*sort_columns)
    rebalanced.write.csv(
        path, mode="overwrite", header=True, encoding="UTF-8", escape='"'
    )


def format_summary(
    overall_metrics: DataFrame, class_metrics: DataFrame, threshold: float
) -> DataFrame:
    """Format each forecaster's headline metrics and classification report as a `summary` column."""
    class_line = f"format_string('%14s{'%11.2f' * 3}%11d', label, precision, recall, f1, support)"
    class_lines = ", ".join(
        f"max(IF(label = '{label}', {class_line}, NULL))"
        for label in (*CLASS_LABELS, *AVERAGE_LABELS)
    )
    class_reports = aggregate(
        class_metrics, ["forecaster"], f"array({class_lines}) AS class_lines"
    )
    header = " " * 14 + "".join(
        f"{name:>11}" for name in ("precision", "recall", "f1", "support")
    )
    lines = [
        text(_SEPARATOR_LINE),
        "format_string('PM2.5 forecasts by %s: %d hours', forecaster, n_samples)",
        text(_SEPARATOR_LINE),
        *(
            f"format_string({text(f'{title:<19}: {value_format}')}, {column})"
            for title, value_format, column in _HEADLINE_METRICS
        ),
        "''",
        text(f"Class report, unhealthy from {threshold} µg/m³"),
        text(header),
        "class_lines",
    ]
    return overall_metrics.join(class_reports, "forecaster").selectExpr(
        "forecaster", rf"concat_ws('\n', {', '.join(lines)}) AS summary"
    )


def write_summary(summaries: DataFrame, path: str) -> None:
    """Write the result of `format_summary` as UTF-8 text."""
    rebalanced = summaries.hint("rebalance").sortWithinPartitions("forecaster")
    rebalanced.select("summary").write.mode("overwrite").text(path)
