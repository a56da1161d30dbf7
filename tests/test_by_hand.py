"""Tests for evaluation and alert jobs against hand-computed results on a small synthetic log.

Forecaster `f` has four forecast/actual pairs at one site, with residuals -10, +10, +20 and 0:

    hour        0     1     2     3
    actual     40    50    20    10
    predicted  30    60    40    10
    outcome    FN    TP    FP    TN
"""

from datetime import date
from math import nan, sqrt

import pytest

from hourline.plans import alerts, evaluation
from tests.support import at, write_landed_table

EXPECTED_RMSE = sqrt(600 / 4)
# The persistence baseline predicts 40, 40, 50 and 20. The total sum of squares is 1,000.
BASELINE, R2 = sqrt(1100 / 4), 1 - 600 / 1000
MARCH_START = date(2023, 3, 1)
EXPECTED_METRICS_BY_HOUR = {
    0: (1, -10, 10, 10, 1),
    1: (1, 10, 10, 10, 0),
    2: (1, 20, 20, 20, 0),
    3: (1, 0, 0, 0, 0),
    None: (4, 5, 10, EXPECTED_RMSE, 1),
}

# Maps each job to its column types (after the forecaster column) and the expected rows for `f`.
CASES = {
    evaluation.evaluation_report: (
        "bigint" + " double" * 7,
        [
            (
                4,
                EXPECTED_RMSE,
                BASELINE,
                100 * (1 - EXPECTED_RMSE / BASELINE),
                R2,
                10,
                0.5,
                0.5,
            )
        ],
    ),
    evaluation.city_metrics: (
        "string" + " double" * 5 + " bigint double",
        [("a", EXPECTED_RMSE, R2, 10, 0.5, 0.5, 4, 50)],
    ),
    evaluation.classification_report: (
        "string double double double bigint bigint",
        [(label, 0.5, 0.5, 0.5, 2, 1) for label in ("Good/Moderate", "Unhealthy")]
        + [
            (label, 0.5, 0.5, 0.5, 4, 2)
            for label in ("accuracy", "macro avg", "weighted avg")
        ],
    ),
    evaluation.error_breakdown: (
        "string date int bigint double double double bigint",
        [
            (city, month, hour, *metrics)
            for city in ("a", None)
            for month in (MARCH_START, None)
            for hour, metrics in EXPECTED_METRICS_BY_HOUR.items()
        ],
    ),
    evaluation.compare_forecasters: (
        "string string bigint double double double bigint bigint bigint",
        [("g", "a", 2, 10, sqrt(500), 100 * (1 - 10 / sqrt(500)), 1, 0, 1)],
    ),
    evaluation.reverify_forecasts: (
        "string bigint bigint double double bigint bigint",
        [("a", 4, 2, sqrt(100 / 2), EXPECTED_RMSE, 1, 1)],
    ),
    alerts.alert_cutoff_curve: (
        "double bigint bigint bigint bigint double double",
        [
            (10, 2, 2, 0, 0, 1 / 2, 1),
            (30, 2, 1, 0, 1, 2 / 3, 1),
            (40, 1, 1, 1, 1, 1 / 2, 1 / 2),
            (60, 1, 0, 1, 2, 1, 1 / 2),
        ],
    ),
    alerts.alert_cutoff_for_recall: (
        "string bigint double bigint bigint bigint bigint",
        [("a", 2, 30, 2, 1, 1, 1)],
    ),
    alerts.episode_warnings: (
        "string bigint timestamp_ntz timestamp_ntz bigint double bigint bigint",
        [("a", 1, at(0), at(1), 2, 50, 1, 1)],
    ),
    alerts.bad_day_detection: (
        "string" + " bigint" * 5 + " double double",
        [("a", 1, 0, 0, 0, 1, 0, 35 - 30)],
    ),
    alerts.worst_missed_alerts: (
        "string int bigint timestamp_ntz double double double",
        [("a", 1, 1, at(0), 40, 30, 10)],
    ),
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    site = {"city": "a", "site_id": 1}
    superseded = [("f", 0, 40, 99), ("f", 4, 90, 1)]
    withdrawn = [("f", 4, 90, nan)]
    latest = [("f", 0, 40, 30), ("f", 1, 50, 60), ("f", 2, 20, 40), ("f", 3, 10, 10)]
    forecasts = [*superseded, *latest, *withdrawn, ("g", 0, 40, 70), ("g", 1, 50, 40)]
    forecast_rows = [
        site
        | {
            "forecast_id": n,
            "forecaster": forecaster,
            "ts": at(hour),
            "pm2_5": actual,
            "predicted": predicted,
        }
        for n, (forecaster, hour, actual, predicted) in enumerate(forecasts)
    ]
    write_landed_table(data_dir, "forecasts", forecast_rows * 2)
    corrected_readings = enumerate([(0, 40), (1, 50), (0, 30)])
    observation_rows = (
        site | {"reading_id": n, "ts": at(hour), "pm2_5": actual}
        for n, (hour, actual) in corrected_readings
    )
    write_landed_table(data_dir, "observations", observation_rows)
    return str(data_dir)


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_result(spark, tiny, job):
    expected_types, expected_rows = CASES[job]
    result_df = job(spark, tiny)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        *expected_types.split(),
    ]
    rows = (row[1:] for row in result_df.collect() if row[0] == "f")
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    for row, expected_row in zip(sorted_rows, expected_rows, strict=True):
        assert [pytest.approx(v) if isinstance(v, float) else v for v in row] == list(
            expected_row
        )
