"""Streaming jobs under shuffled arrival, redelivery, failure and restart."""

from datetime import datetime
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hourline.operators import crowding, frames
from hourline.sources.model_store import load_model
from hourline.streaming.forecasts import AlertTracker, ErrorMonitor, ForecastVerifier
from hourline.streaming.landing import CurrentReadings, ResponseIngest
from hourline.streaming.models import LiveScorer, RidgeUpdater, stream_update_ridge
from hourline.streaming.readings import DailyAir, GapFiller
from tests import brute_force
from tests.support import (
    assert_frames_equal,
    at,
    build_landed_table,
    run_sql,
    run_sql_definition,
)

SHORT_PERIOD = 96


def write_input_file(job, table, name, rows):
    folder = Path(job.inbox(table))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, folder / f"{name}.parquet")


def feed_batches_with_failure(job, data_dir, monkeypatch):
    """Deliver random, overlapping thirds of the input. The second fails once after its writes."""
    (table,) = job.inputs
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    lots = np.random.default_rng(4).random(len(rows))
    apply = job.apply

    def apply_and_fail(arrivals, batch):
        apply(arrivals, batch)
        raise OSError("made-up loss of the cluster")

    for third in range(3):
        drawn = (third / 3 - 0.1 <= lots) & (lots < (third + 1) / 3)
        write_input_file(job, table, third, rows.filter(drawn))
        if third == 1:
            failure = pytest.raises(StreamingQueryException, match="made-up")
            with monkeypatch.context() as patch, failure:
                patch.setattr(job, "apply", apply_and_fail)
                job.catch_up()
        job.catch_up()


def build_lag_model(data_dir):
    memory = run_sql_definition("unfilled_memory_features", data_dir)
    lags = list(memory.filter(like="pm25_lag_"))
    examples = memory.dropna(subset=["pm2_5", *lags])
    mean, std = brute_force.statistics(examples[lags])
    model = pd.DataFrame(
        {"feature": lags, "weight": brute_force.fit_ridge(examples, lags).weights}
    )
    return model.assign(feature_mean=mean, feature_std=std, n_examples=len(examples))


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (ResponseIngest, "stream_ingest_responses"),
        (CurrentReadings, "stream_current_readings"),
        (GapFiller, "stream_fill_gaps"),
        (DailyAir, "stream_city_daily_air"),
        (AlertTracker, "stream_alert_changes"),
        (ErrorMonitor, "stream_error_monitor"),
    ],
)
def test_rough_delivery_changes_nothing(
    spark, awkward, tmp_path, monkeypatch, kind, definition
):
    job = kind(spark, str(tmp_path), period_hours=SHORT_PERIOD)
    feed_batches_with_failure(job, awkward, monkeypatch)
    assert_frames_equal(job.result(), run_sql_definition(definition, awkward))


def test_rough_delivery_gives_the_same_forecasts(spark, awkward, tmp_path, monkeypatch):
    job = LiveScorer(
        spark, load_model(spark, awkward), str(tmp_path), period_hours=SHORT_PERIOD
    )
    feed_batches_with_failure(job, awkward, monkeypatch)
    assert_frames_equal(
        job.result(), run_sql_definition("stream_score_saved_model", awkward)
    )


def test_rough_delivery_gives_the_same_model_unbroadcast(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    job = RidgeUpdater(spark, str(tmp_path), period_hours=SHORT_PERIOD)
    feed_batches_with_failure(job, awkward, monkeypatch)
    assert_frames_equal(job.result(), build_lag_model(awkward))
    assert sorted(run_sql("FROM saved_models", job.model_dir).model_id) == [1, 2]


def test_a_model_is_saved_after_each_batch_that_has_examples(spark, sample, tmp_path):
    expected = build_lag_model(sample)
    assert_frames_equal(stream_update_ridge(spark, sample, str(tmp_path)), expected)
    assert sorted(run_sql("FROM saved_models", f"{tmp_path}/model").model_id) == [1, 2]
    saved = load_model(spark, f"{tmp_path}/model")
    assert saved.terms == pytest.approx(dict(zip(expected.feature, expected.weight)))


def test_filled_hours_come_and_go_with_their_anchors(spark, tmp_path):
    job = GapFiller(spark, str(tmp_path), period_hours=24)

    def after(reading_id, hour, value):
        keys = {"reading_id": reading_id, "city": "a", "site_id": 1, "ts": at(hour)}
        rows = build_landed_table("observations", [keys | {"pm2_5": value}])
        write_input_file(job, "observations", reading_id, rows)
        job.catch_up()
        return [row.pm2_5 for row in job.result().orderBy("ts").collect()]

    assert after(1, 0, 0.0) == [0]
    assert after(2, 100, 100.0) == pytest.approx(list(range(101)))
    assert after(3, 50, 0.0) == pytest.approx([0] * 50 + list(range(0, 101, 2)))
    assert after(4, 100, None) == [0] * 51


def test_a_late_forecast_revises_changes_many_periods_later(spark, tmp_path):
    job = AlertTracker(spark, str(tmp_path), period_hours=24)

    def after(name, issues):
        series = {"forecaster": "f", "city": "a", "site_id": 1}
        rows = [
            series | {"forecast_id": n, "ts": at(h), "predicted": p}
            for n, h, p in issues
        ]
        write_input_file(job, "forecasts", name, build_landed_table("forecasts", rows))
        job.catch_up()
        return [
            (row.ts, row.previous_ts) for row in job.result().orderBy("ts").collect()
        ]

    issued = [(1, 0, 50.0), (2, 100, 60.0), (3, 200, 70.0), (4, 300, 5.0)]
    assert after("issued", issued) == [(at(0), None), (at(300), at(0))]
    assert after("reissued", [(5, 0, 1.0)]) == [(at(100), None), (at(300), at(100))]


def test_side_tables_hold_each_set_aside_row_once(spark, awkward, tmp_path):
    def twice(kind):
        job = kind(spark, f"{tmp_path}/{kind.__name__}")
        landed = spark.read.parquet(f"{awkward}/{job.inputs[0]}.parquet")
        for batch in range(2):
            job.apply(landed, batch)
        return job

    def readings(condition):
        return run_sql(
            f"SELECT DISTINCT reading_id FROM observations WHERE {condition}", awkward
        )

    whole_hour = "ts = date_trunc('hour', ts)"
    untimely = twice(CurrentReadings).untimely.read().select("reading_id")
    assert_frames_equal(untimely, readings(f"({whole_hour}) IS NOT TRUE"))
    too_late = twice(DailyAir).too_late.read().select("reading_id")
    assert_frames_equal(
        too_late, readings(f"{whole_hour} AND fetched_at > ts + INTERVAL 48 HOUR")
    )
    rejected = twice(ResponseIngest).rejected.read().select("response_id", "status")
    verdicts = run_sql_definition("validate_responses", awkward).query("status != 'ok'")
    assert_frames_equal(rejected, verdicts[rejected.columns])


def test_redelivering_everything_doubles_no_match(spark, awkward, tmp_path):
    job = ForecastVerifier(spark, str(tmp_path))
    job.backfill(awkward, deliveries=2)
    for table in job.inputs:
        write_input_file(
            job, table, "again", pq.read_table(f"{awkward}/{table}.parquet")
        )
    job.catch_up()
    assert_frames_equal(
        job.result(), run_sql_definition("stream_verify_forecasts", awkward)
    )


def test_a_file_weeks_late_loses_no_match_of_a_crowded_hour(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(crowding, "CROWDED_ROWS", 2)
    job = ForecastVerifier(spark, str(tmp_path))

    def rows(table, hour, ids):
        row = {"city": "a", "site_id": 1, "predicted": 40.0, "pm2_5": 50.0}
        row |= dict.fromkeys(("ts", "issued_at", "fetched_at"), at(hour))
        return build_landed_table(
            table, [row | {"forecast_id": n, "reading_id": n} for n in ids]
        )

    write_input_file(job, "forecasts", "early", rows("forecasts", 0, range(7)))
    for table in job.inputs:
        write_input_file(job, table, "later", rows(table, 900, [99]))
    job.catch_up()
    write_input_file(job, "observations", "delayed", rows("observations", 0, range(5)))
    job.catch_up()
    matched = sorted(match[:2] for match in job.result().collect())
    assert matched == [*product(range(7), range(5)), (99, 99)]


def test_another_backfill_takes_in_the_rows_landed_since(spark, awkward, tmp_path):
    rows = pq.read_table(f"{awkward}/observations.parquet")
    pq.write_table(rows[: len(rows) // 2], tmp_path / "observations.parquet")
    job = CurrentReadings(spark, f"{tmp_path}/out")
    job.backfill(str(tmp_path), deliveries=1)
    assert_frames_equal(
        job.backfill(awkward, deliveries=1),
        run_sql_definition("stream_current_readings", awkward),
    )


def test_arrivals_at_the_start_of_1970_are_not_taken_for_late(spark, tmp_path):
    job = ForecastVerifier(spark, str(tmp_path))
    zero = datetime(1970, 1, 1)
    row = {"city": "a", "site_id": 1, "ts": zero, "issued_at": zero, "fetched_at": zero}
    row |= {"forecast_id": 1, "reading_id": 2, "predicted": 40.0, "pm2_5": 5.0}
    for table in job.inputs:
        write_input_file(job, table, "only", build_landed_table(table, [row]))
    job.catch_up()
    assert [match.outcome for match in job.result().collect()] == ["false_alert"]
