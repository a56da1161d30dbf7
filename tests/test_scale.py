"""Tests for query plan scalability (shuffles, broadcasts, pushdown) and the shared workspace."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from hourline import workspace
from hourline.config import FeatureConfig
from hourline.operators import crowding, frames
from hourline.operators.evaluation import pairs_with_baseline
from hourline.operators.frames import LookupTable
from hourline.operators.scope import HourRanges
from hourline.plans import alerts, design, evaluation, features, ingest, scoring
from hourline.schema import TABLE_SCHEMAS, VARIABLES
from hourline.sources.tables import read_table
from hourline.streaming.landing import CurrentReadings
from tests.support import (
    assert_frames_equal,
    at,
    run_sql_definition,
    write_landed_table,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def unhinted(spark):
    """Return a session with auto-broadcast disabled, so only explicit broadcast hints apply."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffles_into(plan_of, monkeypatch):
    """Return a function that lists the shuffle count of each Parquet write under a directory."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path, **options):
        shuffle_counts.append(
            (path, plan_of(writer._df).count("Exchange hashpartitioning"))
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return lambda directory: [
        count for path, count in shuffle_counts if path.startswith(directory)
    ]


def make_reading(reading_id, hour, value, arrival):
    keys = {"reading_id": reading_id, "city": "a", "site_id": 1, "ts": at(hour)}
    return keys | dict.fromkeys(VARIABLES, value) | {"fetched_at": at(arrival)}


def test_build_features_uses_one_shuffle(spark, sample, plan_of):
    assert (
        plan_of(features.build_features(spark, sample)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        design.preprocess_design,
        alerts.alert_cutoff_curve,
        alerts.episode_warnings,
        evaluation.compare_forecasters,
        scoring.compare_saved_models,
    ],
)
def test_plan_avoids_single_partition_and_cross_joins(unhinted, sample, plan_of, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", plan_of(job(unhinted, sample))
    )


def test_filter_does_not_duplicate_json_parsing(spark, sample, plan_of):
    parsed_df = ingest.parse_responses(spark, sample)
    filtered_df = parsed_df.filter("pm2_5 > 3 AND hour(ts) = 5")
    assert (
        0
        < plan_of(parsed_df).count("from_json")
        == plan_of(filtered_df).count("from_json")
    )


def test_series_filter_and_feature_selection_are_pushed_down(spark, sample, plan_of):
    selected_features = ["sin_hour", "wind_u", "pm25_lag_2"]
    pruned_df = features.build_features(
        spark, sample, series="city = 'velmora'", wanted=selected_features
    )
    assert "EqualTo(city,velmora)" in plan_of(pruned_df) and "pressure" not in plan_of(
        pruned_df
    )
    assert_frames_equal(
        pruned_df,
        run_sql_definition("build_features", sample).query("city == 'velmora'")[
            pruned_df.columns
        ],
    )
    assert pruned_df.columns[4:] == selected_features


def test_design_matrix_reuses_materialized_features(spark, sample, plan_of):
    assert not re.search(
        "reading_id|InArrow", plan_of(design.preprocess_design(spark, sample))
    )


def test_replay_shuffles_readings_once_per_branch(
    unhinted, sample, tmp_path, shuffles_into
):
    scoring.replay_live_forecasts(unhinted, sample, str(tmp_path))
    # One shuffle each for the live and hindsight branches, plus one per side of the forecast join.
    assert shuffles_into(str(tmp_path)) == [4]


def test_persistence_baseline_uses_one_scan_and_one_shuffle(
    spark, awkward, plan_of, monkeypatch
):
    forecasts_df = read_table(spark, awkward, "forecasts")
    pairs_df = pairs_with_baseline(forecasts_df)
    assert (
        plan_of(pairs_df).count("FileScan") == plan_of(pairs_df).count("Exchange") == 1
    )
    monkeypatch.setattr(crowding, "CROWDED_ROWS", 10)
    assert_frames_equal(pairs_with_baseline(forecasts_df), pairs_df)


def test_scope_broadcast_size_accounts_for_spanned_periods(
    unhinted, plan_of, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 5)
    df = frames.create_local_dataframe(unhinted, [(at(0),)], "ts timestamp_ntz")
    scope = HourRanges.of(df, (), period_hours=24)
    assert "Broadcast" in plan_of(scope.keep(df))
    assert "Broadcast" not in plan_of(scope.widened(ahead=24 * 5).keep(df))


def test_scope_with_one_long_range_is_still_broadcast(unhinted, plan_of, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 6)
    schema = "site_id bigint, from_hour bigint, to_hour bigint"
    ranges_df = frames.create_local_dataframe(
        unhinted, [(1, 0, 95), (2, 0, 0), (3, 0, 0)], schema
    )
    df = frames.create_local_dataframe(
        unhinted, [(1, at(0))], "site_id bigint, ts timestamp_ntz"
    )
    assert "Broadcast" in plan_of(
        HourRanges.of_ranges(ranges_df, ["site_id"], 24).keep(df)
    )


def test_incremental_refresh_shuffles_only_required_readings(
    spark, tmp_path, shuffles_into, monkeypatch
):
    rows = [
        make_reading(hour, hour, 1.0 + hour % 17, arrival=hour) for hour in range(1201)
    ]
    # Both gaps straddle a boundary of the range that the correction at hour 600 reads or affects.
    for hour in (*range(401, 450), *range(750, 800)):
        rows[hour]["pm2_5"] = None
    out_of_range_reading = make_reading(2001, -5, 1.0, arrival=2000) | {"site_id": 2}
    write_landed_table(
        tmp_path,
        "observations",
        [*rows, make_reading(2000, 600, 90.0, 2000), out_of_range_reading],
    )
    dates = {"start_date": at(0).date(), "end_date": at(1200).date()}
    write_landed_table(tmp_path, "cities", [{"city": "a", "tz": "UTC"} | dates])
    input_ranges = []
    original_build = features.completed_features

    def record_range_and_build(readings, *args, **kwargs):
        input_ranges.append(tuple(readings.selectExpr("min(ts)", "max(ts)").first()))
        return original_build(readings, *args, **kwargs)

    monkeypatch.setattr(features, "completed_features", record_range_and_build)
    features.refresh_features(spark, str(tmp_path), str(tmp_path))
    table = features.open_feature_table(spark, str(tmp_path), FeatureConfig())
    assert_frames_equal(
        table.read(), run_sql_definition("build_features", str(tmp_path))
    )
    assert input_ranges == [(at(0), at(1200)), (at(400), at(800))]
    assert shuffles_into(table.path) == [1, 1]


def test_micro_batch_shuffles_ids_and_values_once_each(spark, tmp_path, shuffles_into):
    job = CurrentReadings(spark, str(tmp_path))

    def apply_batch(batch_id, reading_ids):
        rows = [
            make_reading(reading_id, 0, float(reading_id), arrival=reading_id)
            for reading_id in reading_ids
        ]
        job.apply(spark.createDataFrame(rows, TABLE_SCHEMAS["observations"]), batch_id)
        (latest,) = job.result().collect()
        return latest.reading_id, latest.pm2_5, latest.n_versions

    assert apply_batch(0, [5, 5, 5, 3]) == (5, 5, 2)
    assert (shuffles_into(job.current.path), shuffles_into(job.seen.path)) == ([2], [0])
    assert apply_batch(1, [5, 3, 1, 1]) == (5, 5, 3)
    assert apply_batch(2, [5, 1]) == (5, 5, 3)
    assert spark.read.parquet(job.current.path).filter("batch = 2").isEmpty()
    assert apply_batch(3, [3, 9]) == (9, 9, 4)


def test_scans_prune_unused_columns(spark, sample, plan_of):
    assert "ozone" not in plan_of(features.unfilled_memory_features(spark, sample))


@pytest.mark.parametrize(
    "job", [scoring.top_feature_weights, alerts.worst_missed_alerts]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan_of, job):
    assert re.search("WindowGroupLimit.*Partial", plan_of(job(spark, sample)))


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(5, True), (6, False)])
def test_lookup_table_is_broadcast_only_if_small(
    unhinted, plan_of, monkeypatch, n_rows, is_broadcast
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 5)
    joined_df = unhinted.range(100).join(
        LookupTable.of(unhinted.range(n_rows)).joinable(), "id"
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == n_rows


def test_staged_files_remain_in_checkpoint_dir_until_released(spark):
    def create_staged_file():
        return Path(
            workspace.materialize(spark.range(3))
            .inputFiles()[0]
            .removeprefix("file://")
        )

    retained_file = create_staged_file()
    with workspace.releasing_stages(spark):
        scoped_files = workspace.run_concurrently(
            spark, create_staged_file, create_staged_file
        )
        assert all(file.exists() for file in scoped_files)
    assert retained_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert retained_file.exists() and not any(file.exists() for file in scoped_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
