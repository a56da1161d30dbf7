"""Tests for persisted job output: caches, quarantine tables, reports and keyed tables."""

import json
import shutil
from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from hourline.config import Config, FeatureConfig
from hourline.operators.calendar import Calendar
from hourline.operators.evaluation import metrics_by_city, aggregate_error_stats
from hourline.operators.frames import create_local_dataframe
from hourline.operators.scope import HourRanges
from hourline.operators.versions import hourly_readings
from hourline.plans import cache, evaluation, features, ingest, series
from hourline.schema import (
    SERIES_KEYS,
    SERIES_HOUR_KEYS,
    SERIES_HOUR_SCHEMA,
    SERIES_SCHEMA,
    VARIABLES,
    double_columns_ddl,
)
from hourline.sources import keyed_table, whole_files
from hourline.sources.csv_cache import (
    CacheMissError,
    read_cache,
    read_cache_lines,
    write_cache,
)
from hourline.sources.keyed_table import KeyedTable
from hourline.sources.responses import (
    check_responses,
    read_response_files,
    explode_responses,
)
from hourline.sources.tables import read_calendar, read_table
from tests.support import (
    assert_frames_equal,
    at,
    run_sql,
    run_sql_definition,
    write_landed_table,
)

HOURLY_SCHEMA = f"{SERIES_HOUR_SCHEMA}, {double_columns_ddl(VARIABLES)}"


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def make_hourly_df(spark, city, site_id, values):
    rows = [
        (city, site_id, at(260 + n), *[value] * 14) for n, value in enumerate(values)
    ]
    return create_local_dataframe(spark, reversed(rows), HOURLY_SCHEMA).coalesce(1)


def make_response(hour):
    """Build a synthetic single-hour response whose ID and PM10 value both equal `hour`."""
    body = json.dumps(
        {"hourly": {"time": [f"{at(hour):%Y-%m-%dT%H:%M}"], "pm10": [hour]}}
    )
    return {"response_id": hour, "feed": "air", "http_status": 200, "body": body}


def test_reads_responses_from_partitioned_directory(spark, tmp_path):
    partition_dir = tmp_path / "city=007" / "site_id=4" / "feed=air"
    partition_dir.mkdir(parents=True)
    # Synthetic responses; all but the first are deliberately malformed or misnamed.
    (partition_dir / "12.json").write_text(
        '{"hourly": {\n"time": ["2023-03-01T05:00"],\n"pm10": [7]}}'
    )
    (partition_dir / "13.json").write_text('{"hourly": {')
    (partition_dir / "14.json").write_text(
        '{"hourly":{"time":[]}},{"end_of_body":""}]} junk'
    )
    (partition_dir / "15.json").touch()
    (partition_dir / "retry 2%.json").write_text('{"hourly": {"time": []}}')
    validated_df = check_responses(read_response_files(spark, str(tmp_path)))
    statuses = {
        Path(path).stem: status
        for path, status in validated_df["path", "status"].collect()
    }
    malformed = dict.fromkeys(("13", "14", "15"), "bad_json")
    assert statuses == {"12": "ok", "retry 2%": "stray"} | malformed
    (row,) = explode_responses(validated_df).collect()
    assert (row.city, row.site_id, row.ts, row.pm10, row.ozone) == (
        "007",
        4,
        at(5),
        7,
        None,
    )


def test_landing_files_are_listed_on_executors_and_batched_per_task(spark, tmp_path):
    for response_id in range(600):
        partition_dir = (
            tmp_path
            / f"city=c{response_id % 3}"
            / f"site_id={response_id % 7}"
            / "feed=air"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{response_id}.json").write_text(
            make_response(response_id)["body"]
        )
    responses_df = read_response_files(spark, str(tmp_path))
    assert not [file for file in responses_df.inputFiles() if file.endswith(".json")]
    assert responses_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    actual = sorted(responses_df["response_id", "body"].collect())
    assert actual == [
        (response_id, make_response(response_id)["body"]) for response_id in range(600)
    ]


def test_distributed_file_listing_matches_spark_reader(spark, tmp_path):
    input_dir = tmp_path / "in é+%20"
    # Contents are synthetic and do not match the format implied by the file name.
    visible_files = {
        "a/b/c/d/e/deep": b"1",
        "_key=1/x %2F+é": b"\xff",
        "empty": b"",
        "a/not.gz": b"2",
    }
    visible_files["large"] = b"3" * whole_files.BATCH_BYTES
    hidden_files = (
        "_marker",
        ".hidden",
        "a/_drafts/x",
        "a/b/c/d/.old/x",
        "a/x._COPYING_",
    )
    for name, content in (visible_files | dict.fromkeys(hidden_files, b"4")).items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)
    directory_rows, glob_rows = (
        sorted(whole_files.read_whole_files(spark, location).collect())
        for location in (f"{input_dir}/", f"{tmp_path}/in*")
    )
    assert directory_rows == glob_rows
    assert {
        str(Path(row.path).relative_to(input_dir)): row.content
        for row in directory_rows
    } == visible_files


@pytest.mark.parametrize("job", [ingest.validate_responses, ingest.ingest_responses])
def test_rejected_responses_are_quarantined_with_their_body(
    spark, awkward, tmp_path, job
):
    job(spark, awkward, str(tmp_path))
    rejections = run_sql_definition("validate_responses", awkward).query(
        "status != 'ok'"
    )
    expected = run_sql("FROM api_responses", awkward).merge(rejections)
    quarantined_df = spark.read.parquet(f"{tmp_path}/rejected_responses")
    assert_frames_equal(quarantined_df, expected[quarantined_df.columns])


def test_readings_with_invalid_timestamps_are_quarantined(spark, awkward, tmp_path):
    series.series_quality_report(spark, awkward, str(tmp_path))
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/untimely_readings").groupBy("reason").count()
    )
    report = run_sql_definition("series_quality_report", awkward)
    expected = {"no_time": report.n_no_time.sum(), "off_hour": report.n_off_hour.sum()}
    assert dict(reason_counts_df.collect()) == expected


def test_cache_files_have_header_utc_offsets_and_sorted_rows(spark, awkward, tmp_path):
    df = make_hourly_df(spark, "Zeta", 1, [1.5] * 7 + [None])
    write_cache(df, read_calendar(spark, awkward), str(tmp_path))
    (file,) = tmp_path.glob("city_key=Zeta/site_id=1/*.csv")
    header, first, *_, last = file.read_text().splitlines()
    assert header == ",".join(["timestamp", *VARIABLES, "city"])
    assert first == "2023-03-11 20:00:00-06:00" + ",1.5" * 14 + ",Zeta"
    assert last == "2023-03-12 03:00:00-05:00" + "," * 14 + ",Zeta"


@pytest.mark.parametrize("city", ["", "a,b", "0042", "50% = é/\\"])
def test_cache_round_trips_edge_case_doubles_and_city_names(
    spark, awkward, tmp_path, city
):
    df = make_hourly_df(
        spark, city, -3, [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 2e23, None]
    )
    write_cache(df, read_calendar(spark, awkward), str(tmp_path))
    assert_frames_equal(read_cache(spark, str(tmp_path)), df, tolerance=0)


def test_overwriting_a_series_preserves_other_partitions(spark, awkward, tmp_path):
    calendar = read_calendar(spark, awkward)
    cache_dir = str(tmp_path)
    unchanged_df = make_hourly_df(spark, "Zeta", 1, [1.0])
    replacement_df = make_hourly_df(spark, "Zeta", 2, [3.0])
    write_cache(
        unchanged_df.union(make_hourly_df(spark, "Zeta", 2, [2.0, 2.0])),
        calendar,
        cache_dir,
    )
    write_cache(replacement_df, calendar, cache_dir)
    assert_frames_equal(
        read_cache(spark, cache_dir), unchanged_df.union(replacement_df)
    )


def test_ingest_rerun_overwrites_cache_with_loadable_files(
    spark, sample, awkward, tmp_path
):
    for data_dir in (sample, awkward):
        ingest.ingest_responses(spark, data_dir, str(tmp_path))
    loaded_df = cache.load_lines(
        read_cache_lines(spark, f"{tmp_path}/cache"), str(tmp_path)
    )
    assert_frames_equal(loaded_df, run_sql_definition("ingest_responses", awkward))


def test_deduplication_keeps_last_line_across_file_splits(spark, tmp_path):
    partition_dir = tmp_path / "cache" / "city_key=a" / "site_id=1"
    partition_dir.mkdir(parents=True)
    lines = [f"{at(n % 5)}+00:00{f',{n}' * 14},a" for n in range(400)]
    # The first line is deliberately malformed.
    (partition_dir / "series.csv").write_text("\n".join(["garbage", *lines]))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    loaded_df = cache.load_lines(
        read_cache_lines(small_split_session, f"{tmp_path}/cache"), str(tmp_path)
    )
    assert sorted(row.pm2_5 for row in loaded_df.collect()) == [395, 396, 397, 398, 399]
    (quarantined_row,) = spark.read.parquet(f"{tmp_path}/bad_lines").collect()
    assert quarantined_row.csv_line == "garbage"


def test_requested_series_must_be_in_the_cache(spark, awkward):
    cached_keys_df = create_local_dataframe(spark, [("latecomer", 4)], SERIES_SCHEMA)
    loaded_df = cache.load_cached_series(spark, awkward, requested=cached_keys_df)
    assert_frames_equal(loaded_df.select(*SERIES_KEYS).distinct(), cached_keys_df)
    missing_keys_df = create_local_dataframe(spark, [("latecomer", 404)], SERIES_SCHEMA)
    with pytest.raises(CacheMissError, match="1 series.*latecomer/404"):
        cache.load_cached_series(
            spark, awkward, requested=cached_keys_df.union(missing_keys_df)
        )


def test_resumed_ingest_matches_uninterrupted_ingest(spark, awkward, tmp_path):
    summary_df = ingest.resume_ingest(spark, awkward, str(tmp_path))
    expected = run_sql_definition("ingest_responses", awkward)
    assert_frames_equal(read_cache(spark, f"{tmp_path}/cache"), expected)
    row_counts = expected.groupby(list(SERIES_KEYS)).size().reset_index(name="n_rows")
    assert_frames_equal(summary_df.select(*SERIES_KEYS, "n_rows"), row_counts)
    assert {row.finished_in_run for row in summary_df.collect()} == {1, 2}

    mtimes_before = get_file_mtimes(tmp_path)
    responses_df = ingest.read_responses(spark, awkward)
    assert (
        ingest.ingest_pending_series(
            responses_df, read_calendar(spark, awkward), str(tmp_path)
        )
        == 0
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_ingest_retry_rewrites_only_partially_written_series(
    spark, awkward, tmp_path, monkeypatch
):
    args = (
        ingest.read_responses(spark, awkward),
        read_calendar(spark, awkward),
        str(tmp_path),
    )
    ingest.ingest_pending_series(*args, waves=2, stop_after=1)
    completed_mtimes = get_file_mtimes(tmp_path / "cache")

    def write_half_and_fail(rows, calendar, folder):
        write_cache(rows.where("hour(ts) < 12"), calendar, folder)
        raise OSError("made-up loss of storage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ingest, "write_cache", write_half_and_fail)
        ingest.ingest_pending_series(*args, waves=1)
    ingest.ingest_pending_series(*args, waves=1)
    assert_frames_equal(
        read_cache(spark, f"{tmp_path}/cache"),
        run_sql_definition("ingest_responses", awkward),
    )
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path / "cache").items()


def test_merging_duplicate_responses_writes_no_rows(spark, awkward, tmp_path):
    ingest.upsert_responses(spark, awkward, str(tmp_path))
    table = ingest.open_readings_table(spark, str(tmp_path))
    validated_df = check_responses(ingest.read_responses(spark, awkward))
    for batch_id in (1, table.next_batch()):
        ingest.merge_responses(table, validated_df, batch_id)
    assert spark.read.parquet(table.path).where("batch = 2").isEmpty()
    assert_frames_equal(table.read(), run_sql_definition("upsert_responses", awkward))


def test_upsert_preserves_previously_inserted_rows(spark, tmp_path):
    keys = {"city": "a", "site_id": 1}
    write_landed_table(
        tmp_path, "observations", [keys | {"reading_id": 1, "ts": at(0), "pm10": 0.0}]
    )
    for hour in (1, 2):
        write_landed_table(tmp_path, "api_responses", [keys | make_response(hour)])
        merged_df = ingest.upsert_responses(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(row.pm10 for row in merged_df.collect()) == [0, 1, 2]


def test_failed_series_is_cached_after_a_successful_response(spark, awkward, tmp_path):
    keys = {"city": "one_day", "site_id": 1}
    out_dir = f"{tmp_path}/out"
    failed_response = keys | make_response(1) | {"http_status": 503}
    for response_rows in (
        [failed_response],
        [failed_response, keys | make_response(72)],
    ):
        write_landed_table(tmp_path, "api_responses", response_rows)
        responses_df = ingest.read_responses(spark, str(tmp_path))
        assert (
            ingest.ingest_pending_series(
                responses_df, read_calendar(spark, awkward), out_dir, 1
            )
            == 1
        )
    assert [row.pm10 for row in read_cache(spark, f"{out_dir}/cache").collect()] == [72]


def test_flat_cache_import_reports_invalid_and_missing_data(spark, tmp_path):
    def make_csv_line(hour, city):
        return f"{at(hour)}+00:00{f',{hour}' * 14},{city}\n"

    # Synthetic files; the first is deliberately corrupted.
    flat_dir = tmp_path / "flat"
    flat_dir.mkdir()
    (flat_dir / "a%2Fb_-7_raw.csv").write_text(
        f"timestamp,x\n{make_csv_line(1, 'a/b')}cut\roff\n"
    )
    (flat_dir / "ho_chi_raw.csv").write_text(
        make_csv_line(2, "ho_chi") + make_csv_line(4, "ho_chi")
    )
    (flat_dir / "bare_3_raw.csv").touch()
    (flat_dir / "notes.txt").write_text("no series")
    cities_df = create_local_dataframe(spark, zip(["bare", "x", "y"]), "city string")
    summary_df = cache.import_flat_folder(
        spark, str(flat_dir), cities_df, str(tmp_path)
    )
    assert sorted(map(tuple, summary_df.collect())) == [
        ("a/b", 1, False, 1, 1, 0, at(1), at(1), 1),
        ("bare", 1, False, 0, 0, 0, None, None, None),
        ("ho_chi", 1, False, 0, 2, 0, at(2), at(4), 3),
        *((city, 0, True, 0, 0, 0, None, None, None) for city in "xy"),
    ]
    for table_name, file_name in (
        ("bad_lines", "a%2Fb_-7_raw.csv"),
        ("stray_files", "notes.txt"),
    ):
        assert pd.read_parquet(tmp_path / table_name).path.tolist() == [
            str(flat_dir / file_name)
        ]
    with pytest.raises(CacheMissError, match="2 cities.*: x, y"):
        cache.load_folder(spark, str(flat_dir), str(tmp_path), cities=cities_df)


def test_incremental_feature_refresh_matches_full_rebuild(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(features, "KeyedTable", partial(KeyedTable, period_hours=48))
    readings_df = run_sql("FROM observations WHERE fetched_at < '2023-03-11'", awkward)
    write_landed_table(
        tmp_path, "observations", readings_df.replace({pd.NaT: None}).to_dict("records")
    )
    shutil.copy(f"{awkward}/cities.parquet", tmp_path)
    features.refresh_features(spark, str(tmp_path), str(tmp_path))
    features.refresh_features(spark, awkward, str(tmp_path))
    table = features.open_feature_table(spark, str(tmp_path), FeatureConfig())
    assert_frames_equal(table.read(), run_sql_definition("build_features", awkward))

    readings_df = hourly_readings(read_table(spark, awkward, "observations"))
    calendar = Calendar.of(read_table(spark, awkward, "cities"), block_hours=96)
    redelivered_df = readings_df.where("day(ts) = 5")
    assert features.update_feature_table(
        table, readings_df, redelivered_df, calendar, FeatureConfig(), 3
    ).isEmpty()


def test_city_and_summary_reports_use_configured_threshold(spark, sample, tmp_path):
    overall_df = evaluation.evaluation_report(
        spark, sample, str(tmp_path), Config(threshold=20.0)
    )
    (metrics_path,) = tmp_path.glob("reports/city_metrics/*.csv")
    error_stats_df = aggregate_error_stats(
        evaluation.read_forecast_pairs(spark, sample), threshold=20.0
    )
    assert_frames_equal(pd.read_csv(metrics_path), metrics_by_city(error_stats_df))

    (summary_path,) = tmp_path.glob("reports/summary/*.txt")
    text = summary_path.read_text(encoding="utf-8")
    for row in overall_df.collect():
        assert f"RMSE (model)       : {row.rmse_model:.4f} µg/m³" in text
        assert f"RMSE improvement   : {row.rmse_improvement:.2f}%" in text
        assert f"F1 (unhealthy)     : {row.f1_bad:.4f}" in text
    assert (
        text.count("unhealthy from 20.0")
        == text.count("weighted avg")
        == overall_df.count()
    )


@pytest.fixture
def table(spark, tmp_path):
    schema = f"{SERIES_HOUR_SCHEMA}, value double"
    return KeyedTable(
        spark, str(tmp_path), schema, SERIES_HOUR_KEYS, period_hours=24, fold_after=2
    )


def make_table_rows(table, values_by_hour):
    return create_local_dataframe(
        table.spark,
        [("a", 1, at(h), v) for h, v in values_by_hour.items()],
        table.schema,
    )


def test_revise_inserts_updates_and_deletes_within_scope(table):
    table.upsert(
        make_table_rows(table, {1: 1.0, 2: 2.0, 3: None, 4: 4.0, 50: 5.0}), batch=0
    )
    scope = HourRanges.of(
        make_table_rows(table, {2: 0.0}), SERIES_KEYS, table.period_hours
    ).widened(ahead=30)
    for _ in range(2):
        table.revise(
            make_table_rows(table, {2: None, 3: None, 30: 6.0}), scope, batch=1
        )
    assert_frames_equal(
        table.read(),
        make_table_rows(table, {1: 1.0, 2: None, 3: None, 30: 6.0, 50: 5.0}),
    )
    assert table.spark.read.parquet(table.path).where("batch = 1").count() == 3
    assert table.read(before=1).count() == 5


def test_scoped_read_prunes_partitions(table):
    table.upsert(make_table_rows(table, {1: 1.0, 30: 2.0, 900: 3.0}), batch=0)
    scoped_df = table.read(
        HourRanges.of(make_table_rows(table, {28: 0.0}), SERIES_KEYS, 24).aligned(24)
    )
    assert [row.value for row in scoped_df.collect()] == [2]
    assert len(scoped_df.inputFiles()) == 1


def test_compaction_preserves_rows_and_limits_directories_read(table):
    scope = HourRanges.of(make_table_rows(table, {0: 0.0}), SERIES_KEYS, 24).aligned(24)
    for batch_id in range(8):
        table.revise(
            make_table_rows(table, {0: 9.0, batch_id + 1: float(batch_id)}).coalesce(1),
            scope,
            batch_id,
        )
    assert_frames_equal(table.read(), make_table_rows(table, {0: 9.0, 8: 7.0}))
    assert_frames_equal(table.read(before=5), make_table_rows(table, {0: 9.0, 5: 4.0}))
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_replayed_batch_leaves_no_stale_partitions_visible(table):
    table.upsert(make_table_rows(table, {1: 1.0, 50: 2.0}), batch=0)
    table.upsert(make_table_rows(table, {1: 3.0}), batch=0)
    assert_frames_equal(table.read(), make_table_rows(table, {1: 3.0}))
    with pytest.raises(ValueError, match="neither the last nor the next"):
        table.upsert(make_table_rows(table, {1: 4.0}), batch=2)


def test_listing_size_and_input_file_count_stay_bounded_across_batches(
    table, monkeypatch
):
    listings = []
    file_counts = []
    original_find = keyed_table.find
    monkeypatch.setattr(
        keyed_table,
        "find",
        lambda *args: listings.append(original_find(*args)) or listings[-1],
    )
    for batch_id in range(8):
        table.upsert(
            make_table_rows(table, {0: float(batch_id), 1: 1.0, 2: 2.0}), batch_id
        )
        file_counts.append(len(table.read().inputFiles()))
    assert {len(listing) for listing in listings} == {1}
    assert file_counts == [1, 2] * 4 and table.next_batch() == 8
