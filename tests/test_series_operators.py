"""Tests for gap filling, features and runs: hand-computed cases and block size invariance."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo, available_timezones

import pytest

from hourline.config import FeatureConfig
from hourline.functions.features import calendar_features, weather_features
from hourline.models.recursive import forecast_days
from hourline.operators import crowding, filling, frames
from hourline.operators.as_of import join_readings_as_of
from hourline.operators.autocorrelation import autocorrelation
from hourline.operators.blocks import Blocks
from hourline.operators.calendar import Calendar
from hourline.operators.evaluation import with_persistence_baseline
from hourline.operators.features import (
    add_history_features,
    completed_features,
    feature_names,
    with_lags,
)
from hourline.operators.frames import create_local_dataframe, alias_expressions
from hourline.operators.runs import find_runs
from hourline.operators.versions import (
    current_readings,
    forecast_pairs,
    hourly_readings,
    measured_pm25,
)
from hourline.plans import series
from hourline.schema import FORECAST_SERIES_KEYS, SERIES_KEYS, SERIES_HOUR_SCHEMA
from hourline.sources.model_store import load_model
from hourline.sources.tables import read_table
from tests.support import assert_frames_equal, at, run_sql, run_sql_definition

FEATURE_CONFIG = FeatureConfig()
TWO_DAY_BLOCKS = Blocks(48)
IANA_TIMEZONES = available_timezones()


@pytest.fixture
def observations(spark, awkward):
    return read_table(spark, awkward, "observations")


@pytest.fixture
def cities(spark, awkward):
    return read_table(spark, awkward, "cities")


@pytest.fixture
def pairs(spark, awkward):
    return forecast_pairs(read_table(spark, awkward, "forecasts"))


def make_series_df(spark, values):
    rows = [
        ("velmora", 1, at(hour), 1000.0, value) for hour, value in enumerate(values)
    ]
    return create_local_dataframe(
        spark, rows, f"{SERIES_HOUR_SCHEMA}, surface_pressure double, pm2_5 double"
    )


def collect_first_values(df, column, limit=None):
    return [row[column] for row in df.orderBy("ts").collect()][:limit]


def test_interpolation_is_linear_and_fills_edges_with_nearest_value(spark, cities):
    df = make_series_df(spark, [None, 1.0, None, None, 4.0, None])
    filled_df = filling.interpolate(df, Calendar.of(cities), ["pm2_5"])
    assert collect_first_values(filled_df, "pm2_5", 7) == [1, 1, 2, 3, 4, 4, 4]
    assert collect_first_values(filled_df, "observed", 7) == [True] * 6 + [False]


@pytest.mark.parametrize(
    ("forward", "backward", "expected"),
    [
        (True, False, [None, 1, 1, 1, 4, 4]),
        (False, True, [1, 1, 4, 4, 4, None]),
        (True, True, [1, 1, 1, 1, 4, 4]),
    ],
)
def test_forward_and_backward_fill(spark, cities, forward, backward, expected):
    df = make_series_df(spark, [None, 1.0, None, None, 4.0])
    filled_df = filling.carry(df, Calendar.of(cities), ["pm2_5"], forward, backward)
    assert collect_first_values(filled_df, "pm2_5", 6) == expected


def test_calendar_ends_at_the_last_midnight(cities, awkward):
    hours = run_sql_definition("calendar_hours", awkward)
    expected = hours.groupby(["city", hours.ts.dt.date.rename("day")]).size()
    days_df = Calendar.of(cities).days(cities.select("city"))
    assert_frames_equal(days_df, expected.reset_index(name="n_hours"))


def test_calendar_and_weather_features_match_hand_computed_values(spark):
    schema = "ts timestamp_ntz, t double, rh double, dew double, speed double, direction double"
    saturday = datetime(2024, 1, 6, 18)
    rows = [(saturday, 30.0, 80.0, 25.0, speed, 90.0) for speed in (2.0, -1.0, None)]
    features = calendar_features() | weather_features(
        "t", "rh", "dew", "speed", "direction"
    )
    positive_wind, negative_wind, null_wind = (
        create_local_dataframe(spark, rows, schema)
        .selectExpr(*alias_expressions(features))
        .collect()
    )
    calendar_values = (-1, 0, 0.5, 0.866025, -0.974928, -0.222521, 1)
    assert tuple(positive_wind) == pytest.approx(
        (*calendar_values, 2400, 0.5, -2, 0, 5), abs=1e-6
    )
    assert (negative_wind.stagnation, negative_wind.wind_u) == pytest.approx((1e8, 1))
    assert (null_wind.stagnation, null_wind.wind_u) == (None, None)


def test_history_features_use_configured_lags_and_windows(spark):
    config = FeatureConfig(lag_hours=(2, 1), rolling_hours=(3,))
    df = add_history_features(make_series_df(spark, [1.0, 2.0, 3.0, 8.0]), config)
    assert collect_first_values(df, "pm25_lag_2") == [None, None, 1, 2]
    assert collect_first_values(df, "pm25_delta_1_2") == [None, None, 1, 1]
    assert collect_first_values(df, "pm25_roll_mean_3h") == [None, 1, 1.5, 2]
    assert collect_first_values(df, "pm25_roll_std_3h") == pytest.approx(
        [0, 0, 0.5**0.5, 1]
    )


def test_history_features_do_not_leak_current_or_future_values(spark):
    values = [float(hour % 17) for hour in range(200)]
    original_df, modified_df = (
        add_history_features(
            make_series_df(spark, values[:190] + tail), FEATURE_CONFIG
        ).drop("pm2_5")
        for tail in (values[190:], [999.0] * 10)
    )
    assert {row.ts for row in modified_df.exceptAll(original_df).collect()} == set(
        map(at, range(191, 200))
    )


def test_default_config_has_49_features():
    assert len(set(feature_names(FEATURE_CONFIG))) == 49


@pytest.mark.parametrize(
    "operator",
    [
        filling.interpolate,
        filling.carry,
        filling.gaps,
        lambda df, calendar: completed_features(
            df, calendar, FEATURE_CONFIG, leads=(0, 5, 60)
        ),
    ],
)
def test_calendar_operators_are_independent_of_block_size(
    observations, cities, operator
):
    readings_df = hourly_readings(observations)
    unblocked = Calendar.of(cities)
    blocked = Calendar.of(cities, block_hours=TWO_DAY_BLOCKS.hours)
    assert (unblocked.blocks, blocked.blocks) == (Blocks(None), TWO_DAY_BLOCKS)
    assert_frames_equal(
        operator(readings_df, blocked), operator(readings_df, unblocked)
    )


@pytest.mark.parametrize("few_rows", [frames.BROADCAST_ROWS, 8, 0])
def test_complete_series_handles_skewed_series(spark, awkward, monkeypatch, few_rows):
    monkeypatch.setattr(crowding, "CROWDED_ROWS", 550)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", few_rows)
    assert_frames_equal(
        series.complete_series(spark, awkward),
        run_sql_definition("complete_series", awkward),
    )


def test_history_features_are_independent_of_block_size(observations, awkward):
    readings_df = current_readings(observations, ["surface_pressure", "pm2_5"])
    expected = run_sql_definition("unfilled_memory_features", awkward)
    assert_frames_equal(
        add_history_features(readings_df, FEATURE_CONFIG, TWO_DAY_BLOCKS).drop(
            "surface_pressure"
        ),
        expected,
    )
    lagged_df = with_lags(readings_df, (1, 168), TWO_DAY_BLOCKS).drop(
        "surface_pressure", "hour"
    )
    assert_frames_equal(lagged_df, expected[lagged_df.columns])


def test_holdout_errors_are_independent_of_block_size(observations):
    expected, actual = (
        filling.compute_holdout_errors(
            current_readings(observations), ["pm2_5", "ozone"], blocks
        )
        .groupBy(*SERIES_KEYS, "variable")
        .sum("n_tested", "absolute_linear", "squared_carry")
        for blocks in (Blocks(), TWO_DAY_BLOCKS)
    )
    assert_frames_equal(actual, expected)


def test_autocorrelation_is_independent_of_block_size(observations, awkward):
    actual = autocorrelation(measured_pm25(observations), "pm2_5", 168, TWO_DAY_BLOCKS)
    assert_frames_equal(actual, run_sql_definition("pm25_autocorrelation", awkward))


def test_recursive_forecast_is_independent_of_block_size(
    spark, observations, cities, awkward
):
    features_df = completed_features(
        current_readings(observations), Calendar.of(cities), FEATURE_CONFIG
    )
    model = load_model(spark, awkward)
    expected, actual = (
        forecast_days(features_df, model, FEATURE_CONFIG, b)
        for b in (Blocks(None), TWO_DAY_BLOCKS)
    )
    assert_frames_equal(actual, expected)


@pytest.mark.parametrize("hours", [1, 5])
def test_runs_are_merged_across_blocks(pairs, hours):
    aggregations = {"total": ("sum", "pm2_5"), "lowest": ("min", "predicted")}
    expected, actual = (
        find_runs(pairs, FORECAST_SERIES_KEYS, "pm2_5 >= 30", aggregations, blocks)
        for blocks in (Blocks(None), Blocks(hours))
    )
    assert_frames_equal(actual, expected)


def test_persistence_baseline_spans_empty_blocks(pairs):
    expected, actual = (
        with_persistence_baseline(pairs, blocks=blocks)
        for blocks in (Blocks(None), Blocks(5))
    )
    assert_frames_equal(actual, expected)


@pytest.mark.parametrize("blocks", [Blocks(None), Blocks(5)])
def test_as_of_join_is_independent_of_block_size_and_salting(
    spark, observations, awkward, monkeypatch, blocks
):
    monkeypatch.setattr(crowding, "CROWDED_ROWS", 8)
    forecasts_df = read_table(spark, awkward, "forecasts")
    actual = join_readings_as_of(
        forecasts_df, hourly_readings(observations, ["pm2_5"]), blocks
    )
    expected = run_sql_definition("known_at_issue_time", awkward).drop(
        columns="age_hours"
    )
    assert_frames_equal(actual.select(*expected.columns), expected)


def test_salted_join_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(crowding, "CROWDED_ROWS", 10)
    skewed_df = spark.range(300).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(200).selectExpr("id AS key", "-id AS fact")
    salted_df, _ = crowding.salt_skewed_keys(skewed_df, lookup_df, ["key"], "id")
    assert (
        salted_df.groupBy("key", "salt").count().agg({"count": "max"}).first()[0] <= 25
    )
    assert_frames_equal(
        crowding.salted_join(skewed_df, lookup_df, ["key"], "id"),
        skewed_df.join(lookup_df, "key", "left"),
    )


def localize_brute_force(ts, tz):
    """Return a local timestamp's kind and UTC instant by trying every 15-minute offset."""
    if ts is None or tz not in IANA_TIMEZONES:
        return "unknown", None

    def to_local_time(instant):
        return instant.replace(tzinfo=UTC).astimezone(ZoneInfo(tz)).replace(tzinfo=None)

    offsets = [timedelta(minutes=15 * step) for step in range(-60, 61)]
    instants = [ts + offset for offset in offsets if to_local_time(ts + offset) == ts]
    if instants:
        return ("plain", instants[0]) if len(instants) == 1 else ("ambiguous", None)
    hour = ts.replace(minute=0, second=0, microsecond=0)
    return "shifted", min(
        hour + offset for offset in offsets if to_local_time(hour + offset) > ts
    )


def test_local_timestamps_are_converted_to_utc(spark, awkward):
    rows = series.localize_timestamps(spark, awkward).collect()
    assert len(rows) == len(
        run_sql("SELECT DISTINCT reading_id FROM observations", awkward)
    )
    assert {row.kind for row in rows} == {"plain", "ambiguous", "shifted", "unknown"}
    for row in rows:
        assert (row.kind, row.ts_utc) == localize_brute_force(row.ts, row.tz)
