"""Jobs that pass over stored features several times read only what each pass needs."""

import shutil

import pytest

from hourline.config import DEFAULT_CONFIG, Config, DesignConfig, FeatureConfig
from hourline.operators.design import Design
from hourline.operators.features import completed_features, is_complete
from hourline.operators.moments import total_moments
from hourline.operators.timeline import Timeline, row_spans, split_positions
from hourline.plans import promotion
from hourline.plans.design import preprocess_design
from hourline.schema import MODEL_INPUTS, SERIES_HOUR_KEYS
from hourline.sources.tables import read_readings
from tests.support import assert_frames_equal, at, write_landed_table


def make_reading(reading_id, city, site_id, hour, **values):
    keys = {"reading_id": reading_id, "city": city, "site_id": site_id, "ts": at(hour)}
    return keys | dict.fromkeys(MODEL_INPUTS, 1.0 + hour % 50) | values


def city(name, first_day, last_day):
    dates = {
        "start_date": at(24 * first_day).date(),
        "end_date": at(24 * last_day).date(),
    }
    return {"city": name} | dates


def stored(spark, folder, config=DEFAULT_CONFIG):
    return Design.stored(*read_readings(spark, str(folder), MODEL_INPUTS), config)


def count_scanned_rows(rows):
    """How many rows the one scan of a plan without shuffles takes from its files."""
    times = rows.select("ts")
    times.collect()
    scan = times._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def two_years(tmp_path_factory):
    folder = tmp_path_factory.mktemp("two_years")
    write_landed_table(folder, "cities", [city("a", 0, 730)])
    write_landed_table(
        folder, "observations", [make_reading(site, "a", site, 0) for site in (1, 2)]
    )
    return folder


@pytest.fixture(scope="module")
def odd_series(tmp_path_factory):
    # Made up for the test: null keys, copies, and series that lack a variable or are too short.
    rows = [
        *[make_reading(1, "a", 1, 5)] * 2,
        make_reading(2, "a", 1, 230),
        make_reading(3, "a", None, 7),
        make_reading(4, None, 1, 7),
        make_reading(5, "a", 2, 7),
        make_reading(6, "a", 2, 7, wind_direction_10m=None),
        make_reading(7, "a", 3, 7, pm2_5=None),
        make_reading(8, "a", 4, -7),
        make_reading(9, "twice", 1, 50),
        make_reading(10, "short", 1, 7),
        make_reading(11, "one_row", 1, 100),
        make_reading(12, "no_pressure", 1, 7, surface_pressure=None),
        {},
    ]
    days = {"a": (0, 12), "short": (0, 6), "one_row": (3, 10), "no_pressure": (0, 9)}
    cities = [city(name, *ends) for name, ends in days.items()] + [
        city("twice", 1, 11)
    ] * 2
    folder = tmp_path_factory.mktemp("odd_series")
    write_landed_table(folder, "cities", cities)
    write_landed_table(folder, "observations", rows)
    return folder


def test_a_period_is_read_without_the_pages_of_the_others(spark, two_years):
    design = stored(spark, two_years)
    n_rows = design.timeline.n_rows
    assert count_scanned_rows(design.through("val").rows) < 0.95 * n_rows
    assert count_scanned_rows(design.after("train").rows) < 0.45 * n_rows
    assert count_scanned_rows(design.after("val").rows) < 0.3 * n_rows


@pytest.mark.parametrize("ratios", [(0.7, 0.15), (0.0, 1.0)])
def test_a_period_has_exactly_the_rows_of_its_splits(spark, odd_series, ratios):
    design = stored(spark, odd_series, Config(design=DesignConfig(*ratios)))
    labelled = design.split_rows().select(*SERIES_HOUR_KEYS, "split")
    for period, splits in [
        (design.through("train"), ["train"]),
        (design.through("val"), ["train", "val"]),
        (design.after("train"), ["val", "test"]),
        (design.after("val"), ["test"]),
    ]:
        expected = labelled.filter(labelled.split.isin(splits))
        assert_frames_equal(period.split_rows().select(labelled.columns), expected)


def test_cuts_and_scalers_are_found_without_a_full_scan(spark, two_years, monkeypatch):
    read = []

    def counting(operator):
        def count_and_run(rows, *arguments):
            read.append(count_scanned_rows(rows))
            return operator(rows, *arguments)

        return count_and_run

    for operator in (row_spans, total_moments):
        monkeypatch.setattr(
            f"hourline.operators.design.{operator.__name__}", counting(operator)
        )
    n_rows = preprocess_design(spark, str(two_years)).count()
    for_cuts, for_scalers = read
    assert for_cuts < 0.15 * n_rows and for_scalers < 0.85 * n_rows


@pytest.mark.parametrize(
    "settings", [FeatureConfig(), FeatureConfig((1,)), FeatureConfig((30,))]
)
def test_opening_rows_give_the_timeline_of_all_rows(spark, odd_series, settings):
    rows = completed_features(
        *read_readings(spark, str(odd_series), MODEL_INPUTS), settings
    )
    expected = Timeline.of(
        row_spans(rows, is_complete(settings)), split_positions(0.7, 0.15)
    )
    assert expected.cities == ("a", "no_pressure", "one_row", "short", "twice")
    assert stored(spark, odd_series, Config(features=settings)).timeline == expected


def test_both_models_are_judged_in_one_pass(spark, awkward, monkeypatch):
    frame, judged = type(spark.range(0)), []
    collect = frame.collect

    def note_and_collect(rows):
        if "split" in rows.columns and "moments" not in rows.columns:
            judged.append(rows._jdf.queryExecution().sparkPlan().collectLeaves().size())
        return collect(rows)

    monkeypatch.setattr(frame, "collect", note_and_collect)
    verdicts = promotion.retrain_and_promote(spark, awkward).collect()
    assert all(row.val_rmse > 0 and row.test_rmse > 0 for row in verdicts)
    assert judged == [1]


@pytest.mark.parametrize("is_saved", [False, True])
def test_an_incumbent_that_cannot_score_gives_way(
    spark, odd_series, tmp_path, is_saved
):
    numbers = {"alpha": 2.0, "intercept": 0.0, "target_mean": 1.0, "target_std": 1.0}
    term = {
        "feature": "retired",
        "feature_mean": 0.0,
        "feature_std": 1.0,
        "weight": 1.0,
    }
    write_landed_table(
        tmp_path, "saved_models", [{"model_id": 1, **numbers}] * is_saved
    )
    write_landed_table(tmp_path, "model_terms", [{"model_id": 1, **term}] * is_saved)
    no_test_rows = Config(design=DesignConfig(0.5, 0.5))
    incumbent, challenger = promotion.retrain_and_promote(
        spark, str(odd_series), config=no_test_rows, model_dir=str(tmp_path)
    ).collect()
    assert incumbent[1:] == (
        *((1, 2.0) if is_saved else (None, None)),
        *[None] * 4,
        False,
    )
    assert challenger.val_rmse is not None and challenger[-3:] == (None, 0.0, True)


def test_no_readings_promote_nothing(spark, odd_series, tmp_path):
    shutil.copy(odd_series / "cities.parquet", tmp_path)
    write_landed_table(tmp_path, "observations", [])
    assert promotion.retrain_and_promote(spark, str(tmp_path)).isEmpty()
