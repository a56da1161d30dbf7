"""Tests for moments, scalers, linear models and model storage, using easily verified cases."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from hourline.config import (
    DEFAULT_CONFIG,
    Config,
    DesignConfig,
    FeatureConfig,
    TrainingConfig,
)
from hourline.models.descent import batch_count, fit_gradient_descent
from hourline.models.linear import fit_ridge, solve_ridge
from hourline.models.logistic import fit_logistic
from hourline.models.scaler import NotFittedError, Scaler
from hourline.operators.encoding import dummy_array, dummy_categories, dummy_names
from hourline.operators.frames import create_local_dataframe
from hourline.operators.moments import Moments, collect_moments, combine_moments
from hourline.sources.model_store import (
    ModelNotFoundError,
    load_model,
    load_scaler,
    save_model,
    save_scaler,
)
from tests.support import assert_frames_equal

LINEAR_MOMENTS = Moments.of(["x", "pm2_5"], np.array([[-1.0, 0, 1], [-2, 0, 2]]))


def test_merged_moments_match_full_dataset_moments():
    rng = np.random.default_rng(1)
    values = np.vstack(
        [rng.normal(1e9, 1, 500), rng.normal(size=500), np.full(500, 0.1)]
    )
    weights = rng.uniform(0.1, 3, 500)
    chunks = np.split(np.arange(500), [1, 40, 333])
    merged = combine_moments(
        Moments.of("abc", values[:, chunk], weights[chunk]) for chunk in chunks
    )
    restored = Moments.from_bytes("abc", merged.to_bytes())
    assert restored.covariance == pytest.approx(
        np.cov(values, aweights=weights, ddof=0), abs=1e-6
    )
    assert (restored.n_rows, restored.mean[2]) == (500, 0.1)
    assert not restored.scatter[2].any()


def test_collect_moments_when_groups_exceed_per_task_limit(spark):
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "id % 1500 AS lot", "id AS x"
    )
    actual = collect_moments(df, ["lot"], ["x"])
    assert {
        key: (moments.n_rows, moments.low[0]) for (key,), moments in actual.items()
    } == {key: (20, key) for key in range(1500)}


def test_two_level_aggregation_of_weighted_moments_with_dummies(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "36")
    df = session.range(0, 900, numPartitions=9).selectExpr(
        "id < 300 AS lot",
        "string(id DIV 300) AS city",
        "sin(id) + 1e6 AS x",
        "1 + id % 7 AS w",
    )
    actual = collect_moments(
        df, ["lot"], ["x"], cities=["0", "2", "absent"], weight="w"
    )
    for key, group in df.toPandas().groupby("lot"):
        values = np.array(
            [group.x, *(group.city == city for city in ("0", "2", "absent"))]
        )
        expected = Moments.of(actual[key,].names, values, group.w.to_numpy())
        arrays = (
            np.frombuffer(moments.to_bytes()) for moments in (actual[key,], expected)
        )
        np.testing.assert_allclose(*arrays, atol=1e-6)
    assert not actual[True,].scatter[1:].any()


@pytest.mark.parametrize("n_train", [5_000, 200_000, 10**13])
def test_batch_size_affects_batch_count_at_any_scale(n_train):
    n_small_batches, n_large_batches = (
        batch_count(n_train, TrainingConfig(batch_size=size)) for size in (512, 2048)
    )
    assert 3 * n_large_batches <= n_small_batches <= 64


@pytest.mark.parametrize("sentinel", [None, 9999.0])
def test_gradient_descent_approaches_exact_solution_despite_outlier(sentinel):
    rng = np.random.default_rng(3)
    names = [*"abcdefghijklmnopqrst", "pm2_5"]
    values = rng.normal(size=210_000) + rng.normal(size=(len(names), 210_000))
    values[:, 0] = sentinel or 0.0
    chunks = np.array_split(
        values[:, :180_000], batch_count(180_000, TrainingConfig()), axis=1
    )
    batches = [Moments.of(names, chunk) for chunk in chunks]
    val = Moments.of(names, values[:, 180_000:])
    model, history = fit_gradient_descent(
        batches, val, TrainingConfig(), random_start=True, stabilise=True
    )
    train = combine_moments(batches)
    exact_model = fit_ridge(combine_moments(batches), alpha=1.0)
    assert model.mse(train) + model.penalty <= 1.25 * (
        exact_model.mse(train) + exact_model.penalty
    )
    assert model.mse(val) <= 1.1 * exact_model.mse(val)
    assert (model.learning_rate < 0.01) == bool(sentinel)
    assert history.batch_rows == 180_000 / len(batches)


def test_ridge_shrinks_slope_but_not_intercept():
    offset_moments = Moments.of(
        LINEAR_MOMENTS.names, np.array([[-1.0, 0, 1], [98, 100, 102]])
    )
    weights, intercept = solve_ridge(offset_moments, alpha=0.5, free=[True])
    assert (weights[0], intercept) == pytest.approx((8 / 7, 100))


def test_collinear_features_get_equal_weights_without_regularization():
    collinear_moments = Moments.of(
        ["a", "b", "pm2_5"], np.array([[1.0, 2, 4], [1, 2, 4], [2, 4, 8]])
    )
    assert solve_ridge(collinear_moments, alpha=0, free=[True, True])[
        0
    ] == pytest.approx([1, 1])


def test_feature_varying_only_by_rounding_error_gets_zero_weight():
    hourly_change = np.diff(np.linspace(1000.1, 1013.7, 41))
    moments = Moments.of(
        LINEAR_MOMENTS.names, np.array([hourly_change, np.arange(40.0)])
    )
    assert len(set(hourly_change)) > 1
    assert fit_ridge(moments, alpha=1).weights == [0]
    assert fit_gradient_descent(
        [moments], moments, TrainingConfig(), random_start=True
    )[0].weights == [0]


def test_gradient_descent_single_step_and_convergence():
    one_step, _ = fit_gradient_descent(
        [LINEAR_MOMENTS],
        LINEAR_MOMENTS,
        TrainingConfig(0.5, learning_rate=0.1, max_epochs=1),
    )
    assert one_step.weights == pytest.approx([0.1 * 2 * 2 / 3])
    converged, _ = fit_gradient_descent(
        [LINEAR_MOMENTS],
        LINEAR_MOMENTS,
        TrainingConfig(0.5, learning_rate=0.1, tolerance=0),
    )
    assert converged.weights == pytest.approx(fit_ridge(LINEAR_MOMENTS, 0.5).weights)


def test_diverging_gradient_descent_keeps_first_epoch_weights():
    model, history = fit_gradient_descent(
        [LINEAR_MOMENTS], LINEAR_MOMENTS, TrainingConfig(learning_rate=1e30)
    )
    assert (history.best_epoch, len(history.losses)) == (0, 31)
    assert np.isfinite(model.weights).all()


def test_logistic_fit_matches_spark_ml(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(5, 2, 800)
    is_bad = rng.logistic(size=800) < x - 6
    df = create_local_dataframe(
        spark, zip("a" * 800, x, is_bad), "city string, x double, is_bad boolean"
    )
    model = fit_logistic(df, "is_bad", ["x"], trusted=["x"])
    assembled_df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    expected = LogisticRegression().fit(
        assembled_df.selectExpr("features", "double(is_bad) AS label")
    )
    assert model.weights[0] / model.features.std[0] == pytest.approx(
        expected.coefficients[0], 0.01
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_logistic(df, "is_bad", ["x"], max_steps=1)


def test_scaler_transforms_and_inverts_after_save_and_load(spark, tmp_path):
    schema = "x double, `same.x` double, kept string"
    train_df = create_local_dataframe(
        spark, [(1.0, 5.0, "a"), (2.0, 5.0, "b"), (3.0, 5.0, "c")], schema
    )
    fitted_scaler, scaled_df = Scaler(("x", "same.x")).fit_transform(train_df)
    save_scaler(spark, fitted_scaler, f"{tmp_path}/scaler")
    scaler = load_scaler(spark, f"{tmp_path}/scaler")
    test_df = create_local_dataframe(spark, [(5.0, 6.0, "d")], schema)
    assert tuple(scaler.transform(test_df).first()) == (3, 1e8, "d")
    assert_frames_equal(scaler.inverse_transform(scaled_df), train_df)


@pytest.mark.parametrize("use", [Scaler.transform, Scaler.inverse_transform])
def test_unfitted_scaler_raises(spark, use):
    with pytest.raises(NotFittedError):
        use(Scaler(("id",)), spark.range(3))


def test_dummy_encoding_drops_reference_category(spark):
    observed_cities = ["b", "c`", "a", None]
    cities = dummy_categories(observed_cities, reference="a", most=2)
    assert dummy_names(cities) == ("city_b", "city_c`")
    df = create_local_dataframe(spark, zip(observed_cities), "city string")
    encoded_df = df.selectExpr(dummy_array(cities, off="00", on="11"))
    assert [row[0] for row in encoded_df.collect()] == [[1, 0], [0, 1], [0, 0], [0, 0]]
    with pytest.raises(ValueError, match="max_dummies"):
        dummy_categories(observed_cities, reference="a", most=1)


def test_load_model_returns_latest_unless_id_is_given(spark, tmp_path):
    first, second = (
        save_model(spark, fit_ridge(LINEAR_MOMENTS, alpha), str(tmp_path))
        for alpha in (0.1, 2.0)
    )
    assert load_model(spark, str(tmp_path)).prediction() == second.prediction()
    assert (
        load_model(spark, str(tmp_path), first.model_id).prediction()
        == first.prediction()
    )
    with pytest.raises(ModelNotFoundError, match="model 5"):
        load_model(spark, str(tmp_path), 5)


def test_load_model_raises_when_store_is_empty(spark, tmp_path):
    with pytest.raises(ModelNotFoundError, match="train one first"):
        load_model(spark, str(tmp_path))


def test_config_file_overrides_only_specified_keys(tmp_path):
    config_path = tmp_path / "run.toml"
    config_path.write_text(
        "threshold = 50.0\n[features]\nlag_hours = [24, 1]\n[training]\nalpha = 0.1\n"
    )
    expected = Config(FeatureConfig(lag_hours=(1, 24)), threshold=50.0).override(
        alpha=0.1
    )
    assert Config.from_toml(str(config_path)) == expected
    assert DEFAULT_CONFIG.override() == DEFAULT_CONFIG


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        (FeatureConfig, {"lag_hours": (0, 1)}),
        (FeatureConfig, {"lag_hours": ()}),
        (DesignConfig, {"train_ratio": 0.9}),
        (TrainingConfig, {"alpha": -1}),
        (TrainingConfig, {"learning_rate": 0}),
    ],
)
def test_invalid_config_is_rejected(kind, settings):
    with pytest.raises(ValueError):
        kind(**settings)
