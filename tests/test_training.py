"""Compare design matrices, model fits and experiments with row-by-row reference implementations."""

import re
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
import pytest

from hourline.plans import design, experiments, scoring, training
from hourline.sources.model_store import load_model
from tests import brute_force
from tests.brute_force import FEATURES, KEYS, fit_ridge, rms, scaled, split_by_time
from tests.support import assert_frames_equal, fetched, run_sql, run_sql_definition


def assert_rows_equal(actual, rows, tolerance=1e-7):
    assert_frames_equal(actual, pd.DataFrame(rows, columns=actual.columns), tolerance)


def test_design_matrix_is_scaled_with_train_statistics(spark, data_dir):
    rows, terms = brute_force.design(data_dir)
    train = split_by_time(rows)[0]
    values = pd.DataFrame(
        scaled(rows, train, ["pm2_5", *terms]), columns=["target", *terms]
    )
    actual = fetched(design.preprocess_design(spark, data_dir))
    actual[terms[len(FEATURES) :]] = np.stack(actual.pop("city_dummies"))
    assert_frames_equal(actual, rows[[*KEYS, "split", "pm2_5"]].join(values))


def test_gram_matrix_contains_mean_pairwise_products(spark, awkward):
    rows, terms = brute_force.design(awkward)
    expected = []
    for split, split_rows in rows.groupby("split"):
        values = scaled(split_rows, split_by_time(rows)[0], [*terms, "pm2_5"]).T
        columns = dict(
            zip([*terms, "target"], values), intercept=np.ones(len(split_rows))
        )
        for a, b in combinations_with_replacement(sorted(columns), 2):
            expected.append(
                (split, a, b, len(split_rows), (columns[a] * columns[b]).mean())
            )
    assert_rows_equal(design.design_gram_matrix(spark, awkward), expected)


def test_exact_fit_and_reloaded_model_predictions_match_reference(
    spark, data_dir, tmp_path
):
    rows, terms = brute_force.design(data_dir)
    expected = fit_ridge(split_by_time(rows)[0], terms)
    assert_frames_equal(
        training.ridge_exact_fit(spark, data_dir, str(tmp_path)), expected.table()
    )

    scored = scoring.score_saved_model(spark, data_dir, model_dir=f"{tmp_path}/model")
    predictions = rows[KEYS].assign(predicted=rows.pm2_5 + expected.errors(rows))
    assert_frames_equal(scored.select(*KEYS, "predicted"), predictions)


def test_weighted_fit_matches_reference(spark, awkward):
    rows, terms = brute_force.design(awkward)
    train = split_by_time(rows)[0]
    expected = fit_ridge(
        train, terms, importance=1 / np.maximum(train.pm25_lag_1.to_numpy(), 1)
    )
    assert_frames_equal(training.weighted_ridge_fit(spark, awkward), expected.table())


def test_gradient_descent_records_history_and_saves_best_epoch(
    spark, data_dir, tmp_path
):
    rows, terms = brute_force.design(data_dir)
    best_model, history = brute_force.fit_gradient_descent(
        *split_by_time(rows)[:2], terms, alpha=1.0, rate=0.01
    )
    assert_frames_equal(
        training.ridge_descent_history(spark, data_dir, str(tmp_path)), history
    )
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert saved_model.terms == pytest.approx(dict(zip(terms, best_model.weights)))


def test_gradient_descent_grid_search_matches_reference(spark, awkward):
    rows, terms = brute_force.design(awkward)
    train, val, test = split_by_time(rows)
    expected = []
    for alpha, learning_rate in product((0.1, 0.5, 1.0), (0.001, 0.005, 0.01)):
        model, history = brute_force.fit_gradient_descent(
            train, val, terms, alpha, learning_rate
        )
        best_epoch = history.is_best.idxmax()
        expected.append(
            (
                alpha,
                learning_rate,
                len(history),
                best_epoch,
                model.loss(val),
                model.rmse(test),
            )
        )
    assert_rows_equal(experiments.descent_grid_search(spark, awkward), expected)


def test_mini_batch_training_approximates_exact_fit(spark, larger_sample, tmp_path):
    rows, terms = brute_force.design(larger_sample)
    train, val, _ = split_by_time(rows)
    result = fetched(training.train_ridge_model(spark, larger_sample, str(tmp_path)))
    weights = result.set_index("feature").weight
    trained_model = brute_force.Model(
        train, terms, weights[terms].to_numpy(), weights["intercept"]
    )
    exact_model = fit_ridge(train, terms)

    assert result.val_mse.tolist() == pytest.approx(
        [trained_model.loss(val)] * (len(terms) + 1)
    )
    assert trained_model.loss(val) <= 1.1 * exact_model.loss(val)
    assert trained_model.loss(train, alpha=1) <= 1.25 * exact_model.loss(train, alpha=1)

    history = run_sql("FROM epoch_losses ORDER BY epoch", f"{tmp_path}/model")
    best_epoch = result.best_epoch[0]
    assert len(history) == best_epoch + 31
    assert history.train_loss[best_epoch] == pytest.approx(
        trained_model.loss(train, alpha=1)
    )


def test_zero_alpha_overrides_default(spark, awkward, tmp_path):
    training.train_ridge_model(
        spark, awkward, str(tmp_path), alpha=0, learning_rate=0.02
    )
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert (saved_model.alpha, saved_model.learning_rate) == (0.0, 0.02)


def test_alpha_search_selects_lowest_validation_rmse(spark, data_dir, tmp_path):
    rows, terms = brute_force.design(data_dir)
    train, val, _ = splits = split_by_time(rows)
    models = {
        alpha: fit_ridge(train, terms, alpha)
        for alpha in (0.001, 0.01, 0.1, 0.5, 1.0, 10.0)
    }
    best_alpha = min(models, key=lambda alpha: models[alpha].rmse(val))
    expected = [
        (
            alpha,
            *map(model.rmse, splits),
            np.linalg.norm(model.weights),
            alpha == best_alpha,
        )
        for alpha, model in models.items()
    ]
    assert_rows_equal(
        experiments.ridge_alpha_search(spark, data_dir, str(tmp_path)), expected
    )
    assert load_model(spark, f"{tmp_path}/model").alpha == best_alpha


def test_per_site_models_match_reference(spark, data_dir):
    expected = []
    for site_key, rows in brute_force.design(data_dir)[0].groupby(["city", "site_id"]):
        train = rows[: int(len(rows) * 0.7)]
        test = rows[int(len(rows) * 0.85) :]
        errors = fit_ridge(train, FEATURES).errors(test)
        metrics = (rms(errors), abs(errors).mean(), rms(test.pm25_lag_1 - test.pm2_5))
        expected.append((*site_key, len(train), len(test), *metrics))
    assert_rows_equal(experiments.ridge_per_site(spark, data_dir), expected)


def test_walk_forward_backtest_matches_reference(spark, awkward):
    rows, terms = brute_force.design(awkward)
    expected = []
    for fold in range(1, 6):
        train_end, test_end = (
            len(rows) * tenths // 10 for tenths in (fold + 4, fold + 5)
        )
        test = rows[train_end:test_end]
        metrics = (
            fit_ridge(rows[:train_end], terms).rmse(test),
            rms(test.pm25_lag_1 - test.pm2_5),
        )
        expected.append((fold, train_end, len(test), *metrics))
    assert_rows_equal(experiments.walk_forward_backtest(spark, awkward), expected)


def test_leave_one_city_out_matches_reference(spark, awkward):
    train, _, test = split_by_time(brute_force.design(awkward)[0])
    expected = []
    for city, held_out in test.groupby("city"):
        other_city_rows = train[train.city != city]
        metrics = (
            fit_ridge(rows, FEATURES).rmse(held_out)
            for rows in (other_city_rows, train)
        )
        expected.append((city, len(other_city_rows), len(held_out), *metrics))
    assert_rows_equal(experiments.leave_one_city_out(spark, awkward), expected)


def test_feature_group_ablation_matches_reference(spark, awkward):
    rows, terms = brute_force.design(awkward)
    train, val, test = split_by_time(rows)
    prefixes = {
        "calendar": ("sin_", "cos_", "is_weekend"),
        "pressure": "pressure_",
        "lags": "pm25_lag_",
        "deltas": "pm25_delta_",
        "rolling": "pm25_roll_",
        "city": "city_",
    }
    group_by_term = {
        term: group
        for group in prefixes
        for term in terms
        if term.startswith(prefixes[group])
    }
    expected = []
    for dropped_group in [*prefixes, "weather", "none"]:
        remaining_terms = [
            term
            for term in terms
            if group_by_term.get(term, "weather") != dropped_group
        ]
        model = fit_ridge(train, remaining_terms)
        expected.append(
            (dropped_group, len(remaining_terms), model.rmse(val), model.rmse(test))
        )
    assert_rows_equal(experiments.feature_group_ablation(spark, awkward), expected)


def test_per_horizon_models_match_reference(spark, data_dir):
    rows, terms = brute_force.design(data_dir)
    expected = []
    for horizon in (1, 3, 6, 12, 24):
        labels = rows[[*KEYS, "split", "pm2_5"]].assign(
            ts=rows.ts - pd.Timedelta(hours=horizon - 1)
        )
        train, _, test = split_by_time(rows.drop(columns="pm2_5").merge(labels))
        model = fit_ridge(train, terms, basis=split_by_time(rows)[0])
        metrics = (model.rmse(test), rms(test.pm25_lag_1 - test.pm2_5))
        expected.append((horizon, len(train), len(test), *metrics))
    assert_rows_equal(experiments.multi_horizon_ridge(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample", "awkward", "larger_sample"])
def test_classifier_meets_auc_and_recall_targets(spark, tables, request, tmp_path):
    data_dir = request.getfixturevalue(tables)
    rows = brute_force.design(data_dir)[0].query("split != 'train'")
    result = fetched(training.unhealthy_hour_classifier(spark, data_dir, str(tmp_path)))
    labelled = rows[[*KEYS, "split"]].assign(is_bad=rows.pm2_5.round(6) >= 35.4)
    assert_frames_equal(result[labelled.columns], labelled)

    positive_probs = np.sort(result.query("split == 'val' and is_bad").probability)[
        ::-1
    ]
    cutoff = positive_probs[-(-95 * len(positive_probs) // 100) - 1]
    assert set(result.cutoff) == {cutoff}
    assert result.probability.between(0, 1).all()
    assert result.alert.equals(result.probability >= cutoff)
    assert run_sql("FROM saved_models", f"{tmp_path}/classifier").cutoff.tolist() == [
        cutoff
    ]

    baseline_auc = brute_force.roc_auc(rows.pm25_lag_1, labelled.is_bad)
    assert brute_force.roc_auc(result.probability, result.is_bad) >= baseline_auc - 0.02


def test_recursive_forecast_uses_previous_predictions_as_inputs(spark, data_dir):
    model = run_sql_definition("newest_model", data_dir).iloc[0]
    terms = run_sql(f"FROM model_terms WHERE model_id = {model.model_id}", data_dir)

    def compute_feature(name, row, history):
        hours = [int(digits) for digits in re.findall(r"_(\d+)", name)]
        lag_values = [history[-lag] if lag <= len(history) else np.nan for lag in hours]
        if name.startswith("pm25_roll_"):
            window = pd.Series(history[-hours[0] :], dtype=float)
            return window.mean() if "mean" in name else np.nan_to_num(window.std())
        if name.startswith("pm25_"):
            return lag_values[0] - sum(lag_values[1:])
        return name == f"city_{row['city']}" if name.startswith("city_") else row[name]

    expected = []
    for _, series in (
        run_sql_definition("build_features", data_dir)
        .sort_values("ts")
        .groupby(KEYS[:2])
    ):
        for start in range(0, len(series), 24):
            history = series.pm2_5[:start].tolist()
            for lead, row in enumerate(
                series[start : start + 24].to_dict("records"), start=1
            ):
                x = np.array(
                    [compute_feature(name, row, history) for name in terms.feature],
                    dtype=float,
                )
                if np.isnan(x).any():
                    break
                z = (x - terms.feature_mean) / np.maximum(terms.feature_std, 1e-8)
                scaled_prediction = model.intercept + terms.weight @ z
                history.append(scaled_prediction * model.target_std + model.target_mean)
                expected.append(
                    (*(row[key] for key in KEYS), lead, history[-1], row["pm2_5"])
                )
    assert_rows_equal(scoring.recursive_day_forecast(spark, data_dir), expected)
