"""Tests for the value models: holdout accuracy, persistence, scoring and explainability."""

from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from tallyworth import Rules
from tallyworth.errors import NoTrainingRowsError, RulesChangedError, StageError
from tallyworth.models import insight, outlook
from tallyworth.models.holdout import with_split
from tallyworth.models.value import ValueModel, fit_value_model
from tallyworth.operators.features import customer_features
from tallyworth.plans import behaviour, scoring, training
from tallyworth.sources.inputs import (
    INVOICE_DUMP,
    INVOICE_FEED,
    INVOICE_LINES,
    ORDER_DAYS,
    SCORING_REQUESTS,
)
from tallyworth.sources.outputs import OutputTable
from tallyworth.sources.schemas import LABEL, MODEL_INPUTS
from tallyworth.sources.scratch import literal_frame
from tallyworth.sources.versions import VersionLog
from tests.odd_shop import csv_line, edge_case_rows
from tests.support import (
    reference_result,
    make_df,
    make_history,
    make_line,
    rank_correlation,
    sorted_rows,
    to_pandas,
    write_input,
)

INPUT_COLUMNS = list(MODEL_INPUTS)


@pytest.fixture(scope="module")
def trained(spark, shop_dir, tmp_path_factory):
    """Train and save a value model, and return its output directory and predictions."""
    out_dir = str(tmp_path_factory.mktemp("trained"))
    return out_dir, to_pandas(
        training.train_value_model(spark, shop_dir, out_dir=out_dir)
    )


def split_train_test(df):
    train = df[df.split == "train"]
    test = df[df.split == "test"]
    assert len(train) + len(test) == len(df) and 0.15 <= len(test) / len(df) <= 0.25
    return train, test


def values_by_customer(df, column):
    return dict(zip(df.customer_id, df[column], strict=True))


def saved_predictions(spark, out_dir, data_dir):
    model = ValueModel.load(spark, training.model_location(out_dir))
    assert model.inputs == INPUT_COLUMNS
    return values_by_customer(
        to_pandas(model.predict(customer_features(ORDER_DAYS.read(spark, data_dir)))),
        "prediction",
    )


def test_model_halves_median_baseline_error(spark, shop_dir, trained):
    out_dir, predictions = trained
    assert values_by_customer(predictions, "label") == values_by_customer(
        reference_result(shop_dir, "customer_features"), LABEL
    )
    train, test = split_train_test(predictions)
    errors = (test.prediction - test.label).abs()
    assert errors.median() <= (test.label - train.label.median()).abs().median() / 2

    mse = (errors**2).mean()
    expected = len(test), errors.mean(), mse**0.5, 1 - mse / test.label.var(ddof=0)
    assert tuple(
        OutputTable(spark, out_dir, "model_errors").read().first()
    ) == pytest.approx(expected)


def test_model_outperforms_constant_growth_baseline(spark, large_dir):
    df = to_pandas(training.train_value_model(spark, large_dir)).merge(
        reference_result(large_dir, "customer_features")
    )
    train, test = split_train_test(df)
    factors = (
        1,
        train.label.sum() / train.monetary_dnn.sum(),
        (train.label / train.monetary_dnn).median(),
    )
    best_baseline_mae = min(
        (factor * test.monetary_dnn - test.label).abs().mean() for factor in factors
    )
    assert (test.prediction - test.label).abs().mean() < 0.97 * best_baseline_mae


def make_features_with_growth(spark, growth_fn):
    """Build a training table where customer ``i`` has past spend ``20 * i`` and a label ``growth_fn(i)`` times that."""
    orders = [
        (str(i), date(2011, month, 5), value, 1 if value > 0 else -1)
        for i in range(1, 201)
        for month, value in zip(
            (1, 3, 11), np.round([10.0 * i] * 2 + [20 * i * (growth_fn(i) - 1)], 2)
        )
    ]
    return customer_features(make_df(spark, orders, ORDER_DAYS.schema))


def predicted_growth(features_df):
    predictions = to_pandas(fit_value_model(features_df).predict(features_df))
    return predictions.prediction / predictions.monetary_dnn


@pytest.mark.parametrize("growth", [0.05, 0.5, 20])
def test_model_learns_growth_factors_above_and_below_one(spark, growth):
    assert np.allclose(
        predicted_growth(make_features_with_growth(spark, lambda _: growth)), growth
    )


def test_predictions_are_robust_to_label_outlier(spark):
    features_df = make_features_with_growth(
        spark, lambda i: 5000 if i == 1 else 1.4 + i % 3 / 10
    )
    assert np.allclose(predicted_growth(features_df), 1.5, atol=0.02)


def test_saved_model_accepts_later_as_of_date_but_rejects_changed_rules(
    spark, shop_dir, trained
):
    assert scoring.score_customers(
        spark, shop_dir, out_dir=trained[0], rules=Rules(as_of=date(2012, 1, 9))
    ).count()
    for job in (scoring.batch_score_requests, training.retrain_and_promote_model):
        with pytest.raises(RulesChangedError):
            job(spark, shop_dir, out_dir=trained[0], rules=Rules(target_cap=5000))


def test_reloaded_model_returns_same_predictions(spark, shop_dir, trained):
    out_dir, predictions = trained
    assert saved_predictions(spark, out_dir, shop_dir) == values_by_customer(
        predictions, "prediction"
    )


def test_holdout_labels_do_not_leak_into_model_or_intervals(spark, tmp_path):
    write_input(tmp_path, ORDER_DAYS, edge_case_rows(ORDER_DAYS))
    before = to_pandas(training.value_intervals(spark, tmp_path))
    new_orders = [
        (customer, date(2030, 1, 1), 900.0, 1)
        for customer in before.customer_id[before.split == "test"]
    ]
    write_input(tmp_path, ORDER_DAYS, new_orders)
    after = to_pandas(training.value_intervals(spark, tmp_path))
    assert values_by_customer(after, "label") != values_by_customer(before, "label")
    for column in ("prediction", "lower_bound", "upper_bound"):
        assert values_by_customer(after, column) == pytest.approx(
            values_by_customer(before, column)
        )


def test_split_depends_only_on_customer_id(spark):
    customers_df = spark.range(2000).select(
        col("id").cast("string").alias("customer_id")
    )
    subset_df = customers_df.where(length("customer_id") < 4).repartition(5)
    assert set(sorted_rows(with_split(subset_df))) <= set(
        sorted_rows(with_split(customers_df))
    )
    holdout_df = with_split(subset_df).where("split = 'test'")
    assert sorted_rows(with_split(holdout_df)) == sorted_rows(holdout_df)


def assert_valid_predictions(predictions, requests):
    joined = predictions.merge(
        requests, on="request_id", suffixes=("", "_asked"), validate="one_to_one"
    )
    assert len(joined) == len(requests) and joined.customer_id.equals(
        joined.customer_id_asked
    )
    valid_mask = np.isfinite(joined[INPUT_COLUMNS]).all(axis=1)
    assert list(joined.status) == [
        "scored" if is_valid else "rejected" for is_valid in valid_mask
    ]
    assert np.isfinite(joined.prediction).equals(valid_mask)
    return joined[valid_mask & (joined.monetary_dnn > 0)]


def assert_plausible(scored):
    assert rank_correlation(scored.prediction, scored.monetary_dnn) >= 0.9
    assert 1 <= (scored.prediction / scored.monetary_dnn).median() <= 2.5


def test_batch_scoring_covers_every_request_and_overwrites_on_rerun(
    spark, shop_dir, odd_dir, trained
):
    for data_dir in (shop_dir, odd_dir):
        predictions = to_pandas(
            scoring.batch_score_requests(spark, data_dir, out_dir=trained[0])
        )
        assert_plausible(
            assert_valid_predictions(
                predictions, to_pandas(SCORING_REQUESTS.read(spark, data_dir))
            )
        )


def test_customer_scores_match_batch_scores_of_exported_rows(spark, shop_dir, trained):
    out_dir = trained[0]
    scoring.export_scoring_rows(spark, shop_dir, out_dir=out_dir)
    export_path = f"{out_dir}/scoring_rows"
    batch_scores = to_pandas(
        scoring.batch_score_requests(
            spark, shop_dir, requests_path=export_path, out_dir=out_dir
        )
    )
    scores = to_pandas(scoring.score_customers(spark, shop_dir, out_dir=out_dir))
    assert values_by_customer(
        scores[scores.in_training_range], "prediction"
    ) == values_by_customer(batch_scores, "prediction")
    assert np.allclose(
        (scores.past_value + scores.value_to_come).clip(upper=100_000),
        scores.prediction,
    )

    orders = to_pandas(
        ORDER_DAYS.read(spark, shop_dir).where("order_date <= '2011-12-12'")
    )
    assert sorted(scores.customer_id) == sorted(set(orders.customer_id))
    top_spenders = scores[scores.past_value > 15_000]
    assert (
        len(top_spenders)
        and not top_spenders.in_training_range.any()
        and top_spenders.value_to_come.median() > 0
    )


def test_pipeline_runs_end_to_end_and_failed_rerun_leaves_no_stale_predictions(
    spark, shop_dir, empty_dir, tmp_path
):
    predictions = to_pandas(
        scoring.lifetime_value_run(spark, shop_dir, out_dir=tmp_path)
    )
    assert_plausible(
        assert_valid_predictions(
            predictions, to_pandas(SCORING_REQUESTS.read(spark, shop_dir))
        )
    )
    assert set(predictions.feature_rows) == {
        len(reference_result(shop_dir, "refresh_dataset"))
    }

    with pytest.raises(StageError, match="stage 'train' failed") as exc_info:
        scoring.lifetime_value_run(spark, empty_dir, out_dir=tmp_path)
    assert isinstance(exc_info.value.__cause__, NoTrainingRowsError)
    assert not OutputTable(spark, tmp_path, "predictions").exists()


def test_best_candidate_is_selected_and_saved(spark, shop_dir, tmp_path):
    predictions = to_pandas(
        training.select_value_model(spark, shop_dir, out_dir=tmp_path)
    )
    predictions["error"] = (predictions.prediction - predictions.label).abs()
    errors = predictions.groupby("candidate").error.mean().sort_values()
    chosen = predictions[predictions.chosen]
    assert (
        len(errors) >= 4
        and len(predictions) == len(errors) * predictions.customer_id.nunique()
    )
    assert set(chosen.candidate) == {errors.index[0]}
    assert (
        chosen.error.median()
        <= (chosen.label - chosen.label.median()).abs().median() / 2
    )

    ranking = to_pandas(
        OutputTable(spark, tmp_path, "model_ranking").read()
    ).sort_values("place")
    assert list(ranking.candidate) == list(errors.index)
    assert (
        values_by_customer(chosen, "prediction").items()
        <= saved_predictions(spark, tmp_path, shop_dir).items()
    )


def test_prediction_intervals_have_about_80_percent_holdout_coverage(spark, shop_dir):
    intervals = to_pandas(training.value_intervals(spark, shop_dir))
    _, test = split_train_test(intervals)
    assert intervals.prediction.between(
        intervals.lower_bound, intervals.upper_bound
    ).all()
    assert 0.7 <= test.label.between(test.lower_bound, test.upper_bound).mean() <= 0.9
    assert (test.upper_bound - test.lower_bound).median() <= np.ptp(
        intervals.label.quantile([0.1, 0.9])
    ) / 2


def test_feature_importance_is_deterministic_and_ranks_past_spend_first(
    spark, shop_dir
):
    first_run, second_run = (
        to_pandas(training.feature_importance(spark, shop_dir)) for _ in range(2)
    )
    assert first_run.equals(second_run) and sorted(first_run.feature) == sorted(
        INPUT_COLUMNS
    )
    ranked = first_run.sort_values(["importance", "feature"], ascending=[False, True])
    assert (
        list(ranked.importance_rank) == list(range(1, 14))
        and ranked.feature.iloc[0] == "monetary_dnn"
    )
    assert first_run.importance.sum() == pytest.approx(1)


def test_feature_permutation_reassigns_every_row_exactly_once(spark, small_dir):
    rows = insight.with_permuted_features(
        customer_features(ORDER_DAYS.read(spark, small_dir)), block_rows=20
    ).collect()
    original = [tuple(row[name] for name in INPUT_COLUMNS) for row in rows]
    permuted = [tuple(row.donor) for row in rows]
    assert sorted(original) == sorted(permuted) and not any(
        old == new for old, new in zip(original, permuted)
    )


def test_lift_matches_pandas_reference(spark, shop_dir, trained):
    test = split_train_test(trained[1])[1].merge(
        reference_result(shop_dir, "customer_features")
    )
    predicted = test.prediction - test.monetary_dnn
    actual = test.label - test.monetary_dnn
    deciles = actual.groupby(10 - 10 * (predicted.rank(method="min") - 1) // len(test))
    lift = to_pandas(training.value_model_lift(spark, shop_dir)).sort_values("tenth")
    assert list(lift.customers) == list(deciles.size())
    assert np.allclose(lift.cumulative_share, deciles.sum().cumsum() / actual.sum())
    assert lift.cumulative_share.iloc[0] > 0.2


def test_baseline_plus_feature_contributions_equals_prediction(spark, odd_dir, trained):
    by_request = to_pandas(
        scoring.explain_predictions(spark, odd_dir, out_dir=trained[0])
    ).groupby("request_id")
    model = ValueModel.load(spark, training.model_location(trained[0]))
    scores = (
        to_pandas(model.score(SCORING_REQUESTS.read(spark, odd_dir)))
        .set_index("request_id")
        .sort_index()
    )
    assert set(by_request.size()) == {
        len(INPUT_COLUMNS)
    } and by_request.prediction.first().equals(scores.prediction.dropna())
    assert np.allclose(
        by_request.baseline.first() + by_request.contribution.sum(),
        by_request.prediction.first(),
    )

    baseline = {name: lit(value) for name, value in model.typical_inputs.items()}
    perturbed_df = (
        spark.range(1)
        .toDF("request_id")
        .withColumns({"customer_id": lit("7"), **baseline, "t": lit(2000)})
    )
    assert [
        row.feature
        for row in insight.compute_feature_contributions(model, perturbed_df).collect()
        if row.contribution
    ] == ["t"]


def test_challenger_is_promoted_only_if_it_outperforms_champion(spark, tmp_path):
    customer_ids = range(1, 120)
    template = "01/05/11 {0}@10; 03/05/11 {0}@10; 11/01/11 1@1"
    write_input(
        tmp_path,
        INVOICE_LINES,
        [row for i in customer_ids for row in make_history(str(i), template.format(i))],
    )
    write_input(tmp_path, INVOICE_FEED, [])

    def retrain_and_get_winner():
        comparison_df = training.retrain_and_promote_model(
            spark, tmp_path, out_dir=tmp_path
        )
        (winner,) = comparison_df.where("serving").collect()
        return (
            winner.role,
            VersionLog(spark, training.model_location(tmp_path)).latest().number,
        )

    assert retrain_and_get_winner() == ("champion", 1)
    sent_at = datetime(2011, 12, 14, tzinfo=UTC)
    write_input(
        tmp_path,
        INVOICE_FEED,
        [(i, sent_at, *make_line(str(i), "12/01/11", i, 20)) for i in customer_ids],
    )
    assert retrain_and_get_winner() == ("challenger", 2)
    assert retrain_and_get_winner() == ("champion", 2)


def test_challenger_matches_champion_without_new_data(spark, tmp_path):
    template = "01/05/11 {}@10; 03/05/11 {}@7; 11/01/11 {}@9"
    lines = [
        row
        for i in range(1, 120)
        for row in make_history(str(i), template.format(i, i % 7 + 1, i % 31))
    ]
    write_input(tmp_path, INVOICE_LINES, lines)
    write_input(
        tmp_path,
        INVOICE_DUMP,
        [(i, "dump.csv", csv_line(row)) for i, row in enumerate(lines)],
    )
    for source in (INVOICE_FEED, SCORING_REQUESTS):
        write_input(tmp_path, source, [])

    def retrain_and_assert_tie(**options):
        comparison_df = training.retrain_and_promote_model(
            spark, tmp_path, out_dir=tmp_path, **options
        )
        challenger, champion = comparison_df.orderBy("role").collect()
        assert challenger[1:-1] == pytest.approx(champion[1:-1]) and champion.serving
        return champion.kind, champion.measure

    scoring.lifetime_value_run(spark, tmp_path, out_dir=tmp_path)
    assert retrain_and_assert_tie() == ("ridge", "mae")
    train_df = with_split(
        OutputTable(spark, tmp_path, "features_n_target").read()
    ).where("split = 'train'")
    fit_value_model(train_df, kind="ridge_strong").save(
        spark, training.model_location(tmp_path)
    )
    assert retrain_and_assert_tie(measure="rmse") == ("ridge_strong", "rmse")


def fit_reference_ridge(df, penalty):
    """Fit ridge regression by augmented least squares and return the weights and a predict function.

    The penalty is applied by adding one row per weight to the design matrix.
    """
    mean = df[INPUT_COLUMNS].mean()
    std = df[INPUT_COLUMNS].std(ddof=0).replace(0, np.inf)
    design = np.vstack(
        [
            (df[INPUT_COLUMNS] - mean) / std,
            np.sqrt(penalty * len(df)) * np.eye(len(INPUT_COLUMNS)),
        ]
    )
    weights = np.linalg.lstsq(
        design, np.append(df[LABEL] - df[LABEL].mean(), np.zeros(len(INPUT_COLUMNS)))
    )[0]
    return (
        weights,
        lambda features: df[LABEL].mean()
        + ((features[INPUT_COLUMNS] - mean) / std) @ weights,
    )


@pytest.mark.parametrize("tables", ["odd_dir", "shop_dir"])
def test_linear_models_match_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    df = reference_result(data_dir, "customer_features").sort_values("customer_id")
    expected = {
        "intercept": df[LABEL].mean(),
        **dict(zip(INPUT_COLUMNS, fit_reference_ridge(df, 0.1)[0])),
    }
    assert dict(
        training.linear_value_model(spark, data_dir).collect()
    ) == pytest.approx(expected, rel=1e-8)

    results = training.cross_validate_value_model(spark, data_dir).collect()
    assert len({(result.fold, result.penalty) for result in results}) == 20
    for fold, penalty, *metrics in results:
        in_fold = np.arange(len(df)) % 5 == fold
        errors = (
            fit_reference_ridge(df[~in_fold], penalty)[1](df[in_fold])
            - df[LABEL][in_fold]
        ).abs()
        assert metrics == pytest.approx(
            [len(errors), errors.mean(), (errors**2).mean() ** 0.5], rel=1e-8
        )


def test_future_value_model_ranks_holdout_customers_and_is_calibrated(spark, shop_dir):
    scores = to_pandas(behaviour.future_value_model(spark, shop_dir))
    rfm = reference_result(shop_dir, "rfm_measures")
    rfm["label"] = rfm.holdout_value.clip(upper=100_000)
    assert values_by_customer(scores, "label") == pytest.approx(
        values_by_customer(rfm, "label")
    )
    train, test = split_train_test(scores)
    assert rank_correlation(test.prediction, test.label) >= 0.45
    assert train.prediction.mean() == pytest.approx(train.label.mean(), rel=0.05)


def test_large_calibration_factor_is_fitted_exactly(spark):
    df = literal_frame(
        spark,
        [(1.0, 700.0), (2.0, 800.0), (50.0, 1000.0)],
        "typical double, label double",
    )
    assert outlook.fit_calibration_factor(df, cap=1000.0) == pytest.approx(500)


def test_lapse_model_meets_holdout_auc_threshold_and_is_calibrated(spark, shop_dir):
    scores = to_pandas(behaviour.lapse_model(spark, shop_dir))
    rfm = reference_result(shop_dir, "rfm_measures")
    assert set(scores.customer_id[scores.lapsed]) == set(
        rfm.customer_id[rfm.holdout_frequency == 0]
    )
    _, test = split_train_test(scores)
    margins = np.subtract.outer(
        test.probability[test.lapsed].to_numpy(),
        test.probability[~test.lapsed].to_numpy(),
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.75
    assert test.probability.mean() == pytest.approx(test.lapsed.mean(), abs=0.1)
