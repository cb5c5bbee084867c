"""Test the probabilistic models against textbook formulas and customers simulated from known parameters."""

from dataclasses import astuple
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import pytest

from tallyworth.models import buying
from tallyworth.models.buying import PurchaseModel, SpendModel
from tallyworth.plans import behaviour
from tallyworth.sources.outputs import OutputTable
from tests.support import reference_result, to_pandas


def log_beta(a, b):
    return lgamma(a) + lgamma(b) - lgamma(a + b)


def purchase_likelihood(buyer, r, alpha, a, b):
    x = buyer.frequency
    log_alive = log_beta(a, b + x) - (r + x) * log(alpha + buyer.t)
    log_churned = (
        log_beta(a + 1, b + x - 1) - (r + x) * log(alpha + buyer.recency)
        if x
        else -np.inf
    )
    return (
        lgamma(r + x)
        - lgamma(r)
        + r * log(alpha)
        - log_beta(a, b)
        + np.logaddexp(log_alive, log_churned)
    )


def spend_likelihood(buyer, p, q, g):
    x, m = buyer.frequency, buyer.monetary
    return (
        -log_beta(p * x, q)
        + q * log(g)
        + (p * x - 1) * log(m)
        + p * x * log(x)
        - (p * x + q) * log(g + m * x)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "shop_dir"])
@pytest.mark.parametrize(
    "job, table, likelihood, min_frequency",
    [
        (behaviour.fit_purchase_model, "purchase_model", purchase_likelihood, 0),
        (behaviour.fit_spend_model, "spend_model", spend_likelihood, 1),
    ],
)
def test_fitted_parameters_locally_maximise_likelihood(
    spark, request, tmp_path, tables, job, table, likelihood, min_frequency
):
    data_dir = request.getfixturevalue(tables)
    buyers = list(
        reference_result(data_dir, "rfm_measures")
        .query(f"frequency >= {min_frequency}")
        .itertuples()
    )
    (fit,) = job(spark, data_dir, out_dir=tmp_path).collect()
    customer_count, *parameters, reported_log_likelihood = fit

    def mean_log_likelihood(parameters):
        return np.mean([likelihood(buyer, *parameters) for buyer in buyers])

    assert customer_count == len(buyers) and reported_log_likelihood == pytest.approx(
        mean_log_likelihood(parameters), rel=1e-7
    )
    rng = np.random.default_rng(0)
    for noise_scale in np.repeat([0.003, 0.03, 0.3, 2], 20):
        assert (
            mean_log_likelihood(
                parameters * np.exp(rng.normal(0, noise_scale, len(parameters)))
            )
            <= reported_log_likelihood + 1e-6
        )
    assert OutputTable(spark, tmp_path, table).read().collect() == [fit]


@pytest.fixture(scope="module")
def drawn(spark):
    """Simulate customer histories from the default models, including spend over the next 365 days."""
    rng = np.random.default_rng(1)
    purchase_model = PurchaseModel()
    spend_model = SpendModel()
    rows = []
    for age in rng.integers(200, 800, 20_000):
        rate = rng.gamma(purchase_model.r, 1 / purchase_model.alpha)
        purchases_until_churn = rng.geometric(
            rng.beta(purchase_model.a, purchase_model.b)
        )
        times = np.sort(rng.uniform(0, age + 365, rng.poisson(rate * (age + 365))))[
            :purchases_until_churn
        ]
        values = rng.gamma(
            spend_model.p, 1 / rng.gamma(spend_model.q, 1 / spend_model.g), len(times)
        )
        is_observed = times <= age
        rows.append(
            {
                "frequency": is_observed.sum(),
                "recency": round(times[is_observed].max(initial=0)),
                "t": age,
                "repeat_value": values[is_observed].sum(),
                "monetary": values[is_observed].sum() / max(is_observed.sum(), 1),
                "later_value": values[~is_observed].sum(),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_fits_recover_true_parameters(drawn):
    assert buying.fit_purchases(drawn).parameters == pytest.approx(
        astuple(PurchaseModel()), rel=0.15
    )
    assert buying.fit_spend(drawn).parameters == pytest.approx(
        astuple(SpendModel()), rel=0.15
    )


def test_fitted_forecast_total_matches_actual_spend(drawn):
    forecasts = to_pandas(buying.with_fitted_forecast(drawn, 365))
    assert forecasts.expected_value.sum() == pytest.approx(
        forecasts.later_value.sum(), rel=0.1
    )


def test_every_buyer_gets_a_finite_fitted_forecast(spark, odd_dir):
    forecasts = to_pandas(behaviour.fitted_customer_value(spark, odd_dir)).set_index(
        "customer_id"
    )
    assert set(forecasts.index) == set(
        reference_result(odd_dir, "rfm_segments").customer_id
    )
    assert np.isfinite(forecasts).all(axis=None) and (forecasts >= 0).all(axis=None)


@pytest.mark.parametrize(
    "model", [PurchaseModel(), PurchaseModel(a=1.0), PurchaseModel(4.0, 9.0, 2.5, 0.7)]
)
def test_expected_purchases_match_a_sum_over_purchase_counts(spark, model):
    def compute_expected_purchases(x, t):
        """Sum P(n purchase opportunities) * E[purchases before churn | n] over n."""
        shape = model.r + x
        z = 126 / (model.alpha + t + 126)
        total = 0
        purchases = 0
        survival_prob = 1
        for n in range(1, 3000):
            purchases = purchases + survival_prob
            survival_prob = (
                survival_prob * (model.b + x + n - 1) / (model.a + model.b + x + n - 1)
            )
            log_binomial_coeff = lgamma(shape + n) - lgamma(shape) - lgamma(n + 1)
            total += purchases * exp(
                log_binomial_coeff + n * log(z) + shape * log(1 - z)
            )
        return total

    frequency = [0, 0, 1, 40, 790, 9000]
    age = [0, 15_000, 1, 300, 798, 15_000]
    histories = spark.createDataFrame(
        pa.table(
            {"frequency": frequency, "recency": age, "t": age, "repeat_value": age}
        )
    )
    forecasts = to_pandas(buying.with_forecast(histories, model, SpendModel(), 126))
    assert list(forecasts.expected_purchases / forecasts.p_alive) == pytest.approx(
        list(map(compute_expected_purchases, frequency, age)), rel=1e-8
    )
