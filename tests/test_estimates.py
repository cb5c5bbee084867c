"""Check sketches, clusters, nearest neighbours, confidence intervals and state values against brute-force results."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tallyworth.errors import NotConvergedError
from tallyworth.models import bootstrap
from tallyworth.models.clusters import cluster_customers
from tallyworth.models.lookalikes import find_lookalikes
from tallyworth.plans import audits, behaviour, reports
from tallyworth.sources.inputs import ORDER_DAYS
from tests.odd_shop import edge_case_rows
from tests.support import (
    reference_result,
    make_df,
    sorted_rows,
    sql,
    to_pandas,
    write_input,
)


@pytest.fixture(params=["odd_dir", "shop_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_monthly_buyers_are_within_five_percent(spark, data_dir):
    orders = reference_result(data_dir, "daily_orders").dropna(
        subset=["customer_id", "order_date"]
    )
    months = orders.order_date.map(lambda day: day.year * 12 + day.month)
    rows = reports.approx_monthly_buyers(spark, data_dir).collect()
    assert len(rows) == months.nunique()
    for month, *estimates in rows:
        end = month.year * 12 + month.month
        exact_counts = [
            orders.customer_id[months.between(start, end)].nunique()
            for start in (end, end - 11, 0)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_clip_limits_are_observed_values_within_rank_tolerance(spark, data_dir):
    orders = to_pandas(ORDER_DAYS.read(spark, data_dir))
    measures = {
        "order_value": orders.order_value,
        "customer_value": reference_result(
            data_dir, "customer_targets"
        ).target_monetary,
        "customer_orders": orders.groupby("customer_id").size(),
    }
    rows = audits.approx_clip_limits(spark, data_dir).collect()
    assert len(rows) == 24
    for measure, per_mille, count, estimate in rows:
        values = measures[measure]
        assert count == len(values) and (values == estimate).any()
        assert (
            (values < estimate).mean() - 0.0005
            <= per_mille / 1000
            <= (values <= estimate).mean() + 0.0005
        )


def test_heavy_hitter_counts_are_exact(spark, data_dir):
    lines = sql(
        data_dir,
        "SELECT customerid AS customer, stockcode AS product FROM invoice_lines",
    ).to_pandas()
    counts = [
        (column, *pair, len(lines))
        for column in lines
        for pair in lines[column].value_counts().items()
    ]
    expected = sorted(row for row in counts if row[2] >= len(lines) / 1000)
    assert sorted_rows(audits.heavy_accounts_and_products(spark, data_dir)) == expected


def test_recency_state_values_match_value_iteration(spark, data_dir):
    spend = defaultdict(lambda: defaultdict(float))
    next_month_spend = defaultdict(list)
    for customer, day, value in reference_result(data_dir, "purchase_days").itertuples(
        index=False
    ):
        spend[customer][day.year * 12 + day.month] += float(value)
    for monthly_spend in spend.values():
        recency = 0
        for month in range(min(monthly_spend), 2011 * 12 + 11):
            recency = 0 if month in monthly_spend else min(recency + 1, 12)
            next_month_spend[recency].append(monthly_spend.get(month + 1, 0))
    states = {
        recency: (len(obs), np.mean(np.array(obs) > 0), np.mean(obs))
        for recency, obs in next_month_spend.items()
    }
    values = np.zeros(13)
    for _ in range(5000):
        for recency, (_, rate, reward) in states.items():
            values[recency] = 0.99 * (
                reward + rate * values[0] + (1 - rate) * values[min(recency + 1, 12)]
            )

    expected = [
        (recency, *states[recency], values[recency]) for recency in sorted(states)
    ]
    np.testing.assert_allclose(
        sorted_rows(reports.recency_state_values(spark, data_dir)), expected, rtol=1e-9
    )


def reference_scaled_features(data_dir):
    query = """
        SELECT customer_id, ln(count(*)), ln(1 + avg(abs(order_value))), ln(1 + max(order_date) - min(order_date))
        FROM order_days WHERE order_date IS NOT NULL GROUP BY customer_id
    """
    log_features = sql(data_dir, query).to_pandas().set_index("customer_id")
    return ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)


def one_time_buyers(values, day=date(2011, 1, 1)):
    return [
        (f"{day} buyer {i}", day, float(value), 1) for i, value in enumerate(values)
    ]


def test_clusters_are_compact_converged_and_deterministic(spark, shop_dir):
    result = (
        to_pandas(behaviour.customer_clusters(spark, shop_dir))
        .set_index("customer_id")
        .sort_index()
    )
    points = reference_scaled_features(shop_dir).sort_index()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(result.cluster).mean().to_numpy(),
        axis=2,
    )
    assert set(result.cluster) == set(range(6))
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.42 * points.size

    rerun = to_pandas(
        cluster_customers(ORDER_DAYS.read(spark, shop_dir).repartition(7))
    )
    assert rerun.set_index("customer_id").sort_index().cluster.equals(result.cluster)


def test_full_table_iterations_recover_from_poor_initial_centroids(spark, shop_dir):
    orders_df = ORDER_DAYS.read(spark, shop_dir)
    points = reference_scaled_features(shop_dir).sort_index()
    with pytest.raises(NotConvergedError):
        cluster_customers(orders_df, sample_size=1, max_steps=2)
    clusters = (
        to_pandas(cluster_customers(orders_df, sample_size=1))
        .set_index("customer_id")
        .sort_index()
        .cluster
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(clusters).mean().to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.998
    assert (distances.min(axis=1) ** 2).sum() <= 0.42 * points.size


@pytest.mark.parametrize(
    "values, clusters", [([5] * 3000 + [6, 7, 8, 9, 10], 6), ([5, 5, 9], 2)]
)
def test_rare_points_form_separate_clusters(spark, values, clusters):
    result = to_pandas(
        cluster_customers(
            make_df(spark, one_time_buyers(values), ORDER_DAYS.schema), sample_size=50
        )
    )
    assert set(result.cluster) == set(range(clusters)) and result.distance.max() < 1e-9


@pytest.mark.parametrize(
    "orders, cell_customers",
    [
        (
            edge_case_rows(ORDER_DAYS)
            + one_time_buyers([9] * 500 + list(range(1, 900))),
            60,
        ),
        (edge_case_rows(ORDER_DAYS), 1),
        (one_time_buyers([1, 2, 2]), 8000),
    ],
    ids=["a crowd on one point", "tiny cells", "fewer than six"],
)
def test_lookalikes_are_exact_nearest_neighbours(
    spark, tmp_path, orders, cell_customers
):
    write_input(tmp_path, ORDER_DAYS, orders)
    points = reference_scaled_features(tmp_path)
    result = to_pandas(
        find_lookalikes(ORDER_DAYS.read(spark, tmp_path), cell_customers=cell_customers)
    )
    assert set(result.customer_id) == set(points.index)
    for customer, nearest in result.sort_values("neighbour_rank").groupby(
        "customer_id"
    ):
        distances = np.sqrt(
            ((points.drop(customer) - points.loc[customer]) ** 2).sum(axis=1)
        )
        assert (
            list(nearest.neighbour_rank) == list(range(1, len(nearest) + 1))
            and nearest.neighbour_id.is_unique
        )
        np.testing.assert_allclose(nearest.distance, distances.nsmallest(5), atol=1e-9)
        np.testing.assert_allclose(
            nearest.distance, distances[nearest.neighbour_id], atol=1e-9
        )


@pytest.mark.parametrize("block_customers", [bootstrap.BLOCK_CUSTOMERS, 100])
def test_bootstrap_bounds_lie_in_the_tails_of_a_full_bootstrap(
    spark, tmp_path, monkeypatch, block_customers
):
    monkeypatch.setattr(bootstrap, "BLOCK_CUSTOMERS", block_customers)
    rng = np.random.default_rng(0)
    sizes = [1, 2, 3, 7, 300, 3072]
    cohorts = {
        date(2000 + year, 1, 1): np.ceil(rng.lognormal(6, 2, size))
        for year, size in enumerate(sizes)
    }
    for day, values in cohorts.items():
        write_input(
            tmp_path, ORDER_DAYS, one_time_buyers(values, day + timedelta(days=40))
        )

    rows = sorted_rows(behaviour.bootstrap_mean_value(spark, tmp_path))
    assert len(rows) == len(cohorts) and rows == sorted_rows(
        behaviour.bootstrap_mean_value(spark, tmp_path)
    )
    for quarter, customer_count, mean, lower, upper in rows:
        values = cohorts[quarter].clip(max=100_000)
        means = [rng.choice(values, len(values)).mean() for _ in range(10_000)]
        p1, p5, p95, p99 = np.quantile(means, [0.01, 0.05, 0.95, 0.99])
        assert (customer_count, mean) == pytest.approx((len(values), values.mean()))
        assert p1 - 1e-9 <= lower <= p5 + 1e-9 and p95 - 1e-9 <= upper <= p99 + 1e-9
