"""Tests for mean ranks: shuffle volume and independence from sampling."""

from math import inf, nan

import numpy as np
import pytest

from tallyworth.operators import ranking
from tallyworth.operators.statistics import feature_correlations, mean_ranks
from tallyworth.sources.scratch import literal_frame, materialize
from tests.support import count_shuffled_rows, sorted_rows, to_pandas


def test_shuffles_rare_values_once_and_skips_frequent_value(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ranking,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    input_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 5000, id) AS amount"
    )
    ranks_df = mean_ranks(input_df, "id", ["amount"], max_common=100)
    assert (
        to_pandas(ranks_df)
        .set_index("id")
        .sort_index()
        .equals(to_pandas(input_df).set_index("id").rank())
    )
    assert (
        9_000
        < sum(count_shuffled_rows(df, "value") for df in [*materialized_dfs, ranks_df])
        < 11_000
    )


@pytest.mark.parametrize("max_common", [0, 4, 100])
def test_edge_case_ranks_are_independent_of_sampling(spark, max_common):
    amounts = [
        -inf,
        -1e-9,
        0.0,
        1e-6,
        2e-6,
        2.0000001e-6,
        1e200,
        1e200,
        inf,
        nan,
        nan,
        None,
    ]
    ranks = [1, 2.5, 2.5, 4, 5.5, 5.5, 7.5, 7.5, 9, 10.5, 10.5, None]
    rows = [(key, amount, 7) for key, amount in enumerate(amounts)]
    rows += [(12, None, 8), (12, None, 9), (13, None, None), (None, None, 10)]
    input_df = literal_frame(spark, rows, "id long, amount double, orders long")
    actual = sorted_rows(mean_ranks(input_df, "id", ["amount", "orders"], max_common))
    assert actual == [
        *((key, rank, 6.5) for key, rank in enumerate(ranks)),
        (12, None, 14),
        (None, None, 15),
    ]


def test_duplicate_or_null_id_counts_as_one_customer_with_max_ranks(spark):
    rows = [("a", 1, 5), ("a", 2, 1), (None, 3, 2), (None, 4, 3), ("b", 5, 4)]
    features_df = literal_frame(spark, rows, "customer_id string, x long, y long")
    (actual,) = feature_correlations(features_df, ["x", "y"]).collect()
    assert (actual.pearson, actual.spearman) == pytest.approx(
        (0, np.corrcoef([2, 4, 5], [5, 3, 4])[0, 1])
    )


def test_empty_input_returns_no_ranks(spark):
    assert mean_ranks(
        spark.range(0).selectExpr("id", "id AS amount"), "id", ["amount"]
    ).isEmpty()
