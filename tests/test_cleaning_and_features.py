"""Test the business rules against hand-calculated results for each customer."""

import random
from datetime import date

import pytest

from tallyworth import Rules
from tallyworth.operators.cleaning import (
    clean_orders,
    reconcile_lines,
    threshold_sensitivity,
)
from tallyworth.operators.features import customer_features, excluded_customers
from tallyworth.sources.inputs import INVOICE_LINES, ORDER_DAYS
from tests.odd_shop import boundary_lines, edge_case_rows
from tests.support import make_df, make_history, sorted_rows

EXPECTED_ORDER_COUNTS = {
    "two invoices in a day": 3,
    "idle for 90 days": 3,
    "return day": 4,
    "mixed day": 3,
    "third day on the cutoff": 4,
    "day below one": 4,
    "on the limit": 3,
    "above the limit": 3,
    "capped target": 3,
    "capped repeat value": 4,
    "negative repeat value": 4,
    "after the as-of day": 3,
    "repeat by dropped days": 1,
    "undated line": 4,
    "active by a dropped day": 2,
    "two spellings": 2,
    "no price": 3,
    "rounds to nothing": 2,
    "half a cent on average": 3,
    "first day dropped": 3,
    "unpadded dates": 3,
}

EXPECTED_FEATURES = {
    "two invoices in a day": (
        45,
        20,
        2,
        1,
        104,
        250,
        52,
        22.5,
        7,
        0,
        0,
        1,
        20,
        145,
        145,
    ),
    "idle for 90 days": (35, 20, 2, 1, 31, 215, 15.5, 17.5, 5, 0, 0, 1, 20, 36, 36),
    "return day": (130, 15, 3, 2, 59, 215, 19.67, 43.33, 4.33, 1, 1, 2, 15, 135, 135),
    "mixed day": (150, 50, 2, 1, 31, 215, 15.5, 75, 7.5, 0, 0, 1, 50, 151, 151),
    "third day on the cutoff": (
        200,
        75,
        3,
        2,
        68,
        68,
        22.67,
        66.67,
        5,
        0,
        0,
        2,
        75,
        220,
        220,
    ),
    "day below one": (
        18.5,
        4.25,
        3,
        2,
        59,
        215,
        19.67,
        6.17,
        1,
        1,
        1,
        2,
        4.25,
        19.5,
        19.5,
    ),
    "on the limit": (
        15000,
        5000,
        2,
        1,
        31,
        215,
        15.5,
        7500,
        100,
        0,
        0,
        1,
        5000,
        15001,
        15001,
    ),
    "capped target": (
        200,
        100,
        2,
        1,
        31,
        215,
        15.5,
        100,
        10,
        0,
        0,
        1,
        100,
        100000,
        200200,
    ),
    "capped repeat value": (
        10000,
        105000,
        3,
        2,
        59,
        215,
        19.67,
        3333.33,
        333.33,
        1,
        1,
        2,
        100000,
        10001,
        10001,
    ),
    "after the as-of day": (20, 10, 2, 1, 31, 215, 15.5, 10, 1, 0, 0, 1, 10, 30, 30),
    "undated line": (20, 10, 2, 1, 31, 215, 15.5, 10, 1, 0, 0, 1, 10, 28, 28),
    "active by a dropped day": (
        20,
        10,
        2,
        1,
        31,
        215,
        15.5,
        10,
        1,
        0,
        0,
        1,
        10,
        20,
        20,
    ),
    "no price": (20, 10, 2, 1, 59, 215, 29.5, 10, 1, 0, 0, 1, 10, 21, 21),
    "half a cent on average": (
        2.01,
        1.01,
        2,
        1,
        31,
        215,
        15.5,
        1.01,
        1,
        0,
        0,
        1,
        1.01,
        3.01,
        3.01,
    ),
    "first day dropped": (150, 50, 2, 1, 28, 184, 14, 75, 1, 0, 0, 1, 50, 151, 151),
    "unpadded dates": (20, 10, 2, 1, 35, 250, 17.5, 10, 1, 0, 0, 1, 10, 21, 21),
}


def features_by_customer(spark, lines, rules=Rules()):
    features_df = customer_features(clean_orders(make_df(spark, lines), rules), rules)
    return {row.customer_id: row[1:] for row in features_df.collect()}


def test_cleaning_handles_boundary_cases(spark):
    cleaned_df = clean_orders(make_df(spark, boundary_lines()))
    assert (
        dict(cleaned_df.groupBy("customer_id").count().collect())
        == EXPECTED_ORDER_COUNTS
    )


def test_features_handle_boundary_cases(spark):
    assert features_by_customer(spark, boundary_lines()) == EXPECTED_FEATURES


def test_all_rules_are_configurable(spark):
    rules = Rules(
        cutoff=date(1999, 6, 30),
        as_of=date(2000, 1, 10),
        active_days=10,
        min_positive_days=3,
        return_below=25.0,
        monetary_limit=100.0,
        frequency_cap=1,
        monetary_cap=24.0,
        target_cap=61.0,
    )
    lines = [
        *make_history(
            "kept", "06/01/99 1@10; 06/02/99 1@20; 06/04/99 1@30; 12/31/99 1@5"
        ),
        *make_history(
            "too idle", "06/01/99 1@10; 06/02/99 1@20; 06/04/99 1@30; 12/30/99 1@5"
        ),
        *make_history("too few days", "06/01/99 1@10; 06/02/99 1@20; 12/31/99 1@5"),
        *make_history(
            "too large", "06/01/99 1@10; 06/02/99 1@20; 06/04/99 1@71; 12/31/99 1@5"
        ),
    ]
    assert features_by_customer(spark, lines, rules) == {
        "kept": (60, 25, 3, 2, 3, 29, 1, 20, 1, 2, 1, 1, 24, 61, 65)
    }


def test_rejects_cutoff_after_as_of_date():
    with pytest.raises(ValueError, match="lies after"):
        Rules(cutoff=date(2012, 1, 1))


def test_features_ignore_row_order_and_null_customer_ids(spark):
    lines = edge_case_rows(INVOICE_LINES)
    lines_with_customer_id = [row for row in lines if row[6] is not None]
    random.Random(0).shuffle(lines_with_customer_id)
    assert features_by_customer(spark, lines_with_customer_id) == features_by_customer(
        spark, lines
    )


def test_audits_agree_with_cleaning(spark, odd_dir):
    lines_df = INVOICE_LINES.read(spark, odd_dir)
    assert (
        sum(row.line_count for row in reconcile_lines(lines_df).collect())
        == lines_df.count()
    )
    (baseline,) = threshold_sensitivity(
        lines_df, active_days=[90], min_days=[2]
    ).collect()
    assert baseline.order_count == clean_orders(lines_df).count()


def test_every_customer_has_features_or_exclusion_reason(spark, odd_dir):
    orders_df = ORDER_DAYS.read(spark, odd_dir)
    combined_ids_df = (
        customer_features(orders_df)
        .select("customer_id")
        .union(excluded_customers(orders_df).select("customer_id"))
    )
    assert sorted_rows(combined_ids_df) == sorted_rows(
        orders_df.select("customer_id").distinct()
    )
