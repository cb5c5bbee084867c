"""Tests for customer value by first-purchase product: shuffle volume and edge-case invoice lines."""

from tallyworth.operators import products
from tallyworth.sources.scratch import materialize
from tests.support import make_df, make_line, count_shuffled_rows, sorted_rows


def test_products_are_shuffled_once_and_only_for_candidate_first_purchase_days(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        products,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    days = ["06/01/10", *(f"01/{day:02}/11" for day in range(1, 21))]
    lines = [
        make_line(str(customer), day, 1, 2) for customer in range(50) for day in days
    ]
    assert sorted_rows(products.first_product_values(make_df(spark, lines))) == [
        ("MUG", 50, 1, 40, 1)
    ]

    # Spark names the partial aggregation buffer of collect_set "buf".
    assert (
        50
        <= sum(
            count_shuffled_rows(df, column)
            for df in materialized_dfs
            for column in ("buf", "products")
        )
        <= 100
    )


def test_first_product_values_handles_edge_case_lines(spark):
    # These lines and their data quality issues are synthetic.
    lines = [
        make_line("undone", "01/04/10", 1, 5, product="PEN"),
        make_line("undone", "01/04/10", -1, 5, product="PEN"),
        *[make_line("undone", "02/01/10", 1, 5)] * 2,
        make_line("undone", "2/1/10", 1, None, product="GIFT"),
        make_line("undone", "02/01/10", -1, 1, product="PEN"),
        *[make_line("undone", "02/01/11", 1, 20, product="PEN")] * 2,
        make_line("undone", "02/02/11", 1, 1000),
        make_line("nameless", "03/01/10", 1, 5, product=None),
        make_line("nameless", "03/02/10", -1, 8),
        make_line("credited", "03/01/10", -1, -5),
        make_line("", "12/12/10", 1, 5),
        make_line("", "12/12/10", None, 5, product="PEN"),
        make_line("", None, 1, 1000),
        make_line("late", "12/01/10", 1, 0, product="PEN"),
        make_line("late", "12/13/10", 1, 5, product="PEN"),
        make_line("unpriced", "03/01/10", 1, None, product="PEN"),
        make_line(None, "03/01/10", 1, 5, product="PEN"),
    ]
    result_df = products.first_product_values(make_df(spark, lines))
    assert sorted_rows(result_df) == [("GIFT", 1, 1, 40, 5), ("MUG", 2, 0.5, 20, 2.5)]


def test_empty_input_returns_no_products(spark):
    assert products.first_product_values(make_df(spark, [])).isEmpty()
