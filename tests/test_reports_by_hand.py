"""Check reports and audits on small inputs against hand-calculated results."""

import math
from datetime import date

import pytest

from tallyworth.catalog import get_jobs
from tallyworth.sources.inputs import INVOICE_LINES, ORDER_DAYS, SCORING_REQUESTS
from tallyworth.sources.schemas import MODEL_INPUTS
from tests.support import make_history, make_line, sorted_rows, write_input


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job_name, rows, source=INVOICE_LINES):
        write_input(tmp_path, source, rows)
        return sorted_rows(get_jobs()[job_name](spark, str(tmp_path)))

    return run_report


def customers(**histories):
    return [
        row
        for customer, history in histories.items()
        for row in make_history(customer, history)
    ]


def make_request(request_id, customer, **overrides):
    defaults = dict.fromkeys(MODEL_INPUTS, 1) | {"frequency_dnn": 2}
    return request_id, customer, *(defaults | overrides).values()


def make_orders_around_cutoff(customer, past_value, future_value):
    return [
        (customer, date(2011, month, 1), float(value), 1)
        for month, value in ((1, past_value), (2, past_value), (9, future_value))
    ]


def test_cohort_curves_handle_inactive_months_returns_and_lines_before_first_purchase(
    report,
):
    lines = customers(
        ann="08/15/11 -1@7; 09/01/11 -1@2; 09/10/11 1@10; 11/05/11 -1@4; 12/12/11 1@6; 12/13/11 1@99",
        bob="09/30/11 2@10",
        cy="11/30/11 1@5",
        only_returns="09/02/11 -1@3",
    )
    september = date(2011, 9, 1)
    november = date(2011, 11, 1)
    assert report("cohort_value_curves", lines) == [
        (september, 0, 2, 2, 28, 14),
        (september, 1, 2, 0, 0, 14),
        (september, 2, 2, 0, -4, 12),
        (september, 3, 2, 1, 6, 15),
        (november, 0, 1, 1, 5, 5),
        (november, 1, 1, 0, 0, 5),
    ]


def test_first_order_product_value(report):
    lines = customers(ann="01/01/10 -1@5; 03/01/10 2@5; 03/01/11 1@30; 03/02/11 1@99")
    lines += customers(bob="12/12/10 1@5; 01/01/11 -1@6")
    lines += [
        make_line("ann", "03/01/10", 1, 1, product="PEN"),
        make_line("ann", "03/01/10", -1, 1, product="HAT"),
    ]
    lines += [make_line("too late", "12/13/10", 1, 1, product="CUP")]
    assert report("first_order_product_value", lines) == [
        ("MUG", 2, 0.5, 12, 1),
        ("PEN", 1, 1, 30, 2.5),
    ]


def test_column_profile(report):
    lines = [
        make_line("é😀 ", None, -3, math.nan),
        make_line("", None, 5, -0.0),
        make_line(None, None, 5, 0),
        make_line("", None, None, 2),
    ]
    profile = {name: stats for name, *stats in report("invoice_column_profile", lines)}
    assert profile["customerid"] == [1, 2, 1, 3, None, None, None]
    assert profile["invoicedate"] == [4, 0, 0, None, None, None, None]
    assert profile["quantity"] == [1, 2, None, None, 1, -3, 5]
    assert profile["unitprice"] == [0, 3, None, None, 0, 0, 2]


def test_date_audit(report):
    lines = customers(
        ann="01/05/11 1@1; 02/30/11 1@1; 03/05/2011 1@1; NULL 1@1", bob="12/13/11 1@1"
    )
    assert report("invoice_date_audit", lines) == [
        ("99/99/99", 3, 1, 1, date(2011, 1, 5), date(2011, 12, 13), 2),
        ("99/99/9999", 1, 0, 1, date(2020, 3, 5), date(2020, 3, 5), 1),
        (None, 1, 1, 0, None, None, 1),
    ]


def test_duplicate_lines(report):
    lines = 3 * make_history("ann", "01/05/11 2@3") + customers(
        ann="1/5/11 2@3", bob="01/05/11 2@3"
    )
    lines += 2 * make_history(None, "NULL 1@NULL; NULL 1@4")
    assert report("repeated_invoice_lines", lines) == [
        ("ann", 1, 2, 12, 24),
        (None, 2, 2, 4, 8),
    ]


def test_duplicate_lines_with_signed_zeros_nan_and_nulls_in_different_columns(report):
    lines = [
        make_line("ann", None, 1, price)
        for price in (0.0, -0.0, math.nan, -math.nan, 0.125, 0.125, 7)
    ]
    lines += [
        make_line("bob", None, 1, 2, invoice="7", product=None),
        make_line("bob", None, 1, 2, invoice=None, product="7"),
    ]
    lines += 3 * [(None,) * 8]
    assert report("repeated_invoice_lines", lines) == [
        ("ann", 3, 3, 0.125, 7.25),
        (None, 1, 2, 0, 0),
    ]


def test_customer_id_variants(report):
    lines = [
        make_line(customer, None, 1, 2)
        for customer in ("17", "17", "17 ", "17.0", "170", "17.00", None)
    ]
    expected_variants = [
        ("17", "17", 2, 4, 3),
        ("17", "17 ", 1, 2, 3),
        ("17", "17.0", 1, 2, 3),
    ]
    assert report("split_customer_ids", lines) == expected_variants


def test_feature_correlations(report):
    # Past spend is 20, 40 and 60, and the targets are 120, 100 and 170.
    customer_specs = ("ann", 10, 100), ("bob", 20, 60), ("cy", 30, 110)
    orders = [
        row for spec in customer_specs for row in make_orders_around_cutoff(*spec)
    ]
    pairs = {
        (a, b): coefficients
        for a, b, *coefficients in report("feature_correlations", orders, ORDER_DAYS)
    }
    assert len(pairs) == 91 and pairs["monetary_dnn", "recency"] == [None, None]
    assert pairs["monetary_dnn", "target_monetary_clipped"] == pytest.approx(
        [1000 / math.sqrt(800 * 2600), 0.5]
    )


def test_feature_drift(report, tmp_path):
    # The only training value falls in the first bin, and the only finite request value in the last.
    write_input(tmp_path, ORDER_DAYS, make_orders_around_cutoff("ann", 10, 1))
    requests = [
        make_request(1, "x", monetary_dnn=50),
        make_request(2, "y", monetary_dnn=math.nan),
    ]
    drift_by_feature = {
        name: stats
        for name, *stats in report("feature_drift", requests, SCORING_REQUESTS)
    }
    assert drift_by_feature["monetary_dnn"] == pytest.approx(
        [1, 20, 50, 2 * (1.5 - 0.5) / 6 * math.log(3)]
    )


def test_request_validation_rules(report):
    requests = [
        make_request(1, None),
        make_request(2, "ann"),
        make_request(3, "ann", monetary_dnn=15_000),
        make_request(4, "bob", t=None, recency=9),
        make_request(5, "cy", recency=2, frequency_btyd=2),
        make_request(6, "di", cnt_returns=0, monetary_btyd=0),
    ]
    assert [
        row[:2]
        for row in report("validate_scoring_requests", requests, SCORING_REQUESTS)
    ] == [
        (1, "no_customer"),
        (2, "superseded"),
        (4, "missing_input"),
        (5, "frequency_mismatch"),
        (5, "recency_range"),
        (6, "outside_training_range"),
        (6, "return_flag"),
    ]


def test_run_rate_backtest(report):
    # The first order is 252 days before the last cutoff, and the second is 126 days before it.
    spend = {
        date(2010, 11, 29): 100,
        date(2011, 4, 4): 60,
        date(2011, 8, 8): 40,
        date(2011, 12, 12): 70,
        None: 999,
    }
    orders = [("ann", day, float(value), 1) for day, value in spend.items()] + [
        ("bob", date(2011, 8, 1), 10.0, 1)
    ]
    *_, last_period, run_rate = report("run_rate_backtest", orders, ORDER_DAYS)
    assert last_period == (
        date(2011, 8, 8),
        "last_period",
        2,
        35,
        25,
        20,
        pytest.approx(math.sqrt(500)),
    )
    assert run_rate == (
        date(2011, 8, 8),
        "run_rate",
        2,
        35,
        55,
        20,
        pytest.approx(math.sqrt(500)),
    )


def test_tier_migration(report):
    lines = customers(
        ann="12/13/09 1@10; 12/13/10 1@50",
        bob="12/12/10 1@10",
        cy="06/01/10 1@30; 12/12/11 1@5",
        di="12/12/09 1@9",
    )
    assert report("value_tier_migration", lines) == [
        (1, 0, 1, 10, 0),
        (1, 3, 1, 10, 50),
        (4, 1, 1, 30, 5),
    ]


def test_country_rollup(report):
    lines = [
        make_line("ann", "01/05/11", 2, 5, country=" norland"),
        make_line("ann", "junk", -1, 3),
    ]
    lines += [make_line(None, "01/31/11", 1, 4, country=None)]
    january = date(2011, 1, 1)
    assert report("country_value_rollup", lines) == [
        ("all", None, None, 1, 14, -3, 11, 4),
        ("country", "NORLAND", None, 1, 10, -3, 7, 0),
        ("country", None, None, 0, 4, 0, 4, 4),
        ("country_month", "NORLAND", january, 1, 10, 0, 10, 0),
        ("country_month", "NORLAND", None, 1, 0, -3, -3, 0),
        ("country_month", None, january, 0, 4, 0, 4, 4),
        ("month", None, january, 1, 14, 0, 14, 4),
        ("month", None, None, 1, 0, -3, -3, 0),
    ]


def test_active_base(report):
    lines = customers(
        ann="01/01/11 1@1; 04/02/11 -1@1",
        bob="01/01/11 1@1; 04/03/11 1@1",
        early="05/01/09 1@1",
    )
    daily_rows = report("active_base_by_day", lines)
    assert len(daily_rows) == 925 and daily_rows[0] == (date(2009, 6, 1), 1, 0, 0)
    assert [row for row in daily_rows if any(row[2:])] == [
        (date(2009, 7, 31), 0, 0, 1),
        (date(2011, 1, 1), 2, 2, 0),
        (date(2011, 4, 2), 1, 0, 1),
        (date(2011, 4, 3), 2, 1, 0),
        (date(2011, 7, 2), 1, 0, 1),
        (date(2011, 7, 3), 0, 0, 1),
    ]


def test_repurchase_survival(report):
    lines = customers(
        ann="01/01/11 1@1; 01/11/11 1@1; 01/12/11 1@1",
        bob="12/02/11 1@1; 12/13/11 1@1",
        cy="01/01/11 1@1; 01/05/11 -1@1; 01/21/11 1@1",
        di="11/12/11 1@1",
    )
    assert report("repurchase_survival", lines) == [
        (10, 4, 1, 1, pytest.approx(3 / 4)),
        (20, 2, 1, 0, pytest.approx(3 / 8)),
        (30, 1, 0, 1, pytest.approx(3 / 8)),
    ]


def test_recency_frequency_grid(report):
    lines = customers(
        ann="07/10/11 1@1; 08/09/11 1@8; 09/01/11 -1@5",
        bob="08/08/11 1@1; 12/13/11 1@9",
        cy="01/01/10 1@1; 07/09/11 1@1",
    )
    assert report("recency_frequency_grid", lines) == [
        (1, 0, 2, 1, 0.5, 4),
        (2, 1, 1, 0, 0, 0),
    ]


def test_forecast_calibration_averages_forecasts_per_bucket(report):
    lines = customers(
        ann="01/01/11 1@10; 09/01/11 1@30; 10/01/11 1@20",
        bob="6/1/11 1@5",
        cy="1/1/11 1@5; 2/1/11 1@7",
    )
    ann, bob, cy = (
        (purchases, value)
        for _, _, purchases, _, value in report("expected_customer_value", lines)
    )
    assert report("forecast_calibration", []) == [
        pytest.approx(
            (
                0,
                2,
                (ann[0] + bob[0]) / 2,
                1,
                (ann[1] + bob[1]) / 2,
                25,
                (abs(ann[1] - 50) + bob[1]) / 2,
            )
        ),
        pytest.approx((1, 1, cy[0], 0, cy[1], 0, cy[1])),
    ]
