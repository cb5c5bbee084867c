"""Reports on orders, customers and customer value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworth.functions.dates import subtract_months
from tallyworth.operators import (
    estimates,
    features,
    orders,
    products,
    retention,
    segments,
)
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.inputs import INVOICE_LINES, ORDER_DAYS

FIRST_REPORTED_DAY = date(2009, 6, 1)


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all invoice lines into one order per customer and day, without any filtering.

    One row per customer and day. Guests are grouped under a null customer, and unparseable dates under a null date.
    """
    return orders.daily_orders(INVOICE_LINES.read(spark, data_dir))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of the product, if there is one.

    One row per customer, product and day with a return. An unmatched return suggests a missing invoice, a
    customer with multiple IDs or abuse.
    """
    return orders.match_returns(INVOICE_LINES.read(spark, data_dir))


def order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's cleaned orders chronologically.

    One row per dated order, with its sequence number, the gap since the previous order and the running total.
    """
    return features.order_sequence(ORDER_DAYS.read(spark, data_dir))


def customer_targets(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each customer's value target and how much of it was known at the cutoff.

    One row per customer, including those excluded from the training table.
    """
    return features.customer_targets(ORDER_DAYS.read(spark, data_dir), rules)


def feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    months: int = 20
) -> DataFrame:
    """Build monthly snapshots of the core features up to the current cutoff, each labelled with its future value.

    One row per cutoff and customer seen by then. Only ``future_value`` depends on later orders, so the features
    are free of target leakage.
    """
    cutoffs = [subtract_months(rules.cutoff, month) for month in range(months)]
    return features.feature_snapshots(ORDER_DAYS.read(spark, data_dir), cutoffs, rules)


def run_rate_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    quarters: int = 5
) -> DataFrame:
    """Backtest two naive value forecasts at quarterly cutoffs, as baselines for model evaluation.

    One row per cutoff and method.
    """
    cutoffs = [
        subtract_months(rules.cutoff, 3 * quarter) for quarter in range(quarters)
    ]
    return features.run_rate_backtest(ORDER_DAYS.read(spark, data_dir), cutoffs, rules)


def rfm_measures(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each buyer's RFM measures at the cutoff, along with their subsequent purchases.

    One row per buyer. Unlike the training table, this includes lapsed and one-time buyers, who are needed to
    train a churn model.
    """
    return retention.rfm_measures(INVOICE_LINES.read(spark, data_dir), rules)


def rfm_segments(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value.

    One row per buyer. The three scores are concatenated into a ``segment`` such as '534', used for campaign
    targeting.
    """
    return segments.rfm_segments(INVOICE_LINES.read(spark, data_dir), rules)


def value_tier_migration(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report year-over-year customer migration between value tiers.

    One row per pair of previous and current tier. Tier 0 means no purchases, so it marks new and churned customers.
    """
    return segments.tier_migration(INVOICE_LINES.read(spark, data_dir), rules)


def value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total value from the top 1%, 2% and so on of customers.

    One row per customer percentile. The share can exceed 1 before customers with net returns bring it back
    down.
    """
    return segments.value_concentration(INVOICE_LINES.read(spark, data_dir))


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by value in each country.

    One row per country and rank. Country names are matched ignoring case and surrounding whitespace.
    """
    return segments.top_customers(INVOICE_LINES.read(spark, data_dir))


def country_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, sales, returns and guest revenue by country and month, with subtotals.

    One row per country and month, plus rollup rows. ``grouping_level`` distinguishes a subtotal from an unknown
    country or month.
    """
    return segments.country_rollup(INVOICE_LINES.read(spark, data_dir))


def cohort_value_curves(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute retention and cumulative value per customer for each monthly acquisition cohort.

    One row per cohort and month. The curves show the payback period for the cost of acquiring a new
    customer.
    """
    return retention.cohort_curves(INVOICE_LINES.read(spark, data_dir), rules)


def first_order_product_value(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report which first-order products lead to repeat purchases and high spend in the following year.

    One row per product that appears in any customer's first purchase. A ``value_index`` above 1 is above average.
    """
    return products.first_product_values(INVOICE_LINES.read(spark, data_dir), rules)


def active_base_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    first_day: date = FIRST_REPORTED_DAY
) -> DataFrame:
    """Count active, gained and lost customers for each day.

    One row per day. Uses the same definition of active that cleaning applies on the as-of date.
    """
    return retention.active_base(INVOICE_LINES.read(spark, data_dir), first_day, rules)


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing twelve-month and cumulative distinct customer counts.

    One row per month with at least one invoice line. Estimates are typically within 1%.
    """
    return estimates.estimate_monthly_buyers(INVOICE_LINES.read(spark, data_dir))


def repurchase_survival(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate new customers' time to second purchase, accounting for right-censoring.

    One row per duration in days. ``survival`` is the share of new customers who have not made a repeat purchase
    by then.
    """
    return retention.repurchase_survival(INVOICE_LINES.read(spark, data_dir), rules)


def recency_frequency_grid(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report customer retention after the cutoff by prior purchase frequency and recency.

    One row per frequency band and inactivity band. Shows when an inactive customer should be considered
    churned.
    """
    return retention.recency_frequency_grid(INVOICE_LINES.read(spark, data_dir), rules)


def recency_state_values(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute discounted customer lifetime value by months since the last purchase.

    One row per number of inactive months. The drop from one row to the next is the incremental value of
    securing a purchase now.
    """
    return retention.recency_state_values(INVOICE_LINES.read(spark, data_dir), rules)
