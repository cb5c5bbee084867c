"""Order cleaning: keep active repeat buyers and their daily orders whose value and quantity have the same sign.

Three details are deliberate. Repeat status uses unrounded sums per *raw date string*, for dates strictly
before the cutoff. Activity uses all lines, including those on days that are later dropped. The sign
check uses the rounded value.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    when,
)

from tallyworth.functions.dates import days_between, month_start
from tallyworth.functions.money import round_to_cents, total
from tallyworth.operators.orders import (
    customer_days,
    totals_by_day,
    drop_guest_lines,
    order_columns,
    totals_by_raw_date,
)
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.scratch import literal_frame


def _eligibility_aggregates(rules: Rules) -> dict[str, Column]:
    """Return the aggregate expressions over a customer's daily totals that determine eligibility."""
    return {
        "positive_days": F.sum(
            when(col("order_date") < rules.cutoff, col("positive_spellings")).otherwise(
                0
            )
        ),
        "latest_order": F.max("order_date"),
    }


def _with_eligibility_metrics(daily_totals: DataFrame, rules: Rules) -> DataFrame:
    window = Window.partitionBy("customer_id")
    return daily_totals.withColumns(
        {
            name: expr.over(window)
            for name, expr in _eligibility_aggregates(rules).items()
        }
    )


def _aggregate_by_customer(
    lines: DataFrame, rules: Rules, *extra_aggs: Column
) -> DataFrame:
    aggs = [expr.alias(name) for name, expr in _eligibility_aggregates(rules).items()]
    customers = (
        customer_days(totals_by_raw_date(drop_guest_lines(lines)))
        .groupBy("customer_id")
        .agg(*aggs, *extra_aggs)
    )
    return customers.withColumn(
        "days_inactive", days_between("latest_order", rules.as_of)
    )


def _is_repeat_buyer(rules: Rules) -> Column:
    return col("positive_days") >= rules.min_positive_days


def _is_active(rules: Rules) -> Column:
    return coalesce(col("latest_order") >= rules.active_since, lit(False))


def _signs_agree() -> Column:
    value = round_to_cents("value")
    quantity = col("quantity")
    return coalesce(
        ((value > 0) & (quantity > 0)) | ((value < 0) & (quantity < 0)), lit(False)
    )


def clean_totals(raw_date_totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build cleaned orders from ``totals_by_raw_date`` output, which must cover all lines of each customer in it."""
    daily_totals = _with_eligibility_metrics(customer_days(raw_date_totals), rules)
    return daily_totals.filter(
        _is_repeat_buyer(rules) & _is_active(rules) & _signs_agree()
    ).select(order_columns())


def clean_orders(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build cleaned orders from invoice lines with one scan, two shuffles and no join."""
    return clean_totals(totals_by_raw_date(drop_guest_lines(lines)), rules)


def customer_eligibility(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each customer's repeat-buyer and activity flags, with the underlying metrics."""
    return _aggregate_by_customer(lines, rules).withColumns(
        {"is_repeat": _is_repeat_buyer(rules), "is_active": _is_active(rules)}
    )


def dropped_orders(lines: DataFrame) -> DataFrame:
    """Return all customers' daily orders that fail the sign check, with the reason: 'missing', 'zero' or 'mixed'."""
    value = col("order_value")
    quantity = col("order_qty_articles")
    reason = (
        when(value.isNull() | quantity.isNull(), "missing")
        .when((value == 0) | (quantity == 0), "zero")
        .otherwise("mixed")
    )
    return (
        totals_by_day(drop_guest_lines(lines))
        .filter(~_signs_agree())
        .select(order_columns())
        .withColumn("reason", reason)
    )


def reconcile_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize line counts and value by month and cleaning outcome: 'kept', or the first rule that failed."""
    outcome = (
        when(col("customer_id").isNull(), "no_customer")
        .when(~_is_repeat_buyer(rules), "not_repeat")
        .when(~_is_active(rules), "inactive")
        .when(~_signs_agree(), "sign")
        .otherwise("kept")
    )
    return (
        _with_eligibility_metrics(customer_days(totals_by_raw_date(lines)), rules)
        .groupBy(month_start("order_date").alias("order_month"), outcome.alias("fate"))
        .agg(
            F.sum("line_count").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
            total("value").cast("double").alias("total_value"),
        )
    )


def threshold_sensitivity(
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    active_days: Sequence[int] = (30, 60, 90, 180, 365),
    min_days: Sequence[int] = (1, 2, 3, 5),
) -> DataFrame:
    """Return the customer count, order count and value that cleaning would keep for each pair of thresholds.

    Customers are pre-aggregated by their two eligibility metrics, so extra pairs add no line-level work.
    """
    customers = _aggregate_by_customer(
        lines,
        rules,
        count_if(_signs_agree()).alias("order_count"),
        F.sum(when(_signs_agree(), round_to_cents("value"))).alias("value"),
    )
    capped_positive_days = least("positive_days", lit(max(min_days))).alias(
        "positive_days"
    )
    customer_groups = customers.groupBy("days_inactive", capped_positive_days).agg(
        count("*").alias("customers"),
        F.sum("order_count").alias("order_count"),
        F.sum("value").alias("value"),
    )
    qualifying = (
        customer_groups.withColumn(
            "active_days", explode(lit(list(active_days)).cast("array<bigint>"))
        )
        .withColumn("min_days", explode(lit(list(min_days)).cast("array<bigint>")))
        .filter(
            (col("days_inactive") <= col("active_days"))
            & (col("positive_days") >= col("min_days"))
        )
    )
    threshold_grid = literal_frame(
        lines.sparkSession,
        product(active_days, min_days),
        "active_days long, min_days long",
    )
    return (
        qualifying.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("active_days", "min_days")
        .agg(
            total("customers").alias("customers"),
            total("order_count").alias("order_count"),
            total("value").cast("double").alias("total_value"),
        )
    )
