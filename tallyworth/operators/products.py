"""Analyze customer value by the products in each customer's first purchase."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from tallyworth.functions.dates import days_between
from tallyworth.functions.money import total, sum_line_values
from tallyworth.operators.orders import with_order_keys, drop_guest_lines
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.scratch import materialize

FOLLOW_UP_DAYS = 365


def _has_full_year(rules: Rules) -> Column:
    return col("first_day") <= rules.as_of - timedelta(days=FOLLOW_UP_DAYS)


def _first_year_daily_values(keyed_lines: DataFrame, rules: Rules) -> DataFrame:
    """Return daily ``value`` and ``age`` (days since first purchase) over each customer's fully observed first year."""
    daily_totals = (
        keyed_lines.filter(col("order_date") <= rules.as_of)
        .groupBy("customer_id", "order_date")
        .agg(sum_line_values().alias("value"))
    )
    first_day = F.min(when(col("value") > 0, col("order_date"))).over(
        Window.partitionBy("customer_id")
    )
    return (
        daily_totals.withColumn("first_day", first_day)
        .select(
            "customer_id",
            "first_day",
            "value",
            days_between("first_day", "order_date").alias("age"),
        )
        .filter(_has_full_year(rules) & col("age").between(0, FOLLOW_UP_DAYS))
    )


def _first_year_outcomes(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return first-purchase ``products`` and first-year outcomes for customers with a full year of follow-up.

    Lines are summed per day before partitioning by customer, so group size is bounded by the date and product counts.
    The bulky product rows skip that step: they are shuffled once, and only for candidate first-purchase dates.
    """
    keyed_lines = with_order_keys(drop_guest_lines(lines))
    purchased_products = (
        keyed_lines.filter(col("quantity") > 0)
        .select("customer_id", col("order_date").alias("first_day"), "stockcode")
        .filter(_has_full_year(rules))
    )
    later_value = total(when(col("age") > 0, col("value")))
    return (
        _first_year_daily_values(keyed_lines, rules)
        .unionByName(purchased_products, allowMissingColumns=True)
        .groupBy("customer_id", "first_day")
        .agg(
            collect_set("stockcode").alias("products"),
            count_if(col("value") > 0).alias("purchases"),
            least(later_value, lit(Decimal(str(rules.target_cap)))).alias(
                "later_value"
            ),
        )
        # Purchases are counted under the actual first-purchase date, so this drops the other candidate dates.
        .filter(col("purchases") > 0)
        .withColumn("came_back", col("purchases") > 1)
    )


def first_product_values(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the customer count, repeat rate and mean capped follow-up value for each first-purchase product."""
    # Append a null stockcode to produce a grand total row over all customers.
    product_stats = materialize(
        _first_year_outcomes(lines, rules)
        .withColumn(
            "stockcode", explode(array_append("products", lit(None).cast("string")))
        )
        .groupBy("stockcode")
        .agg(
            count("*").alias("customers"),
            (count_if("came_back") / count("*")).alias("repeat_share"),
            (F.sum("later_value").cast("double") / count("*")).alias(
                "mean_later_value"
            ),
        )
    )
    overall_stats = product_stats.filter(isnull("stockcode")).first()
    value_index = try_divide(
        "mean_later_value",
        lit(overall_stats.mean_later_value if overall_stats else 0.0),
    )
    return product_stats.filter(isnotnull("stockcode")).withColumn(
        "value_index", value_index
    )
