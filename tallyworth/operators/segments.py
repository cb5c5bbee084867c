"""Customer segmentation: RFM scores, spend tiers, value concentration and value by country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    signum,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from tallyworth.functions.dates import (
    days_between,
    month_start,
    subtract_months,
    with_order_date,
)
from tallyworth.functions.money import zero_if_null, total, sum_line_values
from tallyworth.functions.numbers import sum_columns, ceil_div
from tallyworth.operators.orders import drop_guest_lines, purchase_days
from tallyworth.operators.ranking import (
    unpivot_measures,
    with_row_index,
    quantile_edges,
)
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.scratch import literal_frame, materialize

QUINTILE_PERCENTS = (20, 40, 60, 80)


def _quintile_scores(customers: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Return a score from 1 to 5 for each measure: one plus the number of quintile edges strictly below the value.

    Null values score 0. Only the four quintile edges are collected, so the customer rows do not need
    to be sorted or joined.
    """
    edges = quantile_edges(unpivot_measures(customers, measures), QUINTILE_PERCENTS)

    def score_measure(name: str) -> Column:
        above_edge_flags = [
            (col(name) > edge).cast("int") for edge in edges.get(name, [])
        ]
        return when(isnull(name), 0).otherwise(sum_columns([lit(1), *above_edge_flags]))

    return [score_measure(name) for name in measures]


def rfm_segments(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value at the as-of date. Ties share a score; 5 is best."""
    customers = materialize(
        purchase_days(lines)
        .filter(col("order_date") <= rules.as_of)
        .groupBy("customer_id")
        .agg(
            days_between(F.max("order_date"), rules.as_of).alias("idle_days"),
            count("*").alias("purchase_days"),
            F.sum("value").alias("value"),
        )
    ).withColumn("freshness", -col("idle_days"))
    scores = dict(
        zip(
            ("r_score", "f_score", "m_score"),
            _quintile_scores(customers, ["freshness", "purchase_days", "value"]),
        )
    )
    return customers.withColumns(scores).select(
        "customer_id",
        "idle_days",
        "purchase_days",
        col("value").cast("double").alias("total_value"),
        *scores,
        concat_ws("", *scores).alias("segment"),
    )


def tier_migration(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize year-over-year migration between spend quintiles for the two years up to the as-of date.

    Tier 0 means no purchases in that year.
    """
    order_date = col("order_date")
    prior_year_end = subtract_months(rules.as_of, 12)
    customer_spend = materialize(
        purchase_days(lines)
        .filter(
            (order_date > subtract_months(rules.as_of, 24))
            & (order_date <= rules.as_of)
        )
        .groupBy("customer_id")
        .agg(
            F.sum(when(order_date <= prior_year_end, col("value"))).alias(
                "spend_before"
            ),
            F.sum(when(order_date > prior_year_end, col("value"))).alias("spend_after"),
        )
        .drop("customer_id")
    )
    tier_before, tier_after = _quintile_scores(customer_spend, customer_spend.columns)
    return customer_spend.groupBy(
        tier_before.alias("tier_before"), tier_after.alias("tier_after")
    ).agg(
        count("*").alias("customers"),
        *[total(name).cast("double").alias(name) for name in customer_spend.columns],
    )


def value_concentration(lines: DataFrame) -> DataFrame:
    """Compute the total value and cumulative value share of each customer percentile, ranked by descending value."""
    customer_totals = (
        drop_guest_lines(lines)
        .groupBy("customerid")
        .agg(zero_if_null(sum_line_values()).alias("value"))
    )
    top_percent = ceil_div((col("before") + 1) * 100, col("total")).cast("int")
    percentile_totals = (
        with_row_index(customer_totals, desc("value"), "customerid")
        .groupBy(top_percent.alias("top_percent"))
        .agg(
            count("*").alias("customers"),
            F.sum("value").alias("value"),
            F.min("value").alias("lowest"),
        )
    )
    cumulative_value = F.sum("value").over(Window.orderBy("top_percent")).cast("double")
    grand_total = F.sum("value").over(Window.partitionBy()).cast("double")
    return percentile_totals.select(
        "top_percent",
        "customers",
        col("value").cast("double").alias("total_value"),
        col("lowest").cast("double").alias("min_value"),
        try_divide(cumulative_value, grand_total).alias("cumulative_share"),
    )


def _country() -> Column:
    return upper(trim("country")).alias("country")


def top_customers(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by net value in each country.

    Spark pushes the rank limit below the shuffle, so each task emits only its local top customers
    and a dominant country does not cause skew.
    """
    customer_totals = (
        drop_guest_lines(lines)
        .groupBy(_country(), col("customerid").alias("customer_id"))
        .agg(
            zero_if_null(sum_line_values()).alias("value"),
            count("*").alias("line_count"),
        )
    )
    rank_window = Window.partitionBy("country").orderBy(desc("value"), "customer_id")
    return (
        customer_totals.withColumn("value_rank", row_number().over(rank_window))
        .filter(col("value_rank") <= top_n)
        .select(
            "country",
            "value_rank",
            "customer_id",
            col("value").cast("double").alias("net_value"),
            "line_count",
        )
    )


def _rollup_levels(country: Column, month: Column) -> Column:
    """Return an array of the four grouping keys that a country and month roll up to."""
    null_country = lit(None).cast("string")
    null_month = lit(None).cast("date")
    levels = {
        "country_month": (country, month),
        "country": (country, null_month),
        "month": (null_country, month),
        "all": (null_country, null_month),
    }
    return array(
        *[
            struct(
                lit(level).alias("grouping_level"),
                country_key.alias("country"),
                month_key.alias("order_month"),
            )
            for level, (country_key, month_key) in levels.items()
        ]
    )


def country_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate customers, sales, returns and guest revenue by country and month, with subtotals and a grand total.

    Lines are pre-aggregated by customer, country and month, which reduces even guest lines to a few rows. These are
    repartitioned once before being exploded per grouping level, so the distinct counts of all levels share a shuffle.
    """
    sign = signum("unitprice") * signum("quantity")
    quantity = col("quantity")
    month = month_start("order_date").alias("month")
    monthly_totals = (
        with_order_date(lines, "invoicedate")
        .groupBy("customerid", _country(), month)
        .agg(
            sum_line_values(when(sign > 0, quantity)).alias("gross"),
            sum_line_values(when(sign < 0, quantity)).alias("returned"),
        )
    )
    agg_exprs = F.sum("gross").alias("gross"), F.sum("returned").alias("returned")
    group_keys = ["grouping_level", "country", "order_month"]
    customer_totals = (
        monthly_totals.repartition("customerid")
        .select(
            "customerid",
            inline(_rollup_levels(col("country"), col("month"))),
            "gross",
            "returned",
        )
        .groupBy("customerid", *group_keys)
        .agg(*agg_exprs)
    )
    grand_total_row = literal_frame(
        lines.sparkSession, [("all",)], "grouping_level string"
    )
    guest_net = when(
        col("customerid").isNull(), zero_if_null("gross") + zero_if_null("returned")
    )
    return (
        customer_totals.unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("customerid").alias("customers"),
            total("gross").cast("double").alias("gross_value"),
            total("returned").cast("double").alias("returned_value"),
            (total("gross") + total("returned")).cast("double").alias("net_value"),
            total(guest_net).cast("double").alias("guest_value"),
        )
    )
