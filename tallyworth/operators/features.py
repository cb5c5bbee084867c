"""Build per-customer features and the value target from cleaned orders.

Orders have at most one row per customer and date. Every metric is a conditional aggregate, so history,
first order and target take one pass and one shuffle, and partial aggregation handles skew from large accounts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    lag,
    least,
    lit,
    min_by,
    row_number,
    sqrt,
    when,
)

from tallyworth.functions.dates import days_between
from tallyworth.functions.money import from_cents, rounded_mean, to_cents, total
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.schemas import SCORING_ROWS


def with_cents(orders: DataFrame) -> DataFrame:
    """Add the order value as integer ``cents`` so that sums are exact."""
    return orders.withColumn("cents", to_cents("order_value"))


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null date, adding the ``cents`` column."""
    return with_cents(orders).filter(col("order_date").isNotNull())


def _history_aggregates(in_history: Column, rules: Rules) -> list[Column]:
    """Return the base aggregates for all features, over a customer's orders that match ``in_history``."""
    history_date = when(in_history, col("order_date"))
    return [
        count(history_date).alias("orders"),
        F.min(history_date).alias("first_order"),
        F.max(history_date).alias("latest_order"),
        F.sum(when(in_history, col("cents"))).alias("history_cents"),
        min_by("cents", history_date).alias("first_cents"),
        F.sum(when(in_history, col("order_qty_articles"))).alias("articles"),
        count_if(in_history & (col("order_value") < rules.return_below)).alias(
            "cnt_returns"
        ),
    ]


def _with_rfm_metrics(histories: DataFrame) -> DataFrame:
    """Add unrounded recency, frequency and monetary (RFM) metrics, derived from the ``_history_aggregates`` columns."""
    order_count = col("orders")
    repeat_cents = col("history_cents") - col("first_cents")
    return histories.withColumns(
        {
            "repeat_cents": repeat_cents,
            "monetary_dnn": from_cents("history_cents"),
            "monetary_btyd": when(
                order_count > 1, repeat_cents / (100 * (order_count - 1))
            ).when(order_count == 1, 0.0),
            "frequency_dnn": order_count,
            "recency": days_between("first_order", "latest_order"),
        }
    )


def _aggregate_by_customer(orders: DataFrame, cutoff: date, rules: Rules) -> DataFrame:
    history_aggs = _history_aggregates(col("order_date") <= cutoff, rules)
    return _with_rfm_metrics(
        with_cents(orders)
        .groupBy("customer_id")
        .agg(*history_aggs, F.sum("cents").alias("total_cents"))
    )


def _exclusion_reason(rules: Rules) -> Column:
    """Return the first reason to exclude a customer from the feature table, or null if none applies."""
    return (
        when(col("orders") == 0, "no_history")
        .when(col("history_cents") <= 0, "not_positive")
        .when(col("monetary_dnn") > rules.monetary_limit, "above_limit")
        .when(col("repeat_cents") <= 0, "no_repeat_value")
    )


def _with_model_inputs(customers: DataFrame, cutoff: date, rules: Rules) -> DataFrame:
    order_count = col("orders")
    mean_repeat_value = rounded_mean("repeat_cents", greatest(order_count - 1, lit(1)))
    return customers.filter(order_count > 0).withColumns(
        {
            "in_training_range": _exclusion_reason(rules).isNull(),
            "frequency_btyd": order_count - 1,
            "t": days_between("first_order", cutoff),
            "time_between": rounded_mean(100 * col("recency"), order_count),
            "avg_basket_value": rounded_mean("history_cents", order_count),
            "avg_basket_size": rounded_mean(100 * col("articles"), order_count),
            "has_returned": (col("cnt_returns") > 0).cast("long"),
            "frequency_btyd_clipped": least(order_count - 1, lit(rules.frequency_cap)),
            "monetary_btyd_clipped": least(mean_repeat_value, lit(rules.monetary_cap)),
        }
    )


def _clipped_target(rules: Rules) -> Column:
    return least(from_cents("total_cents"), lit(rules.target_cap)).alias(
        "target_monetary_clipped"
    )


def customer_features(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the training table: features from orders on or before the cutoff, plus the value target.

    The target is the sum of *all* orders, so it includes the history and any undated order. Outliers and
    customers without repeat spend are dropped; ``excluded_customers`` lists them.
    """
    customers = _with_model_inputs(
        _aggregate_by_customer(orders, rules.cutoff, rules), rules.cutoff, rules
    )
    return customers.filter("in_training_range").select(
        *SCORING_ROWS.names,
        _clipped_target(rules),
        from_cents("total_cents").alias("target_monetary"),
    )


def current_features(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute features and ``in_training_range`` at the as-of date for every customer with an order by then."""
    orders_to_date = orders.filter(col("order_date") <= rules.as_of)
    customers = _with_model_inputs(
        _aggregate_by_customer(orders_to_date, rules.as_of, rules), rules.as_of, rules
    )
    return customers.select(*SCORING_ROWS.names, "in_training_range")


def scoring_rows(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``current_features`` for the customers who meet the training criteria."""
    return (
        current_features(orders, rules)
        .filter("in_training_range")
        .select(SCORING_ROWS.names)
    )


def excluded_customers(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the customers excluded from training, with the reason and the excluded value."""
    return (
        _aggregate_by_customer(orders, rules.cutoff, rules)
        .select(
            "customer_id",
            _exclusion_reason(rules).alias("reason"),
            "monetary_dnn",
            "monetary_btyd",
            from_cents("total_cents").alias("total_value"),
        )
        .filter(col("reason").isNotNull())
    )


def customer_targets(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each customer's target, split into value up to the cutoff, after it and from undated orders."""
    order_date = col("order_date")
    period_filters = {
        "past_value": order_date <= rules.cutoff,
        "future_value": order_date > rules.cutoff,
        "undated_value": order_date.isNull(),
    }
    customers = (
        with_cents(orders)
        .groupBy("customer_id")
        .agg(
            *[
                from_cents(total(when(cond, col("cents")))).alias(name)
                for name, cond in period_filters.items()
            ],
            F.sum("cents").alias("total_cents"),
        )
    )
    return customers.select(
        "customer_id",
        *period_filters,
        from_cents("total_cents").alias("target_monetary"),
        _clipped_target(rules),
        (from_cents("total_cents") > rules.target_cap).alias("was_clipped"),
    )


def running_rfm_metrics(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute RFM metrics over all dated orders. Streaming state is one small row per customer."""
    histories = (
        filter_dated_orders(orders)
        .groupBy("customer_id")
        .agg(*_history_aggregates(lit(True), rules))
    )
    return _with_rfm_metrics(histories).select(
        "customer_id",
        "first_order",
        "latest_order",
        "frequency_dnn",
        "recency",
        "monetary_dnn",
        "monetary_btyd",
        "cnt_returns",
    )


def order_sequence(orders: DataFrame) -> DataFrame:
    """Return each dated order's sequence number, days since the previous order, repeat value and running total."""
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    order_number = row_number().over(by_date)
    running_cents = F.sum("cents").over(
        by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return filter_dated_orders(orders).select(
        "customer_id",
        "order_date",
        order_number.cast("long").alias("order_no"),
        days_between(lag("order_date").over(by_date), "order_date").alias(
            "days_since_previous"
        ),
        when(order_number == 1, 0.0)
        .otherwise(col("order_value"))
        .alias("order_value_btyd"),
        from_cents(running_cents).alias("running_value"),
    )


def _metrics_at_cutoffs(
    orders: DataFrame, cutoffs: Sequence[date], rules: Rules
) -> DataFrame:
    """Compute each customer's metrics at each cutoff, with spend in cents over the horizons before and after it.

    Orders are shuffled once before being exploded by cutoff, so extra cutoffs add no shuffle cost.
    """
    days_after_cutoff = days_between("cutoff", "order_date")
    horizon = rules.horizon_days
    histories = (
        filter_dated_orders(orders)
        .filter(col("order_date") <= date_add(lit(max(cutoffs)), horizon))
        .repartition("customer_id")
        .withColumn("cutoff", explode(lit(sorted(set(cutoffs)))))
        .filter(days_after_cutoff <= horizon)
        .groupBy("cutoff", "customer_id")
        .agg(
            *_history_aggregates(days_after_cutoff <= 0, rules),
            total(when(days_after_cutoff > 0, col("cents"))).alias("future_cents"),
            total(when(days_after_cutoff.between(1 - horizon, 0), col("cents"))).alias(
                "recent_cents"
            ),
        )
    )
    return _with_rfm_metrics(histories.filter(col("orders") > 0)).withColumn(
        "t", days_between("first_order", "cutoff")
    )


def feature_snapshots(
    orders: DataFrame, cutoffs: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return point-in-time core features at each cutoff. Only the next horizon's ``future_value`` uses later data."""
    return _metrics_at_cutoffs(orders, cutoffs, rules).select(
        "cutoff",
        "customer_id",
        "monetary_dnn",
        "monetary_btyd",
        "frequency_dnn",
        "recency",
        "t",
        "cnt_returns",
        from_cents("future_cents").alias("future_value"),
    )


def run_rate(rules: Rules) -> Column:
    """Return a naive forecast that extrapolates a customer's historical daily spend over the next horizon."""
    return (
        col("monetary_dnn")
        * rules.horizon_days
        / greatest("t", lit(rules.horizon_days))
    )


def run_rate_backtest(
    orders: DataFrame, cutoffs: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backtest two naive forecasts: 'last_period' repeats the previous horizon, 'run_rate' extrapolates all history."""
    forecasts = _metrics_at_cutoffs(orders, cutoffs, rules).select(
        "cutoff",
        from_cents("future_cents").alias("actual"),
        from_cents("recent_cents").alias("last_period"),
        run_rate(rules).alias("run_rate"),
    )
    error = col("forecast") - col("actual")
    return (
        forecasts.unpivot(
            ["cutoff", "actual"], ["last_period", "run_rate"], "method", "forecast"
        )
        .groupBy("cutoff", "method")
        .agg(
            count("*").alias("customers"),
            avg("actual").alias("mean_actual"),
            avg("forecast").alias("mean_forecast"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )
