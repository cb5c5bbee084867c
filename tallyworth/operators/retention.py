"""Customer retention analysis: purchase histories, cohorts, active customers, sessions and survival curves.

A purchase day is a day on which a customer's lines have a positive net value. Window functions here run either
over one customer's dates or over an aggregated report, so their partition sizes are bounded by the date range.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    first,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    product,
    row_number,
    sequence,
    when,
)

from tallyworth.functions.dates import (
    extract_date_prefix,
    days_between,
    month_index,
    month_start,
    with_order_date,
)
from tallyworth.functions.money import total
from tallyworth.functions.numbers import trunc_div
from tallyworth.operators.orders import (
    customer_days,
    dated_customer_days,
    drop_guest_lines,
    purchase_days,
)
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.scratch import literal_frame

MAX_FREQUENCY_BAND = 10
MAX_IDLE_MONTHS = 12
DAYS_PER_IDLE_BAND = 30


def buyer_histories(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize each customer with a purchase day up to the cutoff, including churned and one-time buyers.

    ``frequency`` counts the repeat purchases, ``repeat_value`` is their sum and ``monetary`` their mean;
    ``history_value`` includes the first purchase. The two ``holdout_`` columns cover the period after the
    cutoff up to the as-of date. No other column uses data from that period.
    """
    in_calibration = col("order_date") <= rules.cutoff
    calibration_date = when(in_calibration, col("order_date"))
    history_value = F.sum(when(in_calibration, col("value")))
    return (
        purchase_days(lines)
        .filter(col("order_date") <= rules.as_of)
        .groupBy("customer_id")
        .agg(
            (count(calibration_date) - 1).alias("frequency"),
            days_between(F.min(calibration_date), F.max(calibration_date)).alias(
                "recency"
            ),
            days_between(F.min(calibration_date), rules.cutoff).alias("t"),
            history_value.cast("double").alias("history_value"),
            (history_value - min_by("value", calibration_date))
            .cast("double")
            .alias("repeat_value"),
            count_if(~in_calibration).alias("holdout_frequency"),
            total(when(~in_calibration, col("value")))
            .cast("double")
            .alias("holdout_value"),
        )
        .filter(col("frequency") >= 0)
        .withColumn("monetary", col("repeat_value") / greatest("frequency", lit(1)))
    )


def rfm_measures(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each buyer's frequency, recency, age and mean repeat spend at the cutoff, plus holdout metrics."""
    measures = [
        "frequency",
        "recency",
        "t",
        "monetary",
        "holdout_frequency",
        "holdout_value",
    ]
    return buyer_histories(lines, rules).select("customer_id", *measures)


def frequency_band(purchase_count: Column) -> Column:
    """Return the purchase count capped at ``MAX_FREQUENCY_BAND``."""
    return (
        least(purchase_count, lit(MAX_FREQUENCY_BAND))
        .cast("int")
        .alias("frequency_band")
    )


def recency_frequency_grid(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the repurchase rate and mean spend in the holdout period by frequency and recency band."""
    idle_band = least(
        trunc_div(col("t") - col("recency"), DAYS_PER_IDLE_BAND), lit(MAX_IDLE_MONTHS)
    )
    retained_count = count_if(col("holdout_frequency") > 0)
    return (
        buyer_histories(lines, rules)
        .groupBy(
            frequency_band(col("frequency") + 1),
            idle_band.cast("int").alias("idle_band"),
        )
        .agg(
            count("*").alias("customers"),
            retained_count.alias("came_back"),
            (retained_count / count("*")).alias("came_back_share"),
            avg("holdout_value").alias("mean_future_value"),
        )
    )


def cohort_curves(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute buyer count and net value per monthly acquisition cohort for every month up to the as-of date."""
    customer_months = (
        dated_customer_days(lines)
        .filter(col("order_date") <= rules.as_of)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("value").alias("value"), bool_or(col("value") > 0).alias("bought"))
    )
    first_purchase_month = F.min(when(col("bought"), col("month"))).over(
        Window.partitionBy("customer_id")
    )
    cohort_activity = (
        customer_months.withColumn("cohort_month", first_purchase_month)
        .filter(col("month") >= col("cohort_month"))
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("age"),
        )
        .agg(count_if("bought").alias("buyers"), total("value").alias("value"))
    )

    cohort_window = Window.partitionBy("cohort_month").orderBy("age")
    max_age = month_index(lit(rules.as_of)) - month_index("cohort_month")
    curves = cohort_activity.withColumns(
        {
            "cohort_size": first("buyers").over(cohort_window),
            "value_so_far": F.sum("value").over(cohort_window).cast("double"),
            "quiet_until": coalesce(lead("age").over(cohort_window) - 1, max_age),
        }
    )
    is_observed = col("month_index") == col("age")
    return curves.withColumn(
        "month_index", explode(sequence("age", "quiet_until"))
    ).select(
        "cohort_month",
        "month_index",
        "cohort_size",
        when(is_observed, col("buyers")).otherwise(0).alias("buyers"),
        when(is_observed, col("value").cast("double"))
        .otherwise(0.0)
        .alias("net_value"),
        (col("value_so_far") / col("cohort_size")).alias("value_per_customer"),
    )


def active_base(
    lines: DataFrame, start_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count active, gained and lost customers for each day from ``start_date`` to the as-of date.

    Only activation and churn events are counted. Their running net total is the active customer count,
    which avoids exploding each line into one row per day that it keeps a customer active.
    """
    raw_dates = (
        drop_guest_lines(lines)
        .select("customerid", extract_date_prefix("invoicedate").alias("day_text"))
        .distinct()
    )
    order_date = col("order_date")
    days_to_churn = rules.active_days + 1
    customer_window = Window.partitionBy("customerid").orderBy(order_date)

    def is_session_boundary(start: Column, end: Column) -> Column:
        return coalesce(days_between(start, end) > days_to_churn, lit(True))

    status_changes = (
        with_order_date(raw_dates, "day_text")
        .filter(order_date <= rules.as_of)
        .select(
            when(
                is_session_boundary(lag(order_date).over(customer_window), order_date),
                order_date,
            ).alias("gained"),
            when(
                is_session_boundary(order_date, lead(order_date).over(customer_window)),
                date_add(order_date, days_to_churn),
            ).alias("lost"),
        )
        .unpivot([], ["gained", "lost"], "turn", "as_of")
        .filter(col("as_of") <= rules.as_of)
    )
    date_spine = lines.sparkSession.range(
        (rules.as_of - start_date).days + 1, numPartitions=1
    ).select(date_add(lit(start_date), col("id").cast("int")).alias("as_of"))
    daily_changes = (
        status_changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            *[
                count_if(col("turn") == change_type).alias(change_type)
                for change_type in ("gained", "lost")
            ]
        )
    )
    active_count = F.sum(col("gained") - col("lost")).over(Window.orderBy("as_of"))
    return daily_changes.select(
        "as_of", active_count.alias("active"), "gained", "lost"
    ).filter(col("as_of") >= start_date)


def activity_sessions(
    raw_date_totals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize the output of ``totals_by_raw_date`` per customer, splitting on gaps longer than ``active_days``."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    gap_days = days_between(lag("order_date").over(customer_window), "order_date")
    churn_date = date_add(F.max("order_date"), rules.active_days + 1)
    return (
        customer_days(raw_date_totals)
        .filter(col("order_date").isNotNull())
        .withColumn("pause", gap_days)
        .withColumn(
            "spell", count_if(col("pause") > rules.active_days).over(customer_window)
        )
        .groupBy("customer_id", "spell")
        .agg(
            F.min("order_date").alias("spell_start"),
            F.max("order_date").alias("spell_end"),
            count("*").alias("active_days"),
            total("value").cast("double").alias("net_value"),
            when(churn_date <= rules.as_of, churn_date).alias("lapsed_on"),
        )
        .drop("spell")
    )


def repurchase_survival(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the Kaplan-Meier curve of days from first to second purchase. One-time buyers are censored."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    duration = days_between("order_date", coalesce("next_purchase", lit(rules.as_of)))
    event_counts = (
        purchase_days(lines)
        .filter(col("order_date") <= rules.as_of)
        .withColumns(
            {
                "number": row_number().over(customer_window),
                "next_purchase": lead("order_date").over(customer_window),
            }
        )
        .filter(col("number") == 1)
        .groupBy(duration.alias("duration_days"))
        .agg(
            count("next_purchase").alias("repurchased"),
            count_if(isnull("next_purchase")).alias("censored"),
        )
    )
    at_risk = F.sum(col("repurchased") + col("censored")).over(
        Window.orderBy(desc("duration_days"))
    )
    survival = product(1 - col("repurchased") / col("at_risk")).over(
        Window.orderBy("duration_days")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "duration_days",
        "at_risk",
        "repurchased",
        "censored",
        survival.alias("survival"),
    )


def _idle_states(lines: DataFrame, rules: Rules) -> DataFrame:
    """Compute month-end observation counts and next-month purchase rate and mean spend by months of inactivity.

    A month is observed only if the following month is complete by the as-of date. To avoid one row per customer
    and month, each purchase month starts an interval, and the intervals are aggregated by length.
    """
    last_complete_month = month_index(date_add(lit(rules.as_of), 1)) - 1
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    interval_stats = (
        purchase_days(lines)
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(F.sum("value").alias("value"))
        .filter(col("month") <= last_complete_month)
        .select(
            (
                coalesce(lead("month").over(customer_window), last_complete_month)
                - col("month")
            ).alias("months"),
            lead("value").over(customer_window).alias("next_value"),
        )
        .filter(col("months") > 0)
        .groupBy("months")
        .agg(
            count("*").alias("waits"),
            count("next_value").alias("purchases"),
            total("next_value").alias("value"),
        )
    )
    state = col("idle_months")
    interval_months = col("months")
    last_state = least(interval_months - 1, lit(MAX_IDLE_MONTHS))
    observations = F.sum(
        col("waits") * when(state == last_state, interval_months - state).otherwise(1)
    )
    return (
        interval_stats.withColumn("idle_months", explode(sequence(lit(0), last_state)))
        .groupBy(state)
        .agg(
            observations.alias("observations"),
            (total(when(state == last_state, col("purchases"))) / observations).alias(
                "buy_rate"
            ),
            (
                total(when(state == last_state, col("value"))).cast("double")
                / observations
            ).alias("reward"),
        )
    )


def recency_state_values(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, monthly_discount: float = 0.99
) -> DataFrame:
    """Compute discounted lifetime value by months since the last purchase, using a Markov chain of up to 13 states."""
    if not 0 <= monthly_discount < 1:
        raise ValueError("monthly_discount must be at least 0 and below 1")
    states = _idle_states(lines, rules).collect()
    transition_matrix = np.zeros((MAX_IDLE_MONTHS + 1, MAX_IDLE_MONTHS + 1))
    rewards = np.zeros(MAX_IDLE_MONTHS + 1)
    for state in states:
        transition_matrix[state.idle_months, 0] = state.buy_rate
        transition_matrix[
            state.idle_months, min(state.idle_months + 1, MAX_IDLE_MONTHS)
        ] = (1 - state.buy_rate)
        rewards[state.idle_months] = state.reward
    state_values = np.linalg.solve(
        np.eye(len(transition_matrix)) - monthly_discount * transition_matrix,
        monthly_discount * rewards,
    )
    return literal_frame(
        lines.sparkSession,
        [(*state, float(state_values[state.idle_months])) for state in states],
        "idle_months int, observations long, buy_rate double, reward double, lifetime_value double",
    )
