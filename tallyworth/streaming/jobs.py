"""Structured Streaming jobs. They share operators with the batch jobs, so both produce the same rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from tallyworth.operators import loading
from tallyworth.operators.cleaning import clean_totals
from tallyworth.operators.features import running_rfm_metrics
from tallyworth.operators.feed import customer_messages, feed_lateness
from tallyworth.operators.orders import totals_by_day, order_columns
from tallyworth.operators.quality import has_all_inputs
from tallyworth.operators.retention import activity_sessions
from tallyworth.plans.training import load_or_train_from_orders
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.inputs import (
    INVOICE_DUMP,
    INVOICE_FEED,
    INVOICE_LINES,
    ORDER_DAYS,
    SCORING_REQUESTS,
)
from tallyworth.sources.schemas import FATE, LOADED
from tallyworth.sources.scratch import resolve_output_dir
from tallyworth.sources.table import Table
from tallyworth.streaming.sinks import (
    parquet_append_writer,
    upsert_aggregate,
    maintain_customer_table,
    run_available_now,
)


def _table(
    spark: SparkSession, out_dir: str | None, name: str, rules: Rules | None = None
) -> Table:
    return Table(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/{name}",
        rules,
        bucket_by="customer_id",
    )


def stream_load_dump(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append valid CSV records to the raw table as they arrive and quarantine invalid ones.

    Returns one row per valid record. A stream cannot detect the end of a file, so records are rejected individually.
    Each record is validated once and written to the 'loaded' or 'quarantined' partition under live_lines.
    """
    output_path = f"{resolve_output_dir(spark, out_dir)}/{INVOICE_LINES.streamed_as}"
    classified_df = loading.classify_records(INVOICE_DUMP.stream(spark, data_dir))
    run_available_now(
        spark, parquet_append_writer(classified_df, output_path).partitionBy(FATE)
    )
    stored_df = spark.read.schema(classified_df.schema).parquet(output_path)
    return stored_df.filter(col(FATE) == LOADED).select(
        "record_id", *INVOICE_LINES.schema.names
    )


def stream_daily_orders(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily order totals from deduplicated invoice feed messages.

    Returns one row per customer and day.
    """
    daily_df = totals_by_day(
        customer_messages(INVOICE_FEED.stream(spark, data_dir))
    ).select(*order_columns(), "line_count")
    return upsert_aggregate(
        daily_df, _table(spark, out_dir, "live_orders"), ["customer_id", "order_date"]
    )


def stream_feed_lateness(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Track duplicate deliveries and late-arriving lines in the invoice feed by hour.

    Returns one row per UTC hour of send time. If ``late_for_features`` is above 0, the training table is stale.
    """
    hourly_df = feed_lateness(INVOICE_FEED.stream(spark, data_dir), rules)
    return upsert_aggregate(
        hourly_df,
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/live_lateness", rules),
        ["hour_start"],
    )


def stream_customer_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain recency, frequency and monetary (RFM) metrics from cleaned orders that may arrive out of order.

    Returns one row per customer with a dated order. No cutoff applies, and a late order may be the customer's earliest.
    """
    rfm_df = running_rfm_metrics(ORDER_DAYS.stream(spark, data_dir), rules)
    return upsert_aggregate(
        rfm_df, _table(spark, out_dir, "live_measures", rules), ["customer_id"]
    )


def stream_clean_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the cleaned orders table. Newly eligible customers are backfilled, and late lines may retract orders.

    Returns one row per eligible customer and day, matching ``clean_orders`` over all lines received so far.
    """
    lines_df = INVOICE_LINES.stream(spark, data_dir)
    table = _table(spark, out_dir, "live_cleaned", rules)
    return maintain_customer_table(
        lines_df, table, lambda totals_df: clean_totals(totals_df, rules)
    )


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each customer's activity sessions. A late-arriving line may merge two sessions.

    Returns one row per customer and session. ``lapsed_on`` is the date the customer became inactive,
    if that date has been reached.
    """
    lines_df = INVOICE_LINES.stream(spark, data_dir)
    table = _table(spark, out_dir, "live_spells", rules)
    return maintain_customer_table(
        lines_df, table, lambda totals_df: activity_sessions(totals_df, rules)
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the prediction for each customer's latest valid request and quarantine invalid requests.

    Returns one row per customer with a valid request. Latest means highest request ID, regardless of arrival order.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    requests_df = SCORING_REQUESTS.stream(spark, data_dir)
    is_valid = col("customer_id").isNotNull() & has_all_inputs()
    latest_df = (
        load_or_train_from_orders(spark, data_dir, output_dir, rules)
        .predict(requests_df.filter(is_valid))
        .groupBy("customer_id")
        .agg(
            F.max("request_id").alias("request_id"),
            count("*").alias("request_count"),
            max_by("prediction", "request_id").alias("prediction"),
        )
    )
    quarantine_writer = parquet_append_writer(
        requests_df.filter(~is_valid), f"{output_dir}/unusable_requests"
    )
    return upsert_aggregate(
        latest_df,
        _table(spark, output_dir, "live_predictions"),
        ["customer_id"],
        beside=[quarantine_writer],
    )
