"""Process invoice lines from a queue with late and duplicate deliveries. Supports batch and streaming input."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tallyworth.functions.dates import days_between, utc_date, utc_hour
from tallyworth.operators.orders import with_order_keys, drop_guest_lines
from tallyworth.rules import DEFAULT_RULES, Rules


def deduplicate_within_batches(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id`` within each Arrow batch, map-side and without a shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return deliveries.mapInArrow(deduplicate, deliveries.schema)


def _deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Return one row per ``message_id``.

    Spark partially deduplicates before the shuffle in batch queries, but not in streaming queries,
    where a stuck producer endlessly resending one message would skew a single task.
    """
    prefiltered = (
        deduplicate_within_batches(deliveries) if deliveries.isStreaming else deliveries
    )
    return prefiltered.dropDuplicates(["message_id"])


def customer_messages(feed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return deduplicated messages that have a customer ID, with the columns needed for orders and ``extra_cols``."""
    required_cols = "message_id", "customerid", "invoicedate", "unitprice", "quantity"
    return _deduplicate_messages(
        drop_guest_lines(feed).select(*required_cols, *extra_cols)
    )


def feed_lateness(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count deliveries and distinct, undated and late messages per UTC hour of ``sent_at``."""
    order_date = col("order_date")
    hour_start = utc_hour("sent_at").alias("hour_start")
    deduplicated = _deduplicate_messages(
        feed.select("message_id", "sent_at", "customerid", "invoicedate")
    )
    messages = with_order_keys(deduplicated).select(
        hour_start,
        order_date.isNull().alias("is_undated"),
        days_between(order_date, utc_date("sent_at")).alias("days_late"),
        (col("customer_id").isNotNull() & (order_date <= rules.cutoff)).alias(
            "changes_features"
        ),
    )
    deliveries = feed.select(hour_start, lit(True).alias("is_delivery"))
    return (
        messages.unionByName(deliveries, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            count("is_delivery").alias("deliveries"),
            count("is_undated").alias("messages"),
            count_if("is_undated").alias("undated"),
            count_if(col("days_late") > 0).alias("late"),
            count_if("changes_features").alias("late_for_features"),
            greatest(F.max("days_late"), lit(0)).alias("max_days_late"),
        )
    )
