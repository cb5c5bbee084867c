"""Aggregate invoice lines into daily orders. All invoices for the same customer and day form one order.

Lines are first summed by customer and raw date string. That shuffle distributes even large accounts across the
cluster and reduces them to daily rows, so downstream work per customer is bounded by the number of dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    last,
    when,
    xxhash64,
)

from tallyworth.errors import UnreadableDateError
from tallyworth.functions.dates import (
    extract_date_prefix,
    days_between,
    normalize_invoice_date,
    with_order_date,
    parse_multi_format_date,
)
from tallyworth.functions.money import line_value, round_to_cents, sum_line_values
from tallyworth.operators.joins import distinct_keys


def drop_guest_lines(lines: DataFrame) -> DataFrame:
    """Drop lines without a customer ID. The filter is applied at the scan, before any shuffle."""
    return lines.filter(col("customerid").isNotNull())


def with_order_keys(lines: DataFrame) -> DataFrame:
    """Add ``customer_id`` and ``order_date`` to each line."""
    return with_order_date(
        lines.withColumn("customer_id", col("customerid")), "invoicedate"
    )


def has_bad_date() -> Column:
    """Return a predicate for non-null invoice dates that failed to parse. Requires ``with_order_keys`` output."""
    return col("invoicedate").isNotNull() & col("order_date").isNull()


def require_parseable_dates(lines: DataFrame) -> None:
    """Raise ``UnreadableDateError`` if any line, including a guest line, has an unparseable date string."""
    invalid_row = (
        with_order_keys(lines).filter(has_bad_date()).select("invoicedate").first()
    )
    if invalid_row is not None:
        raise UnreadableDateError(
            f"invoice date {invalid_row.invoicedate!r} does not start with month/day/yy"
        )


def with_date_repairs(lines: DataFrame) -> DataFrame:
    """Add the proposed date repair and its status flags to each line.

    ``mended_date`` is the invoice date in the standard format, if it parses in any supported format. ``is_mended``
    flags dates the eight-character prefix rule missed or misparsed, and ``is_beyond_mending`` flags unparseable ones.
    """
    parsed_date = col("meant_date")
    return (
        with_order_keys(lines)
        .withColumn(
            "meant_date", explode(array(parse_multi_format_date("invoicedate")))
        )
        .select(
            *lines.columns,
            normalize_invoice_date("invoicedate", parsed_date).alias("mended_date"),
            (
                parsed_date.isNotNull() & ~parsed_date.eqNullSafe(col("order_date"))
            ).alias("is_mended"),
            (parsed_date.isNull() & col("invoicedate").isNotNull()).alias(
                "is_beyond_mending"
            ),
        )
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """Return each line with its parsed date, its value and a flag for unparseable dates."""
    return with_order_keys(lines).select(
        "invoiceno",
        "stockcode",
        "customer_id",
        "order_date",
        has_bad_date().alias("bad_date"),
        "quantity",
        line_value().alias("line_value"),
    )


def line_total_aggs() -> list[Column]:
    """Return aggregate expressions for the exact ``value``, ``quantity`` and ``line_count`` of invoice lines."""
    return [
        sum_line_values().alias("value"),
        F.sum("quantity").alias("quantity"),
        count("*").alias("line_count"),
    ]


def totals_by_raw_date(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``line_total_aggs`` by customer, raw date string and any ``extra_keys``.

    These totals are additive, so streaming and incremental jobs store them as state. Strings without a slash
    cannot be parsed and share one null key, however many distinct values a faulty export produces.
    """
    raw_date = extract_date_prefix("invoicedate")
    keys = col("customerid").alias("customer_id"), when(
        raw_date.contains("/"), raw_date
    ).alias("day_text")
    return lines.groupBy(*keys, *extra_keys).agg(*line_total_aggs())


def totals_by_day(lines: DataFrame) -> DataFrame:
    """Compute ``line_total_aggs`` by customer and day in a single shuffle."""
    return (
        with_order_keys(lines)
        .groupBy("customer_id", "order_date")
        .agg(*line_total_aggs())
    )


def merge_total_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial totals."""
    return [F.sum(name).alias(name) for name in ("value", "quantity", "line_count")]


def merge_raw_date_totals(raw_date_totals: DataFrame) -> DataFrame:
    """Merge the ``totals_by_raw_date`` output of several batches into overall totals."""
    return raw_date_totals.groupBy("customer_id", "day_text").agg(*merge_total_aggs())


def customer_days(raw_date_totals: DataFrame) -> DataFrame:
    """Merge ``totals_by_raw_date`` output into one row per customer and date, including the null date.

    ``positive_spellings`` counts the day's raw date strings that have a positive total value. The output is
    partitioned by customer, so per-customer windows and aggregations need no further shuffle.
    """
    return (
        with_order_date(raw_date_totals, "day_text")
        .repartition("customer_id")
        .groupBy("customer_id", "order_date")
        .agg(
            *merge_total_aggs(), count_if(col("value") > 0).alias("positive_spellings")
        )
    )


def dated_customer_days(lines: DataFrame) -> DataFrame:
    """Return the ``customer_days`` rows with a non-null customer and date."""
    return customer_days(totals_by_raw_date(drop_guest_lines(lines))).filter(
        col("order_date").isNotNull()
    )


def purchase_days(lines: DataFrame) -> DataFrame:
    """Return each customer's days with positive net spend, with the unrounded ``value``."""
    return (
        dated_customer_days(lines)
        .filter(col("value") > 0)
        .select("customer_id", "order_date", "value")
    )


def order_columns() -> list[Column]:
    """Return the output columns of a daily order, with the value rounded once to cents."""
    return [
        col("customer_id"),
        col("order_date"),
        round_to_cents("value").cast("double").alias("order_value"),
        col("quantity").alias("order_qty_articles"),
    ]


def daily_orders(lines: DataFrame) -> DataFrame:
    """Aggregate all lines into one order per customer and day, including guest and undated lines."""
    daily_totals = (
        with_order_keys(lines)
        .groupBy("customer_id", "order_date")
        .agg(*line_total_aggs(), count_distinct("invoiceno").alias("invoice_count"))
    )
    return daily_totals.select(*order_columns(), "line_count", "invoice_count")


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each day's returns of a product to the customer's latest purchase of it on or before that day.

    Returns are rare, so a semi join first filters lines to customer-product pairs with a return. A hash of
    the pair suffices as the join key: false positives from collisions have no return and are dropped later.
    Lines are summed per day before the window, so even a hot key has at most one row per date.
    """
    quantity = col("quantity")
    product_lines = drop_guest_lines(lines).filter(
        col("stockcode").isNotNull() & (quantity != 0)
    )
    product_lines = product_lines.withColumn(
        "pair", xxhash64("customerid", "stockcode")
    )
    daily_quantities = (
        with_order_keys(
            product_lines.join(
                distinct_keys(product_lines.filter(quantity < 0), "pair"),
                "pair",
                "left_semi",
            )
        )
        .filter(col("order_date").isNotNull())
        .groupBy("customer_id", "stockcode", "order_date")
        .agg(
            F.sum(when(quantity > 0, quantity)).alias("bought"),
            (-F.sum(when(quantity < 0, quantity))).alias("returned_qty"),
        )
    )
    by_date = Window.partitionBy("customer_id", "stockcode").orderBy("order_date")
    running_window = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily_quantities.select(
            "customer_id",
            "stockcode",
            col("order_date").alias("return_date"),
            "returned_qty",
            F.max(when(col("bought").isNotNull(), col("order_date")))
            .over(running_window)
            .alias("purchase_date"),
            last("bought", ignorenulls=True)
            .over(running_window)
            .alias("purchased_qty"),
        )
        .filter(col("returned_qty").isNotNull())
        .withColumn("days_to_return", days_between("purchase_date", "return_date"))
    )
