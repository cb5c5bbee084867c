"""Explicit input schemas. Input readers never use schema inference."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The raw table. Column order matches the field order in dump files.
INVOICE_LINES = StructType(
    [
        StructField("invoiceno", StringType()),
        StructField("stockcode", StringType()),
        StructField("description", StringType()),
        StructField("quantity", LongType()),
        StructField("invoicedate", StringType()),
        StructField("unitprice", DoubleType()),
        StructField("customerid", StringType()),
        StructField("country", StringType()),
    ]
)

# Unparsed lines from dump files.
DUMP_RECORDS = StructType(
    [
        StructField("record_id", LongType()),
        StructField("file_name", StringType()),
        StructField("csv_line", StringType()),
    ]
)

# The load status column for dump records, and its two possible values.
FATE = "fate"
LOADED = "loaded"
QUARANTINED = "quarantined"

# Invoice lines from a message queue. A message may be delivered more than once.
FEED_MESSAGES = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sent_at", TimestampType()),
        *INVOICE_LINES.fields,
    ]
)

# The cleaned table: at most one row per customer and date, with values rounded to the cent.
ORDER_DAYS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("order_date", DateType()),
        StructField("order_value", DoubleType()),
        StructField("order_qty_articles", LongType()),
    ]
)

# The customer ID and the value model's input features.
SCORING_ROWS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("monetary_dnn", DoubleType()),
        StructField("monetary_btyd", DoubleType()),
        StructField("frequency_dnn", LongType()),
        StructField("frequency_btyd", LongType()),
        StructField("recency", LongType()),
        StructField("t", LongType()),
        StructField("time_between", DoubleType()),
        StructField("avg_basket_value", DoubleType()),
        StructField("avg_basket_size", DoubleType()),
        StructField("cnt_returns", LongType()),
        StructField("has_returned", LongType()),
        StructField("frequency_btyd_clipped", LongType()),
        StructField("monetary_btyd_clipped", DoubleType()),
    ]
)

SCORING_REQUESTS = StructType(
    [StructField("request_id", LongType()), *SCORING_ROWS.fields]
)

MODEL_INPUTS = tuple(SCORING_ROWS.names[1:])
LABEL = "target_monetary_clipped"
TARGETS = (LABEL, "target_monetary")
