"""Data quality checks for raw invoice lines and scoring requests. They report issues without modifying the data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnull,
    length,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tallyworth.functions.dates import with_order_date
from tallyworth.functions.money import zero_if_null, total, sum_line_values
from tallyworth.functions.numbers import finite_or_null, is_finite
from tallyworth.operators.joins import bloom_prefilter
from tallyworth.operators.orders import drop_guest_lines
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.schemas import INVOICE_LINES, MODEL_INPUTS
from tallyworth.sources.scratch import literal_frame


def column_profile(lines: DataFrame) -> DataFrame:
    """Profile each column of the raw table: nulls, distinct values, padding, lengths and ranges.

    A single scan computes value counts, so every other metric is evaluated once per distinct value.
    """
    all_cols = INVOICE_LINES.names
    string_cols = [
        field.name for field in INVOICE_LINES if isinstance(field.dataType, StringType)
    ]
    numeric_cols = [name for name in all_cols if name not in string_cols]
    column_name = coalesce(*[when(grouping(name) == 0, name) for name in all_cols])
    value_counts = (
        lines.groupingSets([[name] for name in all_cols], *all_cols)
        .agg(column_name.alias("column_name"), count("*").alias("copies"))
        .select(
            "column_name",
            "copies",
            coalesce(*string_cols).alias("text"),
            coalesce(*numeric_cols).alias("number"),
        )
    )
    column_types = [(name, name in string_cols) for name in all_cols]
    column_metadata = literal_frame(
        lines.sparkSession, column_types, "column_name string, is_text boolean"
    )

    text = col("text")
    occurrences = col("copies")
    number = finite_or_null("number")
    is_null = text.isNull() & isnull("number")
    is_text = bool_or("is_text")
    return (
        value_counts.unionByName(column_metadata, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(when(is_null, occurrences)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(
                is_text,
                total(when(text.startswith(" ") | text.endswith(" "), occurrences)),
            ).alias("padded_count"),
            F.max(length(text)).cast("long").alias("max_length"),
            when(~is_text, total(when(number < 0, occurrences))).alias(
                "negative_count"
            ),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )


def date_audit(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize date parsing results by ``shape``, the raw date string with every digit replaced by 9."""
    raw_date_counts = lines.groupBy("invoicedate", "customerid").agg(
        count("*").alias("lines")
    )
    order_date = col("order_date")
    return (
        with_order_date(raw_date_counts, "invoicedate")
        .groupBy(translate("invoicedate", "012345678", "999999999").alias("shape"))
        .agg(
            F.sum("lines").alias("line_count"),
            total(when(order_date.isNull(), col("lines"))).alias("undated_lines"),
            total(when(order_date > rules.as_of, col("lines"))).alias("future_lines"),
            F.min(order_date).alias("first_day"),
            F.max(order_date).alias("last_day"),
            count_distinct("customerid").alias("customers"),
        )
    )


def _duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Return every occurrence of each duplicate line, plus a few false positives. Only line hashes are shuffled."""
    hashed_lines = lines.withColumn("line_hash", xxhash64(*INVOICE_LINES.names))
    duplicate_hashes = (
        hashed_lines.groupBy("line_hash").count().filter(col("count") > 1)
    )
    return bloom_prefilter(hashed_lines, duplicate_hashes, "line_hash").drop(
        "line_hash"
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the customers with exact duplicate lines and the value that the duplicates add.

    Hashes are only used to prefilter unique lines. The remaining candidates are compared on all columns.
    """
    duplicate_count = col("surplus")
    quantity = col("quantity")
    duplicate_groups = (
        _duplicate_candidates(lines)
        .groupBy(*INVOICE_LINES.names)
        .agg((count("*") - 1).alias("surplus"))
        .filter(duplicate_count > 0)
        .select(
            "customerid",
            "unitprice",
            "surplus",
            (quantity * duplicate_count).alias("surplus_quantity"),
        )
    )
    return (
        lines.select("customerid", "unitprice", "quantity")
        .unionByName(duplicate_groups, allowMissingColumns=True)
        .groupBy(col("customerid").alias("customer_id"))
        .agg(
            count(duplicate_count).alias("repeated_groups"),
            F.sum(duplicate_count).alias("surplus_lines"),
            zero_if_null(sum_line_values("surplus_quantity"))
            .cast("double")
            .alias("surplus_value"),
            zero_if_null(sum_line_values()).cast("double").alias("total_value"),
        )
        .filter(col("surplus_lines") > 0)
    )


def find_id_variants(lines: DataFrame) -> DataFrame:
    """Return customer ids that normalize to the same ``plain_id``, each with its line count and net value.

    Exports can pad ids with spaces or cast them to float. Cleaning matches ids exactly, so an affected
    customer is split into several smaller ones, and possibly none of them qualifies as a repeat buyer.
    """
    normalized_id = regexp_replace(trim("customer_id"), r"\.0\z", "").alias("plain_id")
    return (
        drop_guest_lines(lines)
        .groupBy(col("customerid").alias("customer_id"))
        .agg(
            count("*").alias("line_count"),
            zero_if_null(sum_line_values()).cast("double").alias("net_value"),
        )
        .select(normalized_id, "*")
        .withColumn("spellings", count("*").over(Window.partitionBy("plain_id")))
        .filter(col("spellings") > 1)
    )


def has_all_inputs() -> Column:
    """Return a predicate that is true when none of a request's value model inputs is null, NaN or infinite."""
    return is_finite(*MODEL_INPUTS)


def _superseded_requests(requests: DataFrame) -> DataFrame:
    """Return all but the latest request per customer. The join key is the request id to avoid skew by customer."""
    customer_requests = requests.filter(col("customer_id").isNotNull()).select(
        "request_id", "customer_id"
    )
    latest_ids = (
        customer_requests.groupBy("customer_id")
        .agg(F.max("request_id").alias("request_id"))
        .select("request_id")
    )
    return customer_requests.join(latest_ids, "request_id", "left_anti").withColumn(
        "rule", lit("superseded")
    )


def find_request_violations(
    requests: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate requests against the training data constraints, returning one row per request and violated ``rule``.

    A missing input is reported only as ``missing_input`` and does not fail the other checks.
    """
    spend = finite_or_null("monetary_dnn")
    repeat_spend = finite_or_null("monetary_btyd")
    violation_conditions = {
        "no_customer": col("customer_id").isNull(),
        "missing_input": ~has_all_inputs(),
        "recency_range": (col("recency") < 0) | (col("recency") > col("t")),
        "frequency_mismatch": col("frequency_btyd")
        != col("frequency_dnn").cast("decimal(20,0)") - 1,
        "return_flag": col("has_returned") != (col("cnt_returns") > 0).cast("long"),
        "outside_training_range": (spend <= 0)
        | (spend > rules.monetary_limit)
        | (repeat_spend <= 0),
    }
    violated_rules = array(
        *[when(condition, rule) for rule, condition in violation_conditions.items()]
    )
    row_checks = requests.select(
        "request_id", explode(violated_rules).alias("rule"), "customer_id"
    )
    return row_checks.filter(col("rule").isNotNull()).unionByName(
        _superseded_requests(requests)
    )
