"""Validate and parse the raw lines of a CSV dump into invoice lines. Empty lines are not records and are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, min_by, when

from tallyworth.functions.csv_records import parse_invoice_line, get_record_error
from tallyworth.functions.money import total, sum_line_values
from tallyworth.operators.joins import broadcast_if_small
from tallyworth.sources.schemas import FATE, LOADED, QUARANTINED


def _records(dump: DataFrame) -> DataFrame:
    return dump.filter(col("csv_line") != "")


def _validate_records(dump: DataFrame) -> DataFrame:
    return _records(dump).withColumn("reason", get_record_error(col("csv_line")))


def _parse_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``csv_line`` into columns, using ``inline`` so that downstream filters and projections do not reparse it."""
    return records.select(
        *passthrough_cols, inline(array(parse_invoice_line(col("csv_line"))))
    )


def classify_records(dump: DataFrame) -> DataFrame:
    """Validate each record once and add its load status as ``fate``.

    Valid records are 'loaded' and parsed into invoice line columns. Invalid records are 'quarantined' and keep
    their raw ``csv_line``, with the failure ``reason``.
    """
    line = col("csv_line")
    is_valid = col("reason").isNull()
    return _validate_records(dump).select(
        "record_id",
        "file_name",
        when(~is_valid, line).alias("csv_line"),
        "reason",
        inline(array(parse_invoice_line(when(is_valid, line)))),
        when(is_valid, LOADED).otherwise(QUARANTINED).alias(FATE),
    )


def bad_records(dump: DataFrame) -> DataFrame:
    """Return the invalid records unchanged, with the failure ``reason``."""
    return _validate_records(dump).filter(col("reason").isNotNull())


def find_rejected_files(dump: DataFrame) -> DataFrame:
    """Return the files that contain invalid records, with their count and the ID and reason of the first."""
    return (
        bad_records(dump)
        .groupBy("file_name")
        .agg(
            count("*").alias("bad_records"),
            F.min("record_id").alias("first_bad_record"),
            min_by("reason", "record_id").alias("reason"),
        )
    )


def load_accepted_lines(dump: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Parse invoice lines from files not in the materialized ``find_rejected_files`` output, without revalidating."""
    return _parse_records(
        _records(dump).join(
            broadcast_if_small(rejected_files, "file_name"), "file_name", "left_anti"
        )
    )


def load_report(dump: DataFrame) -> DataFrame:
    """Report acceptance status and valid-record control totals per file, including files with only empty lines."""
    line, is_bad = col("csv_line"), col("is_bad")
    validated = dump.withColumn(
        "is_bad", when(line != "", get_record_error(line).isNotNull())
    )
    per_customer = (
        _parse_records(
            validated.withColumn("csv_line", when(~is_bad, line)),
            "file_name",
            "record_id",
            "is_bad",
        )
        .groupBy("file_name", "customerid")
        .agg(
            count(is_bad).alias("records"),
            count_if(is_bad).alias("bad_records"),
            F.min(when(is_bad, col("record_id"))).alias("first_bad_record"),
            sum_line_values().alias("value"),
        )
    )
    return per_customer.groupBy("file_name").agg(
        F.sum("records").alias("records"),
        F.sum("bad_records").alias("bad_records"),
        F.min("first_bad_record").alias("first_bad_record"),
        (F.sum("bad_records") == 0).alias("accepted"),
        count("customerid").alias("customers"),
        total("value").cast("double").alias("total_value"),
    )
