"""Audit jobs that report input data quality issues and explain which records the rules filter out."""

from pyspark.sql import DataFrame, SparkSession

from tallyworth.operators import (
    cleaning,
    estimates,
    features,
    loading,
    quality,
    statistics,
)
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.csv_files import read_dump
from tallyworth.sources.inputs import (
    INVOICE_DUMP,
    INVOICE_LINES,
    ORDER_DAYS,
    SCORING_REQUESTS,
)


def dump_load_report(
    spark: SparkSession, data_dir: str, *, dump_path: str | None = None
) -> DataFrame:
    """Report the load status and control totals of each CSV file in the dump.

    One row per file. The totals cover valid records even in rejected files, so they show what fixing a file
    would recover.
    """
    return loading.load_report(
        read_dump(spark, dump_path or INVOICE_DUMP.path(data_dir))
    )


def invoice_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw table: nulls, distinct values, padding, lengths and ranges.

    One row per column. Compare profiles across loads to detect changes in the upstream export.
    """
    return quality.column_profile(INVOICE_LINES.read(spark, data_dir))


def invoice_date_audit(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the raw date formats to find dates that fail to parse or parse incorrectly.

    One row per format. A four-digit year, for example, is truncated to '20' and shows up as future-dated lines.
    """
    return quality.date_audit(INVOICE_LINES.read(spark, data_dir), rules)


def repeated_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicate lines inflate each customer's value. Cleaning does not deduplicate them.

    One row per customer with duplicate lines. Guests count as one customer.
    """
    return quality.find_duplicate_lines(INVOICE_LINES.read(spark, data_dir))


def split_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose history is split across ids that differ only by space padding or a trailing '.0'.

    One row per id variant. A customer's variants share a normalized ``plain_id``, which can be used to correct
    them at the source.
    """
    return quality.find_id_variants(INVOICE_LINES.read(spark, data_dir))


def heavy_accounts_and_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers and products with at least 0.1% of all lines, which would dominate a model.

    One row per such customer or product.
    """
    return estimates.find_heavy_hitters(INVOICE_LINES.read(spark, data_dir))


def customer_eligibility(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Show whether each customer is a repeat buyer and is active, and why.

    One row per customer. Cleaning keeps exactly those with both ``is_repeat`` and ``is_active``.
    """
    return cleaning.customer_eligibility(INVOICE_LINES.read(spark, data_dir), rules)


def dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily customer orders dropped by the sign check, with the reason.

    One row per dropped customer-date pair. Includes customers that cleaning would filter out anyway.
    """
    return cleaning.dropped_orders(INVOICE_LINES.read(spark, data_dir))


def cleaning_reconciliation(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile raw line counts and amounts by month and cleaning outcome: kept, or dropped by a specific rule.

    One row per month and outcome. Counts and amounts sum to the raw table's totals, so the cleaned table can be
    reconciled with accounting records.
    """
    return cleaning.reconcile_lines(INVOICE_LINES.read(spark, data_dir), rules)


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Show what cleaning would retain under alternative activity and repeat-purchase thresholds.

    One row per pair of thresholds.
    """
    return cleaning.threshold_sensitivity(INVOICE_LINES.read(spark, data_dir), rules)


def excluded_customers(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List the cleaned customers excluded from the training table, with the reason and the excluded value.

    One row per excluded customer. These rows and the training table together cover all cleaned customers.
    """
    return features.excluded_customers(ORDER_DAYS.read(spark, data_dir), rules)


def approx_clip_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of order and customer totals, for use in choosing clipping limits and caps.

    One row per measure and quantile. Each quantile is an observed value at exactly the target rank.
    """
    return estimates.compute_clip_limits(ORDER_DAYS.read(spark, data_dir))


def feature_statistics(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Describe the distribution of each column of the training table.

    One row per column. The quantiles are exact observed values, with no interpolation.
    """
    return statistics.feature_statistics(
        features.customer_features(ORDER_DAYS.read(spark, data_dir), rules)
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Correlate the model inputs with each other and with the label to find redundant features and target leakage.

    One row per pair of columns. A Spearman correlation far above the Pearson correlation indicates that a few
    outliers are masking a relationship.
    """
    return statistics.feature_correlations(
        features.customer_features(ORDER_DAYS.read(spark, data_dir), rules)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure feature drift between the training data and the scoring requests.

    One row per model input. By convention, a ``psi`` above 0.25 is a reason to retrain.
    """
    training_features = features.customer_features(
        ORDER_DAYS.read(spark, data_dir), rules
    )
    return statistics.feature_drift(
        training_features, SCORING_REQUESTS.read(spark, data_dir)
    )


def validate_scoring_requests(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate scoring requests against the constraints that the training data satisfies.

    One row per request and violated rule. Scoring only rejects requests with missing inputs; requests with
    other violations are still scored, but their predictions are unreliable.
    """
    return quality.find_request_violations(
        SCORING_REQUESTS.read(spark, data_dir), rules
    )
