"""Jobs that build the dataset: the raw table, the cleaned table and the training table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyworth.errors import RefusedFileError
from tallyworth.functions.dates import month_start
from tallyworth.operators import cleaning, features, loading, orders
from tallyworth.plans.stages import stage
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.csv_files import read_dump
from tallyworth.sources.inputs import INVOICE_DUMP, INVOICE_LINES, ORDER_DAYS
from tallyworth.sources.outputs import OutputTable
from tallyworth.sources.schemas import FATE, LOADED
from tallyworth.sources.scratch import resolve_output_dir

log = logging.getLogger(__name__)

# Maximum number of rejected files listed in a warning or error. The refused_files table has the full list.
MAX_FILES_IN_MESSAGE = 20


class Dataset:
    """Manages the data_source, data_cleaned and features_n_target tables in one directory.

    Each step writes its table and returns the stored rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.spark, self.rules = spark, rules
        self.folder = resolve_output_dir(spark, folder)
        self.source = OutputTable(spark, self.folder, INVOICE_LINES.stored_as)
        self.refused = OutputTable(spark, self.folder, "refused_files")
        self.quarantine = OutputTable(spark, self.folder, "quarantine")
        self.cleaned = OutputTable(spark, self.folder, ORDER_DAYS.stored_as)
        self.features = OutputTable(spark, self.folder, "features_n_target")

    def drop(self) -> None:
        """Drop all tables, downstream first, so an interruption never leaves a derived table without its source."""
        for table in (
            self.features,
            self.cleaned,
            self.source,
            self.refused,
            self.quarantine,
        ):
            table.drop()

    def load(self, dump: DataFrame, *, strict: bool = False) -> DataFrame:
        """Overwrite the raw table, rejecting files with invalid records. In strict mode, fail on any rejection."""
        rejected_files = self.refused.write(
            loading.find_rejected_files(dump), refresh=True
        )
        file_names = [
            row.file_name
            for row in rejected_files.orderBy("file_name").take(MAX_FILES_IN_MESSAGE)
        ]
        if file_names:
            message = f"refused {', '.join(file_names)}; table {self.refused.location} lists every refused file"
            if strict:
                raise RefusedFileError(message)
            log.warning(message)
        return self.source.write(
            loading.load_accepted_lines(dump, rejected_files), refresh=True
        )

    def clean(
        self, lines: DataFrame, *, refresh: bool = False, strict: bool = False
    ) -> DataFrame:
        """Write the cleaned table. In strict mode, fail on an unparseable date instead of treating it as null."""
        if strict:
            orders.require_parseable_dates(lines)
        return self.cleaned.write(
            cleaning.clean_orders(lines, self.rules), refresh=refresh
        )

    def derive_features(
        self, cleaned_orders: DataFrame, *, refresh: bool = False
    ) -> DataFrame:
        """Compute customer features and write the training table."""
        return self.features.write(
            features.customer_features(cleaned_orders, self.rules), refresh=refresh
        )

    def rebuild(
        self, dump_path: str, *, strict: bool = False, strict_dates: bool = False
    ) -> DataFrame:
        """Drop all tables and rebuild them from a dump. Any failure aborts the run and reports the stage name.

        With ``strict`` a rejected file fails the load, and with ``strict_dates`` an unparseable date fails cleaning.
        """
        with stage("drop"):
            self.drop()
        with stage("load"):
            lines = self.load(read_dump(self.spark, dump_path), strict=strict)
        return self._derive(lines, strict_dates)

    def rebuild_from(
        self, lines: DataFrame, *, strict_dates: bool = False
    ) -> DataFrame:
        """Like ``rebuild``, but using invoice lines read from another table."""
        with stage("drop"):
            self.source.require_unread_by(lines)
            self.drop()
        with stage("load"):
            stored_lines = self.source.write(lines)
        return self._derive(stored_lines, strict_dates)

    def _derive(self, lines: DataFrame, strict_dates: bool) -> DataFrame:
        with stage("clean"):
            cleaned_orders = self.clean(lines, strict=strict_dates)
        with stage("features"):
            return self.derive_features(cleaned_orders)


def load_invoice_dump(
    spark: SparkSession,
    data_dir: str,
    *,
    dump_path: str | None = None,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the CSV dump into the data_source table, rejecting any file that contains an invalid record.

    One row per loaded record. A partially loaded file would produce incorrect customer totals, so the
    refused_files table lists the files to fix. A rerun overwrites the table.
    """
    return Dataset(spark, out_dir).load(
        read_dump(spark, dump_path or INVOICE_DUMP.path(data_dir)), strict=strict
    )


def quarantine_dump_records(
    spark: SparkSession,
    data_dir: str,
    *,
    dump_path: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the valid records from every file, then quarantine and return the invalid ones.

    One row per invalid record, with its original values and the first check it failed: 'fields', 'quantity'
    or 'unitprice'.
    """
    dump = read_dump(spark, dump_path or INVOICE_DUMP.path(data_dir))
    dataset = Dataset(spark, out_dir)
    records = loading.classify_records(dump).persist()
    is_loaded = col(FATE) == LOADED
    try:
        dataset.source.write(
            records.filter(is_loaded).select(INVOICE_LINES.schema.names), refresh=True
        )
        return dataset.quarantine.write(
            records.filter(~is_loaded).select(*dump.columns, "reason"), refresh=True
        )
    finally:
        records.unpersist()


def typed_invoice_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Stage the raw lines with typed dates and values, partitioned by month so downstream jobs can prune by date.

    One row per invoice line. Lines without a parseable date are kept in a separate partition.

    Late-arriving lines cause every input file to span many months. Rebalancing avoids small output files
    and splits skewed months across multiple tasks.
    """
    typed_lines = orders.typed_lines(INVOICE_LINES.read(spark, data_dir))
    by_month = typed_lines.withColumn("order_month", month_start("order_date")).hint(
        "rebalance", "order_month"
    )
    table = OutputTable(spark, resolve_output_dir(spark, out_dir), "typed_lines")
    return table.write(by_month, refresh=refresh, partition_by=["order_month"]).drop(
        "order_month"
    )


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
    refresh: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Write the data_cleaned table: daily orders of active repeat buyers, excluding quantity/value sign mismatches.

    One row per retained customer and day. One-time and churned buyers carry little signal about future value,
    and a day with positive quantity but negative value is neither a purchase nor a return.
    """
    return Dataset(spark, out_dir, rules).clean(
        INVOICE_LINES.read(spark, data_dir), refresh=refresh, strict=strict
    )


def customer_features(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Write each customer's features and value target to the features_n_target table, using cleaned orders.

    One row per customer eligible for training, with the 13 model features as of the cutoff and both the
    uncapped and capped target.
    """
    return Dataset(spark, out_dir, rules).derive_features(
        ORDER_DAYS.read(spark, data_dir), refresh=refresh
    )


def features_from_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
    refresh: bool = False,
    strict_dates: bool = False,
) -> DataFrame:
    """Write the features_n_target table directly from the raw lines, with no extra shuffle after cleaning.

    One row per customer eligible for training. Cleaning and feature computation share the same rules, so their
    cutoffs always match. With ``strict_dates``, an unparseable date fails the job.
    """
    lines = INVOICE_LINES.read(spark, data_dir)
    if strict_dates:
        orders.require_parseable_dates(lines)
    return Dataset(spark, out_dir, rules).derive_features(
        cleaning.clean_orders(lines, rules), refresh=refresh
    )


def refresh_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    dump_path: str | None = None,
    out_dir: str | None = None,
    strict: bool = False,
    strict_dates: bool = False,
) -> DataFrame:
    """Rebuild all three tables from the CSV dump and return the training table.

    One row per customer eligible for training. This is a full refresh, so the job is safe to rerun after any
    failure.
    """
    dataset = Dataset(spark, out_dir, rules)
    return dataset.rebuild(
        dump_path or INVOICE_DUMP.path(data_dir),
        strict=strict,
        strict_dates=strict_dates,
    )


def mend_dates_and_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Repair dates whose eight-character prefix is unparseable or misparsed, then rebuild with ``strict_dates``.

    One row per customer ID (null for guests), with its total, repaired and quarantined line counts and its main
    features after the rebuild. Unrepairable lines go to the undatable_lines table; lines with no date are unchanged.
    """
    dataset = Dataset(spark, out_dir, rules)
    raw_lines = INVOICE_LINES.read(spark, data_dir)
    lines = orders.with_date_repairs(raw_lines)
    is_unrepairable = col("is_beyond_mending")
    with stage("quarantine"):
        OutputTable(spark, dataset.folder, "undatable_lines").write(
            lines.filter(is_unrepairable).select(raw_lines.columns), refresh=True
        )
    repaired_lines = (
        lines.filter(~is_unrepairable)
        .withColumn("invoicedate", col("mended_date"))
        .select(raw_lines.columns)
    )
    rebuilt_features = dataset.rebuild_from(repaired_lines, strict_dates=True)

    line_counts = lines.groupBy(col("customerid").alias("customer_id")).agg(
        count("*").alias("line_count"),
        count_if("is_mended").alias("mended_lines"),
        count_if(is_unrepairable).alias("quarantined_lines"),
    )
    main_features = rebuilt_features.select(
        "customer_id", "monetary_dnn", "frequency_dnn", "recency", "target_monetary"
    )
    return line_counts.join(main_features, "customer_id", "left")
