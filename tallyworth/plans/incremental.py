"""Incremental table updates from the invoice feed, without rescanning the raw lines.

New messages are appended to a journal first and then applied to the table. Applying a feed is therefore
idempotent, and an interrupted job leaves either the old or the new version of the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from tallyworth.errors import SourceChangedError
from tallyworth.operators.cleaning import clean_totals
from tallyworth.operators.features import customer_features
from tallyworth.operators.feed import customer_messages
from tallyworth.operators.orders import (
    merge_total_aggs,
    totals_by_day,
    drop_guest_lines,
    order_columns,
    totals_by_raw_date,
)
from tallyworth.plans.totals import TotalsJournal
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.files import Folder, fingerprint_files
from tallyworth.sources.inputs import INVOICE_FEED, INVOICE_LINES
from tallyworth.sources.journal import Journal
from tallyworth.sources.outputs import OutputTable
from tallyworth.sources.scratch import materialize, resolve_output_dir
from tallyworth.sources.table import Table

ORDER_KEY = ("customer_id", "order_date")
REPORTED_FEATURES = ("monetary_dnn", "frequency_dnn", "target_monetary")

# Marker file holding the fingerprint of the raw lines that an output directory's tables were built from.
_SOURCE_MARKER = "_raw_lines"


def _require_unchanged_source(lines: DataFrame, folder: str) -> None:
    """Record the source fingerprint (file names, sizes and timestamps) on first use, and fail if it has changed."""
    spark = lines.sparkSession
    fingerprint = fingerprint_files(spark, lines.inputFiles())
    output_dir = Folder(spark, str(folder))
    if (
        not output_dir.add_text(_SOURCE_MARKER, fingerprint)
        and output_dir.read_text(_SOURCE_MARKER) != fingerprint
    ):
        raise SourceChangedError(
            f"the tables in {folder} were made from other raw lines; start in a new folder"
        )


class FeedJournal(Journal):
    """Deduplicated journal of all customer messages from the feed, shared by the tables in a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            Table(spark, f"{folder}/feed_messages", bucket_by="message_id")
        )

    def unseen(self, feed: DataFrame) -> DataFrame:
        """Return the deduplicated feed messages that are not yet in the journal."""
        if not self.last():
            return customer_messages(feed)
        messages = materialize(customer_messages(feed))
        return messages.join(
            self.table.read(keys=messages.select("message_id")),
            "message_id",
            "left_anti",
        )

    def record(self, feed: DataFrame) -> int:
        """Append any new messages and return the latest entry number."""
        self.add(self.unseen(feed), self.last() + 1)
        return self.last()


class DailyOrders:
    """Stored daily order totals per customer. Values are kept unrounded so that late-arriving lines sum exactly."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.table = Table(spark, f"{folder}/merged_orders", bucket_by="customer_id")
        self.journal = FeedJournal(spark, folder)

    def build(self, lines: DataFrame) -> None:
        """Create the table from the raw lines, unless it has already been built from them."""
        _require_unchanged_source(lines, self.folder)
        if not self.table.exists():
            self.table.create(
                totals_by_day(drop_guest_lines(lines)).withColumn(
                    "feed_lines", lit(0).cast("long")
                )
            )

    def apply(self, feed: DataFrame) -> None:
        """Merge new messages into the table, upserting only the affected customer-day rows."""
        last_applied = self.table.progress()
        latest_entry = self.journal.record(feed)
        if last_applied == latest_entry:
            return
        new_totals = materialize(
            totals_by_day(self.journal.read(after=last_applied)).withColumn(
                "feed_lines", col("line_count")
            )
        )
        merged_totals = (
            self.table.read(keys=new_totals.select(*ORDER_KEY))
            .unionByName(new_totals)
            .groupBy(*ORDER_KEY)
            .agg(*merge_total_aggs(), F.sum("feed_lines").alias("feed_lines"))
        )
        self.table.upsert(merged_totals, ORDER_KEY, progress=latest_entry)

    def read(self) -> DataFrame:
        """Return all daily orders, with the feed's effect in ``change``: 'inserted', 'updated' or 'unchanged'."""
        feed_lines = col("feed_lines")
        change_type = (
            when(feed_lines == 0, "unchanged")
            .when(feed_lines == col("line_count"), "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            *order_columns(), "line_count", change_type.alias("change")
        )


class TrainingTable:
    """The stored training table, plus the daily totals needed to recompute any customer's row."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.folder, self.rules = folder, rules
        self.table = Table(
            spark, f"{folder}/live_features", rules, bucket_by="customer_id"
        )
        self.changes = OutputTable(spark, folder, "feature_changes")
        self.journal = FeedJournal(spark, folder)
        # Totals entry 1 covers the raw lines; entry n + 1 covers new messages up to feed journal entry n.
        self.totals = TotalsJournal(spark, f"{folder}/customer_totals")

    def build(self, lines: DataFrame) -> None:
        """Create the table from the raw lines, unless it has already been built from them."""
        self.table.require_same_rules()
        _require_unchanged_source(lines, self.folder)
        self.totals.add(totals_by_raw_date(drop_guest_lines(lines)), 1)
        if not self.table.exists():
            self.table.create(self._features(self.totals.histories()))

    def apply(self, feed: DataFrame) -> DataFrame:
        """Recompute features for customers with new messages; return changed rows as ``old`` and ``new`` structs."""
        last_applied = self.table.progress()
        latest_entry = self.journal.record(feed)
        self.totals.add(
            totals_by_raw_date(self.journal.read(after=self.totals.last() - 1)),
            latest_entry + 1,
        )
        affected_ids = self.totals.customers(after=last_applied + 1)
        changes = _changed_rows(
            old=self.table.read(keys=affected_ids),
            new=self._features(self.totals.histories(affected_ids)),
        )
        if last_applied < latest_entry:
            changes = self.changes.write(changes, refresh=True)
            upserts = changes.filter(isnotnull("new")).select("customer_id", "new.*")
            self.table.upsert(
                upserts,
                ["customer_id"],
                delete=changes.filter(isnull("new")),
                progress=latest_entry,
            )
        return changes

    def _features(self, raw_date_totals: DataFrame) -> DataFrame:
        return customer_features(clean_totals(raw_date_totals, self.rules), self.rules)


def _changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    row_struct = struct(*old.drop("customer_id").columns)
    joined = old.select("customer_id", row_struct.alias("old")).join(
        new.select("customer_id", row_struct.alias("new")), "customer_id", "full"
    )
    return joined.filter(~col("old").eqNullSafe(col("new")))


def merge_feed_into_orders(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge new, late-arriving and redelivered lines into the stored daily orders, and return the merged table.

    One row per customer and day. No customer or day is filtered out, and ``change`` indicates how the feed
    affected each row.
    """
    orders = DailyOrders(spark, resolve_output_dir(spark, out_dir))
    orders.build(INVOICE_LINES.read(spark, data_dir))
    orders.apply(INVOICE_FEED.read(spark, data_dir))
    return orders.read()


def refresh_features_from_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the stored training table from the feed, and return the changes.

    One row per customer whose features changed. A late-arriving line can also change a customer's eligibility,
    so ``change`` is 'inserted', 'updated' or 'deleted'.
    """
    training_table = TrainingTable(spark, resolve_output_dir(spark, out_dir), rules)
    training_table.build(INVOICE_LINES.read(spark, data_dir))
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    diff_cols = [
        col(version)[name].alias(f"{version}_{name}")
        for name in REPORTED_FEATURES
        for version in ("old", "new")
    ]
    return training_table.apply(INVOICE_FEED.read(spark, data_dir)).select(
        "customer_id", change_type.alias("change"), *diff_cols
    )
