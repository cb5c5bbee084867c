"""Stored daily totals used to recompute any customer's rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworth.operators.joins import distinct_keys
from tallyworth.operators.orders import merge_total_aggs, merge_raw_date_totals
from tallyworth.sources.journal import Journal
from tallyworth.sources.table import Table


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("customer_id", "day_text").agg(
        *merge_total_aggs(), F.max("entry").alias("entry")
    )


class TotalsJournal(Journal):
    """Journal of ``totals_by_raw_date`` per batch of lines, bucketed by customer. Compaction sums the batches."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(
            Table(spark, location, bucket_by="customer_id", fold=_merge_entries)
        )

    def customers(self, after: int) -> DataFrame:
        """Return the distinct customer IDs in entries after the given entry number."""
        return distinct_keys(self.read(after), "customer_id")

    def histories(self, customer_ids: DataFrame | None = None) -> DataFrame:
        """Return totals merged across all entries for the given customers, or for all customers by default."""
        return merge_raw_date_totals(self.table.read(keys=customer_ids))
