"""An append-only journal of ingested data, used to update derived tables incrementally.

Each batch is first appended to the journal with an increasing entry ID. A derived table commits the last
entry it has applied as its progress, so the next run can resume after a failure at any point.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyworth.sources.table import Table


class Journal:
    """An append-only table of numbered entries."""

    def __init__(self, table: Table) -> None:
        self.table = table

    def last(self) -> int:
        """Return the latest entry ID, or 0 if there are no entries."""
        return self.table.progress()

    def add(self, df: DataFrame, entry_id: int) -> None:
        """Append rows as a new entry. IDs start at 1; an ID at or below the latest one is skipped."""
        if entry_id > self.last():
            self.table.append(
                df.withColumn("entry", lit(entry_id).cast("long")), progress=entry_id
            )

    def read(self, after: int = 0) -> DataFrame:
        """Return the rows with an entry ID greater than ``after``."""
        return (
            self.table.written_since(after).filter(col("entry") > after).drop("entry")
        )
