"""Batch and streaming readers for the input tables in a data directory."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyworth.errors import JobError
from tallyworth.sources import schemas
from tallyworth.sources.files import Folder
from tallyworth.sources.outputs import OutputTable

# Maximum input size per micro-batch when processing a backlog.
BATCH_BYTES = 64 * 1024**3

# By default a stream skips files over a week older than its newest file, such as backfills with preserved timestamps.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class InputTable:
    """An input table stored in a data directory as ``<name>.parquet``, either a single file or a directory.

    If that path is missing, reads fall back to an upstream job's output, so an output directory also works as input.

    Attributes:
        stored_as: Name of the batch output table to fall back to.
        streamed_as: Name of the streaming sink directory to fall back to. Only its 'loaded' partition is read.
    """

    name: str
    schema: StructType
    stored_as: str | None = None
    streamed_as: str | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        source_name = self._find(spark, data_dir, self.stored_as, self.streamed_as)
        if source_name == self.stored_as:
            return OutputTable(spark, data_dir, source_name).read()
        if source_name == self.streamed_as:
            return self._loaded(spark.read, f"{data_dir}/{source_name}")
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{source_name}")

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a file stream."""
        source_name = self._find(spark, data_dir, self.streamed_as)
        reader = spark.readStream.schema(self.schema).options(
            maxBytesPerTrigger=BATCH_BYTES, maxFileAge=MAX_FILE_AGE
        )
        if source_name == self.streamed_as:
            return self._loaded(reader, f"{data_dir}/{source_name}")
        # The file source rejects a single-file path, so use a glob that matches either a file or a directory.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
        return reader.parquet(f"{escaped_dir}/{{{source_name}}}")

    def _loaded(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        records = reader.schema(
            StructType(list(self.schema)).add(schemas.FATE, "string")
        ).parquet(path)
        return records.filter(col(schemas.FATE) == schemas.LOADED).drop(schemas.FATE)

    def _find(self, spark: SparkSession, data_dir: str, *others: str | None) -> str:
        folder = Folder(spark, str(data_dir))
        for name in filter(None, [f"{self.name}.parquet", *others]):
            if folder.has(name):
                return name
        raise JobError(f"there is no table {self.path(data_dir)}")


INVOICE_LINES = InputTable(
    "invoice_lines",
    schemas.INVOICE_LINES,
    stored_as="data_source",
    streamed_as="live_lines",
)
INVOICE_DUMP = InputTable("invoice_dump", schemas.DUMP_RECORDS)
INVOICE_FEED = InputTable("invoice_feed", schemas.FEED_MESSAGES)
ORDER_DAYS = InputTable("order_days", schemas.ORDER_DAYS, stored_as="data_cleaned")
SCORING_REQUESTS = InputTable("scoring_requests", schemas.SCORING_REQUESTS)
