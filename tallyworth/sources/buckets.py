"""Bucketed Parquet directories, which avoid a shuffle in joins and aggregations on the bucket column.

Spark only supports bucketing for catalog tables, so a directory is temporarily registered as an external table
while it is written or opened. Dropping the external table does not delete any files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyworth_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class Buckets(NamedTuple):
    column: str
    number: int

    @classmethod
    def like_a_shuffle(cls, spark: SparkSession, column: str) -> "Buckets":
        return cls(column, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new directory with one sorted file per bucket."""
        writer = df.repartition(self.number, self.column).write.bucketBy(
            self.number, self.column
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.sortBy(self.column).saveAsTable(
                table_name, format="parquet", path=_absolute_path(df.sparkSession, path)
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        location = _absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY (`{self.column}`) INTO {self.number} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


def _absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against the warehouse directory."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )
