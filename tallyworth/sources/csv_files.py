"""CSV readers and writers for invoice dumps, scoring requests and predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    substring_index,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from tallyworth.functions.numbers import is_finite
from tallyworth.sources.schemas import (
    DUMP_RECORDS,
    MODEL_INPUTS,
    SCORING_REQUESTS,
    SCORING_ROWS,
)

# RFC 4180 with a header row. Whitespace is preserved because an ID with a trailing space is a different ID.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default Spark reads a quoted empty string as null. A null marker that is never written keeps the two distinct.
_UNUSED_NULL_MARKER = "\0null\0"


def _is_parquet(path: str) -> bool:
    return str(path).rstrip("/").endswith(".parquet")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files that round-trip losslessly through ``read_csv``."""
    df.write.options(**_CSV_OPTIONS).csv(str(path), mode=mode)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema. A header mismatch or malformed record fails the job.

    ``multiline`` allows line breaks in quoted fields, but each file is then read by a single task.
    """
    options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": _UNUSED_NULL_MARKER,
        "multiLine": multiline,
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(str(path))


def _parse_model_input(col_name: str) -> Column:
    """Parse a feature from a string. Unlike Spark's reader, this accepts 'nan', 'inf' and counts such as '3.0'."""
    raw_col = col(col_name)
    if isinstance(SCORING_ROWS[col_name].dataType, DoubleType):
        return raw_col.cast("double")
    digits = when(raw_col.endswith(".0"), substring_index(raw_col, ".", 1)).otherwise(
        raw_col
    )
    return when(is_finite(col_name), digits.cast("long"))


def read_requests(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read scoring requests from CSV, or from Parquet if the path ends in ``.parquet``.

    IDs are generated for CSV files with no ``request_id`` column, such as those written by ``export_scoring_rows``.
    """
    if _is_parquet(path):
        return spark.read.schema(SCORING_REQUESTS).parquet(str(path))
    header = spark.read.text(str(path)).first()
    has_request_id = header is not None and "request_id" in header.value
    csv_schema = StructType([SCORING_REQUESTS["request_id"]] if has_request_id else [])
    for col_name in SCORING_ROWS.names:
        csv_schema.add(col_name, StringType())
    return read_csv(spark, path, csv_schema, multiline=multiline).select(
        (
            "request_id"
            if has_request_id
            else monotonically_increasing_id().alias("request_id")
        ),
        "customer_id",
        *[_parse_model_input(col_name).alias(col_name) for col_name in MODEL_INPUTS],
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a dump as ``record_id``, ``file_name`` and ``csv_line``.

    The path points to headerless CSV files, or to a table of raw lines if it ends in ``.parquet``. Large
    files are split across tasks. Record IDs are unique and increase within a file, but are not line numbers.
    """
    if _is_parquet(path):
        return spark.read.schema(DUMP_RECORDS).parquet(str(path))
    return spark.read.text(str(path)).select(
        monotonically_increasing_id().alias("record_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("csv_line"),
    )
