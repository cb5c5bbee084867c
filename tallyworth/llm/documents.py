"""Shared helpers for corpus operators: document keys, text handling and passthrough of input columns."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from tallyworth.llm.words import SLICE_BYTES, iter_slices

WORD = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with the Unicode replacement character."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def sortable_id() -> Column:
    """Return ``doc_id`` as column ``id``, mapping nulls to the maximum ID so that they sort last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id")


def identity_columns() -> tuple[Column, Column]:
    """Return the non-null composite key (``id``, ``key``), which identifies a document even with duplicate IDs."""
    return sortable_id(), xxhash64(col("doc_id").cast("long"), sanitize_text()).alias(
        "key"
    )


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` alongside all input columns, which are nested in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any columns of the same name."""
    columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(column.alias(name) for name, column in (columns | results).items())
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to the documents as a top-level column."""
    rows = pack_rows(docs, struct_col.alias("result"))
    return unpack_rows(
        rows,
        **{name: col("result")[name] for name in rows.schema["result"].dataType.names},
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. A task holds several off-heap copies of each batch."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SLICE_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on one slice at a time. The first argument must be the text column."""
    _set_default_arrow_batch_size(SparkSession.active())

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in iter_slices(columns[0])
            ]
        )

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def map_slices(
    rows: DataFrame, func: Callable[..., Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``func`` to one slice of rows at a time using ``mapInArrow``. Requires a ``text`` column."""
    _set_default_arrow_batch_size(rows.sparkSession)

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                yield from func(batch[chunk])

    return rows.mapInArrow(apply_in_slices, schema)
