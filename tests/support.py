"""Test helpers for building small input tables and comparing results against reference SQL."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworth.catalog import get_reference_sql
from tallyworth.sources import schemas
from tallyworth.sources.inputs import (
    INVOICE_DUMP,
    INVOICE_FEED,
    INVOICE_LINES,
    ORDER_DAYS,
    SCORING_REQUESTS,
)
from tallyworth.sources.versions import VersionLog

INPUT_TABLES = (INVOICE_LINES, INVOICE_DUMP, INVOICE_FEED, ORDER_DAYS, SCORING_REQUESTS)


def make_line(
    customer,
    invoicedate,
    quantity,
    price,
    *,
    invoice="1",
    product="MUG",
    country="Norland",
):
    return (
        invoice,
        product,
        "a mug",
        quantity,
        invoicedate,
        None if price is None else float(price),
        customer,
        country,
    )


def make_history(customer, text):
    """Parse invoice lines from 'date quantity@price' entries, e.g. '01/05/11 2@1.5; 02/05/11 -1@NULL'."""
    lines = []
    for entry in text.split("; "):
        day, amount = entry.rsplit(" ", 1)
        day, quantity, price = (
            None if part == "NULL" else part for part in (day, *amount.split("@"))
        )
        lines.append(make_line(customer, day, quantity and int(quantity), price))
    return lines


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark, rows, schema=schemas.INVOICE_LINES):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_input(data_dir, source, rows):
    """Append rows to an input table as a new Parquet file and return the file's path."""
    path = Path(source.path(data_dir), f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, source.schema), path)
    return path


def sql(data_dir, query):
    """Run a DuckDB query against the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for source in INPUT_TABLES:
            path = Path(source.path(data_dir))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(source.name)
        return connection.sql(query).to_arrow_table()


def reference_result(data_dir, name):
    return sql(data_dir, get_reference_sql(name)).to_pandas()


def to_arrow(data):
    return data if isinstance(data, pa.Table) else data.toArrow()


def to_pandas(data):
    return to_arrow(data).to_pandas()


def sorted_rows(data):
    """Return a DataFrame or Arrow table as tuples, sorting by float columns last so rounding rarely affects the order."""
    table = to_arrow(data)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    records = table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in record.values()
        )
        for record in records
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual, expected):
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference(result, data_dir, name):
    actual = to_arrow(result)
    expected = sql(data_dir, get_reference_sql(name))
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def count_shuffled_rows(df, column):
    """Count the records written by shuffles that include `column`. The DataFrame must already have been executed."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def rank_correlation(x, y):
    return np.corrcoef(x.rank(), y.rank())[0, 1]


@contextmanager
def _fail_on_publish(table_name, *, published):
    original_publish = VersionLog.publish

    def failing_publish(version_log, base_version, directories, metadata):
        should_fail = directories and version_log.location.endswith(table_name)
        if published or not should_fail:
            original_publish(version_log, base_version, directories, metadata)
        if should_fail:
            raise OSError("stopped for the test")

    with patch.object(VersionLog, "publish", failing_publish), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def stopped_before_publishing(table_name):
    """Inject and expect a failure after the table's files are written but before the new version is committed."""
    return _fail_on_publish(table_name, published=False)


def stopped_after_publishing(table_name):
    """Inject and expect a failure immediately after a new table version is committed."""
    return _fail_on_publish(table_name, published=True)
