"""Publishing the three dataset tables to downstream tools, under names that are stable across versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tallyworth.functions.money import (
    from_cents,
    zero_if_null,
    to_cents,
    sum_line_values,
)
from tallyworth.plans.dataset import Dataset
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.inputs import INVOICE_DUMP, INVOICE_LINES
from tallyworth.sources.scratch import literal_frame


def register_views(dataset: Dataset, database: str | None = None) -> None:
    """Register the three tables as catalog views in ``database``, or as temporary views if none is given."""
    for table in (dataset.source, dataset.cleaned, dataset.features):
        view_clause = (
            f"VIEW {database}.{table.name}"
            if database
            else f"TEMPORARY VIEW {table.name}"
        )
        dataset.spark.sql(
            f"CREATE OR REPLACE {view_clause} AS SELECT * FROM parquet.`{table.location.replace('`', '``')}`"
        )


def control_totals(dataset: Dataset) -> list[tuple]:
    """Return each table's name, row count, distinct customer count and exact total, read directly from Parquet."""
    table_specs = (
        (dataset.source, "customerid", sum_line_values().cast("double")),
        (dataset.cleaned, "customer_id", from_cents(F.sum(to_cents("order_value")))),
        (
            dataset.features,
            "customer_id",
            from_cents(F.sum(to_cents("target_monetary"))),
        ),
    )
    read_parquet = dataset.spark.read.parquet
    return [
        (
            table.name,
            *read_parquet(table.location)
            .agg(count("*"), count_distinct(customer_col), zero_if_null(total_expr))
            .first(),
        )
        for table, customer_col, total_expr in table_specs
    ]


def publish_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    dump_path: str | None = None,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the tables from the dump, republish them from the raw lines, and return control totals for both.

    One row per version (``edition``) and table. Each table is a plain Parquet directory with a view of the same name.
    """
    dataset = Dataset(spark, out_dir, rules)
    lines = INVOICE_LINES.read(spark, data_dir)
    dataset.source.require_unread_by(lines)
    builders = (
        lambda: dataset.rebuild(dump_path or INVOICE_DUMP.path(data_dir)),
        lambda: dataset.rebuild_from(lines),
    )
    totals = []
    for version, build in enumerate(builders, start=1):
        build()
        register_views(dataset, database)
        totals += [(version, *table_totals) for table_totals in control_totals(dataset)]
    schema = "edition int, table_name string, row_count long, customers long, total_value double"
    return literal_frame(spark, totals, schema)
