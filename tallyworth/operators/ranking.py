"""Exact global ranks and quantiles without a single-partition sort.

Rows are range-partitioned by the sort key. A row's global index is the size of all preceding partitions plus
its index within its own, so only per-partition summaries are collected to the driver. Spark picks the range
boundaries by random sampling, so the partitioned rows are materialized before they are read twice.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallyworth.sources.scratch import literal_frame, materialize


def with_row_index(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add the zero-based row index as ``before`` and the row count as ``total``. The sort key must be unique."""
    partitioned = materialize(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_id").alias("first_id"))
        .collect()
    )
    *start_indices, row_count = accumulate(
        (stats.size for stats in partition_stats), initial=0
    )
    offsets = [
        (stats["_range"], start - stats.first_id, row_count)
        for stats, start in zip(partition_stats, start_indices)
    ]
    offset_lookup = literal_frame(
        rows.sparkSession, offsets, "_range int, _shift long, total long"
    )
    return partitioned.join(broadcast(offset_lookup), "_range").select(
        *rows.columns, (col("_id") + col("_shift")).alias("before"), "total"
    )


def unpivot_measures(rows: DataFrame, measures: Sequence[str], *kept: str) -> DataFrame:
    """Unpivot ``measures`` into ``measure`` and ``value`` columns, using ``kept`` as the identifier columns."""
    return rows.unpivot(list(kept), list(measures), "measure", "value")


def value_ranks(unpivoted: DataFrame) -> DataFrame:
    """Rank the distinct non-null values of each measure.

    ``copies`` counts a value's occurrences, ``before`` the smaller values and ``total`` all values of the measure.
    Values are aggregated before sorting, so even a heavily skewed value takes only one row.
    """
    value_counts = (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("measure", "value")
        .agg(count("*").alias("copies"))
    )
    partitioned = materialize(
        value_counts.repartitionByRange("measure", "value").withColumn(
            "_range", spark_partition_id()
        )
    )

    offsets, totals = [], Counter()
    for measure, partition_id, size in sorted(
        partitioned.groupBy("measure", "_range").sum("copies").collect()
    ):
        offsets.append((measure, partition_id, totals[measure]))
        totals[measure] += size
    offset_lookup = literal_frame(
        unpivoted.sparkSession,
        [
            (measure, partition_id, offset, totals[measure])
            for measure, partition_id, offset in offsets
        ],
        "measure string, _range int, _start long, total long",
    )

    cumulative_window = (
        Window.partitionBy("measure", "_range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_count = (
        col("_start") + F.sum("copies").over(cumulative_window) - col("copies")
    )
    return partitioned.join(broadcast(offset_lookup), ["measure", "_range"]).select(
        *value_counts.columns, preceding_count.alias("before"), "total"
    )


def quantile(parts: int, of: int = 100) -> Column:
    """Return an aggregate over ``value_ranks``: the smallest value with a cumulative share >= ``parts / of``."""
    return F.min(
        when((col("before") + col("copies")) * of >= col("total") * parts, col("value"))
    )


def quantile_edges(unpivoted: DataFrame, percentiles: Sequence[int]) -> dict[str, list]:
    """Return the exact quantiles of each measure that has at least one non-null value."""
    edges = (
        value_ranks(unpivoted)
        .groupBy("measure")
        .agg(array(*map(quantile, percentiles)))
    )
    return dict(edges.collect())
