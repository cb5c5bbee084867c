"""Fast summary statistics for large tables: distinct buyer counts, quantiles and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    xxhash64,
)

from tallyworth.functions.dates import month_index, month_start
from tallyworth.functions.money import from_cents
from tallyworth.operators.features import with_cents
from tallyworth.operators.orders import with_order_keys, drop_guest_lines
from tallyworth.operators.ranking import unpivot_measures, quantile, value_ranks

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

CLIP_PER_MILLES = (1, 10, 250, 500, 750, 900, 990, 999)


def estimate_monthly_buyers(lines: DataFrame) -> DataFrame:
    """Estimate monthly, trailing twelve-month and cumulative distinct customer counts.

    Lines are aggregated map-side into one HyperLogLog sketch per month. Only the sketches are
    shuffled, and longer periods are computed as unions of the monthly sketches.
    """
    monthly_sketches = (
        with_order_keys(drop_guest_lines(lines))
        .filter(col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("sketch"))
    )
    by_month = Window.orderBy(month_index("order_month"))

    def estimate_rolling_customers(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(by_month.rangeBetween(start_offset, 0))
        )

    return monthly_sketches.select(
        "order_month",
        hll_sketch_estimate("sketch").alias("month_customers"),
        estimate_rolling_customers(-11).alias("year_customers"),
        estimate_rolling_customers(Window.unboundedPreceding).alias(
            "customers_to_date"
        ),
    )


def compute_clip_limits(
    orders: DataFrame, per_milles: Sequence[int] = CLIP_PER_MILLES
) -> DataFrame:
    """Compute quantiles of order value, customer value and orders per customer, without interpolation.

    Cent amounts repeat so often that map-side counting reduces the data much as a sketch would. The scan
    stays fully parallel, no single task merges all partial results, and the quantiles are exact.
    """
    customers = (
        with_cents(orders)
        .groupBy("customer_id")
        .agg(
            from_cents(F.sum("cents")).alias("customer_value"),
            count("*").cast("double").alias("customer_orders"),
        )
    )
    unpivoted = unpivot_measures(orders, ["order_value"]).union(
        unpivot_measures(customers, ["customer_value", "customer_orders"])
    )
    estimates = map_from_arrays(
        lit(list(per_milles)),
        array(*(quantile(per_mille, 1000) for per_mille in per_milles)),
    )
    return (
        value_ranks(unpivoted)
        .groupBy("measure")
        .agg(F.max("total").alias("value_count"), estimates.alias("estimates"))
        .select("*", explode("estimates").alias("per_mille", "estimate"))
        .select("measure", "per_mille", "value_count", "estimate")
    )


def find_heavy_hitters(lines: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return exact counts for customers and products with at least ``1 / support_denominator`` of all lines."""
    total_lines = lines.count()
    return (
        lines.select(
            col("customerid").alias("customer"), col("stockcode").alias("product")
        )
        .unpivot([], ["customer", "product"], "kind", "key_value")
        .filter(col("key_value").isNotNull())
        .groupBy("kind", "key_value")
        .agg(count("*").alias("line_estimate"))
        .filter(col("line_estimate") * support_denominator >= total_lines)
        .withColumn("total_lines", lit(total_lines).cast("long"))
    )
