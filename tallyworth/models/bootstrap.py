"""Bootstrap confidence intervals for the mean customer value of each cohort.

Each resample draws n of a cohort's n customers with replacement. Customers are hash-partitioned into blocks, the n
draws are allocated to blocks by a multinomial distribution, and each block is sampled locally. This is equivalent to
sampling from the whole cohort, but no task holds more than a block of customers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    trunc,
    xxhash64,
)

from tallyworth.operators.features import with_cents
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.scratch import materialize

BLOCK_CUSTOMERS = 4096
RESAMPLES = 4000


def _build_cohort_blocks(orders: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per cohort and block, with its capped customer values as a sorted array in ``cents``."""
    customers = materialize(
        with_cents(orders)
        .groupBy("customer_id")
        .agg(
            trunc(F.min("order_date"), "quarter").alias("cohort_quarter"),
            least(F.sum("cents"), lit(round(rules.target_cap * 100))).alias("cents"),
        )
        .filter(col("cohort_quarter").isNotNull())
    )
    n_blocks = ceil(F.count("*") / BLOCK_CUSTOMERS).alias("blocks")
    blocks_per_cohort = customers.groupBy("cohort_quarter").agg(n_blocks)
    return materialize(
        customers.join(broadcast(blocks_per_cohort), "cohort_quarter")
        .groupBy(
            "cohort_quarter", pmod(xxhash64("customer_id"), "blocks").alias("block")
        )
        .agg(
            sort_array(collect_list("cents")).alias("cents"),
            F.sum("cents").alias("total"),
        )
    )


def _allocate_draws(blocks: DataFrame) -> DataFrame:
    """Return the number of ``draws`` allocated to each cohort block in each resample."""

    def allocate_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = pa.Table.from_batches(batches).sort_by("block")
        rng = np.random.default_rng(0)
        remaining_customers = int(sizes["size"].to_numpy().sum())
        remaining_draws = np.full(RESAMPLES, remaining_customers)
        for block in sizes.to_batches(max_chunksize=1):
            size = block["size"][0].as_py()
            draws = rng.binomial(remaining_draws, size / remaining_customers)
            remaining_draws = remaining_draws - draws
            remaining_customers = remaining_customers - size
            yield block.drop_columns("size").append_column("draws", pa.array([draws]))

    sizes = blocks.select("cohort_quarter", "block", F.size("cents").alias("size"))
    return sizes.groupBy("cohort_quarter").applyInArrow(
        allocate_cohort, "cohort_quarter date, block long, draws array<long>"
    )


def mean_value_intervals(
    orders: DataFrame, rules: Rules = DEFAULT_RULES, confidence: float = 0.95
) -> DataFrame:
    """Return the mean capped customer value by quarter of first order, with its percentile bootstrap interval."""

    @arrow_udf("array<long>")
    def sum_resamples(
        block_ids: pa.Array, cents: pa.Array, draws: pa.Array
    ) -> pa.Array:
        sums = []
        for block_id, block, counts in zip(block_ids.to_pylist(), cents, draws):
            rng, values = np.random.default_rng([1, block_id]), block.values.to_numpy()
            sums.append(
                [
                    values[rng.integers(len(values), size=count)].sum()
                    for count in counts.as_py()
                ]
            )
        return pa.array(sums, pa.list_(pa.int64()))

    blocks = _build_cohort_blocks(orders, rules)
    sums = posexplode(sum_resamples("block", "cents", "draws")).alias(
        "resample", "drawn"
    )
    resamples = (
        blocks.join(_allocate_draws(blocks), ["cohort_quarter", "block"])
        .select("cohort_quarter", F.size("cents").alias("size"), "total", sums)
        .groupBy("cohort_quarter", "resample")
        .agg(
            F.sum("size").alias("customers"),
            F.sum("total").alias("total"),
            F.sum("drawn").alias("drawn"),
        )
    )
    lower, upper = (
        expr(f"percentile_disc({quantile:.12f}) WITHIN GROUP (ORDER BY drawn)")
        for quantile in ((1 - confidence) / 2, (1 + confidence) / 2)
    )
    totals = {"mean_value": F.max("total"), "lower_bound": lower, "upper_bound": upper}
    return resamples.groupBy("cohort_quarter", "customers").agg(
        *(
            (cents / (100 * col("customers"))).alias(name)
            for name, cents in totals.items()
        )
    )
