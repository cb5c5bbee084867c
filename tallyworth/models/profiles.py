"""Customer feature vectors: order count, mean order value and activity span, each log-scaled and standardised."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log, log1p

from tallyworth.functions.dates import days_between
from tallyworth.functions.numbers import uniform_hash
from tallyworth.operators.features import filter_dated_orders
from tallyworth.operators.moments import compute_moments
from tallyworth.sources.scratch import materialize

COORDINATES = ("orders", "spend", "span")


def build_customer_points(orders: DataFrame) -> tuple[DataFrame, int]:
    """Return ``COORDINATES`` per customer with a dated order (from materialized aggregates) and the customer count."""
    log_features = materialize(
        filter_dated_orders(orders)
        .groupBy("customer_id")
        .agg(
            log(count("*")).alias("orders"),
            log1p(F.sum(F.abs("cents")) / (100 * count("*"))).alias("spend"),
            log1p(days_between(F.min("order_date"), F.max("order_date"))).alias("span"),
        )
    )
    moments = compute_moments(log_features, COORDINATES)
    if moments is None:
        return log_features, 0
    scaling_params = zip(
        COORDINATES, moments.mean.tolist(), moments.inverse_spread.tolist()
    )
    return (
        log_features.withColumns(
            {name: (col(name) - mean) * scale for name, mean, scale in scaling_params}
        ),
        moments.count,
    )


def as_matrix(table: pa.Table | pa.RecordBatch, columns: tuple[str, ...]) -> np.ndarray:
    """Convert numeric Arrow columns to a 2-D NumPy array with one row per table row."""
    return np.column_stack([table.column(name).to_numpy() for name in columns])


def sample_points(
    points: DataFrame, fraction: float, columns: tuple[str, ...] = COORDINATES
) -> np.ndarray:
    """Collect a deterministic, sorted sample of about ``fraction`` of the points. The caller must bound its size."""
    sample_df = points.filter(uniform_hash("customer_id", lit("sample")) < fraction)
    sample = as_matrix(sample_df.select(*columns).toArrow(), columns)
    return sample[np.lexsort(sample.T)]
