"""Feature statistics: training distributions, correlations, and drift between training data and scoring requests."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    log,
    monotonically_increasing_id,
    rank,
    rint,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyworth.functions.numbers import sum_columns, finite_or_null, is_finite
from tallyworth.operators.moments import Moments, compute_moments
from tallyworth.operators.ranking import (
    unpivot_measures,
    quantile,
    quantile_edges,
    value_ranks,
)
from tallyworth.sources.schemas import LABEL, MODEL_INPUTS, TARGETS
from tallyworth.sources.scratch import literal_frame, materialize

REPORTED_PERCENTS = (25, 50, 75, 99)

# Values that are equal when rounded to this many decimals share a rank.
RANK_DECIMALS = 6

# Sampled values are treated as common. The sample size scales with the shuffle partition count, within these bounds.
SAMPLE_ROWS_PER_PARTITION = 10
MIN_SAMPLE_ROWS = 2_000
MAX_COMMON_VALUES = 20_000

DRIFT_PERCENTS = range(10, 100, 10)
DRIFT_BINS = len(DRIFT_PERCENTS) + 1
EDGE_TOLERANCE = 1e-9

# Added to every bin count to avoid log(0) on empty bins.
BIN_SMOOTHING = 0.5

_SIDES = ("training", "request")


def feature_statistics(
    features: DataFrame, columns: Sequence[str] = (*MODEL_INPUTS, *TARGETS)
) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quantiles for each numeric column."""
    unpivoted = unpivot_measures(materialize(features.select(*columns)), columns)
    summary = unpivoted.groupBy("measure").agg(
        count("*").alias("row_count"),
        count_if(col("value") == 0).alias("zero_count"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
    )
    quantiles = (
        value_ranks(unpivoted)
        .groupBy("measure")
        .agg(
            F.min("value").alias("min_value"),
            *[
                quantile(percentile).alias(f"p{percentile}")
                for percentile in REPORTED_PERCENTS
            ],
            F.max("value").alias("max_value"),
        )
    )
    return (
        literal_frame(features.sparkSession, zip(columns), "measure string")
        .join(broadcast(summary), "measure", "left")
        .join(broadcast(quantiles), "measure", "left")
        .fillna(0, ["row_count", "zero_count"])
        .withColumnRenamed("measure", "feature")
    )


def _bin_splits(sample: np.ndarray) -> list[float]:
    """Return splits that give zero and each sampled integer its own odd-numbered bin. Even bins cover the gaps."""
    # At 2**52 and above, a double lacks the precision to represent x + 0.5.
    common_values = np.union1d(sample[np.abs(sample) < 2**52], [0.0])
    return [-np.inf, *np.union1d(common_values, common_values + 0.5).tolist(), np.inf]


def _binned_cells(
    df: DataFrame, key_col: str, columns: Sequence[str], sample_size: int
) -> DataFrame:
    """Unpivot ``columns`` into a scaled, integer-rounded ``value`` and its ``bin`` in the sampled ``_bin_splits``."""
    # Adding zero normalizes -0.0 to 0.0, so that both fall into the same bin.
    rounded = df.select(
        key_col,
        *[(rint(col(name) * 10**RANK_DECIMALS) + 0.0).alias(name) for name in columns],
    )
    sample = (
        rounded.select(*columns)
        .sample(sample_size / max(df.count(), sample_size, 1), seed=0)
        .toArrow()
    )
    bin_cols = {name: f"{name}_bin" for name in columns}
    binned = Bucketizer(
        splitsArray=[_bin_splits(sample[name].to_numpy()) for name in bin_cols],
        inputCols=list(bin_cols),
        outputCols=list(bin_cols.values()),
        handleInvalid="keep",
    ).transform(rounded)
    struct_cols = {
        name: struct(
            col(name).alias("value"), col(bin_cols[name]).cast("int").alias("bin")
        )
        for name in bin_cols
    }
    return unpivot_measures(binned.withColumns(struct_cols), columns, key_col).select(
        key_col, "measure", "value.*"
    )


def _cumulative_bin_counts(binned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return cumulative counts for each non-empty bin.

    Each row has a ``bin_id``, the column index (``position``), the bin's count (``copies``) and the number
    of values in preceding bins (``before``).
    """
    bin_counts = value_ranks(
        binned.select("measure", col("bin").alias("value"))
    ).withColumnRenamed("value", "bin")
    col_index = array_position(lit(list(columns)), col("measure")) - 1
    return materialize(
        bin_counts.withColumns(
            {"bin_id": monotonically_increasing_id(), "position": col_index}
        )
    )


def mean_ranks(
    df: DataFrame,
    key_col: str,
    columns: Sequence[str],
    max_common: int = MAX_COMMON_VALUES,
) -> DataFrame:
    """Replace each value with its rank within its column, assigning ties their average rank.

    A sample of at most about ``max_common`` rows splits each column into bins, whose exact counts are broadcast. Common
    values appear in the sample and get their own bin, which determines their rank. Only the remaining rare values are
    shuffled to be ranked within their bin. Sampling only affects load balancing, never the resulting ranks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(
        max(SAMPLE_ROWS_PER_PARTITION * num_partitions, MIN_SAMPLE_ROWS), max_common
    )
    binned = _binned_cells(df, key_col, columns, sample_size)
    bin_counts = broadcast(_cumulative_bin_counts(binned, columns))
    joined = binned.join(bin_counts, ["measure", "bin"])
    is_common = col("bin") % 2 == 1

    # Sum of the min and max rank of each group of tied values within its bin.
    bin_window = Window.partitionBy("bin_id").orderBy("value")
    rank_bounds_sum = rank().over(bin_window) + count("*").over(bin_window)
    rare_ranks = (
        joined.filter(~is_common)
        .select(key_col, "bin_id", rank_bounds_sum.alias("ends"))
        .join(bin_counts, "bin_id")
    )
    common_ranks = joined.filter(is_common).withColumn("ends", 1 + col("copies"))

    rank_cols = key_col, "position", (2 * col("before") + col("ends")).alias("ends")
    pivot_exprs = {
        name: when(col("position") == col_index, col("ends"))
        for col_index, name in enumerate(columns)
    }
    common_ranks = (
        common_ranks.select(*rank_cols)
        .groupBy(key_col)
        .agg(*[F.max(pivot_exprs[name]).alias(name) for name in columns])
    )
    # A row's rare values are now spread across partitions, so map-side aggregation would only waste memory.
    rare_ranks = (
        rare_ranks.select(*rank_cols)
        .repartition(key_col)
        .select(key_col, *[pivot_exprs[name].alias(name) for name in columns])
    )
    return (
        common_ranks.union(rare_ranks)
        .groupBy(key_col)
        .agg(*[(F.max(name) / 2).alias(name) for name in columns])
    )


def feature_correlations(
    features: DataFrame, columns: Sequence[str] = (*MODEL_INPUTS, LABEL)
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of columns; null where either column is constant."""
    names = sorted(columns)
    # Every shuffled value carries its customer key, so use a numeric surrogate key to reduce shuffle size.
    surrogate_key = (
        F.min("_customer").over(Window.partitionBy("customer_id")).alias("_customer")
    )
    keyed_features = materialize(
        features.withColumn("_customer", monotonically_increasing_id()).select(
            surrogate_key, *names
        )
    )
    value_moments = compute_moments(keyed_features, names)
    rank_moments = compute_moments(
        mean_ranks(keyed_features, "_customer", names), names
    )

    def get_correlation(moments: Moments | None, i: int, j: int) -> float | None:
        return moments.correlation(i, j) if moments else None

    correlations = [
        (
            names[i],
            names[j],
            get_correlation(value_moments, i, j),
            get_correlation(rank_moments, i, j),
        )
        for i, j in combinations(range(len(names)), 2)
    ]
    schema = "feature_a string, feature_b string, pearson double, spearman double"
    return literal_frame(keyed_features.sparkSession, correlations, schema)


def _drift_bin_counts(
    training_values: DataFrame, request_values: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count and sum the training and request values by measure and training decile, including empty bins."""
    edges = quantile_edges(training_values, DRIFT_PERCENTS)
    edge_lookup = literal_frame(
        training_values.sparkSession,
        [(name, edges.get(name)) for name in columns],
        "measure string, edges array<double>",
    )
    all_values = training_values.withColumnRenamed("value", "training").unionByName(
        request_values.select(
            "measure",
            finite_or_null("value").alias("request"),
            (~is_finite("value")).alias("missing"),
        ),
        allowMissingColumns=True,
    )
    value = coalesce("training", "request")
    bin_index = sum_columns(
        (value - get("edges", i) > EDGE_TOLERANCE).cast("int")
        for i in range(DRIFT_BINS - 1)
    )
    all_bins = edge_lookup.withColumn("bin", explode(lit(list(range(DRIFT_BINS)))))
    return (
        all_values.join(broadcast(edge_lookup), "measure")
        .withColumn("bin", coalesce(bin_index, lit(0)))
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy("measure", "bin")
        .agg(
            count_if("missing").alias("missing_count"),
            *[count(dataset).alias(f"{dataset}_count") for dataset in _SIDES],
            *[F.sum(dataset).alias(f"{dataset}_sum") for dataset in _SIDES],
        )
    )


def feature_drift(
    features: DataFrame, requests: DataFrame, columns: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute each input's population stability index (PSI) over training deciles, plus training and request means."""
    training_values = unpivot_measures(materialize(features.select(*columns)), columns)

    def compute_bin_share(dataset: str) -> Column:
        total_count = F.sum(f"{dataset}_count").over(Window.partitionBy("measure"))
        return when(
            total_count > 0,
            (col(f"{dataset}_count") + BIN_SMOOTHING)
            / (total_count + BIN_SMOOTHING * DRIFT_BINS),
        )

    expected, actual = map(compute_bin_share, _SIDES)
    return (
        _drift_bin_counts(training_values, unpivot_measures(requests, columns), columns)
        .withColumn("shift", (actual - expected) * log(actual / expected))
        .groupBy(col("measure").alias("feature"))
        .agg(
            F.sum("missing_count").alias("missing_count"),
            *[
                try_divide(F.sum(f"{dataset}_sum"), F.sum(f"{dataset}_count")).alias(
                    f"{dataset}_mean"
                )
                for dataset in _SIDES
            ],
            F.sum("shift").alias("psi"),
        )
    )
