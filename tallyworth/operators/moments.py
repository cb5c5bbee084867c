"""Means and covariances of a small set of columns: sufficient statistics for correlations and linear models."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit, posexplode


@dataclass(frozen=True)
class Moments:
    """Mergeable summary statistics whose size depends only on the number of columns. Uses population covariance."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two summaries into the moments of their combined rows."""
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        within_covariance = (1 - weight) * self.covariance + weight * other.covariance
        return Moments(
            count,
            self.mean + weight * delta,
            within_covariance + weight * (1 - weight) * np.outer(delta, delta),
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )

    @property
    def inverse_spread(self) -> np.ndarray:
        """Inverse standard deviation per column; 0 for a constant column, whose variance may be rounding noise."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.divide(
            1.0, stddev, out=np.zeros_like(stddev), where=self.lowest < self.highest
        )

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of the columns at indices ``i`` and ``j``, or None if either is constant."""
        scale = self.inverse_spread[i] * self.inverse_spread[j]
        return float(np.clip(self.covariance[i, j] * scale, -1, 1)) if scale else None


def _moments_from_rows(column_stats: list[Row]) -> Moments:
    arrays = [
        np.array([row[name] for row in column_stats])
        for name in ("mean", "covariance", "lowest", "highest")
    ]
    return Moments(column_stats[0].rows, *arrays)


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[int, Moments]:
    """Compute the moments of null-free columns for each value of a low-cardinality ``group_key``, in one pass.

    Each row of the covariance matrix is aggregated as a separate group. Unlike one aggregate per column
    pair, this keeps the aggregation narrow enough for whole-stage code generation.
    """
    value = col("value")
    numeric_df = df.select(
        group_key.alias("group"), *[col(name).cast("double") for name in columns]
    )
    matrix_rows = (
        numeric_df.select("*", posexplode(array(*columns)).alias("position", "value"))
        .groupBy("group", "position")
        .agg(
            F.count("*").alias("rows"),
            avg(value).alias("mean"),
            array(*[covar_pop(value, name) for name in columns]).alias("covariance"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
        .collect()
    )
    matrix_rows.sort(key=lambda row: (row.group, row.position))
    return {
        key: _moments_from_rows(list(rows))
        for key, rows in groupby(matrix_rows, lambda row: row.group)
    }


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Compute the moments of null-free columns, or return None if ``df`` is empty."""
    return compute_grouped_moments(df, columns, lit(0)).get(0)
