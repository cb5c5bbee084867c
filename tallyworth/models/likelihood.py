"""Distributed maximum likelihood estimation in a few passes over all customers.

Newton's method runs on the log parameters. Tasks sum the log-likelihood over a small finite-difference
stencil, which yields the gradient and Hessian in one pass. A bounded pilot sample is used only for the
starting point: the optimum is that of the full table.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from tallyworth.errors import NotConvergedError
from tallyworth.functions.numbers import uniform_hash
from tallyworth.sources.scratch import materialize

# Takes the parameters, plus the customer columns as keyword arguments; returns each customer's log-likelihood.
LogLikelihood = Callable[..., np.ndarray]

# Takes one point per row; returns the objective value at each point.
Objective = Callable[[np.ndarray], np.ndarray]

PILOT_SAMPLE_SIZE = 4000

# Weak regularisation towards the initial guess keeps the starting point off the plateaus at 0 and infinity.
PILOT_L2_PENALTY = 1e-5

FINITE_DIFFERENCE_STEP = 1e-3
MAX_STEP = 2.0
MIN_CURVATURE = 1e-9
MIN_GAIN = 1e-10
MAX_PASSES = 300


@dataclass(frozen=True)
class FitResult:
    """The customer count, fitted parameters and mean log-likelihood of a fit."""

    customers: int
    parameters: tuple[float, ...]
    mean_log_likelihood: float


def to_weighted_cases(customers: DataFrame) -> DataFrame:
    """Deduplicate rows, add each row's customer count as ``weight``, and materialize the result."""
    return materialize(
        customers.groupBy(*customers.columns).agg(count("*").alias("weight"))
    )


def _sum_log_likelihoods(
    log_likelihood: LogLikelihood, points: np.ndarray, cases: pa.RecordBatch | pa.Table
) -> np.ndarray:
    """Return the customer count, followed by the weighted sum of log-likelihoods at each point."""
    columns = {name: cases.column(name).to_numpy() for name in cases.schema.names}
    weight = columns.pop("weight")
    return np.array(
        [
            weight.sum(),
            *(
                (weight * log_likelihood(np.exp(point), **columns)).sum()
                for point in points
            ),
        ]
    )


def _build_full_objective(cases: DataFrame, log_likelihood: LogLikelihood) -> Objective:
    def evaluate(points: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (
                    _sum_log_likelihoods(log_likelihood, points, batch)
                    for batch in batches
                ),
                np.zeros(len(points) + 1),
            )
            yield pa.record_batch({"sums": [sums]})

        sums = np.sum(
            [
                row.sums
                for row in cases.mapInArrow(
                    sum_partition, "sums array<double>"
                ).collect()
            ],
            axis=0,
        )
        return sums[1:] / sums[0]

    return evaluate


def _build_pilot_objective(
    cases: DataFrame, log_likelihood: LogLikelihood, sample_size: int
) -> Objective:
    """Build the objective on a priority sample, reweighted to account for the unsampled cases."""
    priority = col("weight") / uniform_hash(*cases.columns)
    sample = (
        cases.withColumn("priority", priority)
        .orderBy(desc("priority"))
        .limit(sample_size)
        .toArrow()
    )
    threshold = sample["priority"].to_numpy().min() if len(sample) == sample_size else 0
    weight = np.maximum(sample["weight"].to_numpy(), threshold)
    sample = sample.drop_columns(["weight", "priority"]).append_column(
        "weight", [weight]
    )
    return (
        lambda points: _sum_log_likelihoods(log_likelihood, points, sample)[1:]
        / weight.sum()
    )


def _add_l2_penalty(
    objective: Objective, prior_mean: np.ndarray, penalty: float
) -> Objective:
    return lambda points: objective(points) - penalty * np.square(
        points - prior_mean
    ).sum(axis=1)


def _estimate_derivatives(
    objective: Objective, point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective value and central-difference estimates of its gradient and Hessian."""
    axes = np.eye(len(point))
    pairs = list(combinations(range(len(point)), 2))
    steps = FINITE_DIFFERENCE_STEP * np.array(
        [*axes, *(axes[i] + axes[j] for i, j in pairs)]
    )
    values = objective(np.vstack([point, point + steps, point - steps]))
    forward, backward = np.split(values[1:], 2)
    curvatures = (forward + backward - 2 * values[0]) / FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(curvatures[: len(point)])
    for (i, j), curvature in zip(pairs, curvatures[len(point) :]):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    return (
        values[0],
        (forward - backward)[: len(point)] / (2 * FINITE_DIFFERENCE_STEP),
        hessian,
    )


def maximize_objective(
    objective: Objective, point: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the optimum and its value, using Newton's method. A non-improving step is retried with a smaller size."""
    value, gradient, hessian = _estimate_derivatives(objective, point)
    trust_radius = MAX_STEP
    for _ in range(MAX_PASSES):
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        step_sizes = np.clip(
            eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), MIN_CURVATURE),
            -trust_radius,
            trust_radius,
        )
        step = eigenvectors @ step_sizes
        if gradient @ step < MIN_GAIN:
            return point, float(value)
        trial = _estimate_derivatives(objective, point + step)
        if trial[0] > value:
            point, (value, gradient, hessian), trust_radius = (
                point + step,
                trial,
                min(2 * trust_radius, MAX_STEP),
            )
        else:
            trust_radius = np.abs(step_sizes).max() / 4
    raise NotConvergedError(
        f"the likelihood still rises after {MAX_PASSES} steps, at {np.exp(point)}"
    )


def maximize_likelihood(
    cases: DataFrame,
    num_customers: int,
    log_likelihood: LogLikelihood,
    initial_guess: Sequence[float],
    prior_strength: float = 0.0,
) -> FitResult:
    """Fit positive parameters by maximum likelihood to the ``to_weighted_cases`` of ``num_customers`` customers.

    A positive ``prior_strength`` subtracts that multiple of the squared log-space distance to the initial guess
    from the total log-likelihood, which regularises parameters that are poorly identified in small samples.
    """
    prior_mean = np.log(initial_guess)
    penalty = prior_strength / num_customers
    pilot_objective = _build_pilot_objective(cases, log_likelihood, PILOT_SAMPLE_SIZE)
    start, _ = maximize_objective(
        _add_l2_penalty(pilot_objective, prior_mean, max(penalty, PILOT_L2_PENALTY)),
        prior_mean,
    )
    optimum, value = maximize_objective(
        _add_l2_penalty(
            _build_full_objective(cases, log_likelihood), prior_mean, penalty
        ),
        start,
    )
    return FitResult(
        num_customers,
        tuple(np.exp(optimum).tolist()),
        value + penalty * float(np.square(optimum - prior_mean).sum()),
    )
