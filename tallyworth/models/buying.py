"""Probabilistic models of purchase frequency and dropout (BG/NBD) and of spend per purchase (gamma-gamma).

Based on Fader, Hardie and Lee, "Counting Your Customers the Easy Way" and "RFM and CLV", both 2005. Parameter
names follow the notation of those papers, and time is in days. All functions take ``buyer_histories``.
"""

import math
from dataclasses import dataclass, fields, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    count,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from tallyworth.models.likelihood import (
    FitResult,
    to_weighted_cases,
    maximize_likelihood,
)
from tallyworth.operators.retention import frequency_band
from tallyworth.sources.scratch import literal_frame, materialize

# P(alive) below this threshold is treated as zero.
MIN_ALIVE_PROBABILITY = 1e-12

# Relative tolerance for treating mean spends as equal, to absorb floating-point error from division.
EQUAL_SPEND_TOLERANCE = 1e-14

# Regularizes forecasts for small shops, which have too few customers to rule out extreme parameters.
FORECAST_PRIOR = 0.5

# At or above this value, two terms of Stirling's series are accurate to machine precision.
_STIRLING_THRESHOLD = 1e4


@dataclass(frozen=True)
class PurchaseModel:
    """BG/NBD parameters: purchase rate ~ Gamma(r, alpha), and dropout probability after a purchase ~ Beta(a, b)."""

    r: float = 0.6
    alpha: float = 35.0
    a: float = 0.5
    b: float = 5.5


@dataclass(frozen=True)
class SpendModel:
    """Gamma-gamma parameters: purchase value ~ Gamma(p, v), with the per-customer rate v ~ Gamma(q, g)."""

    p: float = 0.7
    q: float = 2.4
    g: float = 330.0


def purchase_log_likelihood(
    parameters: np.ndarray, frequency: np.ndarray, recency: np.ndarray, t: np.ndarray
) -> np.ndarray:
    """Return the BG/NBD log-likelihood. Gamma ratios use cumulative products to stay accurate for extreme parameters."""
    r, alpha, a, b = parameters
    previous_purchases = np.arange(frequency.max())
    frequency_terms = np.append(
        0.0,
        np.cumsum(
            np.log(r + previous_purchases) - np.log1p(a / (b + previous_purchases))
        ),
    )

    def log_active_term(days: np.ndarray) -> np.ndarray:
        return -(r + frequency) * np.log1p(days / alpha)

    dropout_log_odds = np.append(-np.inf, np.log(a / (b + previous_purchases)))[
        frequency
    ]
    log_mixture = np.logaddexp(
        log_active_term(t), dropout_log_odds + log_active_term(recency)
    )
    return frequency_terms[frequency] - frequency * math.log(alpha) + log_mixture


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < _STIRLING_THRESHOLD:
        return math.lgamma(small) + math.lgamma(large) - math.lgamma(small + large)
    total = small + large
    log_ratio = (
        (large - 0.5) * math.log1p(small / large)
        + small * (math.log(total) - 1)
        - small / (12 * large * total)
    )
    return math.lgamma(small) - log_ratio


def spend_log_likelihood(
    parameters: np.ndarray, frequency: np.ndarray, monetary: np.ndarray
) -> np.ndarray:
    p, q, g = parameters
    frequencies, inverse = np.unique(frequency, return_inverse=True)
    log_beta = np.array([_log_beta(p * n_purchases, q) for n_purchases in frequencies])[
        inverse
    ]
    total_spend = monetary * frequency
    return (
        -log_beta
        - q * np.log1p(total_spend / g)
        - p * frequency * np.log1p(g / total_spend)
        - np.log(monetary)
    )


def fit_purchases(histories: DataFrame, prior_weight: float = 0.0) -> FitResult | None:
    """Fit ``PurchaseModel`` parameters by maximum likelihood. Return None if there are no repeat purchases.

    A positive ``prior_weight`` shrinks the parameters towards moderate values, counting as about that many customers.
    """
    cases = to_weighted_cases(histories.select("frequency", "recency", "t"))
    weight = col("weight")
    totals = cases.agg(
        F.sum(weight), F.sum(weight * col("frequency")), F.sum(weight * col("t"))
    )
    n_customers, n_purchases, n_days = totals.first()
    if not n_purchases:
        return None
    return maximize_likelihood(
        cases,
        n_customers,
        purchase_log_likelihood,
        (1.0, n_days / n_purchases, 1.0, 5.0),
        prior_weight,
    )


def fit_spend(
    histories: DataFrame, prior_weight: float = 0.0, min_q: float = 0.0
) -> FitResult | None:
    """Fit ``SpendModel`` parameters by maximum likelihood. Return None unless mean spend varies across repeat buyers.

    Forecasts require ``min_q=1``, because a smaller q implies an infinite mean spend.
    """
    cases = to_weighted_cases(
        histories.filter(col("frequency") > 0).select("frequency", "monetary")
    )
    n_customers, spend_varies, geometric_mean = cases.agg(
        F.sum("weight"),
        F.max("monetary") > F.min("monetary") * (1 + EQUAL_SPEND_TOLERANCE),
        exp(avg(log("monetary"))),
    ).first()
    if not spend_varies:
        return None
    lower_bounds = np.array([0.0, min_q, 0.0])

    def shifted_log_likelihood(
        offsets: np.ndarray, **columns: np.ndarray
    ) -> np.ndarray:
        return spend_log_likelihood(lower_bounds + offsets, **columns)

    fit = maximize_likelihood(
        cases,
        n_customers,
        shifted_log_likelihood,
        (1.0, 3.0, 3 * geometric_mean),
        prior_weight,
    )
    return replace(fit, parameters=tuple((lower_bounds + fit.parameters).tolist()))


def fit_result_to_df(
    spark: SparkSession, model_cls: type, fit: FitResult | None
) -> DataFrame:
    """Convert a fit to a single-row DataFrame with a column per model parameter, or an empty one if ``fit`` is None."""
    parameter_schema = ", ".join(
        f"{parameter.name} double" for parameter in fields(model_cls)
    )
    rows = [(fit.customers, *fit.parameters, fit.mean_log_likelihood)] if fit else []
    return literal_frame(
        spark, rows, f"customers long, {parameter_schema}, mean_log_likelihood double"
    )


def _alive_probability(model: PurchaseModel) -> Column:
    x = col("frequency")
    inactivity_factor = F.pow(
        (model.alpha + col("t")) / (model.alpha + col("recency")), model.r + x
    )
    p_alive = 1 / (
        1 + model.a / (model.b + greatest(x - 1, lit(0))) * inactivity_factor
    )
    return (
        when(x == 0, 1.0).when(p_alive < MIN_ALIVE_PROBABILITY, 0.0).otherwise(p_alive)
    )


def _expected_purchases_if_alive(model: PurchaseModel) -> Column:
    """Return an active customer's expected purchases over the horizon, given ``z = horizon / (alpha + t + horizon)``.

    The standard hypergeometric series overflows for frequent buyers. After Euler's transformation its terms decay
    like powers of z at any frequency, and separating out the first term also cancels the pole at a = 1.
    """
    r, a, b, z = model.r, model.a, model.b, col("z")
    upper = a + b - 1 - r
    lower = a + b - 1 + col("frequency")
    n_terms = ceil((40 + 2 * max(a, r)) / -log(z)).cast("int")
    series = aggregate(
        sequence(n_terms, lit(1)),
        lit(1.0),
        lambda acc, i: 1
        + acc * z * (upper + i) * (a - 1 + i) / ((lower + i) * (i + 1)),
    )
    leading_term = -log1p(-z) if a == 1 else -expm1((a - 1) * log1p(-z)) / (a - 1)
    return lower * leading_term - F.pow(1 - z, a - 1) * upper * z * series


def with_forecast(
    histories: DataFrame,
    purchase_model: PurchaseModel,
    spend_model: SpendModel,
    days: int,
) -> DataFrame:
    """Add ``p_alive``, and ``expected_purchases``, ``expected_spend`` and ``expected_value`` for the next ``days``."""
    if days <= 0:
        raise ValueError("the forecast must cover at least one day")
    if spend_model.q <= 1:
        raise ValueError(
            f"with q = {spend_model.q} the mean spend is infinite; q must be above 1"
        )
    return (
        histories.withColumns(
            {
                "p_alive": _alive_probability(purchase_model),
                "z": days / (purchase_model.alpha + col("t") + days),
            }
        )
        .withColumn(
            "expected_purchases",
            col("p_alive") * _expected_purchases_if_alive(purchase_model),
        )
        .withColumn(
            "expected_spend",
            spend_model.p
            * (spend_model.g + col("repeat_value"))
            / (spend_model.p * col("frequency") + spend_model.q - 1),
        )
        .withColumn("expected_value", col("expected_purchases") * col("expected_spend"))
        .drop("z")
    )


def with_fitted_forecast(histories: DataFrame, days: int) -> DataFrame:
    """Fit both models to ``histories`` and apply ``with_forecast``. Return no rows if there are too few repeat buyers."""
    histories = materialize(histories)
    purchase_fit = fit_purchases(histories, FORECAST_PRIOR)
    spend_fit = fit_spend(histories, FORECAST_PRIOR, min_q=1.0)
    if not (purchase_fit and spend_fit):
        return with_forecast(
            histories.filter(lit(False)), PurchaseModel(), SpendModel(), days
        )
    return with_forecast(
        histories,
        PurchaseModel(*purchase_fit.parameters),
        SpendModel(*spend_fit.parameters),
        days,
    )


def compute_calibration(forecasts: DataFrame) -> DataFrame:
    """Compare forecasts with holdout actuals, grouped by the number of repeat purchases before the holdout."""
    return forecasts.groupBy(frequency_band(col("frequency"))).agg(
        count("*").alias("customers"),
        avg("expected_purchases").alias("forecast_purchases"),
        avg("holdout_frequency").alias("actual_purchases"),
        avg("expected_value").alias("forecast_value"),
        avg("holdout_value").alias("actual_value"),
        avg(F.abs(col("expected_value") - col("holdout_value"))).alias("value_mae"),
    )
