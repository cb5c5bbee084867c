"""Predict a buyer's spend and lapse probability after the cutoff from features known at the cutoff.

Unlike the value target, these labels exclude past spend. Most functions take ``buyer_histories``.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count_if,
    exp,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from tallyworth.models.holdout import get_train_split, with_split
from tallyworth.operators.features import feature_snapshots, run_rate
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.scratch import materialize

PENALTY = 1e-3

# Logistic regression stops when no coefficient changes by more than this. The next update would be far smaller still.
TOLERANCE = 0.05


def _feature_columns(rules: Rules) -> dict[str, Column]:
    """Build the features. Log scaling dampens outliers like marketplace accounts or bar codes entered as quantities."""
    purchases = col("frequency") + 1
    age = col("t") + 1
    idle_days = col("t") - col("recency")
    return {
        "log_purchases": log(purchases),
        "log_age": log(age + rules.horizon_days / 4),
        "log_purchase_rate": log1p(
            purchases * rules.horizon_days / (age + rules.horizon_days / 4)
        ),
        "log_idle": log1p(idle_days),
        "log_purchases_missed": log1p(idle_days * purchases / age),
        "idle_share": idle_days / age,
        "log_basket": asinh(col("history_value") / purchases),
    }


def _build_examples(histories: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per buyer with ``split``, ``features``, ``lapsed``, and capped holdout spend as ``label``."""
    feature_cols = _feature_columns(rules)
    df = histories.withColumns(feature_cols).select(
        "customer_id",
        (col("holdout_frequency") == 0).alias("lapsed"),
        least("holdout_value", lit(rules.target_cap)).alias("label"),
        *feature_cols,
    )
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(with_split(df))


def _with_glm_prediction(
    df: DataFrame, prediction_col: str, target: Column, family: str
) -> DataFrame:
    """Fit a GLM to the training rows with a non-null target and add its prediction, or 0 if there are no such rows."""
    train_df = (
        get_train_split(df)
        .withColumn("target", target.cast("double"))
        .filter(isnotnull("target"))
    )
    if train_df.isEmpty():
        return df.withColumn(prediction_col, lit(0.0))
    regression = GeneralizedLinearRegression(
        family=family,
        labelCol="target",
        predictionCol=prediction_col,
        regParam=PENALTY,
        tol=TOLERANCE,
    )
    return regression.fit(train_df).transform(df)


def _with_lapse_probability(examples: DataFrame) -> DataFrame:
    return _with_glm_prediction(examples, "probability", col("lapsed"), "binomial")


def predict_lapse_probabilities(
    histories: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return whether each buyer lapsed (no holdout purchases) and the lapse probability from logistic regression."""
    return _with_lapse_probability(_build_examples(histories, rules)).select(
        "customer_id", "split", "lapsed", "probability"
    )


def _with_typical_spend(examples: DataFrame) -> DataFrame:
    """Add ``typical``: the repurchase probability times the predicted geometric mean spend given a repurchase."""
    df = _with_glm_prediction(
        _with_lapse_probability(examples), "log_spend", log("label"), "gaussian"
    )
    return df.withColumn("typical", (1 - col("probability")) * exp("log_spend"))


def fit_calibration_factor(df: DataFrame, cap: float) -> float:
    """Find the factor such that ``typical * factor``, capped per row, sums to the total of ``label``.

    Each iteration solves for the rows that the previous factor left below the cap. The factor therefore increases
    monotonically, and is exact as soon as an iteration caps no additional rows.
    """
    factor, prev_num_capped = 0.0, None
    while True:
        is_capped = col("typical") * factor >= cap
        aggregates = (
            F.sum("label"),
            count_if(is_capped),
            F.sum(when(~is_capped, col("typical"))),
        )
        label_total, num_capped, uncapped_total = df.agg(*aggregates).first()
        if (
            not uncapped_total
            or prev_num_capped is not None
            and num_capped <= prev_num_capped
        ):
            return factor
        factor = (label_total - num_capped * cap) / uncapped_total
        prev_num_capped = num_capped


def predict_future_values(
    histories: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each buyer's actual and predicted holdout spend, both capped.

    Half the labels are 0 and the rest span five orders of magnitude, which no single regression fits.
    A two-part model therefore multiplies the repurchase probability by the typical spend given a repurchase.
    That underestimates the mean, so predictions are calibrated to match the label total on the training split.
    """
    df = _with_typical_spend(_build_examples(histories, rules))
    calibrated = col("typical") * fit_calibration_factor(
        get_train_split(df), rules.target_cap
    )
    return df.select(
        "customer_id",
        "split",
        "label",
        least(calibrated, lit(rules.target_cap)).alias("prediction"),
    )


def backtest(
    orders: DataFrame, cutoffs: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``actual`` next-horizon spend, run-rate baseline and model forecast per cutoff and customer.

    Each cutoff's model is trained on the snapshot from one horizon earlier, so its labels leak no future data.
    It forecasts typical spend, rounded to cents and capped at ``target_cap``, or 0 if nobody made a purchase.
    """
    horizon = timedelta(days=rules.horizon_days)
    feature_cols = _feature_columns(rules)
    cutoff = col("cutoff")
    snapshots = feature_snapshots(
        orders, [*cutoffs, *(cutoff_date - horizon for cutoff_date in cutoffs)], rules
    )
    history_cols = {
        "frequency": col("frequency_dnn") - 1,
        "history_value": col("monetary_dnn"),
    }
    examples = snapshots.withColumns(history_cols).select(
        "cutoff",
        "customer_id",
        col("future_value").alias("label"),
        (col("future_value") <= 0).alias("lapsed"),
        run_rate(rules).alias("baseline"),
        *(expr.alias(name) for name, expr in feature_cols.items()),
    )
    examples = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(materialize(examples))

    def forecast_at_cutoff(cutoff_date: date) -> DataFrame:
        df = _with_typical_spend(
            examples.withColumn("split", when(cutoff == cutoff_date - horizon, "train"))
        )
        prediction = F.round(least("typical", lit(rules.target_cap)), 2).alias(
            "prediction"
        )
        actual = col("label").alias("actual")
        return df.filter(cutoff == cutoff_date).select(
            "cutoff", "customer_id", actual, "baseline", prediction
        )

    return reduce(DataFrame.union, map(forecast_at_cutoff, cutoffs))
