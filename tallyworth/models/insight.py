"""Model-agnostic diagnostics for value models: prediction intervals, lift, feature importance and contributions."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyworth.functions.numbers import sum_columns
from tallyworth.models.value import ValueModel
from tallyworth.operators.quality import has_all_inputs
from tallyworth.operators.ranking import unpivot_measures, quantile_edges
from tallyworth.sources.schemas import LABEL, MODEL_INPUTS
from tallyworth.sources.scratch import literal_frame

# Relative errors are divided by the prediction plus this fraction of the mean spend, so they stay finite near 0.
ERROR_FLOOR_FRACTION = 0.25

SHUFFLE_BLOCK_ROWS = 10_000

# Differences beyond this many decimals are floating-point noise from summation order and must not affect rankings.
ERROR_DECIMALS = 6


def has_lower_error(first: Row, second: Row, metric: str) -> bool:
    """Return whether the first of two ``errors_on`` results for the same customers is lower. False if no customers."""
    return (
        first.customers > 0
        and round(first[metric] - second[metric], ERROR_DECIMALS) < 0
    )


def with_prediction_intervals(
    model: ValueModel, df: DataFrame, calibration_df: DataFrame, coverage: float = 0.8
) -> DataFrame:
    """Add a ``prediction`` and interval bounds that contain a ``coverage`` fraction of labels in ``calibration_df``.

    The bounds are quantiles of the relative error, so low-value customers get narrow intervals. A flexible
    model needs out-of-sample calibration rows; a linear model barely overfits, so its training rows will do.
    """
    prediction = col("prediction")
    scale = prediction + ERROR_FLOOR_FRACTION * model.typical_inputs["monetary_dnn"]
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    error_quantiles = model.predict(calibration_df).agg(
        percentile_approx((col(LABEL) - prediction) / scale, quantile_levels)
    )
    low, high = error_quantiles.first()[0] or (0.0, 0.0)
    return model.predict(df).withColumns(
        {
            "lower_bound": prediction + min(low, 0.0) * scale,
            "upper_bound": prediction + max(high, 0.0) * scale,
        }
    )


def compute_decile_lift(model: ValueModel, test_df: DataFrame) -> DataFrame:
    """Compare predicted and actual future spend by predicted decile, with decile 1 the highest.

    The target includes past spend, which every model knows, so errors on it overstate model quality. This
    report subtracts past spend from both prediction and label. Tied predictions share a decile.
    """
    past_spend = col("monetary_dnn")
    future_spend = model.predict(test_df).select(
        (col("prediction") - past_spend).alias("predicted"),
        (col(LABEL) - past_spend).alias("actual"),
    )
    edges = quantile_edges(
        unpivot_measures(future_spend, ["predicted"]), range(10, 100, 10)
    ).get("predicted", [])
    decile = sum_columns(
        [lit(1), *[(col("predicted") <= edge).cast("int") for edge in edges]]
    )
    decile_stats = future_spend.groupBy(decile.alias("tenth")).agg(
        count("*").alias("customers"),
        avg("predicted").alias("mean_predicted"),
        avg("actual").alias("mean_actual"),
    )
    spend = F.sum(col("customers") * col("mean_actual"))
    cumulative_share = try_divide(
        spend.over(Window.orderBy("tenth")), spend.over(Window.partitionBy())
    )
    return decile_stats.withColumn("cumulative_share", cumulative_share)


def with_permuted_features(
    customers: DataFrame, block_rows: int = SHUFFLE_BLOCK_ROWS
) -> DataFrame:
    """Add a ``donor`` struct with another customer's features, using each customer's features exactly once.

    Customers are hashed into blocks and their features are shifted cyclically within each block. This gives
    a deterministic permutation of a table of any size without a global sort.
    """
    num_blocks = customers.count() // block_rows + 1
    block = pmod(xxhash64("customer_id", lit("block")), lit(num_blocks))
    block_window = Window.partitionBy(block).orderBy(
        xxhash64("customer_id", lit("seat")), "customer_id"
    )
    donor = coalesce(
        lead("donor").over(block_window), F.first("donor").over(block_window)
    )
    return customers.withColumn("donor", struct(*MODEL_INPUTS)).withColumn(
        "donor", donor
    )


def permutation_importance(model: ValueModel, test_df: DataFrame) -> DataFrame:
    """Compute the increase in mean absolute error when each feature in turn is permuted across the test set."""
    permuted_feature = col("shuffled")
    inputs = {
        name: when(permuted_feature == name, col(f"donor.{name}")).otherwise(col(name))
        for name in MODEL_INPUTS
    }
    permuted_df = (
        with_permuted_features(test_df)
        .withColumn("shuffled", explode(lit(["", *MODEL_INPUTS])))
        .withColumns(inputs)
    )
    mae = avg(F.abs(col("prediction") - col(LABEL)))
    errors = dict(
        model.predict(permuted_df).groupBy(permuted_feature).agg(mae).collect()
    )
    mae_increase = {
        name: round(errors[name] - errors[""], ERROR_DECIMALS) if errors else 0.0
        for name in MODEL_INPUTS
    }
    importance = {name: max(increase, 0.0) for name, increase in mae_increase.items()}
    total = sum(importance.values()) or 1.0
    ranked = sorted(MODEL_INPUTS, key=lambda name: (-importance[name], name))
    return literal_frame(
        test_df.sparkSession,
        [
            (name, mae_increase[name], importance[name] / total, rank)
            for rank, name in enumerate(ranked, start=1)
        ],
        "feature string, error_increase double, importance double, importance_rank int",
    )


def compute_feature_contributions(model: ValueModel, requests: DataFrame) -> DataFrame:
    """Return one row per scorable request and feature, with the feature's contribution relative to ``baseline``.

    The baseline is the prediction at the training feature means. Features are switched one at a time from
    their means to the request's values and then back in the same order; a feature's contribution is the
    mean of its two marginal effects. Contributions sum to the prediction minus the baseline, and equal the
    Shapley values when interactions are at most pairwise.
    """
    num_features = len(MODEL_INPUTS)
    step = col("step")
    steps_df = (
        requests.filter(has_all_inputs())
        .repartition("request_id")
        .withColumn("step", explode(sequence(lit(0), lit(2 * num_features - 1))))
        .withColumns(
            {
                name: when(step.between(i + 1, i + num_features), col(name)).otherwise(
                    model.typical_inputs[name]
                )
                for i, name in enumerate(MODEL_INPUTS)
            }
        )
    )

    def value_at_step(step_index: int, name: str) -> Column:
        return F.max(when(step == step_index, col(name)))

    path = [
        value_at_step(step_index, "prediction")
        for step_index in range(2 * num_features)
    ]
    inputs = array(*[value_at_step(num_features, name) for name in MODEL_INPUTS]).alias(
        "inputs"
    )
    paths_df = (
        model.predict(steps_df)
        .groupBy("request_id", "customer_id")
        .agg(array(*path, path[0]).alias("path"), inputs)
    )
    position = col("position")

    def prediction_delta(start: Column) -> Column:
        return get("path", start + 1) - get("path", start)

    return paths_df.select(
        "*", posexplode("inputs").alias("position", "input_value")
    ).select(
        "request_id",
        "customer_id",
        get(lit(list(MODEL_INPUTS)), position).alias("feature"),
        "input_value",
        (
            (prediction_delta(position) - prediction_delta(position + num_features)) / 2
        ).alias("contribution"),
        get("path", 0).alias("baseline"),
        get("path", num_features).alias("prediction"),
    )
