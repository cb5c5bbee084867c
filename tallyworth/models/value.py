"""The customer value regression model: training, model selection, persistence and scoring.

The target includes past spend, which is itself a feature. A model therefore learns only the unknown part,
the *growth* ratio of target to past spend, and predicts past spend times that ratio. Features are
log-scaled so that an outlier, such as a bar code entered as a quantity, cannot distort the whole fit.

Labels are never altered. Huber weights downweight extreme purchases and returns, and growth may be below 1.
"""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GeneralizedLinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asinh,
    avg,
    col,
    count,
    greatest,
    isnull,
    lit,
    log1p,
    percentile,
    row_number,
    sinh,
    when,
)

from tallyworth.errors import RulesChangedError
from tallyworth.functions.numbers import clamp
from tallyworth.models.holdout import DEFAULT_METRIC, error_metrics
from tallyworth.operators.quality import has_all_inputs
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.schemas import LABEL, MODEL_INPUTS
from tallyworth.sources.versions import VersionLog

# Spark ML regressor factories by name. Each takes a ``weightCol`` argument.
Regressors = Mapping[str, Callable[..., Estimator]]

# Several features are collinear, so a linear model always needs some regularisation.
CANDIDATES: Regressors = {
    "ridge": partial(GeneralizedLinearRegression, regParam=0.01),
    "ridge_strong": partial(GeneralizedLinearRegression, regParam=0.3),
    "decision_tree": partial(
        DecisionTreeRegressor, maxDepth=5, minInstancesPerNode=20, seed=1
    ),
    "random_forest": partial(
        RandomForestRegressor, numTrees=10, maxDepth=6, minInstancesPerNode=10, seed=1
    ),
}
DEFAULT_CANDIDATE = "ridge"

# Default for the ``outlier_spreads`` parameter.
HUBER_THRESHOLD = 3.0

_NO_GROWTH_SQL = "SELECT *, 1D AS prediction FROM __THIS__"


def _with_features(df: DataFrame, input_cols: list[str]) -> DataFrame:
    log_features = array(*[log1p(greatest(name, lit(0.0))) for name in input_cols])
    return df.withColumn("features", array_to_vector(log_features))


@dataclass(frozen=True)
class ValueModel:
    """A fitted Spark ML growth model, with the metadata needed to convert its output to customer value.

    Attributes:
        inputs: The input column names, in feature vector order.
        typical_inputs: The mean of each input over the training rows.
        rules: The rules used to build the training data, as returned by ``Rules.as_json``.
    """

    pipeline: PipelineModel
    name: str
    inputs: list[str]
    typical_inputs: dict[str, float]
    training_rows: int
    rules: dict

    def predict(self, df: DataFrame, *, capped: bool = True) -> DataFrame:
        """Add a ``prediction`` column, null where an input is missing. Growth is not applied to negative spend.

        Like the label, a prediction is clamped to plus or minus the rules' ``target_cap``, unless ``capped`` is False.
        """
        past_spend = col("monetary_dnn")
        cap = self.rules["target_cap"] if capped else math.inf
        uncapped_value = when(past_spend > 0, past_spend * col("prediction")).otherwise(
            past_spend
        )
        value = when(has_all_inputs(), clamp(uncapped_value, -cap, cap))
        growth_df = self.pipeline.transform(_with_features(df, self.inputs))
        return growth_df.select(*df.columns, value.alias("prediction"))

    def score(self, requests: DataFrame) -> DataFrame:
        """Return one row per request, with its prediction and a ``status`` of 'scored' or 'rejected'."""
        status = when(isnull("prediction"), "rejected").otherwise("scored")
        return self.predict(requests).select(
            "request_id", "customer_id", status.alias("status"), "prediction"
        )

    def errors_on(self, features: DataFrame) -> Row:
        """Compute ``error_metrics`` on rows of the training table."""
        return self.predict(features).agg(*error_metrics(LABEL)).first()

    def require_rules(self, rules: Rules) -> None:
        """Raise ``RulesChangedError`` if the model was trained under different rules, ignoring the as-of date."""
        if {**self.rules, "as_of": None} != {**rules.as_json(), "as_of": None}:
            raise RulesChangedError(
                f"the saved model was trained under other rules: {self.rules}"
            )

    def save(self, spark: SparkSession, location: str) -> None:
        """Atomically publish this model as the latest version. Concurrent readers load the previous version."""
        version_log = VersionLog(spark, location)
        previous_version = version_log.latest()
        folder = version_log.new_folder(previous_version)
        self.pipeline.save(version_log.path_of(folder))
        version_log.publish(
            previous_version,
            [folder],
            {name: value for name, value in vars(self).items() if name != "pipeline"},
        )

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        return bool(VersionLog(spark, location).latest().folders)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ValueModel":
        version_log = VersionLog(spark, location)
        version = version_log.published()
        return cls(
            PipelineModel.load(version_log.path_of(version.folders[0])), **version.facts
        )


def _huber_weight(
    growth: Column, deciles: list[float], outlier_spreads: float
) -> Column:
    """Return 1 near the median growth, then a weight inverse to the distance, which bounds a customer's influence."""
    p10, median, p90 = deciles
    threshold = outlier_spreads * (p90 - p10)
    return when(
        (F.abs(growth - median) > threshold) & lit(threshold > 0),
        threshold / F.abs(growth - median),
    ).otherwise(1.0)


def fit_candidates(
    features: DataFrame,
    rules: Rules = DEFAULT_RULES,
    candidates: Regressors = CANDIDATES,
    outlier_spreads: float = HUBER_THRESHOLD,
) -> dict[str, ValueModel]:
    """Fit all candidates concurrently to materialized rows of the training table.

    Customers are weighted by their past spend, so that predictions sum to approximately the true total.
    If the input is empty, the models predict no growth.

    Args:
        outlier_spreads: The distance from the median growth, in interdecile ranges (p90 - p10), beyond which rows
            are downweighted. With ``math.inf``, or a zero range, the fit is least squares without Huber weights.
    """
    input_cols = list(MODEL_INPUTS)
    growth = col(LABEL) / col("monetary_dnn")
    # On a grid of 1% steps, exact percentiles need little memory and are independent of partitioning.
    deciles_expr = percentile(sinh(F.round(asinh(growth), 2)), [0.1, 0.5, 0.9])
    constant_cols_expr = array_compact(
        array(*(when(F.min(name) == F.max(name), name) for name in input_cols))
    )
    num_rows, deciles, constant_cols, *means = features.agg(
        count("*"), deciles_expr, constant_cols_expr, *map(avg, input_cols)
    ).first()
    input_means = {name: mean or 0.0 for name, mean in zip(input_cols, means)}
    weight = col("monetary_dnn") * _huber_weight(
        growth, deciles or [1.0] * 3, outlier_spreads
    )
    # Zero out constant features. Otherwise rounding noise would be treated as variance and yield a huge coefficient.
    labelled_df = features.withColumns(
        {"label": growth, "weight": weight, **dict.fromkeys(constant_cols, lit(0))}
    )
    examples = _with_features(labelled_df, input_cols)

    def fit(name: str) -> ValueModel:
        stage = (
            candidates[name](weightCol="weight")
            if num_rows
            else SQLTransformer(statement=_NO_GROWTH_SQL)
        )
        return ValueModel(
            Pipeline(stages=[stage]).fit(examples),
            name,
            input_cols,
            input_means,
            num_rows,
            rules.as_json(),
        )

    with ThreadPoolExecutor(len(candidates)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(features.sparkSession)(fit), name
            )
            for name in candidates
        }
        return {name: future.result() for name, future in futures.items()}


def fit_value_model(
    features: DataFrame, rules: Rules = DEFAULT_RULES, kind: str = DEFAULT_CANDIDATE
) -> ValueModel:
    """Fit one of the ``CANDIDATES`` to materialized rows of the training table. The default takes two passes."""
    return fit_candidates(features, rules, {kind: CANDIDATES[kind]})[kind]


def predict_with_candidates(
    models: Mapping[str, ValueModel], features: DataFrame
) -> DataFrame:
    """Return the ``label`` and ``prediction`` for each customer and ``candidate``."""
    columns = "customer_id", col(LABEL).alias("label"), "prediction"
    prediction_dfs = [
        model.predict(features).select(lit(name).alias("candidate"), *columns)
        for name, model in models.items()
    ]
    return reduce(DataFrame.unionByName, prediction_dfs)


def rank_candidates(predictions: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Compute errors per candidate from ``predict_with_candidates``, with ``place`` ranked by ``metric``, then name."""
    ranking_cols = {
        "measure": lit(metric),
        "place": row_number().over(Window.orderBy(metric, "candidate")),
    }
    return (
        predictions.groupBy("candidate").agg(*error_metrics()).withColumns(ranking_cols)
    )
