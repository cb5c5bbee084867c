"""Jobs for value model training, selection and evaluation."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworth.errors import NoTrainingRowsError
from tallyworth.models import insight, linear
from tallyworth.models.holdout import (
    DEFAULT_METRIC,
    error_metrics,
    held_out,
    get_train_split,
    with_split,
)
from tallyworth.models.value import (
    DEFAULT_CANDIDATE,
    ValueModel,
    fit_candidates,
    fit_value_model,
    predict_with_candidates,
    rank_candidates,
)
from tallyworth.operators.features import customer_features
from tallyworth.plans.incremental import TrainingTable
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.inputs import INVOICE_FEED, INVOICE_LINES, ORDER_DAYS
from tallyworth.sources.outputs import OutputTable
from tallyworth.sources.schemas import LABEL
from tallyworth.sources.scratch import literal_frame, materialize, resolve_output_dir

log = logging.getLogger(__name__)


def model_location(folder: str) -> str:
    """Return the path of the value model within an output directory."""
    return f"{folder}/value_model"


def _features(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return customer_features(ORDER_DAYS.read(spark, data_dir), rules)


def train_and_save(features: DataFrame, folder: str, rules: Rules) -> ValueModel:
    """Train a model and replace the saved one. The test split is always held out for later evaluation."""
    customers = with_split(features)
    model = fit_value_model(get_train_split(customers), rules)
    if not model.training_rows and customers.isEmpty():
        raise NoTrainingRowsError("the training table has no rows")
    model.save(features.sparkSession, model_location(folder))
    return model


def load_or_train(
    spark: SparkSession, folder: str, rules: Rules, features: Callable[[], DataFrame]
) -> ValueModel:
    """Load the saved model, training one first if none exists. Fail if it was trained with different rules."""
    if not ValueModel.exists(spark, model_location(folder)):
        train_and_save(features(), folder, rules)
    model = ValueModel.load(spark, model_location(folder))
    model.require_rules(rules)
    return model


def load_or_train_from_orders(
    spark: SparkSession, data_dir: str, folder: str, rules: Rules = DEFAULT_RULES
) -> ValueModel:
    """Call ``load_or_train`` with features built from the cleaned orders in ``data_dir``."""
    return load_or_train(
        spark, folder, rules, lambda: _features(spark, data_dir, rules)
    )


def _save_if_trained(spark: SparkSession, model: ValueModel, folder: str) -> None:
    if model.training_rows:
        model.save(spark, model_location(folder))
    else:
        log.warning("the training table has no rows, so no model was saved")


def train_value_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Train and save the value model, write its test metrics and return all predictions.

    Returns one row per customer in the training table. 20% are held out with ``split`` set to 'test'; their error
    metrics are written to the model_errors table.
    """
    folder = resolve_output_dir(spark, out_dir)
    customers = with_split(_features(spark, data_dir, rules))
    model = fit_value_model(get_train_split(customers), rules)
    _save_if_trained(spark, model, folder)
    predictions = model.predict(customers).select(
        "customer_id", "split", col(LABEL).alias("label"), "prediction"
    )
    metrics = OutputTable(spark, folder, "model_errors").write(
        held_out(predictions).agg(*error_metrics()), refresh=True
    )
    log.info("errors on held-out customers: %s", metrics.first().asDict())
    return predictions


def select_value_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
    measure: str = DEFAULT_METRIC,
) -> DataFrame:
    """Train the candidate models, rank them on the test split and save the best one.

    Returns one row per candidate and test customer. ``chosen`` flags the candidate with the lowest ``measure``
    ('mae' or 'rmse'). The full ranking is written to the model_ranking table.
    """
    folder = resolve_output_dir(spark, out_dir)
    customers = with_split(_features(spark, data_dir, rules))
    models = fit_candidates(get_train_split(customers), rules)
    predictions = materialize(predict_with_candidates(models, held_out(customers)))
    ranking = OutputTable(spark, folder, "model_ranking").write(
        rank_candidates(predictions, measure), refresh=True
    )
    best_row = ranking.filter(col("place") == 1).first()
    best_candidate = best_row.candidate if best_row else DEFAULT_CANDIDATE
    _save_if_trained(spark, models[best_candidate], folder)
    return predictions.withColumn("chosen", col("candidate") == best_candidate)


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
    measure: str = DEFAULT_METRIC,
) -> DataFrame:
    """Apply the feed, train a challenger and promote it only if its error is lower than the saved champion's.

    Returns one row per model. ``serving`` flags the model that is saved at the end of the run.

    The challenger uses the champion's model type. Both are evaluated by ``measure`` ('mae' or 'rmse') on the test
    split of the updated table, which neither was trained on. If no model is saved yet, the champion is trained
    on the table before the feed is applied.
    """
    folder = resolve_output_dir(spark, out_dir)
    training_table = TrainingTable(spark, folder, rules)
    if ValueModel.exists(spark, model_location(folder)):
        ValueModel.load(spark, model_location(folder)).require_rules(rules)
    training_table.build(INVOICE_LINES.read(spark, data_dir))
    champion = load_or_train(spark, folder, rules, training_table.table.read)

    training_table.apply(INVOICE_FEED.read(spark, data_dir))
    customers = with_split(training_table.table.read())
    models = {
        "champion": champion,
        "challenger": fit_value_model(get_train_split(customers), rules, champion.name),
    }
    metrics = {
        role: model.errors_on(held_out(customers)) for role, model in models.items()
    }
    winner = (
        "challenger"
        if insight.has_lower_error(metrics["challenger"], metrics["champion"], measure)
        else "champion"
    )
    if winner == "challenger":
        models[winner].save(spark, model_location(folder))

    promotion_df = literal_frame(
        spark,
        [
            (
                role,
                model.name,
                model.training_rows,
                *metrics[role],
                measure,
                role == winner,
            )
            for role, model in models.items()
        ],
        "role string, kind string, training_rows long, test_rows long, mae double, rmse double, r_squared double, "
        "measure string, serving boolean",
    )
    return OutputTable(spark, folder, "model_promotion").write(
        promotion_df, refresh=True
    )


def value_intervals(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute an 80% prediction interval for each customer's predicted value.

    Returns one row per customer in the training table. The test split is not used to fit the model or the bounds,
    so its rows show out-of-sample coverage.
    """
    customers = with_split(_features(spark, data_dir, rules))
    model = fit_value_model(get_train_split(customers), rules)
    return insight.with_prediction_intervals(
        model, customers, get_train_split(customers)
    ).select(
        "customer_id",
        "split",
        col(LABEL).alias("label"),
        "prediction",
        "lower_bound",
        "upper_bound",
    )


def feature_importance(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank the value model's features by permutation importance on the test split.

    Returns one row per feature. ``importance`` is its share of the total accuracy lost by permuting features
    one at a time.
    """
    customers = with_split(_features(spark, data_dir, rules))
    return insight.permutation_importance(
        fit_value_model(get_train_split(customers), rules), held_out(customers)
    )


def value_model_lift(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute decile lift on the test split: how much post-cutoff spend the top-ranked customers account for.

    Returns one row per decile of predicted value, showing how much value a campaign captures by targeting only the
    top deciles.
    """
    customers = with_split(_features(spark, data_dir, rules))
    return insight.compute_decile_lift(
        fit_value_model(get_train_split(customers), rules), held_out(customers)
    )


def linear_value_model(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit an interpretable linear model of customer value and return its weights.

    Returns one row per term. Features are standardised, so their weights are comparable.
    """
    return linear.fit_linear_weights(_features(spark, data_dir, rules))


def cross_validate_value_model(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run five-fold cross-validation of the linear model for several regularisation penalties.

    Returns one row per fold and penalty. The variation across folds shows how reliable a single test split is.
    """
    return linear.cross_validate(_features(spark, data_dir, rules))
