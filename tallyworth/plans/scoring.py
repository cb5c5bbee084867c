"""Batch scoring jobs and the end-to-end pipeline from the CSV dump to predictions."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from tallyworth.models.insight import compute_feature_contributions
from tallyworth.models.value import ValueModel
from tallyworth.operators.features import current_features, scoring_rows
from tallyworth.plans.dataset import Dataset
from tallyworth.plans.stages import stage
from tallyworth.plans.training import load_or_train_from_orders, train_and_save
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.csv_files import read_requests
from tallyworth.sources.inputs import INVOICE_DUMP, ORDER_DAYS, SCORING_REQUESTS
from tallyworth.sources.outputs import OutputTable
from tallyworth.sources.scratch import resolve_output_dir

log = logging.getLogger(__name__)


def _predictions_output(spark: SparkSession, folder: str) -> OutputTable:
    return OutputTable(spark, folder, "predictions")


def score_files(
    spark: SparkSession,
    model: ValueModel,
    requests_path: str,
    out_dir: str,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Score the requests at ``requests_path`` and overwrite the predictions CSV table in ``out_dir``."""
    predictions = model.score(read_requests(spark, requests_path, multiline=multiline))
    table = _predictions_output(spark, out_dir)
    stored_predictions = table.write(predictions, refresh=True, csv=True)
    log.info("the predictions are in %s", table.location)
    return stored_predictions


def run_everything(
    spark: SparkSession,
    dump_path: str,
    requests_path: str,
    out_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    multiline: bool = False,
    strict: bool = False,
    strict_dates: bool = False,
) -> DataFrame:
    """Rebuild the dataset from a dump, train and save the value model, and score the requests.

    Existing predictions are dropped first, so a failed run never leaves stale output behind.
    Returns the written predictions, with the training table's row count in ``feature_rows``.
    """
    start_time = time.monotonic()
    dataset = Dataset(spark, out_dir, rules)
    with stage("drop predictions"):
        _predictions_output(spark, dataset.folder).drop()
    features = dataset.rebuild(dump_path, strict=strict, strict_dates=strict_dates)
    with stage("train"):
        model = train_and_save(features, dataset.folder, rules)
    with stage("score"):
        predictions = score_files(
            spark, model, requests_path, dataset.folder, multiline=multiline
        )
    log.info("the run took %.1f s", time.monotonic() - start_time)
    return predictions.withColumn("feature_rows", lit(features.count()).cast("long"))


def lifetime_value_run(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    dump_path: str | None = None,
    requests_path: str | None = None,
    out_dir: str | None = None,
    multiline: bool = False,
    strict: bool = False,
    strict_dates: bool = False,
) -> DataFrame:
    """Load the dump, clean it, build features, train the value model and score the requests.

    One row per request, with the training table's row count in ``feature_rows``. The run fails if the training
    table is empty.
    """
    input_paths = dump_path or INVOICE_DUMP.path(
        data_dir
    ), requests_path or SCORING_REQUESTS.path(data_dir)
    options = {"multiline": multiline, "strict": strict, "strict_dates": strict_dates}
    return run_everything(spark, *input_paths, out_dir, rules=rules, **options)


def batch_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    requests_path: str | None = None,
    out_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Score CSV request files with the saved value model, defaulting to the requests in ``data_dir``.

    One row per request. A request with a missing or non-finite feature is marked 'rejected' rather than imputed.
    The results overwrite the predictions CSV table.
    """
    folder = resolve_output_dir(spark, out_dir)
    model = load_or_train_from_orders(spark, data_dir, folder, rules)
    return score_files(
        spark,
        model,
        requests_path or SCORING_REQUESTS.path(data_dir),
        folder,
        multiline=multiline,
    )


def score_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the total and remaining value of existing customers on the as-of date.

    One row per customer with a dated order by that date. ``in_training_range`` is false for customers outside the
    range of the training data, such as the largest accounts. ``prediction`` is clipped to the target cap, while
    ``value_to_come`` is uncapped. The result is written to the customer_scores table.
    """
    folder = resolve_output_dir(spark, out_dir)
    features = current_features(ORDER_DAYS.read(spark, data_dir), rules)
    scores = load_or_train_from_orders(spark, data_dir, folder, rules).predict(
        features, capped=False
    )
    scores = scores.select(
        "customer_id",
        col("monetary_dnn").alias("past_value"),
        least("prediction", lit(rules.target_cap)).alias("prediction"),
        (col("prediction") - col("monetary_dnn")).alias("value_to_come"),
        "in_training_range",
    )
    return OutputTable(spark, folder, "customer_scores").write(scores, refresh=True)


def export_scoring_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each customer's model features on the as-of date as CSV files for scoring.

    One row per customer eligible for scoring. Features are computed by the same code as in training, which
    prevents training-serving skew.
    """
    features = scoring_rows(ORDER_DAYS.read(spark, data_dir), rules)
    return OutputTable(spark, resolve_output_dir(spark, out_dir), "scoring_rows").write(
        features, refresh=True, csv=True
    )


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Decompose the saved model's prediction for each request into per-feature contributions.

    One row per scorable request and feature. A request's contributions sum to the difference between its
    prediction and the ``baseline``, the value of an average customer.
    """
    model = load_or_train_from_orders(
        spark, data_dir, resolve_output_dir(spark, out_dir), rules
    )
    return compute_feature_contributions(model, SCORING_REQUESTS.read(spark, data_dir))
