"""Customer behaviour models: purchase forecasts, segmentation and lookalikes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyworth.functions.dates import subtract_months
from tallyworth.models import bootstrap, buying, clusters, lookalikes, outlook
from tallyworth.models.buying import PurchaseModel, SpendModel
from tallyworth.models.holdout import error_metrics
from tallyworth.operators.retention import buyer_histories
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.inputs import INVOICE_LINES, ORDER_DAYS
from tallyworth.sources.outputs import OutputTable
from tallyworth.sources.scratch import resolve_output_dir

FORECAST_COLUMNS = (
    "customer_id",
    "p_alive",
    "expected_purchases",
    "expected_spend",
    "expected_value",
)


def _load_buyer_histories(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    return buyer_histories(INVOICE_LINES.read(spark, data_dir), rules)


def fit_purchase_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit the BG/NBD model of repeat purchases and churn, and save its parameters.

    One row per fit. The result is empty if there are no repeat buyers by the cutoff.
    """
    params_df = buying.fit_result_to_df(
        spark,
        PurchaseModel,
        buying.fit_purchases(_load_buyer_histories(spark, data_dir, rules)),
    )
    return OutputTable(
        spark, resolve_output_dir(spark, out_dir), "purchase_model"
    ).write(params_df, refresh=True)


def fit_spend_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit the gamma-gamma model of spend per purchase, and save its parameters.

    One row per fit. The result is empty unless mean spend varies across repeat buyers.
    """
    params_df = buying.fit_result_to_df(
        spark,
        SpendModel,
        buying.fit_spend(_load_buyer_histories(spark, data_dir, rules)),
    )
    return OutputTable(spark, resolve_output_dir(spark, out_dir), "spend_model").write(
        params_df, refresh=True
    )


def expected_customer_value(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    purchases: PurchaseModel = PurchaseModel(),
    spend: SpendModel = SpendModel(),
) -> DataFrame:
    """Forecast each buyer's P(alive), purchases and value after the cutoff using the given model parameters.

    One row per buyer. The forecast horizon runs from the cutoff to the as-of date.
    """
    forecasts = buying.with_forecast(
        _load_buyer_histories(spark, data_dir, rules),
        purchases,
        spend,
        rules.horizon_days,
    )
    return forecasts.select(*FORECAST_COLUMNS)


def fitted_customer_value(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES, days: int = 365
) -> DataFrame:
    """Fit the purchase and spend models on all data up to the as-of date, and forecast the next ``days`` days.

    One row per buyer. The result is empty if there are too few repeat buyers to fit the models.
    """
    histories = _load_buyer_histories(
        spark, data_dir, replace(rules, cutoff=rules.as_of)
    )
    return buying.with_fitted_forecast(histories, days).select(*FORECAST_COLUMNS)


def forecast_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    purchases: PurchaseModel = PurchaseModel(),
    spend: SpendModel = SpendModel(),
) -> DataFrame:
    """Compare the forecast from the given model parameters with actual purchases after the cutoff.

    One row per prior repeat purchase count. Shows where the forecast overpredicts or underpredicts.
    """
    forecasts = buying.with_forecast(
        _load_buyer_histories(spark, data_dir, rules),
        purchases,
        spend,
        rules.horizon_days,
    )
    return buying.compute_calibration(forecasts)


def future_value_model(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train a model to predict each buyer's spend after the cutoff, using a label that excludes past spend.

    One row per buyer. 20% of buyers are held out from training and have ``split`` set to 'test'.
    """
    return outlook.predict_future_values(
        _load_buyer_histories(spark, data_dir, rules), rules
    )


def backtest_value_model(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    quarters: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Backtest the value model against the run-rate baseline at quarterly cutoffs, training on point-in-time data.

    One row per cutoff and customer seen by then. The backtest_errors table compares both methods at each cutoff.
    """
    cutoffs = [
        subtract_months(rules.cutoff, 3 * quarter) for quarter in range(quarters)
    ]
    predictions = outlook.backtest(ORDER_DAYS.read(spark, data_dir), cutoffs, rules)
    by_method = predictions.withColumnRenamed("prediction", "model")
    by_method = by_method.unpivot(
        ["cutoff", "actual"], ["model", "baseline"], "method", "prediction"
    )
    errors = by_method.groupBy("cutoff", "method").agg(*error_metrics("actual"))
    OutputTable(spark, resolve_output_dir(spark, out_dir), "backtest_errors").write(
        errors, refresh=True
    )
    return predictions


def lapse_model(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Train a model to predict the probability that a buyer makes no purchase between the cutoff and the as-of date.

    One row per buyer. 20% of buyers are held out from training and have ``split`` set to 'test'.
    """
    return outlook.predict_lapse_probabilities(
        _load_buyer_histories(spark, data_dir, rules), rules
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by purchase frequency, spend and tenure.

    One row per customer with a dated order. The segments are deterministic for a given set of orders.
    """
    return clusters.cluster_customers(ORDER_DAYS.read(spark, data_dir))


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's five nearest neighbours by purchase behaviour.

    One row per customer and neighbour. Neighbours serve as comparables for sanity-checking a predicted value.
    """
    return lookalikes.find_lookalikes(ORDER_DAYS.read(spark, data_dir))


def bootstrap_mean_value(
    spark: SparkSession, data_dir: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the mean customer value of each quarterly cohort.

    One row per cohort. The mean is sensitive to a few high-value customers, so the interval shows whether two
    cohorts differ significantly.
    """
    return bootstrap.mean_value_intervals(ORDER_DAYS.read(spark, data_dir), rules)
