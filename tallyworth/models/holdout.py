"""Train/test splitting of customers and regression error metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, try_divide, var_pop, when

from tallyworth.functions.numbers import uniform_hash
from tallyworth.sources.scratch import materialize

TEST_FRACTION = 0.2

# Metrics available for model comparison. RMSE favours models that are accurate on high-value customers.
METRICS = ("mae", "rmse")
DEFAULT_METRIC = "mae"


def with_split(customers: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') and materialize the result.

    The split is based on a hash of the customer id alone, so a customer's assignment is stable across
    runs and later versions of the table.
    """
    is_test = uniform_hash("customer_id", lit("holdout")) < test_fraction
    return materialize(
        customers.withColumn("split", when(is_test, "test").otherwise("train"))
    )


def get_train_split(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "train")


def held_out(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == "test")


def error_metrics(label_col: str = "label") -> list[Column]:
    """Return aggregate expressions for the row count and the ``mae``, ``rmse`` and ``r_squared`` of ``prediction``."""
    error = col("prediction") - col(label_col)
    mse = avg(error * error)
    return [
        count("*").alias("customers"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        (1 - try_divide(mse, var_pop(label_col))).alias("r_squared"),
    ]
