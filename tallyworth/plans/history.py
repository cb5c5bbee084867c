"""Backfill of historical customer scores using point-in-time data."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworth.functions.dates import utc_date
from tallyworth.operators.cleaning import clean_totals
from tallyworth.operators.features import current_features, customer_features
from tallyworth.operators.feed import customer_messages
from tallyworth.operators.orders import (
    drop_guest_lines,
    merge_raw_date_totals,
    totals_by_raw_date,
)
from tallyworth.plans.training import load_or_train
from tallyworth.rules import DEFAULT_RULES, Rules
from tallyworth.sources.buckets import Buckets
from tallyworth.sources.inputs import INVOICE_FEED, INVOICE_LINES
from tallyworth.sources.outputs import OutputTable
from tallyworth.sources.scratch import resolve_output_dir

WEEKLY_RUNS = 8
HISTORY_COLUMNS = (
    "customer_id",
    "monetary_dnn",
    "frequency_dnn",
    "recency",
    "t",
    "prediction",
)


def _totals_by_arrival(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``totals_by_raw_date`` per arrival date (``sent_on``), which is null for the raw lines.

    The totals are stored bucketed by customer to avoid reshuffling them in each run.
    """
    spark = lines.sparkSession
    messages = customer_messages(feed, utc_date("sent_at").alias("sent_on"))
    totals = totals_by_raw_date(
        drop_guest_lines(lines).unionByName(messages, allowMissingColumns=True),
        "sent_on",
    )
    buckets = Buckets.like_a_shuffle(spark, "customer_id")
    path = f"{resolve_output_dir(spark, None)}/totals"
    buckets.write(totals, path)
    return buckets.read(spark, path, totals.schema)


def backfill_score_history(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Rules = DEFAULT_RULES,
    run_days: Sequence[date] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the weekly scoring runs, each using only the lines that had arrived by the end of its UTC day.

    One row per run date and retained customer with an order by then. Runs default to the as-of date and the
    following seven weeks. The score_history table is partitioned by run_day; each run overwrites only its partition.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    run_dates = sorted(set(run_days)) or [
        rules.as_of + timedelta(weeks=week) for week in range(WEEKLY_RUNS)
    ]
    totals = _totals_by_arrival(
        INVOICE_LINES.read(spark, data_dir), INVOICE_FEED.read(spark, data_dir)
    )
    is_initial_load = col("sent_on").isNull()
    initial_totals = totals.filter(is_initial_load)
    model = load_or_train(
        spark,
        output_dir,
        rules,
        lambda: customer_features(clean_totals(initial_totals, rules), rules),
    )

    partitions = {
        run_date: OutputTable(spark, output_dir, f"score_history/run_day={run_date}")
        for run_date in run_dates
    }
    for run_date, partition in partitions.items():
        run_rules = replace(rules, cutoff=run_date, as_of=run_date)
        orders = clean_totals(
            merge_raw_date_totals(
                totals.filter(is_initial_load | (col("sent_on") <= run_date))
            ),
            run_rules,
        )
        partition.write(
            model.predict(current_features(orders, run_rules)).select(*HISTORY_COLUMNS),
            refresh=True,
        )
    reader = spark.read.option("basePath", f"{output_dir}/score_history")
    history = reader.parquet(*(partition.location for partition in partitions.values()))
    return history.select(col("run_day").cast("date"), *HISTORY_COLUMNS)
