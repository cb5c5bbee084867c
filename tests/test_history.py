"""Tests for point-in-time correctness of backfilled scores and backtest forecasts."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from tallyworth import Rules
from tallyworth.operators.cleaning import clean_orders
from tallyworth.plans.behaviour import backtest_value_model
from tallyworth.plans.history import backfill_score_history
from tallyworth.sources.inputs import INVOICE_FEED, INVOICE_LINES, ORDER_DAYS
from tests.support import (
    assert_same_rows,
    reference_result,
    make_history,
    make_line,
    rank_correlation,
    sorted_rows,
    to_pandas,
    write_input,
)


def test_backfill_matches_full_rebuild_as_of_run_day(spark, shop_dir):
    scores_df = backfill_score_history(spark, shop_dir)
    day = date(2012, 1, 9)
    feed_df = (
        INVOICE_FEED.read(spark, shop_dir)
        .distinct()
        .where("sent_at < '2012-01-10'")
        .drop("message_id", "sent_at")
    )
    orders_df = clean_orders(
        INVOICE_LINES.read(spark, shop_dir).union(feed_df), Rules(cutoff=day, as_of=day)
    )
    first = F.min("order_date")
    last = F.max("order_date")
    aggs = (
        F.round(F.sum("order_value"), 2),
        count("*"),
        datediff(last, first),
        datediff(lit(day), first),
    )
    expected_df = (
        orders_df.where(col("order_date") <= day).groupBy("customer_id").agg(*aggs)
    )
    assert_same_rows(
        scores_df.where(col("run_day") == day).drop("run_day", "prediction"),
        expected_df,
    )

    runs = to_pandas(scores_df.where("monetary_dnn > 0")).groupby("run_day")
    assert len(runs) == 8 and max(runs.groups) == date(2012, 1, 30)
    for _, run in runs:
        assert rank_correlation(run.prediction, run.monetary_dnn) >= 0.9
        assert 1.1 <= (run.prediction / run.monetary_dnn).median() <= 2.5


def test_rerun_overwrites_only_its_run_day(spark, tmp_path):
    first_day = date(2011, 12, 19)
    second_day = date(2011, 12, 26)
    write_input(
        tmp_path,
        INVOICE_LINES,
        make_history("7", "01/05/11 1@10; 02/05/11 1@20; 11/01/11 1@5"),
    )
    write_input(tmp_path, INVOICE_FEED, [])
    backfill_score_history(
        spark, tmp_path, run_days=[first_day, second_day], out_dir=tmp_path
    )

    timestamps = (
        datetime(2011, 12, 14),
        datetime(2011, 12, 26, 23, 59, 59),
        datetime(2011, 12, 27),
    )
    messages = [
        (i, ts.replace(tzinfo=UTC), *make_line("7", "12/01/11", 1, 100 * 2**i))
        for i, ts in enumerate(timestamps)
    ]
    write_input(tmp_path, INVOICE_FEED, messages * 2)
    backfill_score_history(spark, tmp_path, run_days=[second_day], out_dir=tmp_path)
    history_df = spark.read.parquet(f"{tmp_path}/score_history").select(
        "run_day", "monetary_dnn"
    )
    assert sorted_rows(history_df) == [(first_day, 35), (second_day, 335)]


def test_backtest_ranks_customers_and_beats_run_rate_baseline(
    spark, large_dir, tmp_path
):
    result = to_pandas(backtest_value_model(spark, large_dir, out_dir=tmp_path))
    assert rank_correlation(result.prediction, result.actual) >= 0.4
    assert (result.prediction - result.actual).abs().mean() < (
        result.baseline - result.actual
    ).abs().mean()

    errors = to_pandas(
        spark.read.parquet(f"{tmp_path}/backtest_errors")
        .where("method = 'baseline'")
        .sort("cutoff")
    )
    expected = (
        reference_result(large_dir, "run_rate_backtest")
        .query("method == 'run_rate'")
        .sort_values("cutoff")
    )
    for column in ("customers", "mae", "rmse"):
        assert list(errors[column]) == pytest.approx(list(expected[column]))


def test_orders_after_cutoff_do_not_leak_into_forecasts(spark, small_dir, tmp_path):
    ORDER_DAYS.read(spark, small_dir).where("order_date <= '2011-08-08'").write.parquet(
        ORDER_DAYS.path(tmp_path)
    )
    full_df, truncated_df = (
        backtest_value_model(spark, path, quarters=1).drop("actual")
        for path in (small_dir, tmp_path)
    )
    assert sorted_rows(full_df) == sorted_rows(truncated_df)
