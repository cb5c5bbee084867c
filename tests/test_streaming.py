"""Tests that final streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import os
import random

import pytest

from tallyworth import Rules
from tallyworth.catalog import get_jobs
from tallyworth.errors import JobError, RulesChangedError
from tallyworth.models.value import ValueModel
from tallyworth.operators.cleaning import clean_orders
from tallyworth.plans.training import model_location
from tallyworth.sources import inputs
from tallyworth.sources.inputs import (
    INVOICE_DUMP,
    INVOICE_FEED,
    INVOICE_LINES,
    ORDER_DAYS,
    SCORING_REQUESTS,
)
from tallyworth.sources.table import Table
from tallyworth.streaming.jobs import (
    stream_activity_spells,
    stream_clean_orders,
    stream_load_dump,
    stream_score_requests,
)
from tallyworth.streaming.sinks import STATE_SETTINGS
from tests.odd_shop import edge_case_rows
from tests.support import (
    assert_matches_reference,
    make_history,
    sorted_rows,
    stopped_after_publishing,
    stopped_before_publishing,
    to_pandas,
    write_input,
)


def split_into_three_batches(source):
    rows = edge_case_rows(source)
    random.Random(0).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize(
    "name, source, table",
    [
        ("stream_daily_orders", INVOICE_FEED, "live_orders"),
        ("stream_feed_lateness", INVOICE_FEED, "live_lateness"),
        ("stream_customer_measures", ORDER_DAYS, "live_measures"),
        ("stream_clean_orders", INVOICE_LINES, "live_cleaned"),
        ("stream_activity_spells", INVOICE_LINES, "live_spells/totals"),
    ],
)
def test_stream_recovers_after_interruptions(spark, tmp_path, name, source, table):
    job, (first_batch, second_batch, third_batch) = get_jobs()[
        name
    ], split_into_three_batches(source)
    write_input(tmp_path, source, first_batch)
    job(spark, tmp_path, out_dir=tmp_path)
    write_input(tmp_path, source, second_batch)
    for inject_failure in (stopped_before_publishing, stopped_after_publishing):
        with inject_failure(table):
            job(spark, tmp_path, out_dir=tmp_path)
    write_input(tmp_path, source, third_batch)
    assert_matches_reference(job(spark, tmp_path, out_dir=tmp_path), tmp_path, name)
    assert all(spark.conf.get(setting, None) is None for setting in STATE_SETTINGS)


def test_each_record_is_loaded_or_quarantined_once(spark, tmp_path):
    for batch in split_into_three_batches(INVOICE_DUMP):
        write_input(tmp_path, INVOICE_DUMP, batch)
        loaded_df = stream_load_dump(spark, tmp_path, out_dir=tmp_path)
    assert_matches_reference(loaded_df, tmp_path, "stream_load_dump")
    invalid_df = spark.read.parquet(f"{tmp_path}/live_lines").where(
        "fate = 'quarantined'"
    )
    assert_matches_reference(
        invalid_df.select(*INVOICE_DUMP.schema.names, "reason"),
        tmp_path,
        "quarantine_dump_records",
    )


def test_cleaning_stream_reads_loading_stream_output(spark, odd_dir, tmp_path):
    loaded_df = stream_load_dump(spark, odd_dir, out_dir=tmp_path)
    cleaned_rows = sorted_rows(stream_clean_orders(spark, tmp_path, out_dir=tmp_path))
    assert cleaned_rows and cleaned_rows == sorted_rows(clean_orders(loaded_df))


def test_backlog_is_processed_in_multiple_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "BATCH_BYTES", 1)
    for batch in split_into_three_batches(INVOICE_LINES):
        write_input(tmp_path, INVOICE_LINES, batch)
    assert_matches_reference(
        stream_clean_orders(spark, tmp_path, out_dir=tmp_path), tmp_path, "clean_orders"
    )
    assert Table(spark, tmp_path / "live_cleaned").progress() == 3


def test_backfilled_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    write_input(tmp_path, INVOICE_DUMP, [(1, "new.csv", ",,,,,,,")])
    stream_load_dump(spark, tmp_path, out_dir=tmp_path)
    os.utime(
        write_input(tmp_path, INVOICE_DUMP, [(2, "old.csv", ",,,,,,,")]), (1e9, 1e9)
    )
    assert stream_load_dump(spark, tmp_path, out_dir=tmp_path).count() == 2


def test_missing_source_directory_raises_job_error(spark, tmp_path):
    with pytest.raises(JobError, match="there is no table"):
        stream_clean_orders(spark, tmp_path)


def test_late_lines_update_customer_eligibility(spark, tmp_path):
    for history, expected_count in [
        ("01/05/11 1@10; 11/01/11 1@1", 0),
        ("02/05/11 1@10", 3),
        ("02/05/11 -1@10", 0),
    ]:
        write_input(tmp_path, INVOICE_LINES, make_history("7", history))
        assert (
            stream_clean_orders(spark, tmp_path, out_dir=tmp_path).count()
            == expected_count
        )
    with pytest.raises(RulesChangedError):
        stream_clean_orders(
            spark, tmp_path, out_dir=tmp_path, rules=Rules(active_days=10)
        )


def test_late_line_merges_two_activity_sessions(spark, tmp_path):
    for history, expected_count in [
        ("01/01/11 1@1; 06/30/11 1@1", 2),
        ("04/01/11 1@1", 1),
    ]:
        write_input(tmp_path, INVOICE_LINES, make_history("7", history))
        assert (
            stream_activity_spells(spark, tmp_path, out_dir=tmp_path).count()
            == expected_count
        )


def test_keeps_prediction_from_latest_valid_request_per_customer(spark, tmp_path):
    write_input(tmp_path, ORDER_DAYS, edge_case_rows(ORDER_DAYS))
    first_batch, second_batch, third_batch = split_into_three_batches(SCORING_REQUESTS)
    write_input(tmp_path, SCORING_REQUESTS, first_batch)
    with stopped_before_publishing("live_predictions"):
        stream_score_requests(spark, tmp_path, out_dir=tmp_path)
    write_input(tmp_path, SCORING_REQUESTS, second_batch + third_batch)
    actual = (
        to_pandas(stream_score_requests(spark, tmp_path, out_dir=tmp_path))
        .set_index("customer_id")
        .sort_index()
    )

    model = ValueModel.load(spark, model_location(tmp_path))
    predictions = to_pandas(
        model.score(SCORING_REQUESTS.read(spark, tmp_path))
    ).sort_values("request_id")
    valid_predictions = predictions.dropna()
    expected = valid_predictions.groupby("customer_id").agg(
        request_id=("request_id", "last"),
        request_count=("request_id", "size"),
        prediction=("prediction", "last"),
    )
    assert actual.equals(expected)
    rejected_requests = to_pandas(spark.read.parquet(f"{tmp_path}/unusable_requests"))
    assert sorted(
        [*rejected_requests.request_id, *valid_predictions.request_id]
    ) == list(predictions.request_id)
