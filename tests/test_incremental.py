"""Check that incremental feed processing matches a full rebuild across batches, reruns and interruptions."""

from datetime import date

import pytest

from tallyworth import Rules
from tallyworth.errors import RulesChangedError, SourceChangedError
from tallyworth.operators import joins
from tallyworth.operators.cleaning import clean_orders
from tallyworth.operators.features import customer_features
from tallyworth.operators.orders import totals_by_raw_date
from tallyworth.plans.incremental import (
    DailyOrders,
    TrainingTable,
    merge_feed_into_orders,
    refresh_features_from_feed,
)
from tallyworth.plans.totals import TotalsJournal
from tallyworth.sources import table as table_module
from tallyworth.sources.inputs import INVOICE_FEED, INVOICE_LINES
from tests.odd_shop import edge_case_rows
from tests.support import (
    assert_matches_reference,
    make_df,
    make_history,
    sorted_rows,
    stopped_before_publishing,
    write_input,
)

FEED = edge_case_rows(INVOICE_FEED)


@pytest.fixture
def half_fed(tmp_path):
    write_input(tmp_path, INVOICE_LINES, edge_case_rows(INVOICE_LINES))
    write_input(tmp_path, INVOICE_FEED, FEED[::2])
    return str(tmp_path)


def rebuilt_features(spark, data_dir):
    feed_df = (
        INVOICE_FEED.read(spark, data_dir).distinct().drop("message_id", "sent_at")
    )
    return sorted_rows(
        customer_features(
            clean_orders(INVOICE_LINES.read(spark, data_dir).unionByName(feed_df))
        )
    )


def test_merge_recovers_from_interruptions_and_is_idempotent(spark, half_fed):
    daily_orders = DailyOrders(spark, half_fed)
    initial_rows = sorted_rows(
        merge_feed_into_orders(spark, half_fed, out_dir=half_fed)
    )
    write_input(half_fed, INVOICE_FEED, FEED[1::2])
    for table_name in ("feed_messages", "merged_orders"):
        with stopped_before_publishing(table_name):
            merge_feed_into_orders(spark, half_fed, out_dir=half_fed)
        assert sorted_rows(daily_orders.read()) == initial_rows

    merge_feed_into_orders(spark, half_fed, out_dir=half_fed)
    version = daily_orders.table.versions.latest()
    merged_df = merge_feed_into_orders(spark, half_fed, out_dir=half_fed)
    assert daily_orders.table.versions.latest() == version
    assert_matches_reference(merged_df, half_fed, "merge_feed_into_orders")


def test_feature_refresh_recovers_from_interruptions_and_is_idempotent(spark, half_fed):
    features_table = TrainingTable(spark, half_fed).table
    refresh_features_from_feed(spark, half_fed, out_dir=half_fed)
    initial_rows = rebuilt_features(spark, half_fed)
    write_input(half_fed, INVOICE_FEED, FEED[1::2])
    with stopped_before_publishing("live_features"):
        refresh_features_from_feed(spark, half_fed, out_dir=half_fed)
    assert sorted_rows(features_table.read()) == initial_rows

    assert not refresh_features_from_feed(spark, half_fed, out_dir=half_fed).isEmpty()
    assert refresh_features_from_feed(spark, half_fed, out_dir=half_fed).isEmpty()
    assert sorted_rows(features_table.read()) == rebuilt_features(spark, half_fed)


def test_training_table_refreshes_without_broadcast(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(table_module, "MAX_LISTED_KEYS", 0)
    changes_df = refresh_features_from_feed(spark, odd_dir, out_dir=tmp_path)
    assert {row.change for row in changes_df.collect()} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert_matches_reference(changes_df, odd_dir, "refresh_features_from_feed")
    with pytest.raises(RulesChangedError):
        refresh_features_from_feed(
            spark, odd_dir, out_dir=tmp_path, rules=Rules(cutoff=date(2011, 1, 1))
        )


@pytest.mark.parametrize("job", [merge_feed_into_orders, refresh_features_from_feed])
def test_incremental_job_fails_when_source_changes(spark, half_fed, job):
    job(spark, half_fed, out_dir=half_fed)
    write_input(half_fed, INVOICE_LINES, make_history("new", "01/05/11 1@10"))
    with pytest.raises(SourceChangedError):
        job(spark, half_fed, out_dir=half_fed)


def test_compaction_aggregates_totals(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 2)
    journal = TotalsJournal(spark, tmp_path)
    for entry_id, customer in enumerate("787", start=1):
        journal.add(
            totals_by_raw_date(
                make_df(spark, make_history(customer, f"01/05/11 {entry_id}@10"))
            ),
            entry_id,
        )
    assert sorted_rows(journal.read()) == [
        ("7", "01/05/11", 40, 4, 2),
        ("8", "01/05/11", 20, 2, 1),
    ]
    assert sorted_rows(journal.customers(after=2)) == [("7",)]
