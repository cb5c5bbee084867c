"""Scalability tests: efficient query plans, data skew handling, and correct results without broadcast joins."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    lit,
    when,
    xxhash64,
)

from tallyworth.catalog import get_jobs
from tallyworth.models import buying, profiles, space
from tallyworth.operators import estimates, joins, loading, quality, ranking
from tallyworth.operators.cleaning import clean_orders, clean_totals
from tallyworth.operators.features import customer_features, scoring_rows
from tallyworth.operators.feed import deduplicate_within_batches
from tallyworth.operators.orders import (
    customer_days,
    drop_guest_lines,
    match_returns,
    totals_by_raw_date,
)
from tallyworth.operators.statistics import mean_ranks
from tallyworth.plans.incremental import ORDER_KEY, DailyOrders
from tallyworth.plans.totals import TotalsJournal
from tallyworth.sources.inputs import (
    INVOICE_DUMP,
    INVOICE_FEED,
    INVOICE_LINES,
    ORDER_DAYS,
)
from tallyworth.sources.scratch import materialize
from tests.support import (
    assert_matches_reference,
    make_line,
    count_shuffled_rows,
    sorted_rows,
    to_pandas,
    write_input,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def spread_out(spark):
    """Return a session with many shuffle partitions, and with AQE coalescing and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 23)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def shape(plan):
    return tuple(
        len(re.findall(rf"^\(\d+\) \w*{node}", plan, re.MULTILINE))
        for node in ("Scan", "Exchange", "Join")
    )


def test_cleaning_and_features_share_one_pruned_scan_and_two_shuffles(
    spark, small_dir, plan_of
):
    plan = plan_of(
        customer_features(clean_orders(INVOICE_LINES.read(spark, small_dir)))
    )
    assert shape(plan) == (1, 2, 0)
    assert (
        "ReadSchema: struct<quantity:bigint,invoicedate:string,unitprice:double,customerid:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(customerid)]" in plan


def test_scoring_rows_pushes_down_date_filter(spark, small_dir, plan_of):
    plan = plan_of(scoring_rows(ORDER_DAYS.read(spark, small_dir)))
    assert shape(plan) == (1, 1, 0) and "LessThanOrEqual(order_date,2011-12-12)" in plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("dropped_orders", 1),
        ("feature_snapshots", 1),
        ("order_sequence", 1),
        ("dump_load_report", 2),
        ("expected_customer_value", 2),
        ("rfm_measures", 2),
        ("cleaning_reconciliation", 3),
    ],
)
def test_reports_scan_once_without_joins_or_python_udfs(
    spark, small_dir, plan_of, name, shuffles
):
    plan = plan_of(get_jobs()[name](spark, small_dir))
    assert shape(plan) == (1, shuffles, 0) and "Python" not in plan


def test_top_customers_applies_window_limit_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        get_jobs()["top_customers_by_country"](spark, small_dir)
    )


def test_skewed_customer_is_preaggregated_by_date(spark):
    row_id = col("id")
    invoice_date = date_format(
        date_from_unix_date((row_id % 100).cast("int")), "MM/dd/yy HH:mm"
    )
    lines_df = spark.range(300_000).select(
        when(row_id % 3 == 0, "marketplace")
        .otherwise((row_id % 7001).cast("string"))
        .alias("customerid"),
        when(row_id % 7 == 0, row_id.cast("string"))
        .otherwise(invoice_date)
        .alias("invoicedate"),
        lit(1.5).alias("unitprice"),
        row_id.alias("quantity"),
    )
    totals_df = totals_by_raw_date(lines_df)
    assert totals_df.where(col("customer_id") == "marketplace").count() == 101
    assert customer_days(totals_df).agg(F.sum("line_count")).first()[0] == 300_000


def test_messages_are_deduplicated_within_batches_without_shuffle(spark, plan_of):
    messages_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS message_id"
    )
    deduplicated_df = deduplicate_within_batches(messages_df)
    message_counts = to_pandas(deduplicated_df).message_id.value_counts()
    assert (
        len(message_counts) == 60_001
        and message_counts.max() < 20
        and "Exchange" not in plan_of(deduplicated_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "feature_statistics",
        "load_invoice_dump",
        "match_returns",
        "merge_feed_into_orders",
        "rfm_segments",
        "value_concentration",
    ],
)
def test_results_match_reference_with_many_partitions_and_no_key_broadcast(
    spread_out, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_matches_reference(get_jobs()[name](spread_out, odd_dir), odd_dir, name)


def is_shuffled(df, table):
    """Return whether the DataFrame's plan shuffles the table's base data before any join filters it."""

    def find_base_scan_paths(node, ancestors):
        if node.nodeName().startswith(
            "Scan parquet"
        ) and table.versions.latest().folders[0] in str(
            node.relation().location().rootPaths()
        ):
            yield ancestors
        for i in range(node.children().size()):
            yield from find_base_scan_paths(
                node.children().apply(i), [node.nodeName(), *ancestors]
            )

    (operators,) = find_base_scan_paths(
        df._jdf.queryExecution().executedPlan().initialPlan(), []
    )
    assert not any("Broadcast" in name for name in operators)
    return (
        next(name for name in operators if name.endswith(("Join", "Exchange")))
        == "Exchange"
    )


def test_feed_merge_does_not_shuffle_stored_orders_or_message_journal(
    spread_out, small_dir, tmp_path
):
    merged_df = get_jobs()["merge_feed_into_orders"](
        spread_out, small_dir, out_dir=tmp_path
    )
    orders = DailyOrders(spread_out, tmp_path)
    assert not is_shuffled(merged_df, orders.table)
    assert not is_shuffled(
        orders.table.read(keys=materialize(merged_df.select(*ORDER_KEY))), orders.table
    )
    assert not is_shuffled(
        orders.journal.unseen(INVOICE_FEED.read(spread_out, small_dir)),
        orders.journal.table,
    )


def test_stored_totals_lookup_avoids_shuffle_and_prunes_buckets(
    spread_out, small_dir, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    journal = TotalsJournal(spread_out, tmp_path)
    lines_df = drop_guest_lines(INVOICE_LINES.read(spread_out, small_dir))
    journal.add(totals_by_raw_date(lines_df), 1)
    journal.add(totals_by_raw_date(lines_df.limit(1)), 2)
    assert not is_shuffled(
        clean_totals(journal.histories(journal.customers(after=0))), journal.table
    )
    assert "SelectedBucketsCount: 1 out of 23" in plan_of(
        journal.histories(journal.customers(after=1))
    )


def test_classify_records_validates_each_record_once(spark, small_dir, plan_of):
    assert (
        plan_of(loading.classify_records(INVOICE_DUMP.read(spark, small_dir))).count(
            "THEN fields"
        )
        == 1
    )


def test_quantile_scan_keeps_full_parallelism(spark, small_dir, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ranking, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    plans.append(
        plan_of(estimates.compute_clip_limits(ORDER_DAYS.read(spark, small_dir)))
    )
    assert "Scan parquet" in plans[0] and not re.search(
        "Coalesce|SinglePartition", "".join(plans)
    )


def test_guest_lines_are_preaggregated_by_country_and_month(spark, small_dir, plan_of):
    pre_agg_plan = plan_of(get_jobs()["country_value_rollup"](spark, small_dir)).split(
        ") HashAggregate"
    )[0]
    assert "upper(trim(country" in pre_agg_plan and "trunc(order_date" in pre_agg_plan


def test_join_keys_are_broadcast_only_within_size_limit(spark, monkeypatch, plan_of):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    key_dfs = [joins.distinct_keys(spark.range(size), "id") for size in (5, 50)]
    small_plan, large_plan = (
        plan_of(spark.range(99).join(keys_df, "id", "left_semi")) for keys_df in key_dfs
    )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan


def test_duplicate_detection_avoids_shuffling_full_rows_of_unique_lines(
    spread_out, tmp_path
):
    lines = [
        make_line(str(i % 2), "01/05/11", 1, 2, invoice=str(i)) for i in range(20_000)
    ]
    write_input(tmp_path, INVOICE_LINES, lines)
    write_input(tmp_path, INVOICE_LINES, lines[:100])
    duplicates_df = get_jobs()["repeated_invoice_lines"](spread_out, tmp_path)
    assert sorted_rows(duplicates_df) == [
        ("0", 50, 50, 100, 20_100),
        ("1", 50, 50, 100, 20_100),
    ]
    assert 100 <= count_shuffled_rows(duplicates_df, "description") <= 220


def test_hash_collisions_are_not_reported_as_duplicates(
    spread_out, odd_dir, monkeypatch
):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: (F.hash(*columns) % 3).cast("long")
    )
    duplicates_df = quality.find_duplicate_lines(
        INVOICE_LINES.read(spread_out, odd_dir)
    )
    assert_matches_reference(duplicates_df, odd_dir, "repeated_invoice_lines")


@pytest.mark.parametrize("block_bits, most_others", [(17, 10), (1, 90_000)])
def test_bloom_filter_keeps_each_matching_row_once_even_when_saturated(
    spark, monkeypatch, block_bits, most_others
):
    monkeypatch.setattr(joins, "_BLOCK_BITS", block_bits)
    df = spark.range(100_000).withColumn("hash", xxhash64("id"))
    result = to_pandas(joins.bloom_prefilter(df, df.where("id < 10000"), "hash"))
    assert list(result.columns) == ["id", "hash"] and sorted(
        result.id[result.id < 10_000]
    ) == list(range(10_000))
    assert (result.id >= 10_000).sum() <= most_others


@pytest.fixture
def crowded(spark, tmp_path):
    """Return a session with low AQE size thresholds and a directory of skewed invoice lines.

    A third of the lines are one customer's returns of a single product.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.files.minPartitionNum", 4)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "100")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    for _ in range(4):
        purchases = [make_line(str(i % 500), "02/05/11", 1, 1) for i in range(10_000)]
        returns = [make_line("marketplace", "01/05/11", -1 - i, 1) for i in range(5000)]
        write_input(tmp_path, INVOICE_LINES, purchases + returns)
    return session, tmp_path


def test_skew_join_splits_hot_key_when_keys_exceed_broadcast_limit(
    crowded, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    returns_df = match_returns(INVOICE_LINES.read(*crowded))
    assert [row.returned_qty for row in returns_df.collect()] == [4 * sum(range(5001))]
    assert "SortMergeJoin(skew=true)" in plan_of(returns_df)


def test_large_month_partition_is_written_by_multiple_tasks(crowded):
    files = get_jobs()["typed_invoice_lines"](*crowded).inputFiles()
    assert sum("order_month=2011-01-01" in path for path in files) > 1


def test_mean_ranks_match_pandas_for_common_and_rare_values(spread_out):
    df = spread_out.range(600).selectExpr(
        "id", "greatest(id % 300, 100) AS crowded", "-id AS even"
    )
    actual = (
        to_pandas(mean_ranks(df, "id", ["crowded", "even"], max_common=10))
        .set_index("id")
        .sort_index()
    )
    assert actual.equals(to_pandas(df).set_index("id").rank())


def test_executor_code_unpickles_without_package_installed():
    helpers = space.Cells, space.nearest, profiles.as_matrix
    helpers += buying.purchase_log_likelihood, buying.spend_log_likelihood
    unpickle_script = "import pickle, sys; sys.modules['tallyworth'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(helpers),
        check=True,
    )
