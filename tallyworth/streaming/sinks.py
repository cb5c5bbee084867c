"""Three fault-tolerant streaming sinks, each safe to restart after an interruption at any point."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyworth.operators.orders import drop_guest_lines, totals_by_raw_date
from tallyworth.plans.totals import TotalsJournal
from tallyworth.sources.table import Table

# State never expires, so keep it off-heap in RocksDB. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents jobs in other threads from mistaking the temporary settings for explicit session config.
_QUERY_START_LOCK = Lock()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. Queries copy the session config at startup and only need them then.

    Each shuffle partition gets a permanent state store. Spark's default of 200 is far too many for local mode.
    """
    settings = dict(STATE_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all currently available input is processed."""
    queries = []
    try:
        with _QUERY_START_LOCK, _state_settings(spark):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _checkpointed_writer(df: DataFrame, output_path: str) -> DataStreamWriter:
    """Return a writer that checkpoints under the output path, so data and checkpoint are moved or deleted together."""
    return df.writeStream.option("checkpointLocation", f"{output_path}/_progress")


def _empty_batch(stream_df: DataFrame) -> DataFrame:
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)


def parquet_append_writer(df: DataFrame, output_path: str) -> DataStreamWriter:
    """Return a writer that appends a stream to a Parquet directory using Spark's exactly-once file sink."""
    return (
        _checkpointed_writer(df, output_path)
        .format("parquet")
        .option("path", output_path)
    )


def upsert_aggregate(
    aggregate_df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    beside: Sequence[DataStreamWriter] = (),
) -> DataFrame:
    """Upsert the groups updated by each micro-batch. Replaying a batch is idempotent."""
    table.require_same_rules()
    writer = _checkpointed_writer(aggregate_df, table.location).outputMode("update")
    run_available_now(
        table.spark,
        writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df, key_columns)),
        *beside,
    )
    return table.read() if table.exists() else _empty_batch(aggregate_df)


def maintain_customer_table(
    lines_df: DataFrame, table: Table, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Incrementally maintain a table derived from each customer's full ``totals_by_raw_date`` history.

    A late-arriving line can retract rows, which a streaming aggregation cannot express. Instead, each micro-batch
    appends its totals to a journal, and only the affected customers' rows are recomputed from that journal.
    """
    table.require_same_rules()
    journal = TotalsJournal(table.spark, f"{table.location}/totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.add(totals_by_raw_date(batch_df), batch_id + 1)
        applied_version = table.progress()
        latest_version = journal.last()
        if applied_version == 0 and latest_version == 1:
            table.create(transform(journal.histories()), progress=latest_version)
        elif applied_version < latest_version:
            affected_df = journal.customers(after=applied_version)
            table.upsert(
                transform(journal.histories(affected_df)),
                ["customer_id"],
                delete=affected_df,
                progress=latest_version,
            )

    input_df = drop_guest_lines(lines_df).select(
        "customerid", "invoicedate", "unitprice", "quantity"
    )
    run_available_now(
        table.spark,
        _checkpointed_writer(input_df, table.location).foreachBatch(process_batch),
    )
    return (
        table.read()
        if table.exists()
        else transform(totals_by_raw_date(_empty_batch(input_df)))
    )
