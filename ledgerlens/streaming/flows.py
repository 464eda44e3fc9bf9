"""Streaming versions of the transaction KPIs.

Raw transaction files land in a folder in any split and order. Each job reads
them with Structured Streaming, counts an exact re-delivery (a row equal to
an earlier one in every column, nulls equal) once, and keeps its figures in a
stored table that is updated per micro-batch:

* the streaming checkpoint holds offsets and state, so a restart neither
  loses nor double-counts rows;
* aggregations run in update mode: each micro-batch emits only the groups it
  changed, with their full running totals, and those rows are upserted into
  a :class:`~ledgerlens.streaming.store.KeyedTable` under the micro-batch id,
  which makes a replayed batch idempotent.

Nothing is dropped for lateness: back-dated rows still count in their own
month, so the aggregations keep state for every group (months, channels,
customers, accounts) without a watermark. De-duplication remembers every
distinct row, by its id and a hash of its other values. That state outgrows any
heap, so streams keep it in RocksDB on the executors' disks, with a bounded
cache, unless the session names another
``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import REPORTING_DAY
from ledgerlens.functions import half_up_ratio, inflow_amount, outflow_amount, signed_amount, trim_spaces
from ledgerlens.schemas import TRANSACTIONS_SCHEMA
from ledgerlens.streaming.store import KeyedTable, cast_to

MONTHLY_FLOWS_SCHEMA = T.StructType([
    T.StructField("Transaction_Month", T.DateType()),
    T.StructField("Total_Inflows", T.DecimalType(22, 2)),
    T.StructField("Total_Outflows", T.DecimalType(22, 2)),
])
CHANNEL_FRAUD_SCHEMA = T.StructType([
    T.StructField("Channel", T.StringType()),
    T.StructField("Transactions_Count", T.LongType()),
    T.StructField("Fraud_Count", T.LongType()),
    T.StructField("Fraud_Rate_Pct", T.DecimalType(10, 2)),
])
CUSTOMER_TOTALS_SCHEMA = T.StructType([
    T.StructField("Customer_ID", T.LongType()),
    T.StructField("Transactions_Count", T.LongType()),
    T.StructField("Total_Inflows", T.DecimalType(22, 2)),
    T.StructField("Total_Outflows", T.DecimalType(22, 2)),
    T.StructField("Last_Transaction_Date", T.DateType()),
])
ACCOUNT_BALANCES_SCHEMA = T.StructType([
    T.StructField("Account_ID", T.LongType()),
    T.StructField("Transactions_Count", T.LongType()),
    T.StructField("Balance_Change", T.DecimalType(22, 2)),
    T.StructField("First_Transaction_Date", T.DateType()),
    T.StructField("Last_Transaction_Date", T.DateType()),
])
FUTURE_ALERT_COLUMNS = ["Transaction_ID", "Account_ID", "Transaction_Date", "Amount"]

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: State on disk; all stores of an executor share one cache.
STATE_CONF = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, keeps its checkpoint and stores its table.

    All three must be on storage shared by the cluster.
    """

    source: str
    checkpoint: str
    table: str


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in the block keep their state on disk; the session's settings are as before afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    if before[STATE_PROVIDER]:
        yield
        return
    try:
        for key, value in STATE_CONF.items():
            if before[key] is None:
                spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)


def without_redeliveries(rows: DataFrame) -> DataFrame:
    """``rows`` of transactions without those equal to an earlier one in every column, nulls equal.

    Rows with one id are told apart by a 64-bit hash of their other values, so that a row takes a few bytes of
    state whatever its texts. The hash passes over nulls, so it also covers which values are null.
    """
    others = [c for c in TRANSACTIONS_SCHEMA.names if c != "Transaction_ID"]
    nulls = reduce(Column.__add__, [F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(others)])
    return (rows.withColumn("_content", F.xxhash64(nulls, *others))
            .dropDuplicates(["Transaction_ID", "_content"]).drop("_content"))


def read_transaction_stream(spark: SparkSession, source: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw transaction files as a stream, with exact re-deliveries removed."""
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return without_redeliveries(reader.parquet(source))


def _month(col: str = "Transaction_Date"):
    return F.trunc(F.col(col), "month")


def _abs_amount():
    return F.abs(F.col("Amount"))


def _start_upsert(aggregated: DataFrame, paths: StreamPaths, table: KeyedTable,
                  finish: Callable[[DataFrame], DataFrame], available_now: bool) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(cast_to(finish(batch), table.schema), batch_id)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_on_disk(aggregated.sparkSession):
        return writer.start()


def _run(query: StreamingQuery, table: KeyedTable) -> DataFrame:
    query.awaitTermination()
    return table.read()


# ------------------------------------------------------------------ monthly flows

def monthly_flows_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    return KeyedTable(spark, paths.table, ["Transaction_Month"], MONTHLY_FLOWS_SCHEMA, buckets=1)


def start_monthly_flows(spark: SparkSession, paths: StreamPaths, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep monthly inflow and outflow totals current as transactions arrive."""
    rows = read_transaction_stream(spark, paths.source, max_files_per_trigger)
    aggregated = rows.groupBy(_month().alias("Transaction_Month")).agg(
        F.sum(inflow_amount("Direction", _abs_amount())).alias("Total_Inflows"),
        F.sum(outflow_amount("Direction", _abs_amount())).alias("Total_Outflows"),
    )
    return _start_upsert(aggregated, paths, monthly_flows_table(spark, paths), lambda b: b, available_now)


def stream_monthly_flows(spark: SparkSession, paths: StreamPaths,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived and return the stored monthly totals."""
    return _run(start_monthly_flows(spark, paths, True, max_files_per_trigger),
                monthly_flows_table(spark, paths))


# --------------------------------------------------------------- fraud by channel

def channel_fraud_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    return KeyedTable(spark, paths.table, ["Channel"], CHANNEL_FRAUD_SCHEMA, buckets=1)


def _with_fraud_rate(batch: DataFrame) -> DataFrame:
    return batch.withColumn(
        "Fraud_Rate_Pct",
        half_up_ratio(F.col("Fraud_Count") * F.lit(100), F.col("Transactions_Count"), 2, 10))


def start_fraud_rate_by_channel(spark: SparkSession, paths: StreamPaths, available_now: bool = True,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-channel transaction and fraud counts current as transactions arrive."""
    rows = read_transaction_stream(spark, paths.source, max_files_per_trigger)
    aggregated = rows.groupBy(trim_spaces("Channel").alias("Channel")).agg(
        F.count(F.lit(1)).alias("Transactions_Count"),
        F.count_if(F.coalesce(F.col("Is_Fraud_Flag"), F.lit(False))).alias("Fraud_Count"),
    )
    return _start_upsert(aggregated, paths, channel_fraud_table(spark, paths), _with_fraud_rate, available_now)


def stream_fraud_rate_by_channel(spark: SparkSession, paths: StreamPaths,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(start_fraud_rate_by_channel(spark, paths, True, max_files_per_trigger),
                channel_fraud_table(spark, paths))


# ---------------------------------------------------------------- customer totals

def customer_totals_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    return KeyedTable(spark, paths.table, ["Customer_ID"], CUSTOMER_TOTALS_SCHEMA)


def start_customer_totals(spark: SparkSession, paths: StreamPaths, accounts: DataFrame,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert per-customer totals; rows reach customers through the loaded accounts.

    ``accounts`` is the loaded accounts table (a static DataFrame). Rows whose
    account is unknown or has no owner are left out.
    """
    owners = accounts.select("Account_ID", "Customer_ID").where(F.col("Customer_ID").isNotNull())
    rows = read_transaction_stream(spark, paths.source, max_files_per_trigger)
    aggregated = rows.join(owners, "Account_ID").groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("Transactions_Count"),
        F.sum(inflow_amount("Direction", _abs_amount())).alias("Total_Inflows"),
        F.sum(outflow_amount("Direction", _abs_amount())).alias("Total_Outflows"),
        F.max("Transaction_Date").alias("Last_Transaction_Date"),
    )
    return _start_upsert(aggregated, paths, customer_totals_table(spark, paths), lambda b: b, available_now)


def stream_customer_totals(spark: SparkSession, paths: StreamPaths, accounts: DataFrame,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(start_customer_totals(spark, paths, accounts, True, max_files_per_trigger),
                customer_totals_table(spark, paths))


# --------------------------------------------------------------- account balances

def account_balances_table(spark: SparkSession, paths: StreamPaths) -> KeyedTable:
    return KeyedTable(spark, paths.table, ["Account_ID"], ACCOUNT_BALANCES_SCHEMA)


def start_account_balances(spark: SparkSession, paths: StreamPaths, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert each account's summed signed amount and first and last dates."""
    rows = read_transaction_stream(spark, paths.source, max_files_per_trigger)
    aggregated = rows.groupBy("Account_ID").agg(
        F.count(F.lit(1)).alias("Transactions_Count"),
        F.sum(signed_amount("Direction", F.col("Amount"))).alias("Balance_Change"),
        F.min("Transaction_Date").alias("First_Transaction_Date"),
        F.max("Transaction_Date").alias("Last_Transaction_Date"),
    )
    return _start_upsert(aggregated, paths, account_balances_table(spark, paths), lambda b: b, available_now)


def stream_account_balances(spark: SparkSession, paths: StreamPaths,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(start_account_balances(spark, paths, True, max_files_per_trigger),
                account_balances_table(spark, paths))


# ------------------------------------------------------------ future-dated alerts

def start_future_transaction_alerts(spark: SparkSession, paths: StreamPaths, as_of: date = REPORTING_DAY,
                                    available_now: bool = True,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one alert per distinct raw row dated after ``as_of``.

    Rows are filtered before de-duplication, so the state holds only
    future-dated rows. The file sink's commit log writes each alert exactly
    once, also across restarts.
    """
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = (
        reader.parquet(paths.source)
        .where(F.col("Transaction_Date") > F.lit(as_of))
        .dropDuplicates()
        .select(*FUTURE_ALERT_COLUMNS)
    )
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("path", paths.table).option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_future_transactions(spark: SparkSession, paths: StreamPaths, as_of: date = REPORTING_DAY,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    start_future_transaction_alerts(spark, paths, as_of, True, max_files_per_trigger).awaitTermination()
    return spark.read.parquet(paths.table).select(*FUTURE_ALERT_COLUMNS)
