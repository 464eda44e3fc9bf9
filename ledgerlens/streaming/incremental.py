"""Incremental loading of transactions and refresh of affected customer profiles.

New raw transaction files arrive in a landing folder; a Structured Streaming
query picks them up (one or more files per micro-batch, restartable from its
checkpoint) and merges each micro-batch into stored tables:

* ``transactions``: the loaded rows, one per key, raw values. A key whose rows
  start to disagree in a later batch is removed;
* ``key_stats``: for each Transaction_ID that came more than once or was refused,
  the mergeable key aggregates of every raw row seen so far (copies, too-long
  flag, smallest and largest row). They decide exactly as a full reload would
  whether a key's rows all agree, whatever split and order the rows arrive in.
  Any other key has one raw row, which is its loaded row;
* ``quarantine``: refused keys with their reason and copy count.

Nearly all rows of a batch have a new key, fitting texts and a parent. Comparing
keys alone finds the others, so most rows are moved just once, to their bucket.

Each micro-batch reads and rewrites only the hash buckets that hold its keys. Replaying a micro-batch id
rewrites the same versions, and re-delivered identical rows change nothing but
copy counts. The profile refresh then recomputes only customers owning an
account whose transactions changed, and upserts them into the stored profile.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import REPORTING_DAY
from ledgerlens.operators import cleaning, marts
from ledgerlens.schemas import SPECS, TRANSACTIONS, TRANSACTIONS_SCHEMA
from ledgerlens.sources.loading import (
    CONFLICTING_KEY,
    MISSING_PARENT,
    TOO_LONG,
    BankTables,
    flag_too_long,
    key_aggregates,
    key_verdict,
    merge_key_aggregates,
    missing_parents,
    set_apart,
)
from ledgerlens.sources.storage import known_keys
from ledgerlens.streaming.store import BUCKETS, KeyedTable, cast_to

SPEC = SPECS[TRANSACTIONS]
KEY = SPEC.key

QUARANTINE_SCHEMA = T.StructType([
    T.StructField(KEY, T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("copies", T.LongType()),
])


def _stats_schema() -> T.StructType:
    row = T.StructType([f for f in TRANSACTIONS_SCHEMA.fields if f.name != KEY])
    return T.StructType([
        T.StructField(KEY, T.LongType()), T.StructField("_copies", T.LongType()),
        T.StructField("_too_long", T.BooleanType()),
        T.StructField("_lo", row), T.StructField("_hi", row),
    ])


PROFILE_SCHEMA = T.StructType([
    T.StructField("Customer_ID", T.LongType()),
    T.StructField("First_Name", T.StringType()),
    T.StructField("Last_Name", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("City_Clean", T.StringType()),
    T.StructField("Customer_Segment", T.StringType()),
    T.StructField("Customer_Status", T.StringType()),
    T.StructField("Age", T.IntegerType()),
    T.StructField("Age_Group", T.StringType()),
    T.StructField("Tenure_Months", T.IntegerType()),
    T.StructField("Transactions_Count", T.LongType()),
    T.StructField("Total_Inflows", T.DecimalType(22, 2)),
    T.StructField("Total_Outflows", T.DecimalType(22, 2)),
    T.StructField("Avg_Transaction_Amount", T.DecimalType(16, 6)),
    T.StructField("Last_Transaction_Date", T.DateType()),
    T.StructField("Days_Since_Last_Transaction", T.IntegerType()),
    T.StructField("Loans_Count", T.LongType()),
    T.StructField("Total_Loan_Amount", T.DecimalType(24, 2)),
    T.StructField("Avg_Interest_Rate", T.DecimalType(16, 6)),
    T.StructField("Churn_Risk", T.StringType()),
])


@dataclass(frozen=True)
class IncrementalPaths:
    """Landing folder, streaming checkpoint and the folder of the stored tables."""

    source: str
    checkpoint: str
    tables: str


class TransactionLoad:
    """Merges raw transaction batches into the stored loaded transactions."""

    def __init__(self, spark: SparkSession, tables_dir: str, accounts: DataFrame, buckets: int = BUCKETS):
        self.spark = spark
        self.stats = KeyedTable(spark, f"{tables_dir}/key_stats", [KEY], _stats_schema(), buckets)
        self.loaded = KeyedTable(spark, f"{tables_dir}/transactions", [KEY], TRANSACTIONS_SCHEMA, buckets)
        self.quarantine = KeyedTable(spark, f"{tables_dir}/quarantine", [KEY], QUARANTINE_SCHEMA, buckets)
        self.account_keys = accounts.select("Account_ID")

    def _repeated_keys(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The keys of ``batch`` that it holds more than once, or that an earlier batch brought."""
        earlier = self.loaded.near(batch, before=batch_id).select(KEY).unionByName(
            self.stats.near(batch, before=batch_id).select(KEY))
        keys = batch.select(KEY, F.lit(True).alias("_new")).unionByName(earlier.withColumn("_new", F.lit(False)))
        return (keys.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("_repeated"))
                .agg(F.count(F.lit(1)).alias("_n"), F.max("_new").alias("_new"))
                .where("_n > 1 and _new").select("_repeated"))

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge one batch; returns the ids of the accounts whose transactions may have changed."""
        missing = known_keys(missing_parents(batch, SPEC, self.account_keys))
        plain, doubtful = set_apart(batch, SPEC, known_keys(self._repeated_keys(batch, batch_id)), missing)

        incoming = key_aggregates(flag_too_long(doubtful, SPEC), SPEC).cache()
        keys = known_keys(incoming.select(KEY))
        compared = self.stats.matching(keys, before=batch_id)
        old_rows = self.loaded.matching(keys, before=batch_id)
        single = old_rows.join(compared.select(KEY), old_rows[KEY].eqNullSafe(compared[KEY]), "left_anti")
        earlier = compared.unionByName(key_aggregates(flag_too_long(single, SPEC), SPEC))
        merged = merge_key_aggregates(earlier.unionByName(incoming), SPEC).cache()
        self.stats.upsert(cast_to(merged, self.stats.schema), batch_id)

        linked = key_verdict(merged, SPEC).join(missing, F.col("Account_ID") == F.col("_missing"), "left")
        accepted = ~F.col("_conflict") & ~F.col("_too_long") & F.col("_missing").isNull()
        reason = (F.when(F.col("_conflict"), F.lit(CONFLICTING_KEY))
                  .when(F.col("_too_long"), F.lit(TOO_LONG))
                  .otherwise(F.lit(MISSING_PARENT)))
        decided = linked.select(*SPEC.columns, "_copies", accepted.alias("_accepted"), reason.alias("reason")).cache()
        accepted_rows = decided.where(F.col("_accepted")).select(*SPEC.columns)
        refused = decided.where(~F.col("_accepted"))

        self.loaded.upsert(accepted_rows, batch_id, deleted_keys=refused.select(KEY), added=plain)
        self.quarantine.upsert(
            refused.select(KEY, "reason", F.col("_copies").alias("copies")), batch_id,
            deleted_keys=accepted_rows.select(KEY))
        for used in (incoming, merged, decided):
            used.unpersist()
        touched = [rows.select("Account_ID") for rows in (plain, doubtful, old_rows)]
        return reduce(DataFrame.unionByName, touched).where(F.col("Account_ID").isNotNull()).distinct()


def _raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_transaction_load(spark: SparkSession, paths: IncrementalPaths, loaded: BankTables,
                           available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start merging arriving transaction files into the stored loaded table."""
    load = TransactionLoad(spark, paths.tables, loaded.accounts)

    def merge(batch: DataFrame, batch_id: int) -> None:
        load.apply(batch, batch_id)

    writer = (_raw_stream(spark, paths.source, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_transaction_load(spark: SparkSession, paths: IncrementalPaths, loaded: BankTables,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every arrived file and return the stored loaded transactions."""
    start_transaction_load(spark, paths, loaded, True, max_files_per_trigger).awaitTermination()
    return TransactionLoad(spark, paths.tables, loaded.accounts).loaded.read()


class ProfileRefresh:
    """Keeps the stored customer profile equal to a rebuild over the loaded tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, loaded: BankTables, as_of: date):
        self.spark = spark
        self.as_of = as_of
        self.profile = KeyedTable(spark, f"{tables_dir}/customer_360", ["Customer_ID"], PROFILE_SCHEMA)
        self.customers = cleaning.clean_customers(loaded.customers, as_of)
        self.accounts = cleaning.clean_accounts(loaded.accounts, as_of)
        self.loans = cleaning.clean_loans(loaded.loans, as_of)

    def _profiles(self, customers: DataFrame, transactions: DataFrame) -> DataFrame:
        return marts.customer_360(customers, self.accounts, cleaning.clean_transactions(transactions),
                                  self.loans, self.as_of)

    def initialise(self) -> None:
        """Store every customer's profile without transactions, unless a profile exists."""
        if self.profile.committed_versions():
            return
        empty = self.spark.createDataFrame([], TRANSACTIONS_SCHEMA)
        self.profile.replace(cast_to(self._profiles(self.customers, empty), PROFILE_SCHEMA), 0)

    def refresh(self, changed_accounts: DataFrame, transactions: DataFrame, batch_id: int) -> None:
        """Recompute the customers owning a changed account; ``transactions`` is the loaded table."""
        owners = (self.accounts.join(changed_accounts, "Account_ID", "left_semi")
                  .select("Customer_ID").where(F.col("Customer_ID").isNotNull()).distinct().cache())
        their_accounts = known_keys(self.accounts.join(owners, "Customer_ID", "left_semi").select("Account_ID"))
        their_transactions = transactions.join(their_accounts, "Account_ID", "left_semi")
        affected = self.customers.join(owners, "Customer_ID", "left_semi")
        rows = cast_to(self._profiles(affected, their_transactions), PROFILE_SCHEMA)
        self.profile.upsert(rows, batch_id + 1)
        owners.unpersist()


def start_customer_360_refresh(spark: SparkSession, paths: IncrementalPaths, loaded: BankTables,
                               as_of: date = REPORTING_DAY, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge arriving transactions and refresh the profiles of the customers they touch."""
    load = TransactionLoad(spark, paths.tables, loaded.accounts)
    refresh = ProfileRefresh(spark, paths.tables, loaded, as_of)
    refresh.initialise()

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = load.apply(batch, batch_id)
        refresh.refresh(changed, load.loaded.read(), batch_id)

    writer = (_raw_stream(spark, paths.source, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_customer_360(spark: SparkSession, paths: IncrementalPaths, loaded: BankTables,
                             as_of: date = REPORTING_DAY, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every arrived file, refresh affected profiles, return the stored profile."""
    start_customer_360_refresh(spark, paths, loaded, as_of, True, max_files_per_trigger).awaitTermination()
    return ProfileRefresh(spark, paths.tables, loaded, as_of).profile.read()
