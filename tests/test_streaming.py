"""Streaming and incremental jobs: re-deliveries, restarts and equality with batch results.

Rows are made up for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from ledgerlens.operators import cleaning, marts
from ledgerlens.schemas import ACCOUNTS_SCHEMA, CUSTOMERS_SCHEMA, LOANS_SCHEMA, TRANSACTIONS_SCHEMA
from ledgerlens.sources.loading import load_bank_tables
from ledgerlens.streaming import flows, incremental
from ledgerlens.streaming.store import KeyedTable
from tests.conftest import rows_of

D = Decimal


def row(tid, acct, day, amount, direction="Out", channel="Web", flag=False, kind="Transfer"):
    return (tid, acct, day, kind, amount, direction, "Groceries", channel, "Town", flag)


FIRST = [
    row(1, 10, date(2026, 1, 5), D("10.00"), "In"),
    row(1, 10, date(2026, 1, 5), D("10.00"), "In"),           # delivered twice
    row(2, 10, date(2026, 1, 9), D("-4.00"), " OUT ", " web", True),
    row(3, 20, None, D("7.00"), None, None, None),
    row(4, 20, date(2026, 5, 1), D("3.00"), "out", "POS"),     # after the reporting day
]
SECOND = [
    row(1, 10, date(2026, 1, 5), D("10.00"), "In"),           # re-delivered after a restart
    row(5, 10, date(2025, 11, 30), D("2.50"), "in"),          # back-dated, arrives late
    row(6, 99, date(2026, 2, 1), D("1.00"), "In"),            # unknown account
    row(4, 20, date(2026, 5, 1), D("3.00"), "out", "POS", False, "Card Payment"),  # same id, other row
]


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, TRANSACTIONS_SCHEMA).repartition(2).write.mode("append").parquet(folder)


def run_twice(spark, scratch, name, job):
    root = os.path.join(scratch, name)
    paths = flows.StreamPaths(os.path.join(root, "in"), os.path.join(root, "ck"), os.path.join(root, "table"))
    deliver(spark, paths.source, FIRST)
    job(paths)
    deliver(spark, paths.source, SECOND)
    return job(paths)


def test_stream_monthly_flows_survives_restart(spark, scratch):
    out = run_twice(spark, scratch, "monthly", lambda p: flows.stream_monthly_flows(spark, p, 1))
    got = {r.Transaction_Month: (r.Total_Inflows, r.Total_Outflows) for r in out.collect()}
    assert got == {
        date(2026, 1, 1): (D("10.00"), D("4.00")),
        None: (D("0.00"), D("0.00")),
        date(2026, 5, 1): (D("0.00"), D("6.00")),
        date(2025, 11, 1): (D("2.50"), D("0.00")),
        date(2026, 2, 1): (D("1.00"), D("0.00")),
    }


def state_providers(checkpoint):
    """The state store providers that a stream's checkpoint names."""
    offsets = os.path.join(checkpoint, "offsets")
    texts = [open(os.path.join(offsets, name)).read() for name in os.listdir(offsets) if name.isdigit()]
    return {json.loads(text.splitlines()[1])["conf"][flows.STATE_PROVIDER].rsplit(".", 1)[1] for text in texts}


@pytest.mark.parametrize("job", [flows.stream_account_balances, flows.stream_customer_totals, flows.stream_monthly_flows,
                                 flows.stream_fraud_rate_by_channel])
def test_stream_state_is_kept_on_disk(spark, tmp_path, job):
    paths = flows.StreamPaths(*(str(tmp_path / name) for name in ("in", "ck", "table")))
    deliver(spark, paths.source, FIRST)
    accounts = [spark.createDataFrame([(10, 1)], "Account_ID long, Customer_ID long")] if job is flows.stream_customer_totals else []
    assert job(spark, paths, *accounts).count() > 0
    assert state_providers(paths.checkpoint) == {"RocksDBStateStoreProvider"}
    assert spark.conf.get(flows.STATE_PROVIDER, None) is None


def test_rows_that_differ_in_the_place_of_a_null_are_no_redeliveries(spark):
    rows = [row(1, 10, None, D("1.00"), None, "x"), row(1, 10, None, D("1.00"), "x", None), row(1, 10, None, D("1.00"), "x", None),
            row(2, 10, None, None), row(2, None, None, D("10.00")), row(2, 10, None, None)]
    kept = flows.without_redeliveries(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, set(rows)))


def test_stream_fraud_and_balances(spark, scratch):
    fraud = run_twice(spark, scratch, "fraud", lambda p: flows.stream_fraud_rate_by_channel(spark, p, 1))
    got = {r.Channel: (r.Transactions_Count, r.Fraud_Count, r.Fraud_Rate_Pct) for r in fraud.collect()}
    assert got == {"Web": (3, 0, D("0.00")), "web": (1, 1, D("100.00")), None: (1, 0, D("0.00")),
                   "POS": (2, 0, D("0.00"))}
    balances = run_twice(spark, scratch, "balances", lambda p: flows.stream_account_balances(spark, p, 1))
    got = {r.Account_ID: (r.Transactions_Count, r.Balance_Change, r.First_Transaction_Date,
                          r.Last_Transaction_Date) for r in balances.collect()}
    assert got == {10: (3, D("16.50"), date(2025, 11, 30), date(2026, 1, 9)),
                   20: (3, D("1.00"), date(2026, 5, 1), date(2026, 5, 1)),
                   99: (1, D("1.00"), date(2026, 2, 1), date(2026, 2, 1))}


def test_stream_customer_totals_and_alerts(spark, scratch):
    accounts = spark.createDataFrame([(10, 1), (20, None)], "Account_ID long, Customer_ID long")
    totals = run_twice(spark, scratch, "customers",
                       lambda p: flows.stream_customer_totals(spark, p, accounts, 1))
    assert [(r.Customer_ID, r.Transactions_Count, r.Total_Inflows, r.Total_Outflows, r.Last_Transaction_Date)
            for r in totals.collect()] == [(1, 3, D("12.50"), D("4.00"), date(2026, 1, 9))]
    alerts = run_twice(spark, scratch, "alerts", lambda p: flows.stream_future_transactions(spark, p, max_files_per_trigger=1))
    assert sorted((r.Transaction_ID, r.Amount) for r in alerts.collect()) == [(4, D("3.00")), (4, D("3.00"))]
    assert alerts.count() == 2


def test_incremental_load_and_profile_equal_full_rebuild(spark, scratch):
    root = os.path.join(scratch, "incremental")
    raw = os.path.join(root, "raw")
    cust = [(1, "Ann", "Lee", "F", date(1990, 1, 1), "Town", "Retail", date(2020, 1, 1), "Inactive"),
            (2, "Bo", "Ek", "M", date(1980, 1, 1), "Town", "Retail", date(2020, 1, 1), "Active")]
    acct = [(10, 1, "Personal", date(2020, 1, 1), None, "PLN", "Open"),
            (20, 2, "Personal", date(2020, 1, 1), None, "PLN", "Open")]
    loans = [(7, 2, "Cash", D("100.00"), D("8.00"), date(2021, 1, 1), None, "Active", D("1.00"))]
    for name, schema, rows in [("bank_customers", CUSTOMERS_SCHEMA, cust), ("bank_accounts", ACCOUNTS_SCHEMA, acct),
                               ("bank_loans", LOANS_SCHEMA, loans),
                               ("bank_transactions", TRANSACTIONS_SCHEMA, FIRST + SECOND)]:
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(raw, f"{name}.parquet"))
    loaded = load_bank_tables(spark, raw)

    paths = incremental.IncrementalPaths(os.path.join(root, "in"), os.path.join(root, "ck"),
                                         os.path.join(root, "tables"))
    deliver(spark, paths.source, FIRST)
    first = incremental.incremental_customer_360(spark, paths, loaded)
    assert {r.Customer_ID: r.Transactions_Count for r in first.collect()} == {1: 2, 2: 2}
    deliver(spark, paths.source, SECOND)
    profile = incremental.incremental_customer_360(spark, paths, loaded)

    stored = incremental.TransactionLoad(spark, paths.tables, loaded.accounts).loaded.read()
    assert rows_of(stored.collect()) == rows_of(loaded.transactions.collect())
    assert sorted(r.Transaction_ID for r in stored.collect()) == [1, 2, 3, 5]

    full = marts.customer_360(
        cleaning.clean_customers(loaded.customers), cleaning.clean_accounts(loaded.accounts),
        cleaning.clean_transactions(loaded.transactions), cleaning.clean_loans(loaded.loans))
    assert rows_of(profile.collect()) == rows_of(full.collect())
    tiers = {r.Customer_ID: r.Churn_Risk for r in profile.collect()}
    assert tiers == {1: "High", 2: "Low"}


def test_incremental_load_ignores_a_redelivered_batch(spark, scratch):
    root = os.path.join(scratch, "incremental-replay")
    accounts = spark.createDataFrame([(10, 1), (20, 2)], "Account_ID long, Customer_ID long")
    empty = spark.createDataFrame([], CUSTOMERS_SCHEMA)
    loaded = type("Loaded", (), {"accounts": accounts, "customers": empty})()
    paths = incremental.IncrementalPaths(os.path.join(root, "in"), os.path.join(root, "ck"),
                                         os.path.join(root, "tables"))
    deliver(spark, paths.source, FIRST)
    once = rows_of(incremental.incremental_transaction_load(spark, paths, loaded).collect())
    deliver(spark, paths.source, FIRST)
    twice = rows_of(incremental.incremental_transaction_load(spark, paths, loaded).collect())
    assert once == twice
    assert [r[0] for r in once] == [1, 2, 3, 4]


def bucket_files(folder):
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_keyed_table_rewrites_only_touched_buckets(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    path = os.path.join(scratch, "keyed")
    table = KeyedTable(spark, path, ["k"], schema, buckets=8)

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), schema)

    def content(**which):
        return {r.k: r.v for r in table.read(**which).collect()}

    table.upsert(rows(*[(i, "old") for i in range(50)], (None, "none")), 0)
    first = bucket_files(path)
    table.upsert(rows((7, "new")), 1)
    assert first < bucket_files(path)
    assert len({os.path.dirname(f) for f in bucket_files(path) - first}) == 1
    expected = {i: "old" for i in range(50)} | {None: "none", 7: "new"}
    assert content() == expected
    assert content(before=1) == expected | {7: "old"}
    assert [r.v for r in table.matching(rows((7, "")), before=1).collect()] == ["old"]

    # The same batch again changes nothing; a bucket that loses all its rows stays empty.
    table.upsert(rows((7, "new")), 1)
    assert content() == expected
    table.upsert(rows(), 2, deleted_keys=rows(*[(i, "") for i in range(50)], (None, "")))
    assert content() == {}
    table.upsert(rows((7, "last")), 3)
    assert content() == {7: "last"} and content(before=3) == {}

    # Files with two newer versions of their bucket are gone, others stay.
    versions = [os.path.basename(os.path.dirname(os.path.dirname(f))) for f in bucket_files(path)]
    assert versions.count("v=0-of-8") >= 1 and versions.count("v=1-of-8") == 0
    with pytest.raises(ValueError):
        KeyedTable(spark, path, ["k"], schema, buckets=4).read()


def test_batches_in_any_order_end_as_a_full_reload(spark, scratch):
    """Keys that repeat, conflict, break a rule or wait for their account, each across batches."""
    accounts = spark.createDataFrame([(10, 1), (20, 2)], "Account_ID long, Customer_ID long")
    long_type = row(7, 10, date(2026, 1, 1), D("1.00"), kind="x" * 31)
    batches = [FIRST, SECOND, [long_type, row(2, 10, date(2026, 1, 9), D("5.00")), row(4, 20, date(2026, 5, 1), D("3.00"), "out", "POS")],
               [row(7, 10, date(2026, 1, 1), D("1.00")), row(8, 10, None, D("1.00")), row(8, 10, None, D("1.00")), row(6, 99, date(2026, 2, 1), D("1.00"), "In")]]
    load = incremental.TransactionLoad(spark, os.path.join(scratch, "any-order"), accounts, buckets=2)
    for i, rows in enumerate(batches):
        load.apply(spark.createDataFrame(rows, TRANSACTIONS_SCHEMA), i)
    load.apply(spark.createDataFrame(batches[-1], TRANSACTIONS_SCHEMA), len(batches) - 1)  # a replay changes nothing
    assert {r.Transaction_ID for r in load.loaded.read().collect()} == {1, 3, 5, 8}
    assert {(r.Transaction_ID, r.reason, r.copies) for r in load.quarantine.read().collect()} == {
        (2, "conflicting_key", 2), (4, "conflicting_key", 3), (6, "missing_parent", 2), (7, "conflicting_key", 2)}
    # When its account arrives, a waiting key loads with the next copy.
    later = incremental.TransactionLoad(spark, os.path.join(scratch, "any-order"),
                                        accounts.union(spark.createDataFrame([(99, 3)], accounts.schema)), buckets=2)
    later.apply(spark.createDataFrame([row(6, 99, date(2026, 2, 1), D("1.00"), "In")], TRANSACTIONS_SCHEMA), len(batches))
    assert {r.Transaction_ID for r in later.loaded.read().collect()} == {1, 3, 5, 6, 8}
    assert 6 not in {r.Transaction_ID for r in later.quarantine.read().collect()}


def test_only_keys_with_several_rows_or_a_fault_are_stored_apart(spark, scratch):
    accounts = spark.createDataFrame([(10, 1), (20, 2)], "Account_ID long, Customer_ID long")
    load = incremental.TransactionLoad(spark, os.path.join(scratch, "stored-apart"), accounts, buckets=2)
    load.apply(spark.createDataFrame(FIRST, TRANSACTIONS_SCHEMA), 0)
    assert [r.Transaction_ID for r in load.stats.read().collect()] == [1]
    load.apply(spark.createDataFrame(SECOND, TRANSACTIONS_SCHEMA), 1)
    assert {r.Transaction_ID: r._copies for r in load.stats.read().collect()} == {1: 3, 4: 2, 6: 1}
