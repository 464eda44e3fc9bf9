"""Invariants that tie the reports together on a real dataset."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.operators import marts, reports, windows
from ledgerlens.plans.context import BankDataset
from tests.conftest import rows_of


def test_inflows_agree_across_profile_marts_and_monthly_flows(spark, data_root):
    ds = BankDataset(spark, os.path.join(data_root, "sf0.001"))
    profile_total = ds.profile.agg(F.sum("Total_Inflows")).first()[0]
    mart_total = ds.monthly_customer.where(F.col("Customer_ID").isNotNull()) \
        .join(ds.customers.select("Customer_ID"), "Customer_ID") \
        .agg(F.sum("Monthly_Inflows")).first()[0]
    monthly_total = reports.monthly_flow_totals(ds.transactions).agg(F.sum("Total_Inflows")).first()[0]
    unowned = ds.transactions.join(ds.accounts.where(F.col("Customer_ID").isNotNull())
                                 .select("Account_ID"), "Account_ID", "left_anti")
    unowned_total = unowned.agg(F.sum(F.when(F.lower("Direction") == "in", F.col("Amount_Abs")))).first()[0] or 0
    assert profile_total == mart_total
    assert monthly_total == profile_total + unowned_total


def test_last_running_balance_equals_account_sum(spark, data_root):
    ds = BankDataset(spark, os.path.join(data_root, "sf0.001"))
    running = windows.running_balance_change(ds.transactions)
    last = running.groupBy("Account_ID").agg(
        F.max_by("Running_Balance_Change", F.struct(F.col("Transaction_Date").isNotNull(),
                                                    "Transaction_Date", "Transaction_ID")).alias("last"))
    sums = ds.transactions.groupBy("Account_ID").agg(F.sum("Signed_Amount").alias("total"))
    mismatches = last.join(sums, last["Account_ID"].eqNullSafe(sums["Account_ID"])) \
        .where(~F.col("last").eqNullSafe(F.col("total").cast("decimal(22,2)")))
    assert mismatches.count() == 0


def test_results_survive_repartitioning(spark, data_root):
    ds = BankDataset(spark, os.path.join(data_root, "sf0.001"))
    base = marts.customer_360(ds.customers, ds.accounts, ds.transactions, ds.loans)
    shuffled = marts.customer_360(ds.customers.repartition(7), ds.accounts.repartition(3),
                                  ds.transactions.repartition(11, "Transaction_Date"), ds.loans.repartition(5))
    assert rows_of(base.collect()) == rows_of(shuffled.collect())
    assert base.count() == ds.customers.count()
