"""Persons, tiers over time, the inactivity forecast and behaviour clusters."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import behaviour, marts, people
from ledgerlens.plans import jobs, publish
from ledgerlens.plans.context import BankDataset
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def bank(spark, data_root) -> BankDataset:
    return BankDataset(spark, f"{data_root}/sf0.01")


def test_merging_persons_loses_nothing(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    merged = publish.merged_customer_profiles(spark, folder, warehouse=str(tmp_path))
    profile = jobs.customer_360(spark, folder)
    totals = [F.sum(c) for c in ("Transactions_Count", "Total_Inflows", "Total_Outflows", "Loans_Count", "Total_Loan_Amount")]
    assert rows_of(merged.agg(*totals).collect()) == rows_of(profile.agg(*totals).collect())
    stored = {r.Customer_ID: r.Person_ID for r in spark.read.parquet(str(tmp_path / "customer_persons")).collect()}
    listed = {i: r.Person_ID for r in merged.collect() for i in r.Customer_IDs}
    assert stored == listed and len(stored) == profile.count() > len(set(stored.values()))


def test_persons_need_both_names_and_a_birth_date(spark):
    born = date(1980, 1, 1)
    rows = [(5, "Żan", "Nowak", born), (3, "żAN", "NOWAK", born), (4, "Żan", "Nowak", None), (6, "Żan", "Nowak", None),
            (7, "", "Nowak", born), (8, "", "Nowak", born), (9, None, None, born), (10, None, None, born)]
    found = people.identify_persons(spark.createDataFrame(rows, "Customer_ID long, First_Name string, Last_Name string, Birth_Date date"))
    assert {r.Customer_ID: r.Person_ID for r in found.collect()} == {5: 3, 3: 3, 4: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10}


def test_past_tiers_equal_profiles_of_that_day(bank):
    days = people.month_starts(date(2025, 11, 1), date(2026, 1, 1))
    assert days == [date(2025, 11, 1), date(2025, 12, 1), date(2026, 1, 1)]
    tiers = people.churn_tiers_over_time(bank.customers, bank.accounts, bank.transactions, days)
    for day in days:
        then = marts.customer_360(bank.customers, bank.accounts, bank.transactions.where(F.col("Transaction_Date") <= F.lit(day)), bank.loans, day)
        assert rows_of(tiers.where(F.col("Reporting_Day") == F.lit(day)).select("Customer_ID", "Churn_Risk").collect()) == rows_of(
            then.select("Customer_ID", "Churn_Risk").collect())


def test_forecast_ranks_well_and_ignores_what_came_later(bank):
    cutoff = behaviour.FORECAST_DAY
    found = behaviour.inactivity_forecast(bank.accounts, bank.transactions).toPandas().sort_values("Customer_ID")
    idle, rank = found.Went_Idle.to_numpy(bool), found.Idle_Score.rank().to_numpy()
    quality = (rank[idle].sum() - idle.sum() * (idle.sum() + 1) / 2) / (idle.sum() * (~idle).sum())
    assert quality >= 0.78
    assert found.Idle_Score.between(0, 1).all()
    earlier = bank.transactions.where(F.col("Transaction_Date") < F.lit(cutoff)).repartition(7)
    accounts = bank.accounts.withColumn("Account_Status", F.lit("changed"))
    again = behaviour.inactivity_forecast(accounts, earlier).toPandas().sort_values("Customer_ID")
    assert again.Went_Idle.all()
    assert again.Customer_ID.tolist() == found.Customer_ID.tolist() and again.Idle_Score.tolist() == found.Idle_Score.tolist()


def test_forecast_without_earlier_transactions(bank):
    only = bank.transactions.where(F.col("Transaction_Date") == F.lit(date(2025, 12, 30)))
    assert {r.Idle_Score for r in behaviour.inactivity_forecast(bank.accounts, only).collect()} == {0.5}
    assert behaviour.inactivity_forecast(bank.accounts, only.limit(0)).count() == 0


def test_clusters_are_tight_and_repeatable(bank):
    found = behaviour.behaviour_clusters(bank.profile).toPandas().sort_values("Customer_ID")
    assert len(found) == bank.profile.count()
    totals = ["Transactions_Count", "Total_Inflows", "Total_Outflows"]
    measures = np.log1p(found[totals].astype(float).to_numpy())
    measures = (measures - measures.mean(axis=0)) / measures.std(axis=0)
    cluster = found.Cluster.to_numpy() - 1
    assert sorted(set(cluster)) == list(range(5))
    assert found.groupby(totals).Cluster.nunique().max() == 1
    centres = np.array([measures[cluster == k].mean(axis=0) for k in range(5)])
    distances = ((measures[:, None] - centres) ** 2).sum(axis=2)
    own = distances[np.arange(len(cluster)), cluster]
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert own.sum() <= 0.15 * (measures ** 2).sum()
    outflows = found.groupby("Cluster").Total_Outflows.apply(lambda x: x.astype(float).mean()).tolist()
    assert outflows == sorted(outflows)
    again = behaviour.behaviour_clusters(bank.profile.repartition(5)).toPandas().sort_values("Customer_ID")
    assert again.Cluster.tolist() == found.Cluster.tolist()


def test_clusters_of_few_customers(bank):
    assert behaviour.behaviour_clusters(bank.profile.limit(0)).count() == 0
    assert {r.Cluster for r in behaviour.behaviour_clusters(bank.profile.limit(1)).collect()} == {1}
